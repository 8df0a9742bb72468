"""Trips, purchases uploaded twice and brand reach, on made-up rows and against brute force."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from tillroll.plans import purchases

START = dt.datetime(2021, 1, 4, 23, 0)
RECEIPTS = "RECEIPT_ID string, USER_ID string, SCAN_UTC_TMS timestamp, TTL_SPENT_AMT decimal(18,2)"
LINES = (
    "RECEIPT_ID string, USER_ID string, SCAN_UTC_TMS timestamp, PURCH_UTC_TMS timestamp, TTL_PTS_EARN_QTY decimal(18,2), "
    "ITEM_BARCODE string, PURCH_QTY smallint, ITEM_FINAL_PRICE decimal(18,2)"
)


def after(minutes, start=START):
    return start + dt.timedelta(minutes=minutes)


def test_trips_run_over_gaps_of_thirty_minutes_and_over_midnight(spark):
    scans = [("A", 0, 1), ("A", 30, 2), ("A", 60, None), ("A", 90, 4), ("A", 120.001, 8), ("B", 0, None), ("B", 0, None), (None, 0, 1)]
    rows = [(f"R{i}", user, after(m), None if amount is None else Decimal(amount)) for i, (user, m, amount) in enumerate(scans)]
    found = purchases.shopping_trips(spark.createDataFrame(rows, RECEIPTS)).orderBy("USER_ID", "TRIP_START_TMS").collect()
    assert [tuple(r) for r in found] == [
        ("A", after(0), after(90), 4, 7), ("A", after(120.001), after(120.001), 1, 8), ("B", after(0), after(0), 2, None),
    ]


@pytest.mark.parametrize("hours", [24, 3])
def test_rescanned_purchases_equal_a_comparison_of_all_pairs(spark, hours):
    rng = random.Random(hours)
    baskets = [[("1", 1, 2)], [("1", 1, 2), ("1", 1, 2)], [("1", 2, 2), (None, None, None)], [("2 ", 1, None), ("3", 1, 1)], [(" ", 1, 1)], [(None, 1, 1)]]
    receipts = {}
    for i in range(250):
        # Many purchases lie exactly at the edge of each other's time span.
        bought = rng.choice([None, *[after(60 * hours * k + rng.choice([0, 0, 1, -1])) for k in range(8)], after(rng.randint(0, 9000))])
        receipts[f"R{i:03}"] = (rng.choice(["A", "B", None]), after(rng.randint(9000, 9100)), bought, rng.choice(baskets))
    rows = [
        (key, user, scan, bought, Decimal(5), code, count, None if price is None else Decimal(price))
        for key, (user, scan, bought, items) in receipts.items() for code, count, price in rng.sample(items, len(items))
    ]
    expected = set()
    same = lambda items: Counter((None if c is None else c.strip(" "), *rest) for c, *rest in items)
    valid = {k: r for k, r in receipts.items() if r[2] and any(c and c.strip(" ") for c, _, _ in r[3])}
    for key, (user, scan, bought, items) in valid.items():
        before = [
            (r[1], k) for k, r in valid.items()
            if (r[1], k) < (scan, key) and same(r[3]) == same(items) and abs(r[2] - bought) <= dt.timedelta(hours=hours)
        ]
        if before:
            first = min(before)[1]
            expected.add((key, first, len(items), "Y" if user and user == receipts[first][0] else "N", Decimal(5)))
    found = purchases.rescanned_purchases(spark.createDataFrame(rows, LINES), hours).collect()
    assert len(found) == len(expected) > 50 and {tuple(r) for r in found} == expected


def test_brand_reach_is_close_to_exact_counts(spark):
    rng = random.Random(3)
    months = [dt.datetime(2020, m, 15) for m in (1, 2, 4, 12)]  # nobody buys in March
    rows = [("R", f"U{rng.randint(0, 8000) + 2000 * i}", m, None, None, "1", 1, None) for i, m in enumerate(months) for _ in range(9000)]
    rows += [("R", "U1", months[0], None, None, "2", 1, None), ("R", None, months[1], None, None, "2", 1, None), ("R", "U2", months[3], None, None, "2", 1, None)]
    brands = spark.createDataFrame([("1", "OATS"), ("2", "TEA"), (None, "SALT")], "ITEM_BARCODE string, BRAND_NM string")
    found = purchases.brand_reach_by_period(purchases.brand_month_buyers(spark.createDataFrame(rows, LINES), brands)).collect()
    buyers = {}
    for _, user, month, *_, code, _, _ in rows:
        if user:
            buyers.setdefault("OATS" if code == "1" else "TEA", {}).setdefault(month.date().replace(day=1), set()).add(user)
    expected = {(b, x, y): len(set().union(*(u for m, u in own.items() if x <= m <= y))) for b, own in buyers.items() for x in own for y in own if x <= y}
    assert {tuple(r)[:3] for r in found} == set(expected) and len(found) == 10 + 3
    assert all(abs(r.APPROX_BUYER_CNT - expected[tuple(r)[:3]]) <= 0.05 * expected[tuple(r)[:3]] for r in found)
