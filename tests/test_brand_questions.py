"""Brand questions over a few hand-written lines whose answers are worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.plans import business

LINES = (
    "RECEIPT_ID string, USER_ID string, SCAN_UTC_TMS timestamp, ITEM_BARCODE string, BRAND_NM string, "
    "PURCH_QTY smallint, ITEM_FINAL_PRICE decimal(18,2)"
)
NOV, DEC, JAN = dt.date(2020, 11, 1), dt.date(2020, 12, 1), dt.date(2021, 1, 1)


def at(month, day):
    return dt.datetime(month.year, month.month, day, 12)


@pytest.fixture(scope="module")
def lines(spark):
    price = Decimal("2.00")
    return spark.createDataFrame([
        ("R1", "U1", at(NOV, 3), "1", "OATS", 1, price),
        ("R1", "U1", at(NOV, 3), "1", "OATS", 2, price),  # a second line of the brand on one receipt
        ("R1", "U1", at(NOV, 3), "2", "TEA", 1, price),
        ("R2", "U1", at(NOV, 3), "1", "OATS", 1, None),  # a second receipt on the same day
        ("R3", "U1", at(JAN, 2), "1", "OATS", 1, price),
        ("R3", "U1", at(JAN, 2), "2", "TEA", None, price),
        ("R4", "U2", at(DEC, 5), "2", "TEA", 1, price),
        ("R5", None, at(JAN, 7), "2", "TEA", 1, price),
        ("R6", "U2", at(JAN, 9), "9", None, 1, price),
    ], LINES)


@pytest.fixture(scope="module")
def brands(spark):
    return spark.createDataFrame([("1", "OATS"), ("2", "TEA"), ("3", None), (None, "SALT")], "ITEM_BARCODE string, BRAND_NM string")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_rank_change_looks_at_the_previous_calendar_month_only(lines):
    assert rows(business.brand_rank_change(lines)) == [
        (JAN, "TEA", 2, 1, 1, 0),
        (JAN, "OATS", 1, 2, None, None),  # not bought in December
        (DEC, "TEA", 1, 1, 2, 1),
        (NOV, "OATS", 2, 1, None, None),
        (NOV, "TEA", 1, 2, None, None),
    ]


def test_latest_month(lines):
    assert rows(business.top_brands_latest_month(lines)) == [
        (JAN, 1, "TEA", 2, 1, Decimal("2.00")), (JAN, 2, "OATS", 1, 1, Decimal("2.00")),
    ]
    assert rows(business.top_brands_latest_month(lines.limit(0))) == []


def test_monthly_metrics(lines):
    got = {r[:2]: r[2:] for r in rows(business.brand_monthly_metrics(lines))}
    assert got[NOV, "OATS"] == (2, 3, 4, Decimal("6.00"), 1)
    assert got[JAN, "TEA"] == (2, 2, 1, Decimal("2.00"), 1)


def test_repeat_purchase(lines, brands):
    assert sorted(rows(business.brand_repeat_purchase(lines.drop("BRAND_NM"), brands))) == [
        ("OATS", 1, 2, 1, 1.0, 60.0), ("TEA", 2, 3, 1, 0.5, 60.0),
    ]


def test_pairs_bought_together(lines, brands):
    # Five receipts hold a brand: three have oats, four tea, two both.
    got = rows(business.brand_pairs_bought_together(lines.drop("BRAND_NM"), brands))
    assert got == [("OATS", "TEA", 2, 0.4, 2 / 3, 0.5, 10 / 12)]
    assert rows(business.brand_pairs_bought_together(lines.drop("BRAND_NM").limit(0), brands)) == []
