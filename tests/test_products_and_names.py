"""Products and brand spellings, on hand-written rows and against brute force. All rows are made up."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from tillroll.operators import connected_groups
from tillroll.plans import brand_names, products

LINES = "RECEIPT_ID string, SCAN_UTC_TMS timestamp, ITEM_BARCODE string, BRAND_CD string, ITEM_DESC string, ITEM_FINAL_PRICE decimal(18,2)"
BRANDS = "BRAND_ID string, ITEM_BARCODE string, BRAND_CD string, BRAND_NM string, CATEGORY_NM string"


def at(day):
    return dt.datetime(2021, 1, day)


def test_product_catalog(spark):
    price = Decimal
    lines = spark.createDataFrame([
        ("R1", at(1), "10 ", "X", "-TEA", price(2), ), ("R1", at(1), "10", "X", "TEA", price(3)), ("R2", at(3), " 10", None, "GREEN TEA", None),
        # No brand has this barcode: two lines name brand B3, one names B2, by code or name without punctuation.
        ("R1", at(1), "20", "H & M", "ITEM NOT FOUND", price(1)), ("R2", at(3), "20", "H-M", None, price(1)), ("R3", at(2), "20", "OAT", "  ", price(1)),
        # Both brands are named once, and both descriptions stand once.
        ("R3", at(2), "30", "OAT", "B", None), ("R3", at(2), "30", "HM", "A", None),
        ("R4", at(2), "40", "--", "SOAP", price(9)), ("R4", at(2), "  ", "OAT", "X", None), ("R4", at(2), None, "OAT", "X", None),
    ], LINES)
    brands = spark.createDataFrame([
        ("B2", "77", "O.A.T", "OATS", "FOOD"), ("B3", None, None, "HM", "WEAR"), ("B5", "10", "T2", "TEA TWO", None), ("B4", " 10", "T1", "TEA ONE", "DRINK"),
        ("B6", "", "??", " ", None),
    ], BRANDS)
    found = {r.ITEM_BARCODE: tuple(r)[1:] for r in products.product_catalog(lines, brands).collect()}
    assert found == {
        "10": ("TEA", "B4", "TEA ONE", "DRINK", "BARCODE", price(2), price(3), 3, 2, at(1), at(3)),
        "20": (None, "B3", "HM", "WEAR", "CODE", price(1), price(1), 3, 3, at(1), at(3)),
        "30": ("A", "B2", "OATS", "FOOD", "CODE", None, None, 2, 1, at(2), at(2)),
        "40": ("SOAP", None, None, None, None, price(9), price(9), 1, 1, at(2), at(2)),
    }


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def expected_clusters(brands, most=2):
    """All pairs of spellings compared."""
    count = {}
    for key, _, code, name, _ in brands:
        own = {v.strip(" ") for v in (name,) if v and any(c.isalnum() for c in v)} | {v.strip(" ") for v in (code,) if v and any(c.isalpha() for c in v)}
        for spelling in own:
            count[spelling] = count.get(spelling, 0) + 1
    root = {s: s for s in count}
    bare = {s: "".join(c for c in s if c.isalnum()) for s in count}
    for a in count:
        for b in count:
            if a < b and edits(bare[a], bare[b]) <= min(most, min(len(bare[a]), len(bare[b])) // 8):
                old, new = root[a], root[b]
                root = {s: new if r == old else r for s, r in root.items()}
    name = {r: min((-count[s], s) for s in count if root[s] == r)[1] for r in set(root.values())}
    return {(s, name[root[s]], count[s]) for s in count}


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_clusters_equal_a_comparison_of_all_pairs(spark, most):
    rng = random.Random(most)
    base = ["ABBÉ ROAD COFFEE", "MORNING OAT MILK COMPANY", "H&M", "SEVEN", "NORTHERN LIGHTS TEA HOUSE LTD", "PLAIN SOAP"]
    rows = [("X1", None, "12345", "12345", None), ("X2", None, " ", "--", None), ("X3", None, None, None, None), ("X4", None, "H M", "HM ", None)]
    for i in range(150):
        text = list(rng.choice(base))
        for _ in range(rng.randint(0, 4)):
            place = rng.randrange(len(text))
            change = rng.choice(["drop", "put", "swap", "space"])
            text[place:place + (change in ("drop", "swap"))] = {"drop": "", "put": "Z", "swap": "Q", "space": " -"}[change]
        rows.append((f"B{i}", None, "".join(text) if i % 3 else None, "".join(text) if i % 2 else rng.choice(base), None))
    found = brand_names.brand_name_clusters(spark.createDataFrame(rows, BRANDS), most).collect()
    assert len(found) == len({r.SPELLING for r in found}) and {tuple(r) for r in found} == expected_clusters(rows, most)


def test_connected_groups(spark):
    rng = random.Random(1)
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(150)]
    rng.shuffle(chain)
    star = [("a", f"s{i}") for i in range(30)] + [("x", "x"), ("y", "z"), ("z", "y")]
    found = {r.member: r.root for r in connected_groups(spark.createDataFrame(chain + star, "p string, q string"), "p", "q").collect()}
    assert {found[f"c{i:03}"] for i in range(151)} == {"c000"} and {found[f"s{i}"] for i in range(30)} == {"a"}
    assert (found["x"], found["y"], found["z"], len(found)) == ("x", "y", "y", 151 + 31 + 3)
