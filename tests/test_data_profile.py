"""Causes of wrong totals, dependent columns and shared values, on small made-up tables."""

import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest

from tillroll.plans import mismatches

SUMMARY = (
    "RECEIPT_ID string, RECEIPT_STATUS string, TTL_PURCH_ITEM_QTY smallint, TTL_SPENT_AMT decimal(18,2), "
    "TTL_PTS_EARN_QTY decimal(18,2), TTL_BONUS_PTS_EARN_QTY smallint"
)
LINES = (
    "RECEIPT_ID string, ITEM_BARCODE string, PURCH_QTY smallint, ITEM_FINAL_PRICE decimal(18,2), ITEM_PRICE decimal(18,2), "
    "ITEM_PTS_EARN_QTY decimal(18,2), DELETED_IND string"
)


def test_planted_causes_are_found(spark):
    d = Decimal
    current = [
        ("AGREES", "1", 2, d(3), d(3), None, None),
        ("TWICE", "1", 1, d(5), d(5), d(7), None),
        ("SHARED", "2", 2, d(4), d(4), d(1), None),  # two brands have this barcode
        ("GONE", "1", 1, d(2), d(2), None, None), ("GONE", "1", 1, d(9), d(9), None, "Y"),
        ("LIST", "1", 2, d(3), d(4), None, "N"),
        ("WHOLE", "1", 3, d(6), None, None, None), ("WHOLE", None, None, d(1), None, None, None),
        ("BONUS", "1", 1, None, None, d(5), None),
        ("BOTH", "2", 3, d(2), d(5), None, None), ("BOTH", "1", 1, d(8), d(8), None, "Y"),
        ("NONE", "1", 1, d(1), d(1), None, None),
    ]
    summary = [
        ("AGREES", "F", 2, d(6), d(4), None), ("TWICE", "F", 1, d(5), d(7), None), ("SHARED", None, 2, d(8), d(2), None),
        ("GONE", "F", 1, d(2), None, None), ("LIST", "F", 2, d(8), None, None), ("WHOLE", "F", 3, d(7), None, None),
        ("BONUS", "F", 1, d(1), d(25), 20), ("BOTH", "F", 3, d(15), None, None), ("NONE", "F", 1, d(77), None, None), ("NO LINES", "F", 1, d(1), None, None),
    ]
    lines = spark.createDataFrame(current + [row for row in current if row[0] == "TWICE"], LINES)
    brands = spark.createDataFrame([("1",), ("2",), ("2",), (None,), (None,)], "ITEM_BARCODE string")
    found = mismatches.totals_mismatch_causes(spark.createDataFrame(summary, SUMMARY), lines, spark.createDataFrame(current, LINES), brands)
    assert {(r.RECEIPT_ID, r.MEASURE): (r.HEADER_VALUE, r.LINE_VALUE, r.CAUSES) for r in found.collect()} == {
        ("TWICE", "QUANTITY"): (1, 2, "REPEATED"), ("TWICE", "SPEND"): (5, 10, "REPEATED"), ("TWICE", "POINTS"): (7, 14, "REPEATED"),
        ("SHARED", "QUANTITY"): (2, 4, "SHARED_BARCODE"), ("SHARED", "SPEND"): (8, 16, "LINE_TOTAL"),  # first by name
        ("GONE", "QUANTITY"): (1, 2, "DELETED"), ("GONE", "SPEND"): (2, 11, "DELETED"),
        ("LIST", "SPEND"): (8, 6, "LIST_PRICE"),
        ("WHOLE", "SPEND"): (7, 18, "LINE_TOTAL"),
        ("BONUS", "POINTS"): (25, 5, "BONUS"),
        ("BOTH", "QUANTITY"): (3, 7, "DELETED+SHARED_BARCODE"), ("BOTH", "SPEND"): (15, 20, "DELETED+LIST_PRICE+SHARED_BARCODE"),
        ("NONE", "SPEND"): (77, 1, None),
    }


def test_smallest_sets_come_first():
    assert mismatches.cause_sets(["B", "A"]) == [(), ("A",), ("B",), ("A", "B")]


def expected_dependencies(names, rows, share):
    """Every set of columns against every other column."""
    found = {}
    for size in range(1, len(names)):
        for columns in combinations(range(len(names)), size):
            for target in set(range(len(names))) - set(columns):
                own = [r for r in rows if r[target] is not None]
                if len({r[target] for r in own}) < 2 or any(t == target and set(c) < set(columns) for c, t in found):
                    continue
                groups = {}
                for r in own:
                    groups.setdefault(tuple(r[i] for i in columns), Counter())[r[target]] += 1
                exceptions = sum(sum(g.values()) - max(g.values()) for g in groups.values())
                if exceptions <= share * len(own):
                    found[columns, target] = (len(own), exceptions)
    return {("+".join(sorted(names[i] for i in c)), names[t], *n) for (c, t), n in found.items()}
