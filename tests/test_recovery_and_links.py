"""Missing barcodes and the consistent model, on hand-written rows. All records are made up."""

from types import SimpleNamespace

import pytest

from tillroll.functions import spec
from tillroll.plans import consistent, products

LINES = (
    "RECEIPT_ID string, ITEM_POS int, ITEM_BARCODE string, ITEM_DESC string, ORGNL_METABRITE_BARCODE string, "
    "ORGNL_RECEIPT_ITEM_TXT string, USER_FLAGGED_BARCODE string, USER_FLAGGED_DESC string"
)


def test_missing_barcodes_come_from_the_first_source_that_has_one(spark):
    known = [
        ("K1", 1, "1", " GREEN  TEA", None, "TEA 100", None, None), ("K1", 2, "1 ", "GREEN TEA", None, None, None, None),
        ("K2", 1, "2", "OATS", None, "OAT", None, None), ("K2", 2, "3", "OATS", None, None, None, None),  # two barcodes
        ("K3", 1, "4", "ITEM NOT FOUND", None, " ", None, None),
    ]
    missing = [
        ("M1", 1, None, None, " 9 ", "TEA 100", "8", "GREEN TEA"), ("M2", 1, " ", None, " ", "OAT", "8", "GREEN TEA "),
        ("M3", 1, None, None, None, "OAT", "8", "OATS"), ("M4", 1, None, None, None, None, "8", "OATS"),
        ("M5", 1, None, "GREEN TEA", None, "", " ", "ITEM NOT FOUND"),
    ]
    brands = spark.createDataFrame([("B2", "8", "LATE"), ("B1", " 8", "EARLY"), ("B3", "1", None), ("B4", None, "X")], "BRAND_ID string, ITEM_BARCODE string, BRAND_NM string")
    found = products.missing_barcode_recovery(spark.createDataFrame(known + missing, LINES), brands).collect()
    assert {tuple(r) for r in found} == {
        ("M1", 1, "9", "ORIGINAL", None), ("M2", 1, "1", "USER_TEXT", None), ("M3", 1, "2", "RECEIPT_TEXT", None),
        ("M4", 1, "8", "USER_BARCODE", "EARLY"), ("M5", 1, None, None, None),
    }


@pytest.fixture(scope="module")
def raw(spark):
    def frame(schema, rows):
        return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)

    receipts = [
        {"_id": "r1", "userId": " u1", "modifyDate": 1, "rewardsReceiptItemList": '[{"barcode":"1"},{"barcode":"1"}]'},
        {"_id": "r1", "userId": "u1", "modifyDate": 2, "rewardsReceiptItemList": '[{"barcode":"5 "}]'},
        {"_id": "r2", "userId": "u7", "modifyDate": 1, "rewardsReceiptItemList": '[{"barcode":" "},{}]'},
        {"_id": "r3", "userId": "  ", "modifyDate": 1},
    ]
    users = [{"_id": "u1", "lastLogin": 1}, {"_id": "U1 ", "lastLogin": 5}, {"_id": " "}, {"_id": "u2"}]
    brands = [{"_id": "b2", "barcode": "1"}, {"_id": "b1", "barcode": "1 "}, {"_id": "b3", "barcode": ""}, {"_id": "b3", "barcode": ""}]
    return SimpleNamespace(
        receipts=frame(spec.receipt_schema(), receipts), users=frame(spec.user_schema(), users), brands=frame(spec.brand_schema(), brands)
    )


def test_consistent_model(spark, raw, scratch):
    for _ in range(2):  # the second run replaces the first
        report = consistent.consistent_model_load(raw, f"{scratch}/consistent").collect()
    assert {tuple(r) for r in report} == {
        ("RECEIPTS", 3, 0), ("RECEIPT_LINES", 3, 0), ("BRANDS", 3, 0), ("USERS", 3, 1), ("PRODUCTS", 2, 1),
    }
    stored = lambda name, *columns: {tuple(r) for r in spark.read.parquet(f"{scratch}/consistent/{name}").select(*columns).collect()}
    assert stored("users", "USER_ID", "RECORD_CNT") == {("U1", 2), ("U2", 1), ("U7", None)}
    assert stored("products", "ITEM_BARCODE", "BRAND_ID") == {("1", "B1"), ("5", None)}
    assert stored("receipts", "RECEIPT_ID", "USER_ID") == {("R1", "U1"), ("R2", "U7"), ("R3", None)}


def test_broken_rules_are_reported(spark, raw, scratch):
    consistent.consistent_model_load(raw, f"{scratch}/consistent-broken")
    tables = {name: spark.read.parquet(f"{scratch}/consistent-broken/{name.lower()}") for name in consistent.KEYS}
    assert consistent.broken_rules(tables).count() == 0
    tables["USERS"] = tables["USERS"].where("USER_ID <> 'U7'")
    tables["PRODUCTS"] = tables["PRODUCTS"].union(tables["PRODUCTS"])
    assert {tuple(r) for r in consistent.broken_rules(tables).collect()} == {
        ("RECEIPTS: USER_ID in USERS", 1), ("RECEIPT_LINES: USER_ID in USERS", 1), ("PRODUCTS: unique ITEM_BARCODE", 2),
    }
