"""Hand-written receipt, user and brand documents with known answers.

The documents are made up for the test: short ids, a handful of items, and one of each awkward
case (empty and missing item lists, a barcode on two brands, a blank brand code, a name that
contains TEST inside a word, a receipt scanned one millisecond before a month boundary).
"""

import datetime as dt
import gzip
import json
from decimal import Decimal

import pytest

from tillroll.plans import business, model, quality
from tillroll.sources import read_brand_documents, read_receipt_documents, read_user_documents

RECEIPTS = [
    {"_id": {"$oid": "r1"}, "userId": "u1", "rewardsReceiptStatus": "FINISHED", "dateScanned": {"$date": 1610668800000},
     "purchasedItemCount": 3, "totalSpent": "13.00", "pointsEarned": "5.0",
     "rewardsReceiptItemList": [
         {"barcode": "100", "finalPrice": "5.00", "quantityPurchased": 2, "pointsEarned": "5.0", "deleted": False},
         {"barcode": "200", "finalPrice": "3.00", "quantityPurchased": 1, "description": "-soap"}]},
    {"_id": {"$oid": "r2"}, "userId": "u2", "rewardsReceiptStatus": "FINISHED", "dateScanned": {"$date": 1612137599999},
     "purchasedItemCount": 2, "totalSpent": "4.00",
     "rewardsReceiptItemList": [{"barcode": "200", "finalPrice": "4.00", "quantityPurchased": 2}]},
    {"_id": {"$oid": "r3"}, "userId": "u3", "rewardsReceiptStatus": "rejected", "dateScanned": {"$date": 1612137600000},
     "purchasedItemCount": 3, "totalSpent": "9.00",
     "rewardsReceiptItemList": [{"barcode": "300", "finalPrice": "7.00", "quantityPurchased": 1},
                                {"barcode": "100", "finalPrice": "2.00", "quantityPurchased": 1}]},
    {"_id": {"$oid": "r4"}, "userId": "u9", "rewardsReceiptStatus": "FINISHED", "dateScanned": {"$date": 1612137600000},
     "purchasedItemCount": 1, "totalSpent": "1.00", "rewardsReceiptItemList": [{"description": "ITEM NOT FOUND"}]},
    {"_id": {"$oid": "r5"}, "userId": "u1", "rewardsReceiptStatus": "REJECTED", "totalSpent": "99.00", "rewardsReceiptItemList": []},
    {"_id": {"$oid": "r6"}, "userId": "u1", "rewardsReceiptStatus": "PENDING"},
]
USERS = [
    {"_id": {"$oid": "u1"}, "active": True, "role": "consumer", "createdDate": {"$date": 1601596800000}},
    {"_id": {"$oid": "u1"}, "active": True, "role": "CONSUMER", "createdDate": {"$date": 1601596800000}},
    {"_id": {"$oid": "u2"}, "active": False, "role": "staff", "createdDate": {"$date": 1601553600000}},
    {"_id": {"$oid": "u3"}, "role": "consumer", "createdDate": {"$date": 1619827200000}},
    {"_id": {"$oid": "u4"}, "state": "wi"},
    {"_id": {"$oid": "u4"}, "state": "il"},
]
BRANDS = [
    {"_id": {"$oid": "b1"}, "barcode": "100", "name": "Acme", "brandCode": "ACME", "category": "Baby", "categoryCode": "BABY",
     "topBrand": True, "cpg": {"$id": {"$oid": "c1"}, "$ref": "Cogs"}},
    {"_id": {"$oid": "b2"}, "barcode": "200", "name": "Bolt", "brandCode": "  ", "category": "Baby", "topBrand": False},
    {"_id": {"$oid": "b3"}, "barcode": "300", "name": "Cora", "brandCode": "300"},
    {"_id": {"$oid": "b4"}, "barcode": "300", "name": "Dupe"},
    {"_id": {"$oid": "b5"}, "barcode": "400", "name": "Greatest", "brandCode": "GR"},
]
AS_OF = dt.date(2021, 4, 1)


@pytest.fixture(scope="module")
def docs(spark, scratch):
    folder = f"{scratch}/documents"
    import os

    os.makedirs(folder, exist_ok=True)
    with gzip.open(f"{folder}/receipts.json.gz", "wt") as fh:
        fh.writelines(json.dumps(d) + "\n" for d in RECEIPTS)
    for name, rows in (("users", USERS), ("brands", BRANDS)):
        with open(f"{folder}/{name}.json", "w") as fh:
            fh.writelines(json.dumps(d) + "\n" for d in rows)
    receipts = read_receipt_documents(spark, f"{folder}/receipts.json.gz")
    users = read_user_documents(spark, f"{folder}/users.json")
    brands = read_brand_documents(spark, f"{folder}/brands.json")
    lines = model.receipt_lines(receipts)
    brand_rows = model.brands(brands)
    return {
        "receipts": receipts, "users_raw": users, "lines": lines, "users": model.users(users),
        "brands": brand_rows, "summary": model.receipt_summary(receipts),
        "detail": model.receipt_detail(lines, brand_rows),
    }


def _key(t):
    return tuple((v is not None, v if v is not None else "") for v in t)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_key)


def test_model_row_counts(docs):
    assert docs["lines"].count() == 6
    assert model.receipt_lines(docs["receipts"], keep_empty=True).count() == 8
    assert docs["users"].count() == 5
    assert docs["summary"].count() == 4
    assert model.receipt_summary(docs["receipts"], keep_empty=True).count() == 6
    assert docs["detail"].count() == 7


def test_brand_flags_and_company(docs):
    got = rows(docs["brands"], "BRAND_ID", "TOP_BRAND_IND", "CPG")
    assert got == [("B1", "Y", "C1"), ("B2", "N", None), ("B3", None, None), ("B4", None, None), ("B5", None, None)]


def test_detail_exclusion_modes(docs):
    excluded = model.receipt_detail(docs["lines"], docs["brands"], exclude=("300", "DUPE"))
    assert excluded.count() == 6
    r3 = rows(excluded.where("RECEIPT_ID = 'R3'"), "ITEM_BARCODE", "BRAND_NM")
    assert r3 == [("100", "ACME"), ("300", None)]
    pair = model.receipt_detail(docs["lines"], docs["brands"], exclude=("300", "DUPE"), exclude_mode="pair")
    assert rows(pair.where("RECEIPT_ID = 'R3'"), "ITEM_BARCODE", "BRAND_NM") == [("100", "ACME"), ("300", "CORA")]


def test_line_keys(docs):
    keys = rows(docs["detail"], "RECEIPT_DTL_ID", "ITEM_BARCODE", "BRAND_NM")
    assert keys == [("R11", "100", "ACME"), ("R12", "200", "BOLT"), ("R21", "200", "BOLT"),
                    ("R31", "100", "ACME"), ("R32", "300", "CORA"), ("R33", "300", "DUPE"), ("R41", None, None)]


def test_top_brands_by_month(docs):
    got = business.top_brands_by_month(docs["detail"]).collect()
    assert [(r.MNTH_DT, r.BRAND_NM, r.TTL_SPEND) for r in got] == [
        (dt.date(2021, 2, 1), "CORA", Decimal("7.00")),
        (dt.date(2021, 2, 1), "DUPE", Decimal("7.00")),
        (dt.date(2021, 2, 1), "ACME", Decimal("2.00")),
        (dt.date(2021, 1, 1), "BOLT", Decimal("11.00")),
        (dt.date(2021, 1, 1), "ACME", Decimal("10.00")),
    ]


def test_status_averages(docs):
    assert rows(business.avg_spend_by_status(docs["summary"]), "RECEIPT_STATUS", "AVG_SPEND") == [
        ("FINISHED", Decimal("6.000000")), ("REJECTED", Decimal("9.000000"))]
    all_headers = model.receipt_summary(docs["receipts"], keep_empty=True)
    assert rows(business.avg_spend_by_status(all_headers), "RECEIPT_STATUS", "AVG_SPEND")[1] == ("REJECTED", Decimal("54.000000"))
    assert rows(business.items_by_status(docs["summary"]), "RECEIPT_STATUS", "TTL_ITEMS_PURCH", "AVG_ITEMS_PURCH") == [
        ("FINISHED", 6, 2.0), ("REJECTED", 3, 3.0)]


def test_new_user_cohort(docs):
    spend = rows(business.new_user_brand_spend(docs["detail"], docs["users"], AS_OF), "BRAND_NM", "TTL_SPEND")
    assert spend == [("ACME", Decimal("12.00")), ("BOLT", Decimal("3.00")), ("CORA", Decimal("7.00")), ("DUPE", Decimal("7.00"))]
    trans = business.new_user_brand_transactions(docs["detail"], docs["users"], AS_OF).collect()
    assert [(r.BRAND_NM, r.TRANS_CNT) for r in trans] == [("ACME", 2), ("BOLT", 1), ("CORA", 1), ("DUPE", 1)]


def test_audits(docs):
    b, lines, summary, users = docs["brands"], docs["lines"], docs["summary"], docs["users"]
    assert rows(quality.category_code_pairs(b), "CATEGORY_NM", "CATEGORY_CD") == [(None, None), ("BABY", None), ("BABY", "BABY")]
    cov = quality.user_key_coverage(summary, users).first()
    assert (cov.user_cnt, cov.user_mtch_cnt, cov.pct_missing) == (4, 3, 0.25)
    assert rows(quality.reconcile_receipt_totals(summary, docs["detail"]), "RECEIPT_ID") == [("R2",), ("R3",)]
    assert rows(quality.reconcile_receipt_totals(summary, docs["detail"], null_safe=True), "RECEIPT_ID") == [("R2",), ("R3",), ("R4",)]
    assert rows(quality.duplicate_user_ids(users), "USER_ID", "RECORD_CNT") == [("U4", 2)]
    assert rows(quality.test_brands(b), "BRAND_NM") == [("GREATEST",)]
    assert quality.test_brand_lines(lines, b).count() == 0
    assert rows(quality.ambiguous_barcodes(b), "ITEM_BARCODE", "BRAND_CNT") == [("300", 2)]
    assert rows(quality.ambiguous_barcode_lines(lines, b), "RECEIPT_ID") == [("R3",)]
    blank = quality.blank_brand_codes(b).collect()
    assert [(r.BRAND_CD, r.BRAND_NM) for r in blank] == [("  ", "BOLT"), (None, "DUPE")]


def test_receipts_without_items(docs):
    got = rows(quality.receipts_without_items(docs["receipts"]), "RECEIPT_ID", "LIST_STATE")
    assert got == [("R5", "EMPTY"), ("R6", "NULL")]


def test_imported_documents_feed_the_jobs(spark, docs, scratch):
    from tests.compare import rows_of
    from tillroll import catalog
    from tillroll.sources import import_documents

    folder = f"{scratch}/documents"
    out = f"{scratch}/imported"
    import_documents(spark, f"{folder}/receipts.json.gz", f"{folder}/users.json", f"{folder}/brands.json", out)
    assert rows_of(catalog.top_brands_by_month(spark, out).collect()) == rows_of(
        business.top_brands_by_month(docs["detail"]).collect())
    assert rows_of(catalog.ingest_receipt_lines(spark, out).collect()) == rows_of(docs["lines"].collect())
    assert catalog.receipts_without_items(spark, out).count() == 2


def test_user_duplicate_conflicts(docs):
    got = quality.user_duplicate_conflicts(docs["users"]).collect()
    assert [(r.USER_ID, r.RECORD_CNT, r.CONFLICT_COLUMNS) for r in got] == [("U4", 2, "STATE_CD")]


def test_receipt_version_changes(spark):
    from tillroll.functions import spec

    # Made-up versions of one receipt: submitted, then finished a day later, plus an exact copy.
    base = {f.name: None for f in spec.receipt_schema().fields}
    first = dict(base, _id="r9", createDate=1, dateScanned=2, modifyDate=10, rewardsReceiptStatus="submitted",
                 rewardsReceiptItemList="[]")
    second = dict(first, modifyDate=20, rewardsReceiptStatus="FINISHED", finishedDate=15)
    raw = spark.createDataFrame([first, first, second], spec.receipt_schema())
    got = quality.receipt_version_changes(raw).collect()
    assert [(r.RECEIPT_ID, r.FROM_STATUS, r.TO_STATUS, r.CHANGED_COLUMNS) for r in got] == [
        ("R9", "SUBMITTED", "FINISHED", "RECEIPT_STATUS,FINISH_UTC_TMS")]
