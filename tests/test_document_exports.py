"""Document exports: what is written, what is read back, and the model built from them. All records are made up."""

import glob
import gzip
import json

import pytest

from tillroll.plans import jobs
from tillroll.sources import DocumentExports, Exports, write_documents

ITEMS = '[{"barcode":"1","deleted":true,"finalPrice":"2.50","quantityPurchased":3,"description":"TEA \\"X\\" é"},\n {"barcode":null},{}]'


@pytest.fixture(scope="module")
def flat(spark, scratch):
    """Flat exports with nulls, quotes, a list over two lines and one that is no JSON."""
    root = f"{scratch}/flat"
    raw = Exports(spark, root)
    receipts = [
        {"_id": "r1", "dateScanned": 1610668800000, "modifyDate": 5, "purchasedItemCount": 2, "totalSpent": "$4.99", "rewardsReceiptItemList": ITEMS},
        {"_id": "r2", "userId": 'u"1', "rewardsReceiptItemList": "[]"},
        {"_id": "r3", "rewardsReceiptItemList": "no list"},
        {"_id": "r4", "pointsEarned": "1,0\nline"},
    ]
    users = [{"_id": "u1", "active": False, "createdDate": 1}, {"_id": "u1", "active": False, "createdDate": 1}, {"_id": "u2", "state": " wi"}]
    brands = [{"_id": "b1", "barcode": "1", "name": "Tea", "cpg_id": "c1", "cpg_ref": "Cogs"}, {"_id": "b2", "cpg_ref": "Cpgs"}, {"_id": "b3"}]
    from tillroll.functions import spec

    schemas = {"receipts": spec.receipt_schema(), "users": spec.user_schema(), "brands": spec.brand_schema()}
    for name, rows in (("receipts", receipts), ("users", users), ("brands", brands)):
        full = [tuple(r.get(c) for c in schemas[name].names) for r in rows]
        spark.createDataFrame(full, schemas[name]).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return raw


@pytest.fixture(scope="module")
def documents(flat, scratch):
    write_documents(flat, f"{scratch}/documents-out")
    return write_documents(flat, f"{scratch}/documents-out")  # a second run replaces the first


def lines(path):
    found = []
    for name in glob.glob(f"{path}/part-*"):
        with (gzip.open if name.endswith(".gz") else open)(name, "rt", encoding="utf-8") as file:
            found += [json.loads(line) for line in file]
    return sorted(found, key=lambda d: json.dumps(d, sort_keys=True))


def test_documents_have_the_shape_of_the_store(documents):
    receipts = {d["_id"]["$oid"]: d for d in lines(documents.path("receipts"))}
    assert glob.glob(f"{documents.path('receipts')}/*.gz")
    assert receipts["r1"] == {
        "_id": {"$oid": "r1"}, "dateScanned": {"$date": 1610668800000}, "modifyDate": {"$date": 5}, "purchasedItemCount": 2,
        "totalSpent": "$4.99", "rewardsReceiptItemList": json.loads(ITEMS),
    }
    assert receipts["r2"] == {"_id": {"$oid": "r2"}, "userId": 'u"1', "rewardsReceiptItemList": []}
    assert receipts["r3"] == {"_id": {"$oid": "r3"}}
    assert lines(documents.path("brands")) == [
        {"_id": {"$oid": "b1"}, "barcode": "1", "name": "Tea", "cpg": {"$id": {"$oid": "c1"}, "$ref": "Cogs"}},
        {"_id": {"$oid": "b2"}, "cpg": {"$ref": "Cpgs"}}, {"_id": {"$oid": "b3"}},
    ]
    assert len(lines(documents.path("users"))) == 3


def test_reading_documents_gives_the_flat_tables_back(flat, documents):
    for name in ("users", "brands"):
        own, read = getattr(flat, name), getattr(documents, name)
        assert sorted(map(str, read.select(own.columns).collect())) == sorted(map(str, own.collect()))
    header = [c for c in flat.receipts.columns if c != "rewardsReceiptItemList"]
    assert sorted(map(str, documents.receipts.select(header).collect())) == sorted(map(str, flat.receipts.select(header).collect()))


def test_both_loads_agree_in_every_table(spark, flat, documents, scratch):
    from_documents = jobs.write_model(documents, f"{scratch}/model-documents")
    from_flat = jobs.write_model(flat, f"{scratch}/model-flat")
    for name, table in from_flat.items():
        assert sorted(map(str, from_documents[name].collect())) == sorted(map(str, table.collect())), name


def test_report_counts_rows_and_values(documents, scratch):
    report = {r.TABLE_NAME: (r.ROW_COUNT, r.VALUE_COUNT) for r in jobs.document_model_load(documents, f"{scratch}/model-report").collect()}
    # Three lines with an id, two instants, a count and a place each; the first one has five item values.
    assert report["RECEIPT_LINES"] == (3, 3 * 5 + 5)
    assert report["USERS"] == (2, 3 + 2)
    assert report["BRANDS"] == (3, 4 + 1 + 1)


def test_a_field_that_no_document_has_is_null(spark, scratch):
    folder = f"{scratch}/sparse-documents"
    for name, text in (("receipts", '{"_id":{"$oid":"r1"},"rewardsReceiptItemList":[{}]}'), ("users", '{"_id":{"$oid":"u1"}}'), ("brands", "{}")):
        path = DocumentExports(spark, folder).path(name)
        spark.createDataFrame([(text,)], "value string").write.option("compression", "gzip" if path.endswith("gz") else "none").text(path)
    report = {r.TABLE_NAME: (r.ROW_COUNT, r.VALUE_COUNT) for r in jobs.document_model_load(DocumentExports(spark, folder), f"{scratch}/sparse-model").collect()}
    assert report == {"RECEIPT_LINES": (1, 2), "USERS": (1, 1), "BRANDS": (1, 0), "RECEIPT_SUMMARY": (1, 1), "RECEIPT_DETAIL": (1, 2)}
