"""Exports in the document store's own JSON: writing them, and the tables of one folder.

One object a line. Ids are wrapped as ``{"$oid": ...}``, instants as ``{"$date": milliseconds}`` and a brand's
company as ``{"$id": {"$oid": ...}, "$ref": ...}``; the items of a receipt are a real array, and fields without a
value are left out. Receipts, the large export, are compressed with gzip. Every file of an export is written and
read by a task of its own, so that compression takes no parallelism away.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import spec
from tillroll.sources.exports import Exports, read_brand_documents, read_receipt_documents, read_user_documents

#: File name of each table's documents.
FILES = {"receipts": "receipts.json.gz", "users": "users.json", "brands": "brands.json"}


@dataclass
class DocumentExports:
    """The receipts, users and brands of a folder of document exports, in the flat shape that the model takes."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{FILES[name]}"

    @cached_property
    def receipts(self) -> DataFrame:
        return read_receipt_documents(self.spark, self.path("receipts"))

    @cached_property
    def users(self) -> DataFrame:
        return read_user_documents(self.spark, self.path("users"))

    @cached_property
    def brands(self) -> DataFrame:
        return read_brand_documents(self.spark, self.path("brands"))


def _wrapped(name: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.struct(value.alias(name)))


def _fields(fields) -> list[Column]:
    out = []
    for f in fields:
        value = F.col(f"`{f.raw}`")
        if f.raw == "_id":
            value = _wrapped("$oid", value)
        elif f.kind == spec.INSTANT:
            value = _wrapped("$date", value)
        out.append(value.alias(f.raw))
    return out


def _with_items(document: Column, items: Column) -> Column:
    """Puts the item array, which is JSON text already, into a document that has at least an id.

    The text goes in as it stands, so that every item keeps its fields and their types. Text that is no JSON array is
    left out: the model reads it as no items either way. Line breaks can only stand between values.
    """
    array = F.regexp_replace(items, "[\r\n]+", " ")
    start = F.left(document, F.length(document) - 1)
    return F.when(
        F.json_array_length(items).isNotNull(), F.concat(start, F.lit(f',"{spec.ITEM_LIST}":'), array, F.lit("}"))
    ).otherwise(document)


def write_documents(exports: Exports, root: str) -> DocumentExports:
    """Writes flat exports as documents under ``root``, replacing those there."""
    out = DocumentExports(exports.spark, root)
    company = F.when(
        F.coalesce("cpg_id", "cpg_ref").isNotNull(),
        F.struct(_wrapped("$oid", F.col("cpg_id")).alias("$id"), F.col("cpg_ref").alias("$ref")),
    )
    brand_fields = [f for f in spec.BRAND if f.raw != "cpg_id"]
    documents = {
        "receipts": exports.receipts.select(_with_items(F.to_json(F.struct(*_fields(spec.RECEIPT_HEADER))), F.col(spec.ITEM_LIST))),
        "users": exports.users.select(F.to_json(F.struct(*_fields(spec.USER)))),
        "brands": exports.brands.select(F.to_json(F.struct(*_fields(brand_fields), company.alias("cpg")))),
    }
    for name, lines in documents.items():
        compression = "gzip" if FILES[name].endswith(".gz") else "none"
        lines.write.mode("overwrite").option("compression", compression).text(out.path(name))
    return out
