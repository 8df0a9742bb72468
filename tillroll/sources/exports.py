"""Readers for the raw exports of the receipts app.

Two layouts are supported:

* flat exports (Parquet or JSON lines) in which ids are plain text, instants are epoch milliseconds
  and the receipt item list is JSON array text; this is the canonical raw shape every model job
  takes;
* document-store JSON lines in which ids are wrapped as ``{"$oid": ...}``, instants as
  ``{"$date": ms}`` and brand companies as ``{"$id": {"$oid": ...}, "$ref": ...}``. These are
  unwrapped into the canonical shape on read. A ``.gz`` suffix selects gzip decoding; gzip files
  cannot be split, so many smaller files parallelise better than one large one.

All readers use declared schemas: no inference pass over the data, and a batch that lacks an
optional field still reads.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import spec

TABLES = ("receipts", "users", "brands", "brand_parents")

_SCHEMAS = {
    "receipts": spec.receipt_schema,
    "users": spec.user_schema,
    "brands": spec.brand_schema,
    "brand_parents": spec.brand_parent_schema,
}


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Reads one flat export with its declared schema.

    The schema holds for every file, so that one that lacks an optional column gives nulls for its own rows
    only. Column pruning reaches the scan.
    """
    schema = _SCHEMAS[name]()
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "json":
        return spark.read.schema(schema).json(path)
    raise ValueError(f"unsupported format {fmt!r}")


def in_table_order(rows: DataFrame, place: str) -> DataFrame:
    """Adds to a table read from Parquet files how far through it a row stands: ``place``, from 0 to below 1.

    Rows go by file name and by their number in the file. Only the row counts of the files are added up in order.
    """
    placed = rows.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    files = placed.groupBy("__file").agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("__file", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__before"), F.sum("__rows").over(Window.partitionBy()).alias("__all"))
    at = (F.col("__before") + F.col("__row")) / F.col("__all")
    # One row per file, so that the table itself stays where it is.
    return placed.join(F.broadcast(files), "__file").select(*rows.columns, at.alias(place))


@dataclass
class Exports:
    """The four raw exports under one folder, read lazily with declared schemas."""

    spark: SparkSession
    root: str
    fmt: str = "parquet"

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, table_path(self.root, name, self.fmt), name, self.fmt)

    @cached_property
    def receipts(self) -> DataFrame:
        return self._read("receipts")

    @cached_property
    def users(self) -> DataFrame:
        return self._read("users")

    @cached_property
    def brands(self) -> DataFrame:
        return self._read("brands")

    @cached_property
    def brand_parents(self) -> DataFrame:
        return self._read("brand_parents")


# ---------------------------------------------------------------------------------------------
# Document-store JSON (extended JSON wrappers)

_OID = T.StructType([T.StructField("$oid", T.StringType(), True)])
_DATE = T.StructType([T.StructField("$date", T.LongType(), True)])
_REF = T.StructType([
    T.StructField("$id", _OID, True),
    T.StructField("$ref", T.StringType(), True),
])


def _document_schema(fields, extra=()) -> T.StructType:
    out = []
    for f in fields:
        if f.raw == "_id":
            t = _OID
        elif f.kind == spec.INSTANT:
            t = _DATE
        elif f.kind == spec.FLAG:
            t = T.BooleanType()
        elif f.kind == spec.COUNT:
            t = T.LongType()
        else:
            t = T.StringType()
        out.append(T.StructField(f.raw, t, True))
    out.extend(extra)
    return T.StructType(out)


def _unwrap(fields, extra_cols=()) -> list:
    cols = []
    for f in fields:
        if f.raw == "_id":
            cols.append(F.col("_id").getField("$oid").alias("_id"))
        elif f.kind == spec.INSTANT:
            cols.append(F.col(f.raw).getField("$date").alias(f.raw))
        else:
            cols.append(F.col(f.raw))
    cols.extend(extra_cols)
    return cols


def read_receipt_documents(spark: SparkSession, path: str) -> DataFrame:
    """Receipt documents with wrapped ids and instants, unwrapped to the flat raw shape.

    The item list stays an array of item structs (every leaf as text), which the line model
    accepts as well as JSON array text.
    """
    schema = _document_schema(spec.RECEIPT_HEADER, [T.StructField(spec.ITEM_LIST, spec.item_list_schema(), True)])
    df = spark.read.schema(schema).json(path)
    return df.select(*_unwrap(spec.RECEIPT_HEADER, [F.col(spec.ITEM_LIST)]))


def read_user_documents(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.schema(_document_schema(spec.USER)).json(path)
    return df.select(*_unwrap(spec.USER))


def read_brand_documents(spark: SparkSession, path: str) -> DataFrame:
    """Brand documents; the owning company reference ``cpg`` becomes ``cpg_id`` and ``cpg_ref``."""
    fields = [f for f in spec.BRAND if f.raw != "cpg_id"]
    schema = _document_schema(fields, [T.StructField("cpg", _REF, True)])
    df = spark.read.schema(schema).json(path)
    cpg = F.col("cpg")
    return df.select(
        *_unwrap(fields),
        cpg.getField("$id").getField("$oid").alias("cpg_id"),
        cpg.getField("$ref").alias("cpg_ref"),
    ).select(*[f.name for f in spec.brand_schema().fields])


def import_documents(
    spark: SparkSession, receipts_path: str, users_path: str, brands_path: str, out_root: str,
    brand_parents_path: str | None = None,
) -> Exports:
    """Converts document-store JSON exports into the flat Parquet layout the jobs read.

    Ids and instants are unwrapped, the receipt item list is kept as JSON array text (exactly the
    item objects, so nothing is typed or lost on import) and each table is written as
    ``<out_root>/<name>.parquet``, replacing any earlier import. An optional brand parent list in
    JSON lines is copied as well; without one an empty list is written.
    """
    out = out_root.rstrip("/")
    receipts = read_receipt_documents(spark, receipts_path).withColumn(
        spec.ITEM_LIST, F.to_json(F.col(spec.ITEM_LIST))
    )
    receipts.write.mode("overwrite").parquet(table_path(out, "receipts"))
    read_user_documents(spark, users_path).write.mode("overwrite").parquet(table_path(out, "users"))
    read_brand_documents(spark, brands_path).write.mode("overwrite").parquet(table_path(out, "brands"))
    if brand_parents_path:
        parents = spark.read.schema(spec.brand_parent_schema()).json(brand_parents_path)
    else:
        parents = spark.createDataFrame([], spec.brand_parent_schema())
    parents.write.mode("overwrite").parquet(table_path(out, "brand_parents"))
    return Exports(spark, out)
