"""Jobs that produce tables: the model load, keyed merges, the value quarantine and the data
quality scorecard."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import columns as C
from tillroll.functions import spec
from tillroll.operators.merge import read_merged, upsert_latest
from tillroll.plans import model, quality
from tillroll.sources import DocumentExports, Exports, in_table_order, write_table

MODEL_TABLES = ("RECEIPT_LINES", "USERS", "BRANDS", "RECEIPT_SUMMARY", "RECEIPT_DETAIL")


def write_model(raw, out_dir: str) -> dict[str, DataFrame]:
    """Writes the five model tables of ``raw`` (``Exports`` or ``DocumentExports``) under ``out_dir``, replacing
    any previous run, and returns them by name.

    The summary is the distinct headers of the written lines table and the detail is built from the
    written lines and brands, so the raw receipts are parsed a single time.
    """
    out = out_dir.rstrip("/")
    lines = write_table(model.receipt_lines(raw.receipts), f"{out}/receipt_lines")
    user_rows = write_table(model.users(raw.users), f"{out}/users")
    brand_rows = write_table(model.brands(raw.brands), f"{out}/brands")
    summary = write_table(lines.select(*spec.SUMMARY_COLUMNS).distinct(), f"{out}/receipt_summary")
    detail = write_table(model.receipt_detail(lines, brand_rows), f"{out}/receipt_detail")
    return dict(zip(MODEL_TABLES, (lines, user_rows, brand_rows, summary, detail)))


def receipt_model_load(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Reads the three raw exports once each, writes the five model tables and returns one row per
    table with its row count."""
    counts = [
        t.agg(F.count(F.lit(1)).alias("ROW_COUNT")).select(F.lit(name).alias("TABLE_NAME"), "ROW_COUNT")
        for name, t in write_model(Exports(spark, root), out_dir).items()
    ]
    return reduce(DataFrame.unionByName, counts)


def document_model_load(documents: DocumentExports, out_dir: str) -> DataFrame:
    """Builds the five model tables from document exports and reports what arrived in each: its rows,
    and its values over all columns (``VALUE_COUNT``), which shows a field that got lost on the way."""
    counts = [
        t.agg(
            F.count(F.lit(1)).alias("ROW_COUNT"), reduce(Column.__add__, [F.count(f"`{c}`") for c in t.columns]).alias("VALUE_COUNT")
        ).select(F.lit(name).alias("TABLE_NAME"), "ROW_COUNT", "VALUE_COUNT")
        for name, t in write_model(documents, out_dir).items()
    ]
    return reduce(DataFrame.unionByName, counts)


def merge_latest_versions(spark: SparkSession, raw_receipts: DataFrame, table_path: str) -> DataFrame:
    """Upserts receipt headers into the current-receipts table (one row per receipt id, the most
    recently modified version) and returns the table."""
    incoming = model.receipt_headers(raw_receipts).withColumn("ITEM_CNT", F.col("ITEM_CNT").cast("int"))
    upsert_latest(spark, table_path, incoming, key="RECEIPT_ID", version="MODIFY_UTC_TMS", one_row_per_key=True)
    return read_merged(spark, table_path).select(*spec.SUMMARY_COLUMNS, "ITEM_CNT")


def merge_receipt_lines(spark: SparkSession, raw_batch: DataFrame, table_path: str) -> None:
    """Merges one batch of raw receipts into the current lines table.

    A receipt's stored lines are replaced only by a strictly newer version. A version without items
    is stored as one marker row with a null position, so a later-arriving older version with items
    cannot resurrect lines of a receipt that no longer has any.
    """
    incoming = model.current_lines(raw_batch, keep_empty=True)
    upsert_latest(spark, table_path, incoming, key="RECEIPT_ID", version="MODIFY_UTC_TMS", one_version_per_key=True)


def read_current_lines(spark: SparkSession, table_path: str) -> DataFrame:
    return read_merged(spark, table_path).where(F.col(spec.ITEM_POS).isNotNull()).select(*spec.LINE_COLUMNS)


def receipt_lines_merge(spark: SparkSession, raw_receipts: DataFrame, table_path: str, batches: int = 4) -> DataFrame:
    """Feeds the receipts of a stored export to the merge in ``batches`` batches, in table order, and
    returns the current lines. The result does not depend on the split."""
    placed = in_table_order(raw_receipts, "__place")
    for b in range(batches):
        batch = placed.where(F.floor(F.col("__place") * batches) == b).drop("__place")
        merge_receipt_lines(spark, batch, table_path)
    return read_current_lines(spark, table_path)


def bad_receipt_values(raw_receipts: DataFrame) -> DataFrame:
    """Every raw money, points or count value of the receipts that cannot be typed.

    One row per receipt row, item position (null for header fields) and field, with the raw value
    as text. The model still loads these rows, with nulls in those places.
    """
    def found(fields, source, pos):
        checks = [
            F.when(
                C.untypable(f, source(f)),
                F.struct(pos.alias("ITEM_POS"), F.lit(f.raw).alias("FIELD_NAME"), source(f).cast("string").alias("RAW_VALUE")),
            )
            for f in fields
            if f.kind in (spec.MONEY, spec.COUNT)
        ]
        return F.filter(F.array(*checks), lambda x: x.isNotNull())

    rid = C.upper_text("_id").alias("RECEIPT_ID")
    header = raw_receipts.select(
        rid, found(spec.RECEIPT_HEADER, lambda f: F.col(f"`{f.raw}`"), F.lit(None).cast("int")).alias("__v")
    )
    items = raw_receipts.select(rid, F.posexplode(model.item_array(raw_receipts)).alias("__p", "__item")).select(
        "RECEIPT_ID",
        found(spec.RECEIPT_ITEM, lambda f: F.col("__item").getField(f.raw), (F.col("__p") + 1).cast("int")).alias("__v"),
    )
    return header.unionByName(items).select("RECEIPT_ID", F.inline("__v"))


def most_repeated_receipt_id(raw_receipts: DataFrame) -> str | None:
    """The receipt id on the most raw rows (ties to the smallest id): a one-row top-1."""
    row = (
        raw_receipts.groupBy(C.upper_text("_id").alias("RECEIPT_ID"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("RECEIPT_ID").asc())
        .select("RECEIPT_ID")
        .first()
    )
    return row[0] if row else None


def receipt_lookup(raw_receipts: DataFrame, receipt_id: str) -> DataFrame:
    """All lines of one receipt id (exact match on the upper-cased id).

    The raw rows are filtered before their item lists are parsed, so only the looked-up receipt is
    exploded.
    """
    wanted = raw_receipts.where(C.upper_text("_id") == F.lit(receipt_id))
    return model.receipt_lines(wanted)


def data_quality_scorecard(spark: SparkSession, m) -> DataFrame:
    """Issue counts of every data-quality check, one row per check, computed in one job."""
    coverage = quality.user_key_coverage(m.summary, m.user_records).select(
        (F.col("user_cnt") - F.col("user_mtch_cnt")).alias("n")
    )
    placeholder = quality.placeholder_descriptions(m.lines).select(F.col("LINE_CNT").alias("n"))

    def rows(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n"))

    parts = {
        "MISSING_USERS": coverage,
        "TOTAL_MISMATCH": rows(quality.reconcile_receipt_totals(m.summary, m.enriched)),
        "DUPLICATE_USERS": rows(quality.duplicate_user_ids(m.users)),
        "TEST_BRANDS": rows(quality.test_brands(m.brands)),
        "TEST_BRAND_LINES": rows(quality.test_brand_lines(m.lines, m.brands)),
        "AMBIGUOUS_BARCODES": rows(quality.ambiguous_barcodes(m.brands)),
        "BLANK_BRAND_CODES": rows(quality.blank_brand_codes(m.brands)),
        "PLACEHOLDER_LINES": placeholder,
        "ORPHAN_BARCODES": rows(quality.orphan_barcodes(m.lines, m.brands)),
        "RECEIPTS_WITHOUT_ITEMS": rows(quality.receipts_without_items(m.raw.receipts)),
    }
    counts = [
        df.select(F.lit(name).alias("CHECK_NAME"), F.coalesce(F.col("n").cast("bigint"), F.lit(0).cast("bigint")).alias("ISSUE_CNT"))
        for name, df in parts.items()
    ]
    return reduce(DataFrame.unionByName, counts)
