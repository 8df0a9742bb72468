"""Structured Streaming jobs over receipt export files.

Receipt files (Parquet in the flat raw shape) landing in a folder are read as a file stream with the
declared receipt schema. Every job keeps its progress in a checkpoint folder, so a stopped or failed
job restarts where it left off:

* ``ingest_receipt_lines`` appends typed lines to a Parquet file sink, whose commit log makes every
  micro-batch land exactly once, however often it is replayed;
* ``track_receipt_status`` keeps the latest version of every receipt in keyed streaming state and
  upserts the changed receipts into a current-status table;
* ``track_scan_day_totals`` keeps the latest version of every receipt the same way; the totals are added
  up from that table when they are read, so a late row counts on its day however late it arrives, and a
  job that stops at any point leaves nothing half done;
* ``track_shopping_trips`` does likewise: a late receipt can extend a trip or join two.

Each job runs with an ``availableNow`` trigger (process everything present, then stop), which suits
scheduled runs; the same plans run continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import columns as C
from tillroll.functions import spec
from tillroll.operators.merge import read_merged, upsert_latest
from tillroll.plans import model, purchases
from tillroll.sources.sinks import folder_has_files, stage

DEFAULT_PATTERN = "receipts*.parquet"
STATUS_COLUMNS = ("RECEIPT_ID", "RECEIPT_STATUS", "MODIFY_UTC_TMS", "FINISH_UTC_TMS", "SCAN_UTC_TMS")
DAY_STATE_COLUMNS = ("RECEIPT_ID", "MODIFY_UTC_TMS", "SCAN_UTC_TMS", "USER_ID", "TTL_SPENT_AMT")


def receipt_file_stream(
    spark: SparkSession, source_dir: str, pattern: str = DEFAULT_PATTERN, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Receipt exports of ``source_dir`` matching ``pattern``, as a stream with the declared schema.

    An export is one Parquet file or a folder of them.
    """
    reader = spark.readStream.schema(spec.receipt_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{source_dir.rstrip('/')}/{pattern}")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_receipt_lines(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    pattern: str = DEFAULT_PATTERN,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Appends the typed lines of every new receipt file to the lines table at ``sink_dir``.

    Raises an error if the table has a commit log but its progress is gone: a new run would count its batches
    from zero again, and the table would take their files for ones it has.
    """
    if folder_has_files(spark, f"{sink_dir}/_spark_metadata") and not folder_has_files(spark, f"{checkpoint_dir}/offsets"):
        raise ValueError(f"the progress of {sink_dir} is missing in {checkpoint_dir}: restore it, or start a new table")
    lines = model.receipt_lines(receipt_file_stream(spark, source_dir, pattern, max_files_per_trigger))
    query = (
        lines.writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.parquet(sink_dir)


def _latest_per_receipt(stream: DataFrame, columns) -> DataFrame:
    """Keyed streaming state: the greatest (modify time, ...) struct per receipt id.

    Emitted in update mode, so each micro-batch carries only the receipts whose latest version
    changed; an older version arriving late never wins the maximum.
    """
    headers = model.receipt_headers(stream)
    payload = [c for c in columns if c not in ("RECEIPT_ID", "MODIFY_UTC_TMS")]
    best = headers.groupBy("RECEIPT_ID").agg(F.max(F.struct("MODIFY_UTC_TMS", *payload)).alias("__v"))
    return best.select("RECEIPT_ID", *[F.col("__v").getField(c).alias(c) for c in ("MODIFY_UTC_TMS", *payload)])


def _keep_current(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, columns: tuple, pattern: str,
    max_files_per_trigger: int | None,
) -> DataFrame:
    """Keeps the latest version of every receipt in the table at ``table_dir`` and returns the table.

    The upsert is the only write of a micro-batch, and repeating it changes nothing.
    """
    changed = _latest_per_receipt(receipt_file_stream(spark, source_dir, pattern, max_files_per_trigger), columns)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # Stored first: the merge reads its input several times, and the files and state behind it are
        # to be read once.
        rows = stage(batch.select(*columns), f"batch:{table_dir}")
        upsert_latest(batch.sparkSession, table_dir, rows, "RECEIPT_ID", "MODIFY_UTC_TMS", one_row_per_key=True)

    query = (
        changed.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return read_merged(spark, table_dir).select(*columns)


def track_receipt_status(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    pattern: str = DEFAULT_PATTERN,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keeps one row per receipt with the status and instants of its latest version."""
    return _keep_current(spark, source_dir, table_dir, checkpoint_dir, STATUS_COLUMNS, pattern, max_files_per_trigger)


def track_scan_day_totals(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    pattern: str = DEFAULT_PATTERN,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Daily receipts, users and spend by UTC scan day, each receipt counted by its latest version."""
    current = _keep_current(
        spark, source_dir, table_dir, checkpoint_dir, DAY_STATE_COLUMNS, pattern, max_files_per_trigger
    )
    # One row per day and user first, so that counting users needs no second pass over the receipts.
    per_user = current.groupBy(C.utc_day("SCAN_UTC_TMS").alias("SCAN_DT"), "USER_ID").agg(
        F.count("*").alias("__receipts"), F.sum("TTL_SPENT_AMT").alias("__spent")
    )
    return per_user.groupBy("SCAN_DT").agg(
        F.sum("__receipts").cast("bigint").alias("RECEIPT_CNT"),
        F.count("USER_ID").alias("USER_CNT"),
        F.sum("__spent").cast("decimal(28,2)").alias("TTL_SPENT_AMT"),
    )


def track_shopping_trips(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    pattern: str = DEFAULT_PATTERN,
    max_files_per_trigger: int | None = None,
    gap_minutes: int = purchases.GAP_MINUTES,
) -> DataFrame:
    """Each user's shopping trips, each receipt counted by its latest version."""
    current = _keep_current(
        spark, source_dir, table_dir, checkpoint_dir, DAY_STATE_COLUMNS, pattern, max_files_per_trigger
    )
    return purchases.shopping_trips(current, gap_minutes)
