"""Streaming jobs give the batch answer across stops, restarts and late files."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from tillroll.plans import model, purchases
from tillroll.sources import Exports
from tillroll.streaming import receipts as streaming


@pytest.fixture(scope="module")
def source(spark, data_dir, scratch):
    """The odd receipts split into two files by arrival: the later versions land second."""
    raw = Exports(spark, f"{data_dir}/odd").receipts
    folder = f"{scratch}/stream-source"
    os.makedirs(folder, exist_ok=True)
    first_modify = raw.groupBy("_id").agg(F.min("modifyDate").alias("__first"))
    tagged = raw.join(first_modify, "_id").withColumn("__late", F.col("modifyDate") > F.col("__first"))
    early = tagged.where(~F.col("__late")).drop("__first", "__late")
    late = tagged.where(F.col("__late")).drop("__first", "__late")
    early.coalesce(2).write.mode("overwrite").parquet(f"{folder}/part1")
    late.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part2")
    return folder, raw


def _arrive(folder, part):
    """Moves the Parquet parts of one arrival into the watched folder as receipts files."""
    src = f"{folder}/{part}"
    for i, name in enumerate(sorted(n for n in os.listdir(src) if n.endswith(".parquet"))):
        os.link(f"{src}/{name}", f"{folder}/receipts-{part}-{i}.parquet")


def test_streams_resume_without_loss_or_duplicates(spark, source, scratch):
    folder, raw = source
    state = f"{scratch}/stream-state"
    pattern = "receipts-*.parquet"

    def run_lines():
        return streaming.ingest_receipt_lines(
            spark, folder, f"{state}/lines", f"{state}/lines-ckpt", pattern=pattern, max_files_per_trigger=1)

    def run_status():
        return streaming.track_receipt_status(
            spark, folder, f"{state}/status", f"{state}/status-ckpt", pattern=pattern, max_files_per_trigger=1)

    def run_days():
        return streaming.track_scan_day_totals(
            spark, folder, f"{state}/current", f"{state}/days-ckpt", pattern=pattern, max_files_per_trigger=1)

    def run_trips():
        return streaming.track_shopping_trips(
            spark, folder, f"{state}/by-user", f"{state}/trips-ckpt", pattern=pattern, max_files_per_trigger=1)

    _arrive(folder, "part1")
    run_lines(), run_status(), run_days(), run_trips()
    _arrive(folder, "part2")
    lines, status, days, trips = run_lines(), run_status(), run_days(), run_trips()
    # A restart with nothing new changes nothing.
    again = run_lines(), run_status(), run_days(), run_trips()

    latest = model.latest_versions(raw)
    want_lines = rows_of(model.receipt_lines(raw).collect())
    want_status = rows_of(latest.select(*streaming.STATUS_COLUMNS).collect())
    want_days = rows_of(
        latest.groupBy(F.date_from_unix_date(F.floor(F.unix_micros("SCAN_UTC_TMS") / 86_400_000_000).cast("int")).alias("SCAN_DT"))
        .agg(F.count(F.lit(1)), F.count_distinct("USER_ID"), F.sum("TTL_SPENT_AMT").cast("decimal(28,2)"))
        .collect()
    )
    for got in (lines, again[0]):
        assert rows_of(got.select(*model.receipt_lines(raw).columns).collect()) == want_lines
    for got in (status, again[1]):
        assert rows_of(got.collect()) == want_status
    for got in (days, again[2]):
        assert rows_of(got.collect()) == want_days
    want_trips = rows_of(purchases.shopping_trips(latest).collect())
    for got in (trips, again[3]):
        assert rows_of(got.collect()) == want_trips


def test_a_table_without_its_progress_takes_no_more_files(spark, source, scratch):
    folder, _ = source
    state = f"{scratch}/lost-progress"
    streaming.ingest_receipt_lines(spark, f"{folder}/part2", f"{state}/lines", f"{state}/progress", pattern="*.parquet")
    with pytest.raises(ValueError, match="progress"):
        streaming.ingest_receipt_lines(spark, f"{folder}/part2", f"{state}/lines", f"{state}/new-progress", pattern="*.parquet")
