"""Reading and writing keeps what is stored, whatever the files look like."""

import pytest
from pyspark.sql import functions as F

from tillroll.functions import columns as C
from tillroll.operators import merge
from tillroll.plans import model
from tillroll.plans.hierarchy import brand_family_rollup
from tillroll.sources import Exports
from tillroll.streaming import receipts as streaming


def test_a_failing_read_leaves_the_merged_table_intact(spark, scratch, monkeypatch):
    path = f"{scratch}/merge-failure"
    table = lambda *rows: spark.createDataFrame(rows, "k string, v long, x string")
    merge.upsert_latest(spark, path, table(("a", 1, "old"), ("b", 1, "old")), "k", "v")

    def broken(*_):
        raise OSError("storage is away")

    with monkeypatch.context() as patch:
        patch.setattr(type(spark.read), "parquet", broken)
        with pytest.raises(OSError):
            merge.upsert_latest(spark, path, table(("c", 1, "new")), "k", "v")
    merge.upsert_latest(spark, path, table(("b", 2, "new")), "k", "v")
    assert sorted(map(tuple, merge.read_merged(spark, path).select("k", "v", "x").collect())) == [("a", 1, "old"), ("b", 2, "new")]


@pytest.fixture
def folder_export(spark, data_dir, scratch):
    """An export in two files, the first of which lacks a column."""
    raw = spark.read.parquet(f"{data_dir}/sf0.001/receipts.parquet")
    path = f"{scratch}/folder-export/receipts.parquet"
    half = F.crc32("_id") % 2
    raw.where(half == 0).drop("totalSpent").coalesce(1).write.mode("overwrite").parquet(path)
    raw.where(half == 1).coalesce(1).write.mode("append").parquet(path)
    return raw, half, path.rpartition("/")[0]


def test_a_file_without_a_column_keeps_the_values_of_the_others(spark, folder_export):
    raw, half, folder = folder_export
    expected = raw.where((half == 1) & F.col("totalSpent").isNotNull()).count()
    assert expected > 0
    assert Exports(spark, folder).receipts.where("totalSpent is not null").count() == expected


def test_streams_read_an_export_that_is_a_folder(spark, folder_export, scratch):
    raw, _, folder = folder_export
    state = f"{scratch}/folder-stream"
    got = streaming.track_receipt_status(spark, folder, f"{state}/table", f"{state}/checkpoint")
    assert got.count() == raw.select("_id").distinct().count()


def test_totals_are_whole_after_a_stop_within_a_batch(spark, folder_export, scratch, monkeypatch):
    raw, _, folder = folder_export
    state = f"{scratch}/stopped-stream"
    done = streaming.upsert_latest

    def stops_after_writing(*args, **kwargs):
        done(*args, **kwargs)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(streaming, "upsert_latest", stops_after_writing)
        with pytest.raises(Exception, match="stopped"):
            streaming.track_scan_day_totals(spark, folder, f"{state}/table", f"{state}/checkpoint")
    days = streaming.track_scan_day_totals(spark, folder, f"{state}/table", f"{state}/checkpoint")
    assert days.agg(F.sum("RECEIPT_CNT")).first()[0] == raw.select("_id").distinct().count()


def test_money_text_with_a_line_break_is_not_a_number(spark):
    rows = spark.createDataFrame([("4.99",), ("4.99\n",), ("-.5",)], "x string")
    assert [str(r[0]) for r in rows.select(C.to_money("x")).collect()] == ["4.99", "None", "-0.50"]


def test_family_rollup_has_a_total_without_any_known_brand(spark, data_dir):
    detail = Exports(spark, f"{data_dir}/sf0.001")
    detail = model.receipt_detail(model.receipt_lines(detail.receipts), model.brands(detail.brands)).limit(0)
    parents = spark.createDataFrame([], "brand_name string, parent_name string")
    assert [r["LEVEL"] for r in brand_family_rollup(detail, parents).collect()] == ["ALL"]


def test_places_follow_files_and_rows(spark, scratch):
    from tillroll.sources import in_table_order

    path = f"{scratch}/in-order"
    for part, values in (("b", range(6, 10)), ("a", range(6))):
        spark.createDataFrame([(i,) for i in values], "n int").coalesce(1).write.parquet(f"{path}/{part}")
    rows = in_table_order(spark.read.parquet(f"{path}/a", f"{path}/b"), "place").orderBy("place").collect()
    assert [(r.n, round(r.place, 6)) for r in rows] == [(i, i / 10) for i in range(10)]


def test_placing_rows_leaves_the_table_where_it_is(spark, data_dir):
    from tillroll.sources import in_table_order

    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the table were large
    try:
        plan = in_table_order(Exports(spark, f"{data_dir}/sf0.001").receipts, "place")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
