"""Generic operators: numbering with hot groups, top-k, bounded broadcast, keyed merge."""

import re
from pathlib import Path

from pyspark.sql import functions as F

from tillroll.operators import broadcast_if_small, merge, number_within, ranking, top_k_per_group


def test_number_within_splits_hot_copies(spark, monkeypatch):
    monkeypatch.setattr(ranking, "EXPAND_CHUNK", 3)
    rows = [("a", 2, "x")] * 10 + [("a", 1, "y"), ("a", 3, "z"), ("b", 1, "x"), ("b", 1, "x")]
    df = spark.createDataFrame(rows, "k string, o int, v string")
    out = number_within(df, "k", [F.col("o").asc()], out="n").collect()
    by_key = {}
    for r in out:
        by_key.setdefault(r.k, []).append((r.n, r.o, r.v))
    assert sorted(n for n, _, _ in by_key["a"]) == list(range(1, 13))
    assert sorted(n for n, _, _ in by_key["b"]) == [1, 2]
    first, last = min(by_key["a"]), max(by_key["a"])
    assert first[1:] == (1, "y") and last[1:] == (3, "z")
    assert sorted((o, v) for _, o, v in by_key["a"]).count((2, "x")) == 10


def test_number_within_ships_rows_by_key_only(spark):
    df = spark.createDataFrame([("a", 2, "x")], "k string, o int, v string")
    plan = number_within(df, "k", [F.col("o").asc()])._jdf.queryExecution().executedPlan().toString()
    dealt = {re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"hashpartitioning\((.*?), \d+\)", plan)}
    assert dealt == {"k"}


def test_number_within_sorts_rows_once_and_keeps_no_table_of_them(spark):
    df = spark.createDataFrame([("a", 2, "x"), ("a", 2, "x"), ("a", 1, "y")], "k string, o int, v string")
    numbered = number_within(df, "k", [F.col("o").asc()], out="n")
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\bSort \[", plan)) == 1 and "Aggregate" not in plan
    assert sorted(map(tuple, numbered.collect())) == [("a", 1, "y", 1), ("a", 2, "x", 2), ("a", 2, "x", 3)]


def test_number_within_keeps_its_sorting_tasks_apart(spark, monkeypatch):
    monkeypatch.setattr(ranking, "TASK_ROWS", 10)
    df = spark.range(100).select((F.col("id") % 50).cast("string").alias("k"), "id")
    numbered = number_within(df, "k", [F.col("id").asc()], out="n").withColumn("task", F.spark_partition_id()).collect()
    assert len({r.task for r in numbered}) > 4
    assert all(r.n == r.id // 50 + 1 for r in numbered)


def test_number_within_sorts_in_more_tasks_than_other_shuffles_have(spark, monkeypatch):
    monkeypatch.setattr(ranking, "TASK_ROWS", 2)
    df = spark.range(100).select((F.col("id") % 50).cast("string").alias("k"), "id")
    numbered = number_within(df, "k", [F.col("id").asc()], out="n").withColumn("task", F.spark_partition_id()).collect()
    assert len({r.task for r in numbered}) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert all(r.n == r.id // 50 + 1 for r in numbered)


def test_sorting_tasks_grow_with_the_rows():
    assert [ranking.sorting_tasks(n) for n in (0, 100_000, 20_000_000, 150_000_000, 1_000_000_000)] == [1, 6, 200, 200, 1001]


def test_top_k_keeps_ties_by_order(spark):
    df = spark.createDataFrame([("m", "b", 5), ("m", "a", 5), ("m", "c", 1), ("n", "a", None)], "g string, k string, v int")
    got = top_k_per_group(df, ["g"], [F.col("v").desc_nulls_last(), F.col("k")], 2).orderBy("g", "k").collect()
    assert [(r.g, r.k) for r in got] == [("m", "a"), ("m", "b"), ("n", "a")]


def test_broadcast_only_when_bounded(spark):
    df = spark.range(10)
    assert "broadcast" in str(broadcast_if_small(df, 10)._jdf.queryExecution().logical()).lower()
    assert broadcast_if_small(df, 9) is df
    assert broadcast_if_small(df, None) is df


def _table(spark, path):
    return sorted(tuple(r) for r in merge.read_merged(spark, path).select("k", "v", "p").collect())


def test_upsert_keeps_latest_version_whatever_the_order(spark, scratch):
    old = spark.createDataFrame([("r1", 1, "old-a"), ("r1", 1, "old-b"), ("r2", 1, "x")], "k string, v int, p string")
    new = spark.createDataFrame([("r1", 2, "new")], "k string, v int, p string")
    empty_newer = spark.createDataFrame([("r2", 3, None)], "k string, v int, p string")
    a, b = f"{scratch}/merge-a", f"{scratch}/merge-b"
    for batch in (old, new, empty_newer):
        merge.upsert_latest(spark, a, batch, "k", "v", buckets=4)
    for batch in (empty_newer, new, old, old, new):
        merge.upsert_latest(spark, b, batch, "k", "v", buckets=4)
    expected = [("r1", 2, "new"), ("r2", 3, None)]
    assert _table(spark, a) == expected
    assert _table(spark, b) == expected


def test_merging_row_sets_never_writes_stored_rows_again(spark, scratch):
    path = f"{scratch}/merge-adds"
    rows = lambda *r: spark.createDataFrame(r, "k string, v int, p string")
    files = lambda: {f.name: f.stat().st_mtime_ns for f in Path(path).rglob("*.parquet")}
    merge.upsert_latest(spark, path, rows(("r1", 1, "a"), ("r1", 1, "b"), ("r2", 1, "x")), "k", "v", buckets=1)
    before = files()
    merge.upsert_latest(spark, path, rows(("r1", 2, "new"), ("r1", 2, "new"), ("r1", 0, "older"), ("r2", 1, "late"), (None, 9, "no key")), "k", "v", buckets=1)
    assert before.items() <= files().items()
    assert _table(spark, path) == [("r1", 2, "new"), ("r2", 1, "x")]
    assert spark.read.parquet(path).count() == 4


def test_upsert_one_row_per_key_is_idempotent(spark, scratch):
    path = f"{scratch}/merge-one"
    batch = spark.createDataFrame([("r1", 1, "a"), ("r1", 1, "a"), ("r1", 2, "b"), ("r2", 5, "c")], "k string, v int, p string")
    merge.upsert_latest(spark, path, batch, "k", "v", one_row_per_key=True, buckets=4)
    first = _table(spark, path)
    merge.upsert_latest(spark, path, batch, "k", "v", one_row_per_key=True, buckets=4)
    assert _table(spark, path) == first == [("r1", 2, "b"), ("r2", 5, "c")]
