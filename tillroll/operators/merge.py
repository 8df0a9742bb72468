"""Keyed upserts into Parquet tables.

A merged table reads as the rows of each key's latest version. It is stored in one of two ways:

* with one row per key, the table is partitioned into hash buckets of the key, and merging a batch
  rewrites just the buckets the batch touches, using Spark's dynamic partition overwrite. The new
  content of those buckets is staged in the shared checkpoint folder before the overwrite, so the job
  never reads a file it is replacing, and a failed job leaves the previous table intact except for
  whole buckets;
* with sets of rows, which are much larger, merging a batch adds the sets that are newer than the
  stored ones, and stored rows are never written again. Sets that were replaced are left out on
  reading. All rows of a set stand in one file, so a failed job leaves no part of a set.

Merging is idempotent: a batch whose versions are not newer than the stored ones changes nothing,
so replaying a batch after a failure, or receiving an old version late, is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import broadcast_if_small
from tillroll.sources.sinks import stage, table_exists

BUCKET = "__bucket"
DEFAULT_BUCKETS = 64
#: Marks the key and the version among the columns of a stored table of row sets.
ROLE = "merge_role"


def _latest_one_per_key(rows: DataFrame, key: str, version: str) -> DataFrame:
    """One row per key: the greatest (version, payload) struct, a partial aggregation, so copies
    fold on every task before the shuffle."""
    payload = [c for c in rows.columns if c not in (key, version)]
    best = rows.groupBy(key).agg(F.max(F.struct(version, *payload)).alias("__v"))
    return best.select(key, *[F.col("__v").getField(c).alias(c) for c in (version, *payload)]).select(*rows.columns)


def _newest_sets(rows: DataFrame, key: str, version: str) -> DataFrame:
    """Per key, the distinct rows of the greatest version. They are dealt to tasks by key."""
    rows = rows.repartition(F.col(key)).distinct()
    newest = rows.groupBy(key).agg(F.max(version).alias(version))
    return rows.join(newest.hint("shuffle_hash"), [key, version], "left_semi")


def _add_newer_sets(spark: SparkSession, table_path: str, sets: DataFrame, key: str, version: str) -> None:
    """Adds the row sets whose version is greater than the stored one of their key."""
    sets = sets.where(F.col(key).isNotNull() & F.col(version).isNotNull())
    if table_exists(spark, table_path):
        stored = spark.read.parquet(table_path).groupBy(F.col(key).alias("__key")).agg(F.max(version).alias("__stored"))
        # Only keys and versions are hashed; the wide rows stream past them unsorted.
        sets = sets.join(stored.hint("shuffle_hash"), (F.col(key) == F.col("__key")) & (F.col(version) <= F.col("__stored")), "left_anti")
    roles = {key: {ROLE: "key"}, version: {ROLE: "version"}}
    sets.withColumns({c: F.col(c).alias(c, metadata=role) for c, role in roles.items()}).write.mode("append").parquet(table_path)


def upsert_latest(
    spark: SparkSession,
    table_path: str,
    incoming: DataFrame,
    key: str,
    version: str,
    one_row_per_key: bool = False,
    buckets: int = DEFAULT_BUCKETS,
    one_version_per_key: bool = False,
) -> None:
    """Merges ``incoming`` into the table at ``table_path``.

    For every key the table keeps the rows whose ``version`` is the greatest seen so far; stored rows
    win ties, and copies within a batch count once. ``one_version_per_key`` says that the batch has a
    single version of each key and every row once, which saves looking for them. With
    ``one_row_per_key`` a single row is kept per key, ties between different rows of one version going
    to the greatest row; only then is the table parted into ``buckets``.
    """
    if not one_row_per_key:
        sets = incoming if one_version_per_key else _newest_sets(incoming, key, version)
        return _add_newer_sets(spark, table_path, sets, key, version)
    tagged = incoming.withColumn(BUCKET, F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int"))
    if not table_exists(spark, table_path):
        merged = _latest_one_per_key(tagged, key, version)
        merged.repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(table_path)
        return
    current = spark.read.parquet(table_path).select(*tagged.columns)
    # Reduce the batch first and take the touched buckets from the reduced batch, so the batch is
    # computed once for both uses.
    reduced = _latest_one_per_key(tagged, key, version)
    # At most ``buckets`` rows, so the broadcast is bounded by construction.
    touched = reduced.select(BUCKET).distinct()
    stored = current.join(F.broadcast(touched), BUCKET, "left_semi")
    merged = _latest_one_per_key(stored.unionByName(reduced), key, version)
    # Materialised before the overwrite: the new buckets are computed from the files they replace.
    merged = stage(merged, f"upsert:{table_path}")
    (
        merged.repartition(BUCKET)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(table_path)
    )


def read_merged(spark: SparkSession, table_path: str) -> DataFrame:
    """The merged table: each key's latest version, without the columns that only serve its storage."""
    table = spark.read.parquet(table_path).drop(BUCKET)
    names = {f.metadata[ROLE]: f.name for f in table.schema if ROLE in f.metadata}
    if not names:
        return table
    key, version = names["key"], names["version"]
    replaced = (
        table.groupBy(F.col(key).alias("__key")).agg(F.min(version).alias("__first"), F.max(version).alias("__newest"))
        .where("__first < __newest").drop("__first")
    )
    current = table.join(
        broadcast_if_small(replaced.hint("shuffle_hash")), (F.col(key) == F.col("__key")) & (F.col(version) < F.col("__newest")), "left_anti"
    )
    return current.withColumns({c: F.col(c).alias(c, metadata={}) for c in (key, version)})
