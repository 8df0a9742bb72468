"""Ranking and numbering operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one collapsed group expanded by one task; larger groups are split into chunks of this
# size and spread over tasks before being expanded.
EXPAND_CHUNK = 1_000_000
# Rows that are worth a sorting task of their own.
TASK_ROWS = 20_000
# Up to so many tasks, Spark writes shuffled rows straight to the file of their task; for more, it first
# collects them in memory, where wide rows don't fit.
DIRECT_TASKS = 200
# Rows that a sorting task gets at most, on average, however many tasks that takes.
MOST_TASK_ROWS = 1_000_000


def top_k_per_group(df: DataFrame, partition_by, order_by, k: int, rank_col: str | None = None) -> DataFrame:
    """Keeps the first ``k`` rows of each group in the given order.

    Spark plans the ``row_number() <= k`` filter as a window group limit, which trims every group to
    ``k`` rows before and after the shuffle, so a large group never travels whole.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    name = rank_col or "__rank"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
    return out if rank_col else out.drop(name)


def sorting_tasks(rows: int) -> int:
    """Tasks that wide rows are dealt to for sorting, so that each can hold its own in memory."""
    return max(min(DIRECT_TASKS, rows // TASK_ROWS + 1), rows // MOST_TASK_ROWS + 1)


def number_within(df: DataFrame, key: str, order_by: list[Column], out: str = "ROW_NUM") -> DataFrame:
    """Adds ``out``: 1-based row numbers within each ``key`` group, following ``order_by``.

    Rows tied on every ordering column take consecutive numbers in arbitrary order. Rows are shuffled
    once, by ``key``, and sorted once, in tasks whose number follows from that of the rows. The session's number
    of shuffle partitions doesn't grow with the table, and Spark joins tasks by their compressed size: wide rows
    that are sorted in so few tasks no longer fit into memory. Only if some group has more than ``EXPAND_CHUNK`` rows, which a
    count of the keys tells beforehand, are exact copies of a row collapsed into one row with a
    multiplicity as they arrive; the window then runs over distinct rows only, and the numbers are
    expanded back. A collapsed row standing for more than ``EXPAND_CHUNK`` copies is cut into chunks
    that are spread over tasks before expansion, so no group, however hot, is expanded by a single task.
    """
    cols = df.columns
    # Every column takes part in the order, so the numbering of distinct rows is deterministic.
    tie_break = [F.col(c).asc_nulls_first() for c in cols]
    in_order = Window.partitionBy(key).orderBy(*order_by, *tie_break)
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("__rows"))
    largest, total = sizes.agg(F.coalesce(F.max("__rows"), F.lit(0)), F.coalesce(F.sum("__rows"), F.lit(0))).first()
    if largest <= EXPAND_CHUNK:
        if total > TASK_ROWS:
            df = df.repartition(sorting_tasks(total), key)
        return df.withColumn(out, F.row_number().over(in_order))

    counted = df.repartition(key).groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    w = in_order.rowsBetween(Window.unboundedPreceding, -1)
    started = counted.withColumn("__start", F.coalesce(F.sum("__copies").over(w), F.lit(0)))

    def expand(frame: DataFrame) -> DataFrame:
        return frame.withColumn(
            out, F.explode(F.sequence(F.col("__lo"), F.col("__hi")))
        ).drop("__lo", "__hi", "__start", "__copies", "__chunk")

    small = started.where(F.col("__copies") <= EXPAND_CHUNK).select(
        "*", (F.col("__start") + 1).alias("__lo"), (F.col("__start") + F.col("__copies")).alias("__hi")
    )
    large = (
        started.where(F.col("__copies") > EXPAND_CHUNK)
        .withColumn("__chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("__copies") - 1) / EXPAND_CHUNK))))
        .select(
            "*",
            (F.col("__start") + F.col("__chunk") * EXPAND_CHUNK + 1).alias("__lo"),
            (F.col("__start") + F.least((F.col("__chunk") + 1) * EXPAND_CHUNK, F.col("__copies"))).alias("__hi"),
        )
        .repartition(key, "__chunk")
    )
    return expand(small).unionByName(expand(large)).select(*cols, out)
