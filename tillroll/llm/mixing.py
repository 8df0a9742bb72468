"""Mixing of sources to target weights.

Each source's documents are cut into blocks of equal size. Block j of a source with weight w may start
at slot j / w and is due by slot (j + 1) / w, and one block is served in each slot: of those that
may start, the one that is due first. The order that comes out keeps every source within one block of its
target at any point. Times follow from the exact weights, so that no error adds up however long the
mixture is. The schedule needs the number of blocks of each source only; it is written out block by block,
and documents find their slot by a join.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from fractions import Fraction
from itertools import batched
from math import ceil, lcm

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Characters in a block, and documents numbered by one task at a time.
BLOCK_CHARS = 100_000
GROUP_DOCS = 100_000


def whole_shares(weights: dict[str | None, float]) -> dict[str | None, int]:
    """Whole numbers in exactly the proportions of the weights."""
    if not weights or min(weights.values()) <= 0:
        raise ValueError("give every source a weight above 0")
    exact = {s: Fraction(w) for s, w in weights.items()}
    scale = lcm(*(x.denominator for x in exact.values()))
    return {s: int(x * scale) for s, x in exact.items()}


def schedule(weights: dict[str | None, float], blocks: dict[str | None, int]) -> Iterator[tuple[str | None, int, int]]:
    """Source, number of the block and slot, earliest deadline first, until each source has had its ``blocks``.

    The slots of a source that has run out pass unused.
    """
    shares = whole_shares(weights)
    total = sum(shares.values())
    names = sorted(shares, key=lambda s: (s is None, s or ""))
    share, last = [shares[s] for s in names], [blocks.get(s, 0) for s in names]
    served, open_sources = [0] * len(names), sum(n > 0 for n in last)
    waiting, ready, slot = [(0, i) for i in range(len(names))], [], 0  # by release, and by deadline
    while open_sources:
        while waiting and waiting[0][0] <= slot:
            _, i = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(served[i] + 1) * total // share[i]), i))
        _, i = heapq.heappop(ready)
        if served[i] < last[i]:
            yield names[i], served[i], slot
            open_sources -= served[i] + 1 == last[i]
        served[i] += 1
        heapq.heappush(waiting, (served[i] * total // share[i], i))
        slot += 1


def _schedule_rows(weights: dict[str | None, float], blocks: dict[str | None, int]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _ in range(batch.num_rows):
                for part in batched(schedule(weights, blocks), 10_000):
                    names, turns, times = zip(*part)
                    yield pa.RecordBatch.from_pydict({"name": pa.array(names, pa.string()), "turn": turns, "time": times})
    return rows


def tempered_weights(docs: DataFrame, source: str = "source", power: float = 0.5) -> dict[str | None, float]:
    """A weight for each source: its number of documents to a power; below 1 this lifts small sources."""
    return {r[0]: r[1] ** power for r in docs.groupBy(F.col(source).cast("string")).count().collect()}


def mixture_order(
    docs: DataFrame, weights: dict[str | None, float], key: str = "doc_id", source: str = "source", text: str = "text",
    block_chars: int = BLOCK_CHARS, seed: int = 0,
) -> DataFrame:
    """Where each document goes: ``key``, ``source``, ``block``, ``slot`` and ``place``.

    Reading documents by (slot, place) gives the mixture. Sizes are characters of text, a null or empty
    text counting as one; the documents of a source are shuffled by ``seed``, and one belongs to the block
    in which it begins. Rows with the same key and source are one document. ``weights`` has the share of
    every source, the null source included; a source without one raises an error, because leaving it out
    would lose documents. Where a source has run out its slots stay empty, and the mixture holds its
    targets up to there.
    """
    chars = F.greatest(F.coalesce(F.length(text), F.lit(1)), F.lit(1)).cast("long")
    sized = docs.select(F.col(key).alias("key"), F.col(source).cast("string").alias("source"), chars.alias("chars"))
    sizes = sized.groupBy("source").agg(F.count("*"), F.sum("chars")).collect()  # a row for each source
    counts = {r[0]: r[1] for r in sizes}
    if unknown := set(counts) - set(weights):
        raise ValueError(f"no weight for {sorted(map(str, unknown))}")
    weights = weights or {None: 1.0}
    spark = docs.sparkSession
    # A large source is numbered by many tasks: its documents are dealt to groups, and the groups' sizes,
    # added up in order, say where each group begins.
    sources = spark.createDataFrame(
        [(s, max(1, ceil(counts.get(s, 0) / GROUP_DOCS))) for s in weights], "name string, groups int"
    )
    grouped = (
        sized.groupBy("key", "source").agg(F.sum("chars").alias("chars"))
        .join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).drop("name")
        .withColumn("mark", F.xxhash64(F.lit(seed), "key"))
        .withColumn("group", F.pmod(F.shiftright("mark", 20), "groups"))
    )
    earlier = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        grouped.groupBy("source", "group").agg(F.sum("chars").alias("chars"))
        .select(F.col("source").alias("name"), F.col("group").alias("part"), F.sum("chars").over(earlier).alias("start"))
    )
    within = Window.partitionBy("source", "group").orderBy("mark", "key").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        grouped.withColumn("before", F.sum("chars").over(within))
        .join(starts, F.col("source").eqNullSafe(F.col("name")) & (F.col("group") == F.col("part")))
        .withColumn("place", F.coalesce("start", F.lit(0)) + F.coalesce("before", F.lit(0)))
        .withColumn("block", F.floor(F.col("place") / block_chars))
        .drop("name", "part")
    )
    blocks = {r[0]: ceil(r[2] / block_chars) for r in sizes}
    times = spark.range(0, 1, 1, 1).mapInArrow(_schedule_rows(weights, blocks), "name string, turn long, time long")
    return (
        placed.join(times, F.col("source").eqNullSafe(F.col("name")) & (F.col("block") == F.col("turn")))
        .select(F.col("key").alias(key), F.col("source").alias(source), "block", F.col("time").alias("slot"), "place")
    )


def mix_sources(docs: DataFrame, weights: dict[str | None, float], key: str = "doc_id", source: str = "source", **options) -> DataFrame:
    """The documents with ``block``, ``slot`` and ``place``, sorted into the mixture; none is left out.

    Takes the options of ``mixture_order``. Columns named like the three new ones are replaced.
    """
    order = mixture_order(docs, weights, key, source, **options).select(
        F.col(key).alias("__key"), F.col(source).alias("__source"), "block", "slot", "place"
    )
    same = F.col(key).eqNullSafe(F.col("__key")) & F.col(source).cast("string").eqNullSafe(F.col("__source"))
    return docs.drop("block", "slot", "place").join(order, same).drop("__key", "__source").sort("slot", "place")
