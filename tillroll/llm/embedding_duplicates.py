"""Near-duplicate embeddings.

A forest of random-projection trees splits the vectors again and again by the sign of a random
projection. Close vectors mostly fall on the same side; those near a split go down both sides. Vectors are
compared within leaves only, exactly and in double precision. Each tree has one random direction per
level, so two numbers describe a vector's path through a whole tree: its sides, and where it went both
ways. From these any two vectors tell in which leaf they meet first, and that leaf alone counts their link.
"""

from __future__ import annotations

from math import ceil, log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.staging import Staging

SIMILARITY = 0.93
TREES = 8
#: How near to a split, as a share of the vector's length, a vector goes down both sides. At 64
#: dimensions vectors of cosine 0.93 are parted by a split in about one of thirty cases.
SPILL = 0.02
#: Vectors aimed at in a leaf, and vectors of a leaf compared by one task with as many others.
LEAF, BLOCK = 1_000, 2_000


def unit_vectors(vectors: list) -> tuple[list[np.ndarray], np.ndarray]:
    """The valid vectors in double precision, scaled to length 1, and which of the input they are."""
    rows = [np.array([np.nan if x is None else x for x in v], float) if v is not None else np.zeros(0) for v in vectors]
    scale = [np.abs(r).max() if len(r) and np.isfinite(r).all() else 0.0 for r in rows]
    valid = np.flatnonzero(np.array(scale) > 0)
    scaled = [rows[i] / scale[i] for i in valid]
    return [r / np.sqrt(r @ r) for r in scaled], valid


def paths(vectors: np.ndarray, depth: int, trees: int, spill: float) -> tuple[np.ndarray, np.ndarray]:
    """For each vector and tree: the side taken at each level, as bits, and the levels where both are."""
    directions = np.random.default_rng(vectors.shape[1]).standard_normal((trees * depth, vectors.shape[1]))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    ahead = (vectors @ directions.T).reshape(len(vectors), trees, depth)
    bits = 1 << np.arange(depth, dtype=np.int64)
    return (ahead > 0) @ bits, (np.abs(ahead) < spill) @ bits


def leaves_of(side: int, both: int) -> list[int]:
    """All leaves of a tree that a vector reaches."""
    found = [side & ~both]
    bit = 1
    while bit <= both:
        if both & bit:
            found += [leaf | bit for leaf in found]
        bit <<= 1
    return found


def _descend(depth: int, trees: int, spill: float):
    def rows(batches):
        for batch in batches:
            vectors, valid = unit_vectors(batch["vector"].to_pylist())
            ids, labels = batch["id"].to_numpy(zero_copy_only=False)[valid], batch["label"].to_pylist()
            out: dict[str, list] = {"tree": [], "leaf": [], "label": [], "id": [], "unit": [], "sides": [], "boths": []}
            for width in sorted({len(v) for v in vectors}):
                own = [i for i, v in enumerate(vectors) if len(v) == width]
                sides, boths = paths(np.array([vectors[i] for i in own]), depth, trees, spill)
                for i, side, both in zip(own, sides, boths):
                    for tree in range(trees):
                        for leaf in leaves_of(int(side[tree]), int(both[tree])):
                            for name, value in zip(out, (tree, leaf, f"{width} {labels[valid[i]]}", ids[i], vectors[i].tobytes(), side.tobytes(), both.tobytes())):
                                out[name].append(value)
            kinds = (pa.int32(), pa.int64(), pa.string(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_pydict({n: pa.array(v, k) for (n, v), k in zip(out.items(), kinds)})
    return rows


def _compare(similarity: float):
    def links(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Links between two blocks of a leaf (or within one) that no other leaf has counted."""
        tree, leaf, low, high = key[0], key[1], key[3], key[4]
        read = lambda name, kind: np.frombuffer(b"".join(rows[name]), kind).reshape(len(rows), -1)
        units, sides, boths = read("unit", float), read("sides", np.int64), read("boths", np.int64)
        ids, block = rows["id"].to_numpy(), rows["block"].to_numpy()
        a, b = np.flatnonzero(block == low), np.flatnonzero(block == high)
        near = units[a] @ units[b].T >= similarity
        near &= ids[a][:, None] < ids[b] if low == high else ids[a][:, None] != ids[b]
        x, y = np.nonzero(near)
        x, y = a[x], b[y]
        apart = (sides[x] ^ sides[y]) & ~(boths[x] | boths[y])  # levels that part two vectors, by tree
        first = (apart[:, :tree] != 0).all(axis=1)
        # Where both vectors go both ways they meet in several leaves; the one on the lower sides counts.
        meet = (sides[x, tree] & ~boths[x, tree]) | (sides[y, tree] & ~boths[y, tree])
        chosen = first & (meet == leaf)
        x, y = x[chosen], y[chosen]
        count = np.bincount(x, minlength=len(rows)) + np.bincount(y, minlength=len(rows))
        # Links within the pair of blocks, told as one edge per vector: to the smallest it is joined with.
        group = ids.copy()
        while len(x):
            least = group.copy()
            np.minimum.at(least, x, group[y])
            np.minimum.at(least, y, group[x])
            if (least == group).all():
                break
            group = least
        seen = np.flatnonzero(count)
        return pd.DataFrame({"id": ids[seen], "n_links": count[seen], "near": group[seen]})
    return links


def duplicate_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    similarity: float = SIMILARITY, trees: int = TREES, spill: float = SPILL,
) -> DataFrame:
    """The group of every vector: ``key``, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked if their labels are equal and not null and their cosine is at least ``similarity``;
    ``component_id`` is the smallest key that links lead to, and that vector is ``kept``. A vector that is
    null, zero, or has a null or non-finite component is linked with nothing, and so are vectors of
    different lengths. Keys are whole numbers, each on one row.
    """
    staging = Staging(vectors.sparkSession, "embeddings")
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.col(label).cast("string").alias("label"))
    largest = rows.where("label is not null").groupBy("label").count().agg(F.max("count")).first()[0] or 0
    depth = min(62, max(0, ceil(log2(max(1, largest) / LEAF))))
    placed = staging.put(rows.where("label is not null").select("id", "label", "vector").mapInArrow(
        _descend(depth, trees, spill),
        "tree int, leaf long, label string, id long, unit binary, sides binary, boths binary",
    ), "leaves")
    # A leaf that one group of copies fills is dealt out in blocks, and each pair of blocks is one task's work.
    blocks = placed.groupBy("tree", "leaf", "label").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = (
        placed.join(blocks, ["tree", "leaf", "label"])
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    )
    found = staging.put(
        dealt.groupBy("tree", "leaf", "label", "low", "high")
        .applyInPandas(_compare(similarity), "id long, n_links long, near long"), "links",
    )
    groups = connected_components(found.where("id <> near"), "id", "near")
    counts = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    return (
        rows.select("id").join(counts, "id", "left").join(groups, "id", "left")
        .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.col(key) == F.col("component_id"))
    )
