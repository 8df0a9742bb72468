"""Whitening of embeddings.

The centred vectors X are written as Q R by Cholesky decompositions: each pass adds up the Gram matrix of
the rows on the executors, and its triangular factor straightens the rows of the next pass by a triangular
solve. The first factor is shifted by a tiny multiple of the identity, so that it exists however uneven the
spread is; the passes after it remove what the shift and the rounding left. R, the product of the factors,
has the singular values and directions of X but only as many rows as a vector has entries, so the driver
takes them from R. The Gram matrix alone would lose half of the digits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import Staging
from tillroll.llm.vectors import matrix, sound_vectors

COMPONENTS = 4
PASSES = 3
#: Whole steps that one unit of an embedding is cut into.
STEPS = 256


@dataclass(frozen=True)
class Whitening:
    """``axes`` has a unit row for each component, by falling ``variances``."""

    count: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.count for s in self.sums])

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.mean) @ (self.axes / np.sqrt(self.variances)[:, None]).T


def _steps(per_unit: int):
    """Vectors as whole steps, rounded down; those with unsound entries, or too large ones, are left out."""
    def rows(batches):
        for batch in batches:
            kept, values, lengths = sound_vectors(batch["vector"])
            scaled = np.floor(values * per_unit)
            starts = np.concatenate(([0], np.cumsum(lengths)))
            # Beyond this a double no longer tells neighbouring whole numbers apart.
            large = np.concatenate(([0], np.cumsum(np.abs(scaled) >= 2.0 ** 53)))
            fits = large[starts[1:]] == large[starts[:-1]]
            whole = scaled[np.repeat(fits, lengths)].astype(np.int64)
            ends = np.concatenate(([0], np.cumsum(lengths[fits]))).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "key": batch["key"].take(pa.array(kept[fits])), "x": pa.ListArray.from_arrays(ends, whole),
            })
    return rows


def _sums(rows: DataFrame, name: str, width: int) -> tuple[int, list[int]]:
    """The number of rows and the exact sum of each entry."""
    def parts(batches):
        count, high, low = 0, np.zeros(width, np.int64), np.zeros(width, np.int64)
        for batch in batches:
            x = matrix(batch[name], width)
            # Two halves of at most 27 bits each: neither sum can overflow.
            count, high, low = count + len(x), high + (x >> 26).sum(axis=0), low + (x & (1 << 26) - 1).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"place": np.arange(width), "n": np.full(width, count), "high": high, "low": low})

    found = rows.select(name).mapInArrow(parts, "place long, n long, high long, low long").groupBy("place")
    totals = sorted(found.agg(F.sum("n"), F.sum("high"), F.sum("low")).collect())
    return totals[0][1], [(high << 26) + low for _, _, high, low in totals]


def _gram(rows: DataFrame, name: str, width: int, change) -> np.ndarray:
    """The sum over all rows of the outer products of ``change(rows)``.

    Each task sends one number per cell; they are added up before the driver gets them.
    """
    def cells(batches):
        total = None
        for batch in batches:
            changed = change(matrix(batch[name], width))
            total = changed.T @ changed + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "value": total.ravel()})

    found = rows.select(name).mapInArrow(cells, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    side = change(np.zeros((1, width))).shape[1]
    out = np.zeros(side * side)
    for cell, value in found.collect():
        out[cell] = value
    return out.reshape(side, side)


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper triangular factor of a Gram matrix, shifted just enough for it to exist."""
    least = np.finfo(float).eps * max(np.trace(gram), np.finfo(float).tiny)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, least)


def fit_whitening(rows: DataFrame, vector: str, components: int = COMPONENTS, passes: int = PASSES) -> Whitening | None:
    """The whitening of the vectors of whole steps in column ``vector``, every row counted.

    All vectors have one length and no null. Directions in which they don't differ are no components. An
    empty table has no whitening (None). The rows are read once for the sums, once a pass and once for the
    check, so give a stored table.
    """
    first = rows.select(F.size(vector)).first()
    if first is None:
        return None
    width = first[0]
    count, sums = _sums(rows, vector, width)
    mean = np.array([s / count for s in sums])
    whole = np.eye(width)
    for number in range(passes):
        def straightened(block, factor=whole):
            return np.linalg.solve(factor.T, (block - mean).T).T
        gram = _gram(rows, vector, width, straightened)
        # The shift that makes the first factor exist whatever the spread, in relation to the largest direction.
        shift = 11 * (count * width + width * (width + 1)) * np.finfo(float).eps / 2 * np.linalg.norm(gram, 2)
        whole = _factor(gram, min(shift, 1e-10 * np.trace(gram)) if number == 0 else 0.0) @ whole
    spread, axes = np.linalg.svd(whole)[1:]
    kept = np.flatnonzero(spread > 1e-6 * spread[0])[:components] if spread[0] > 1e-150 else np.zeros(0, int)
    variances = spread ** 2 / count
    model = Whitening(count, sums, axes[kept], variances[kept], variances[kept] / (variances.sum() or 1), 0.0)
    if not len(kept):
        return model
    seen = _gram(rows, vector, width, model.apply) / count
    return Whitening(count, sums, model.axes, model.variances, model.explained, float(np.abs(seen - np.eye(len(kept))).max()))


def _places(model: Whitening):
    """Rows of whitened vectors, with each vector's exact distance from the mean."""
    sums = model.sums
    largest = max(map(abs, sums))

    def rows(batches):
        width, kept = len(sums), len(model.variances)
        for batch in batches:
            x = matrix(batch["x"], width)
            if (model.count * int(np.abs(x).max(initial=0)) + largest) ** 2 * width < 2 ** 63:
                deviation = ((model.count * x - np.array(sums)) ** 2).sum(axis=1)
            else:
                exact = [sum((model.count * int(c) - s) ** 2 for c, s in zip(row, sums)) for row in x]
                deviation = pa.array([d if d < 2 ** 63 else None for d in exact], pa.int64())
            again = np.repeat(np.arange(len(x)), kept)
            yield pa.RecordBatch.from_pydict({
                "key": batch["key"].take(pa.array(again)),
                "component": pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                "n": pa.array(np.full(len(again), model.count)),
                "deviation": pa.array(deviation).take(pa.array(again)),
                "whitened": pa.array(model.apply(x).ravel()),
                "explained": pa.array(np.tile(model.explained, len(x))),
                "identity_error": pa.array(np.full(len(again), model.identity_error)),
            })
    return rows


def whitened_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS,
) -> DataFrame:
    """Every vector in its first whitened components: ``key``, ``component``, ``n``, ``deviation``,
    ``whitened``, ``explained`` and ``identity_error``.

    Vectors are taken in whole steps (256 to a unit, rounded down), and each different one is fitted once, so that copies
    have no weight; ``n`` counts them. ``deviation`` is the squared distance from the mean times n squared,
    exactly, or null beyond 64 bits; ``explained`` the component's share of the variance; and
    ``identity_error`` the largest error of the whitened covariance.

    Vectors that are null or empty, or have an entry that is null, not finite or beyond 2**45, are left out,
    and so are those of another length than most have (the shorter one in a tie). Directions without variance
    are no components: if all vectors are alike, nothing is returned. Repeated rows stay repeated.
    """
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector"))
    rows = rows.mapInArrow(_steps(STEPS), "key long, x array<long>")
    staging = Staging(vectors.sparkSession, "whitening")
    different = staging.put(rows.select("x").distinct(), "different")
    lengths = rows.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").first()
    columns = "key long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    width = lengths[0] if lengths else 0
    model = fit_whitening(different.where(F.size("x") == width), "x", components)
    staging.drop("different")
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], columns).withColumnRenamed("key", key)
    return rows.where(F.size("x") == width).mapInArrow(_places(model), columns).withColumnRenamed("key", key)
