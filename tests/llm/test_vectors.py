"""Whitening and nearest vectors against plain NumPy. All vectors are made up here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import nearest_vectors, whitening

VECTORS = "vec_id long, embedding array<float>, label int, x string, key string"


def expected_whitening(rows, components=4):
    """Whitened values of whole-step vectors by the eigenvectors of their covariance."""
    different = np.unique(rows, axis=0).astype(float)
    centred = different - different.mean(axis=0)
    spread, axes = np.linalg.eigh(centred.T @ centred / len(different))
    order = np.argsort(-spread)[:components]
    return (rows - different.mean(axis=0)) @ axes[:, order] / np.sqrt(spread[order]), spread[order] / spread.sum()


def test_whitened_vectors_match_eigenvectors(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((300, 6)) * [5, 3, 1, 0.5, 0.2, 0.1] + 7).astype(np.float32)
    vectors[100:200] = vectors[0]  # copies have no weight
    rows = [(i, v.tolist(), 1, "clash", "clash") for i, v in enumerate(vectors)]
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    rows += [(1000 + i, v, None, None, None) for i, v in enumerate(odd)]
    found = whitening.whitened_vectors(spark.createDataFrame(rows, VECTORS)).toPandas()
    whole = np.floor(256 * vectors.astype(float)).astype(int)
    expected, explained = expected_whitening(whole)
    assert set(found.vec_id) == set(range(300)) and len(found) == 1200
    table = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    signs = np.sign((table * expected).sum(axis=0))
    assert np.abs(table * signs - expected).max() < 1e-9
    different = np.unique(whole, axis=0)
    n, sums = len(different), different.sum(axis=0)
    assert set(found.n) == {n}
    assert found.drop_duplicates("vec_id").set_index("vec_id").deviation.sort_index().tolist() == ((n * whole - sums) ** 2).sum(axis=1).tolist()
    assert np.abs(found.explained[:4] - explained).max() < 1e-9 and found.identity_error.max() < 1e-9


def test_whitening_with_few_directions(spark):
    rng = np.random.default_rng(4)
    flat = rng.integers(-500, 500, (50, 2)) @ [[1, 0, 2, 0], [0, 1, 1, 0]]  # two directions in four dimensions
    rows = [(i, (v / 256).tolist(), 1, "", "") for i, v in enumerate(flat)]
    found = whitening.whitened_vectors(spark.createDataFrame(rows, VECTORS)).toPandas()
    assert sorted(set(found.component)) == [1, 2] and found.identity_error.max() < 1e-6
    assert abs(found[found.vec_id == 0].explained.sum() - 1) < 1e-9


@pytest.mark.parametrize("vectors", [[], [None, [float("nan")]], [[1.0, 2.0]] * 3])
def test_whitening_without_variance(spark, vectors):
    rows = [(i, v, 1, "", "") for i, v in enumerate(vectors)]
    assert whitening.whitened_vectors(spark.createDataFrame(rows, VECTORS)).count() == 0


def test_deviation_beyond_64_bits_is_null(spark):
    rows = [(i, [2.0 ** 40 * i, 1.0], 1, "", "") for i in range(4)]
    found = whitening.whitened_vectors(spark.createDataFrame(rows, VECTORS)).toPandas()
    assert set(found.component) == {1} and found.deviation.isna().all()


def nearest_expected(ids, vectors, queries, count):
    """Query, rank, key and cosine of the nearest others, by comparing all."""
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = []
    for q in queries:
        near = units @ units[q]
        others = sorted((-round(near[i], 12), ids[i]) for i in range(len(ids)) if ids[i] != ids[q])[:count]
        found += [(ids[q], rank, key, -score) for rank, (score, key) in enumerate(others, 1)]
    return found


def test_nearest_vectors_with_copies_and_odd_rows(spark):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((60, 5)).astype(np.float32)
    vectors[20:40] = vectors[3]  # more copies than are asked for
    rows = [(i, v.tolist(), 1, "clash", "clash") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 5, [None] * 5, [float("nan")] * 5, [1.0]]
    frame = spark.createDataFrame([*rows, *rows[:9], *[(100 + i, v, 1, "", "") for i, v in enumerate(odd)], (None, [1.0] * 5, 1, "", "")], VECTORS)
    found = nearest_vectors.nearest_vectors(frame, F.col("vec_id") % 4 == 0).orderBy("query_id", "rank").collect()
    expected = nearest_expected(range(60), vectors.astype(float), range(0, 60, 4), 5)
    assert [tuple(r)[:3] for r in found] == [e[:3] for e in expected]
    assert np.abs(np.array([r.score for r in found]) - [e[3] for e in expected]).max() < 1e-12


def test_nearest_vectors_recall(spark):
    rng = np.random.default_rng(8)
    vectors = rng.standard_normal((3000, 24)).astype(np.float32)
    vectors[:400] = vectors[0] + 0.05 * vectors[:400]  # one crowd that very many vectors list
    frame = spark.createDataFrame([(i, v.tolist(), 1, "", "") for i, v in enumerate(vectors)], VECTORS)
    found = {(r.query_id, r.vec_id) for r in nearest_vectors.nearest_vectors(frame, F.col("vec_id") % 50 == 0).collect()}
    expected = {(e[0], e[2]) for e in nearest_expected(range(3000), vectors.astype(float), range(0, 3000, 50), 5)}
    assert len(found) == len(expected) and len(found & expected) >= 0.95 * len(expected)


@pytest.mark.parametrize(("vectors", "answers"), [([], 0), ([None], 0), ([[1.0, 0.0]], 0), ([[1.0, 0.0], [0.0, 1.0], [1.0, 1.0]], 2)])
def test_few_vectors_return_all_others(spark, vectors, answers):
    frame = spark.createDataFrame([(i, v, 1, "", "") for i, v in enumerate(vectors)], VECTORS)
    assert nearest_vectors.nearest_vectors(frame, F.col("vec_id") == 0).count() == answers
