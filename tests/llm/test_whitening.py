"""Whitened vectors against the eigenvectors of the whole covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest

from dispensa.llm import whitening

VECTORS = "vec_id long, vector array<long>, component string"


def frame(spark, matrix):
    return spark.createDataFrame([(k, row, "of another column") for k, row in enumerate(matrix.tolist())], VECTORS)


@pytest.mark.parametrize("columns", [6, 40, 90])
def test_components_equal_the_eigenvectors(spark, columns):
    rng = np.random.default_rng(columns)
    x = np.floor(rng.standard_normal((700, columns)) * rng.uniform(20, 60, columns)).astype(np.int64) + 1_000_000
    got = whitening.whiten(frame(spark, x)).toPandas().sort_values(["vec_id", "component"])
    k = min(columns, 32)
    assert len(got) == len(x) * k and got["n"].eq(len(x)).all()
    centred = x - x.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    values, directions = values[::-1][:k], directions[:, ::-1][:, :k]
    expected = centred @ directions / np.sqrt(values)
    whitened = got["whitened"].to_numpy().reshape(-1, k)
    assert np.abs(np.abs(whitened) - np.abs(expected)).max() < 1e-8
    assert np.abs(whitened.T @ whitened / len(x) - np.eye(k)).max() < 1e-10
    assert got["identity_error"].nunique() == 1 and got["identity_error"].iloc[0] < 1e-10
    assert np.allclose(got["explained"].to_numpy()[:k], values / np.trace(centred.T @ centred / len(x)), rtol=1e-10)
    exact = [sum((len(x) * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(0))) for row in x]
    assert got["deviation"].to_numpy().reshape(-1, k)[:, 0].tolist() == exact


def test_directions_without_variance_are_left_out(spark):
    flat = np.outer(np.arange(50), [3, -1, 0, 2])
    got = whitening.whiten(frame(spark, flat)).toPandas()
    assert len(got) == 50 and np.isclose(got["explained"].iloc[0], 1)
    for same in (flat[:0], flat[7:8], np.repeat(flat[7:8], 5, 0)):
        assert whitening.whiten(frame(spark, same)).count() == 0


def test_odd_rows(spark):
    rows = [(1, [1, 2, 3], ""), (1, [1, 2, 3], ""), (None, [5], ""), (2, [], ""), (3, [0, 7, 1], "")]
    got = whitening.whiten(spark.createDataFrame(rows, VECTORS), components=1).toPandas()
    assert len(got) == 5 and got["vec_id"].isna().sum() == 1
    x = np.array([[1, 2, 3], [1, 2, 3], [5, 0, 0], [0, 0, 0], [0, 7, 1]])
    assert sorted(got["deviation"]) == sorted(((5 * x - x.sum(0)) ** 2).sum(1))


def test_deviations_beyond_a_long_are_null(spark):
    got = whitening.whiten(frame(spark, np.array([[0], [3_000_000_000], [6_000_000_000]]))).toPandas()
    assert got["deviation"].isna().tolist() == [True, False, True]


def test_unsound_vectors_are_told_apart(spark):
    rows = [([1.0, 2.0],), ([1.0, None],), ([float("nan")],), ([float("-inf"), 0.0],), (None,), ([],)]
    vectors = spark.createDataFrame(rows, "v array<double>")
    assert [r[0] for r in vectors.select(whitening.sound(vectors["v"])).collect()] == [True, False, False, False, False, True]
