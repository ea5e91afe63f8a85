"""Whitening against a direct solution with numpy, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import whitening


def direct(x: np.ndarray, components: int):
    """Whitened places, variances and all variance, from the covariance matrix itself."""
    centred = x - x.mean(axis=0)
    covariance = centred.T @ centred / len(x)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    return centred @ vectors / np.sqrt(values), values, np.trace(covariance)


@pytest.mark.parametrize("width", [5, 40])
def test_components_equal_a_direct_solution(spark, width):
    draw = np.random.default_rng(width)
    x = (draw.standard_normal((300, width)) @ draw.standard_normal((width, width)) * 50 + 1000).astype(int)
    df = spark.createDataFrame([(i, v.tolist(), "other") for i, v in enumerate(x)], "vec_id long, x array<long>, id string").repartition(5)
    found = whitening.whiten(df).toPandas()
    k = min(8, width)
    want, values, trace = direct(x, k)
    got = found.pivot(index="id", columns="component", values="whitened").to_numpy()
    assert np.abs(np.abs(got) - np.abs(want)).max() < 1e-9 and np.abs(np.abs((got * want).mean(axis=0)) - 1).max() < 1e-12
    assert np.allclose(found.groupby("component").explained.first(), values / trace, rtol=1e-12)
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-12 and (found.n == 300).all()
    exact = {i: sum((300 * int(a) - int(s)) ** 2 for a, s in zip(v, x.sum(axis=0))) for i, v in enumerate(x)}
    assert all(exact[r.id] == r.deviation for r in found.itertuples())


def test_eigenpairs_that_are_tied_or_zero():
    draw = np.random.default_rng(3)
    turn = np.linalg.qr(draw.standard_normal((60, 60)))[0]
    values = np.array([9.0] * 4 + [5.0] * 3 + [1.0] * 3 + [0.0] * 50)
    matrix = (turn * values) @ turn.T
    found, vectors = whitening.leading_eigenpairs(lambda columns: matrix @ columns, 60, 8)
    assert np.allclose(found, values[:8], atol=1e-12) and np.allclose(vectors.T @ vectors, np.eye(8), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-11


def test_odd_vectors(spark):
    x = whitening.quantised(F.col("v"), steps=1024, offset=100_000)
    rows = [(1, [0.5, -0.0001]), (2, [1.0, 0.25]), (2, [1.0, 0.25]), (None, [0.0, 3.0]), (3, None), (4, []), (5, [None, 1.0]),
            (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]), (8, [1e30, 1.0]), (9, [1.0, 2.0, 3.0])]
    df = spark.createDataFrame(rows, "vec_id long, v array<double>").select("vec_id", x.alias("x"))
    assert [r.x for r in df.collect()][:2] == [[100_512, 99_999], [101_024, 100_256]]
    found = whitening.whiten(df).collect()
    assert sorted((r.id or 0, r.component) for r in found) == [(0, 1), (0, 2), (1, 1), (1, 2), (2, 1), (2, 1), (2, 2), (2, 2)]
    assert whitening.whiten(df.where("vec_id = 2")).count() == 0  # equal vectors have no variance
    assert whitening.whiten(df.where("vec_id = 3")).count() == 0 and whitening.whiten(df.limit(0)).count() == 0


def test_deviation_beyond_64_bits_is_null(spark):
    df = spark.createDataFrame([(1, [0]), (2, [1 << 40]), (3, [1 << 39])], "vec_id long, x array<long>")
    found = {r.id: r.deviation for r in whitening.whiten(df).collect()}
    assert found == {1: None, 2: None, 3: 0}
