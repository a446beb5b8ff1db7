"""Whitening against a dense eigendecomposition."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelens.llm import whitening


@pytest.mark.parametrize("kind", ["flat", "falling", "equal", "low rank", "narrow"])
def test_eigenpairs_reach_double_precision(kind):
    draw = np.random.default_rng(4)
    width = {"narrow": 5}.get(kind, 90)
    points = draw.standard_normal((2000, width))
    if kind == "falling":
        points *= np.arange(1, width + 1) ** -0.5
    if kind == "low rank":
        points[:, 10:] = 0
    matrix = np.diag([3.0] * 20 + [1.0] * 70) if kind == "equal" else points.T @ points / 2000
    count = min(16, width)
    values, vectors = whitening.leading_eigenpairs(lambda m: matrix @ m, width, count, np.trace(matrix))
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:count], rtol=0, atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12
    assert np.abs(vectors.T @ vectors - np.eye(count)).max() < 1e-12


def test_minres_solves_indefinite_systems():
    draw = np.random.default_rng(1)
    turn, _ = np.linalg.qr(draw.standard_normal((8, 8)))
    matrix = turn @ np.diag([-3, -1, 1, 2, 3, 4, 5, 6.0]) @ turn.T
    right = draw.standard_normal((8, 3))
    assert np.allclose(matrix @ whitening.minres(lambda v: matrix @ v, right, 8), right)


def test_whitened_vectors_have_unit_covariance(spark):
    draw = np.random.default_rng(7)
    points = draw.integers(-40, 40, (300, 6)) + 10**6
    points[:, 5] = 3  # no variance
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(900 + i, points[0].tolist()) for i in range(200)]
    rows += [(-1, None), (-2, []), (-3, [1, None, 1, 1, 1, 1])]
    table = spark.createDataFrame(rows, "vector_id long, vector array<long>").repartition(4)
    good = table.where(whitening.usable(F.col("vector")))
    assert good.count() == 500 and whitening.common_length(table, F.col("vector")) == 6
    fitted = whitening.fit(good, F.col("vector"), 16)
    distinct = np.unique(points, axis=0)
    assert fitted.n == len(distinct) and fitted.sums == distinct.sum(axis=0).tolist()
    assert fitted.components.shape == (6, 5) and fitted.identity_error < 1e-12
    assert fitted.total_variance == pytest.approx(distinct.var(axis=0).sum())
    got = {r[0]: r[1] for r in table.select("vector_id", fitted.whitened(F.when(F.col("vector_id") >= 0, F.col("vector")))).collect()}
    assert got[-1] is None and got[900] == got[0]
    firsts = np.unique(points, axis=0, return_index=True)[1]
    assert np.allclose(np.cov(np.array([got[i] for i in firsts]).T, bias=True), np.eye(5))


def test_tables_without_variance(spark):
    one = spark.createDataFrame([([2.5, 1.0],)] * 3, "vector array<double>")
    assert whitening.fit(one, F.col("vector")).components.shape == (2, 0)
    assert whitening.fit(one.where("false"), F.col("vector")) is None
    assert whitening.common_length(one.where("false"), F.col("vector")) == 0
