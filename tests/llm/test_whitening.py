"""Whitening against numpy's own eigenvectors, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundrecon.llm.bidiagonal import bidiagonalised, right_vectors, squared_singular_values
from fundrecon.llm.whitening import fit_whitening, fixed_point, whitened


def _rotation(rng, size):
    return np.linalg.qr(rng.standard_normal((size, size)))[0]


def _matrices():
    rng = np.random.default_rng(3)
    yield rng.standard_normal((40, 24))
    yield rng.standard_normal((60, 30)) * np.logspace(0, -8, 30)
    yield _rotation(rng, 20) * 3
    yield _rotation(rng, 30) @ np.diag([5.0] * 6 + [3 + 1e-10 * k for k in range(4)] + [1.0] * 20) @ _rotation(rng, 30)
    yield rng.standard_normal((4, 16))
    yield np.array([[2.0]])
    yield np.zeros((3, 3))


@pytest.mark.parametrize("matrix", list(_matrices()), ids=["full", "graded", "equal", "clustered", "wide", "single", "zero"])
def test_singular_values_and_vectors(matrix):
    diagonal, above, right = bidiagonalised(matrix)
    squares = squared_singular_values(diagonal, above)
    exact = np.linalg.svd(matrix, compute_uv=False) ** 2
    rank = int((exact > exact[0] * 1e-20).sum())
    np.testing.assert_allclose(squares[:rank], exact[:rank], rtol=1e-12)
    vectors = right @ right_vectors(diagonal, above, squares[:rank])
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(rank), atol=1e-11)
    np.testing.assert_allclose(matrix.T @ matrix @ vectors, vectors * squares[:rank], atol=1e-12 * max(exact[0], 1))


def test_coordinates_are_those_of_the_covariance(spark):
    rng = np.random.default_rng(5)
    vectors = np.rint(rng.standard_normal((300, 6)) * [90, 50, 50, 20, 9, 4]).astype(int) + 1_000_000
    rows = [(k, row.tolist(), "x") for k, row in enumerate([*vectors, *vectors[:50], *([vectors[0]] * 200)])]
    rows += [(None, None, "x"), (900, [], "x"), (901, [1, 2], "x")]
    data = spark.createDataFrame(rows, "id long, x array<long>, whitened string").repartition(5)
    fitted = fit_whitening(data, "x", 4)
    found = {row["id"]: row for row in whitened(data, "x", fitted).collect()}
    distinct = np.unique(vectors, axis=0)
    centred = distinct - distinct.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(distinct))
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    assert fitted.count == len(distinct)
    assert fitted.identity_error < 1e-10
    np.testing.assert_allclose(fitted.variances, values, rtol=1e-12)
    exact = (vectors - distinct.mean(0)) @ directions / np.sqrt(values)
    given = np.array([found[k]["whitened"] for k in range(300)])
    np.testing.assert_allclose(given * np.sign((given * exact).sum(0)), exact, atol=1e-8)
    sums = distinct.sum(0)
    assert [found[k]["deviation"] for k in range(300)] == [int(((len(distinct) * v - sums) ** 2).sum()) for v in vectors]
    assert all(found[k]["whitened"] is None and found[k]["deviation"] is None for k in (None, 900, 901))
    assert len(found) == 553


@pytest.mark.parametrize("vectors", [[], [None], [[3, 4]], [[3, 4]] * 3, [[3, 4], [5, 4]]])
def test_few_vectors(spark, vectors):
    data = spark.createDataFrame([(v,) for v in vectors], "x array<long>")
    fitted = fit_whitening(data, "x")
    rank = 1 if len({tuple(v) for v in vectors if v}) > 1 else 0
    assert all(len(row["whitened"] or []) == (rank if row["x"] else 0) for row in whitened(data, "x", fitted).collect())


def test_fixed_point(spark):
    rows = [([0.5, -0.01],), ([float("nan")],), ([float("inf")],), ([None, 1.0],), (None,), ([],)]
    found = spark.createDataFrame(rows, "e array<float>").select(fixed_point(F.col("e"))).collect()
    assert [row[0] for row in found] == [[1_000_032, 999_999], None, None, None, None, []]
