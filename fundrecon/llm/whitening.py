"""Embeddings projected on their principal directions and scaled to unit variance."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundrecon.llm.bidiagonal import bidiagonalised, right_vectors, squared_singular_values
from fundrecon.llm.shared import saved

#: Triangular factors that one task stacks and reduces to one.
FAN_IN = 16
#: A direction whose spread is below this share of the largest one is rounding noise.
_NOISE = 1e-13


class Whitening(NamedTuple):
    """A fitted transform: distinct vectors, their sums, directions as columns, and variances."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """``count`` times each vector's distance from the mean, exactly."""
        return self.count * vectors - self.sums

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return self.deviations(vectors) / self.count @ self.directions / np.sqrt(self.variances)


def fixed_point(embedding: Column, steps: int = 64, offset: int = 1_000_000) -> Column:
    """An embedding as whole numbers, ``steps`` to the unit; null if it has a null or non-finite entry."""
    numbers = F.transform(embedding, lambda c: c.cast("double"))
    usable = F.forall(numbers, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(numbers, lambda c: F.floor(c * steps) + offset))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _totals(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``of(matrix)`` over all vectors; each task sends one partial sum."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            if batch.num_rows:
                part = of(_matrix(batch.column(0)))
                total = total + part if len(total) else part
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    sums = vectors.mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([row["value"] for row in sums.orderBy("place").collect()])


def _triangle(rows: np.ndarray) -> np.ndarray:
    """The triangular factor of the rows, padded to a square."""
    factor = np.linalg.qr(rows, "r")
    return np.vstack([factor, np.zeros((rows.shape[1] - len(factor), rows.shape[1]))])


def _triangular_factor(vectors: DataFrame, count: int, sums: np.ndarray) -> np.ndarray:
    """R of the centred vectors: block by block in every task, then of groups of such factors."""
    size = len(sums)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((0, size))
        for batch in batches:
            if batch.num_rows:
                factor = _triangle(np.vstack([factor, (count * _matrix(batch.column(0)) - sums) / count]))
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([factor.ravel().tolist()])],
                                         ["part", "factor"])

    def combine(table: pa.Table) -> pa.Table:
        stacked = table.column("factor").combine_chunks().flatten().to_numpy().reshape(-1, size)
        part = table.column("part")[0].as_py() // FAN_IN
        return pa.table({"part": [part], "factor": [_triangle(stacked).ravel().tolist()]})

    schema = "part long, factor array<double>"
    factors = saved(vectors.mapInArrow(reduce, schema).where("size(factor) > 0"))
    while factors.count() > 1:
        factors = saved(factors.groupBy(F.floor(F.col("part") / FAN_IN)).applyInArrow(combine, schema))
    return np.array(factors.first()["factor"]).reshape(size, size)


def fit_whitening(vectors: DataFrame, column: str, components: int = 16) -> Whitening | None:
    """Directions of the largest variance over the distinct vectors of whole numbers in ``column``.

    Sums are exact, and vectors are centred before anything is multiplied. Every task reduces its
    centred vectors to a triangular factor, and factors to one; only that one, the size of a
    covariance matrix, reaches the driver. It is made bidiagonal by reflections; quotient-difference
    steps give its singular values and twisted factorisations the directions.

    There are at most ``components`` directions, fewer where the vectors span fewer, and none
    without at least two distinct vectors. Where vectors differ in length, those of the length
    most of them have are taken (of the longer one in a tie). Nulls are ignored.
    """
    distinct = saved(vectors.select(F.col(column).alias("x")).where("size(x) > 0").distinct())
    sizes = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is None:
        return None
    distinct, count = distinct.where(F.size("x") == sizes["size"]), sizes["count"]
    sums = _totals(distinct, lambda x: x.sum(0), "long")
    diagonal, above, right = bidiagonalised(_triangular_factor(distinct, count, sums))
    squares = squared_singular_values(diagonal, above)
    wanted = squares[:components][squares[:components] > squares[0] * _NOISE ** 2]
    wanted = wanted[:count - 1]
    found = Whitening(count, sums, right @ right_vectors(diagonal, above, wanted), wanted / count,
                      float(squares.sum() / count), 0.0)
    if not len(wanted):
        return found

    def moments(x: np.ndarray) -> np.ndarray:
        y = found.project(x)
        return np.append(y.sum(0), (y.T @ y).ravel())

    total = _totals(distinct, moments, "double") / count
    mean, square = total[:len(wanted)], total[len(wanted):].reshape(len(wanted), -1)
    return found._replace(identity_error=float(np.abs(square - np.outer(mean, mean) - np.eye(len(wanted))).max()))


def whitened(vectors: DataFrame, column: str, by: Whitening | None) -> DataFrame:
    """Add ``deviation`` and ``whitened`` to every vector of whole numbers that fits the transform.

    ``whitened`` holds the coordinates on the directions, each of unit variance over the fitted
    vectors. ``deviation`` is the squared distance from the mean times the squared number of fitted
    vectors, a whole number. Nulls and vectors of another length get nulls. Columns of these two
    names are replaced.
    """
    kept = [F.col(f"`{c}`") for c in vectors.columns if c.lower() not in ("deviation", "whitened")]
    rows = vectors.select(F.struct(*kept).alias("row"), F.col(column).alias("x"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, deviation long, whitened array<double>"
    if by is None:
        return rows.select("row.*", F.lit(None).cast("long").alias("deviation"), F.lit(None).cast("array<double>").alias("whitened"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1)
            fits = x.value_lengths().fill_null(-1).to_numpy() == len(by.sums)
            found = x.filter(pa.array(fits)).flatten().to_numpy().reshape(-1, len(by.sums))
            place = pa.array(np.where(fits, np.cumsum(fits) - 1, 0), mask=~fits)
            points = by.project(found)
            ends = pa.array(np.arange(len(found) + 1) * points.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array((by.deviations(found) ** 2).sum(1)).take(place),
                 pa.ListArray.from_arrays(ends, pa.array(points.ravel())).take(place)], ["row", "deviation", "whitened"])

    return rows.mapInArrow(run, schema).select("row.*", "deviation", "whitened")
