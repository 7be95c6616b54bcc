"""Whitening embeddings: uncorrelated components of unit variance.

Spark sums the centred scatter of all vectors, a matrix as small as their
dimension allows.  Pivoted Cholesky factorises it, largest remaining variance
first, and one-sided Jacobi rotations make the factor's columns orthogonal.
Their squared lengths are then the eigenvalues and the columns, normalised,
the components; the scatter itself is never squared or rotated, which keeps
small eigenvalues accurate.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
#: Variance below this part of the largest one is rounding error.
NO_VARIANCE = 1e-13
#: Rows that are multiplied at once.
ROWS = 4096
#: Tasks that add up the matrices of all others.
ADDERS = 16


class Whitening(NamedTuple):
    """``n`` vectors' sums per dimension, and their components as columns by falling eigenvalue."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    variance: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors' whitened components."""
        return (vectors - self.mean) @ self.components / np.sqrt(self.eigenvalues)


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L with ``L @ L.T`` equal to the positive semidefinite ``matrix``.

    Each column removes the largest variance left, until only rounding error
    is; the rows of L keep the order of the matrix.
    """
    rest = matrix.copy()
    columns = []
    least = NO_VARIANCE * max(matrix.diagonal().max(initial=0.0), 0.0)
    for _ in range(len(matrix)):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot] = rest[:, pivot] = 0
        columns.append(column)
    return np.array(columns).T.reshape(len(matrix), len(columns))


def one_sided_jacobi(factor: np.ndarray) -> np.ndarray:
    """``factor`` times a rotation after which its columns are orthogonal.

    Every turn pairs all columns with another one, so that the rotations of a
    turn touch different columns and are done at once.
    """
    columns = factor.T.copy()
    size = len(columns) + len(columns) % 2
    order = np.arange(size)
    for _ in range(60):  # sweeps; convergence takes about ten
        largest = 0.0
        for _ in range(size - 1):
            a, b = order[: size // 2], order[size // 2 :][::-1]
            real = (a < len(columns)) & (b < len(columns))
            x, y = columns[a[real]], columns[b[real]]
            xx, yy, xy = ((p * q).sum(axis=1) for p, q in ((x, x), (y, y), (x, y)))
            angle = np.divide(np.abs(xy), np.sqrt(xx * yy), out=np.zeros(len(xy)), where=xx * yy > 0)
            largest = max(largest, angle.max(initial=0.0))
            turn = angle > 1e-16
            zeta = (yy - xx)[turn] / (2 * xy[turn])
            t = np.where(zeta >= 0, 1.0, -1.0) / (np.abs(zeta) + np.sqrt(1 + zeta * zeta))
            c = 1 / np.sqrt(1 + t * t)
            x, y, c, s = x[turn], y[turn], c[:, None], (c * t)[:, None]
            columns[a[real][turn]], columns[b[real][turn]] = c * x - s * y, s * x + c * y
            order = np.concatenate((order[:1], np.roll(order[1:], 1)))
        if largest <= 1e-15:
            break
    return columns.T


def _matrix(vectors: pa.ListArray, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(-1, size)


def scatter(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """The sum of the outer products of all vectors minus ``mean``, which is their mean.

    ``vectors`` has one column of equally long arrays.  Each task returns one
    matrix; a few tasks add these up, so that the driver gets as few.
    """
    size = len(mean)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                rows = _matrix(batch.column(0).slice(start, ROWS), size) - mean
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for one in batch.column(0):
                total += np.frombuffer(one.as_py()).reshape(size, size)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    totals = vectors.mapInArrow(multiply, "total binary").repartition(ADDERS, "total").mapInArrow(add, "total binary")
    return sum((np.frombuffer(row[0]).reshape(size, size) for row in totals.collect()), np.zeros((size, size)))


def fit_whitening(vectors: DataFrame, column: str, components: int = COMPONENTS) -> Whitening:
    """Mean and principal components of all arrays in ``column``.

    They must be equally long and free of NULL and non-finite numbers.  Sums
    of integers are exact.  There are fewer components than asked for if the
    vectors vary in fewer directions, and none for less than two different
    vectors.
    """
    by_place = vectors.select(F.posexplode(column).alias("place", "value")).groupBy("place").agg(F.sum("value").alias("sum"), F.count("*").alias("n"))
    rows = sorted(by_place.collect())  # one row per dimension
    n, sums = (rows[0]["n"] if rows else 0), np.array([row["sum"] for row in rows])
    if not n:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0), 0.0)
    total = scatter(vectors.select(column), sums / n)
    turned = one_sided_jacobi(pivoted_cholesky(total))
    squares = np.square(turned).sum(axis=0)
    first = np.argsort(-squares, kind="stable")
    first = first[squares[first] > NO_VARIANCE * squares.max(initial=0.0)][:components]
    return Whitening(n, sums, turned[:, first] / np.sqrt(squares[first]), squares[first] / n, float(total.trace()) / n)


def whiten(vectors: DataFrame, column: str, model: Whitening) -> DataFrame:
    """``vectors`` with ``whitened``, each row's whitened components as an array."""
    schema = vectors.select("*", F.lit(None).cast("array<double>").alias("whitened")).schema
    at = vectors.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in (batch.slice(start, ROWS) for start in range(0, len(batch), ROWS)):
                found = model.apply(_matrix(some.column(at), len(model.sums)))
                ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
                whitened = pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays([*some.columns, whitened], [*batch.schema.names, "whitened"])

    return vectors.mapInArrow(run, schema)


def identity_error(whitened: DataFrame, components: int, n: int) -> float:
    """How far the covariance of the column ``whitened`` is from the identity, at its worst entry."""
    if not components:
        return 0.0
    means = whitened.select(F.posexplode("whitened").alias("place", "value")).groupBy("place").agg(F.avg("value").alias("mean"))
    mean = np.array([row["mean"] for row in sorted(means.collect())])
    covariance = scatter(whitened.select("whitened"), mean) / n
    return float(np.abs(covariance - np.eye(components)).max())
