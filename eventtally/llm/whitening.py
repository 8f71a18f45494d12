"""Whitening embeddings: uncorrelated components of unit variance, from a Cholesky factor that is never multiplied out.

The tasks add up the vectors, then the products of what is left after the mean is taken off. On the resulting matrix of
dimensions by dimensions, a pivoted Cholesky factorisation gives a triangular factor, and one-sided Jacobi rotations make
that factor's columns orthogonal. The squared lengths of the columns are then the covariance's eigenvalues and their
directions its eigenvectors, small ones as exact as large ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventtally.session import checkpoint_root

_EPSILON = np.finfo(float).eps


@dataclass(frozen=True)
class Moments:
    """Number of vectors, the sum of each dimension, and the covariance with ``count`` as its divisor."""

    count: int
    sums: np.ndarray
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.count, 1)


@dataclass(frozen=True)
class Whitening:
    """Eigenvectors of the covariance as columns, by falling eigenvalue; only those that the vectors vary along."""

    moments: Moments
    eigenvalues: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the total variance."""
        return self.eigenvalues / np.trace(self.moments.covariance)


def is_usable(vector: str) -> Column:
    """Whether a vector is there and holds neither nulls nor values that are not finite; an empty one is not usable."""
    finite = F.forall(vector, lambda entry: F.coalesce(F.abs(entry.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def moments(vectors: DataFrame, column: str) -> Moments:
    """Mean and covariance of the usable vectors in ``column``, in two passes; each task passes on one row a dimension.

    Vectors of different lengths raise an error.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.where(is_usable(column)).select(F.col(column).cast("array<double>").alias("vector"))
    summed = rows.select(F.posexplode("vector").alias("dimension", "entry")).groupBy("dimension")
    sums = summed.agg(F.count("entry").alias("count"), F.sum("entry").alias("sum")).orderBy("dimension").toArrow()
    if not sums.num_rows:
        return Moments(0, np.zeros(0), np.zeros((0, 0)))
    counts, totals = sums.column("count").to_numpy(), sums.column("sum").to_numpy()
    if counts.min() < counts.max():
        raise ValueError(f"the vectors in {column} differ in length")
    mean = totals / counts[0]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = _matrix(batch.column("vector")) - mean
            scatter += centred.T @ centred
        at = np.arange(len(mean))
        columns = [np.repeat(at, len(mean)), np.tile(at, len(mean)), scatter.ravel()]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["i", "j", "product"])

    scatter = rows.mapInArrow(products, "i long, j long, product double").groupBy("i", "j").agg(F.sum("product").alias("product"))
    entries = scatter.orderBy("i", "j").toArrow().column("product").to_numpy()
    return Moments(int(counts[0]), totals, entries.reshape(len(mean), -1) / counts[0])


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor ``L`` with ``L @ L.T`` equal to the positive semidefinite ``matrix``, and as many columns as its rank.

    Each step takes the largest diagonal entry that is left. With its rows in that order the factor is triangular.
    """
    left, size = matrix.astype(float).copy(), len(matrix)
    factor, least = np.zeros((size, size)), size * _EPSILON * matrix.diagonal().max(initial=0)
    for k in range(size):
        pivot = int(np.argmax(left.diagonal()))
        if left[pivot, pivot] <= least:
            return factor[:, :k]
        factor[:, k] = left[:, pivot] / np.sqrt(left[pivot, pivot])
        left -= np.outer(factor[:, k], factor[:, k])
        left[pivot], left[:, pivot] = 0, 0
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` after one-sided Jacobi rotations of its columns, which leave ``factor @ factor.T`` as it is.

    A round rotates pairs without a column in common, and a sweep meets every pair once.
    """
    columns = factor.T.copy()
    size = len(columns) + len(columns) % 2
    columns = np.vstack([columns, np.zeros((size - len(columns), columns.shape[1]))])
    turn = True
    while turn:
        turn, order = False, np.arange(size)
        for _ in range(size - 1):
            p, q = order[: size // 2], order[size // 2 :][::-1]
            a, b = columns[p], columns[q]
            aa, bb, ab = (a * a).sum(1), (b * b).sum(1), (a * b).sum(1)
            skewed = np.abs(ab) > 4 * _EPSILON * np.sqrt(aa * bb)
            if skewed.any():
                turn = True
                ratio = (bb - aa)[skewed] / (2 * ab[skewed])
                tangent = np.where(ratio < 0, -1.0, 1.0) / (np.abs(ratio) + np.hypot(1, ratio))
                cosine = 1 / np.hypot(1, tangent)
                sine, cosine = (cosine * tangent)[:, None], cosine[:, None]
                a, b = a[skewed], b[skewed]
                columns[p[skewed]], columns[q[skewed]] = cosine * a - sine * b, sine * a + cosine * b
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
    return columns[: factor.shape[1]].T


def fit_whitening(vectors: DataFrame, column: str = "embedding") -> Whitening:
    """The whitening of all usable vectors in ``column``. Without two different vectors it has no components."""
    found = moments(vectors, column)
    rotated = orthogonal_columns(pivoted_cholesky(found.covariance))
    lengths = np.sqrt((rotated**2).sum(0))
    order = np.argsort(-lengths, kind="stable")
    return Whitening(found, lengths[order] ** 2, rotated[:, order] / lengths[order])


def whiten(vectors: DataFrame, whitening: Whitening, components: int, column: str = "embedding", output: str = "whitened") -> DataFrame:
    """The rows with usable vectors, with the first ``components`` whitened components (fewer if there are fewer).

    All columns stay. ``output``, an array of doubles, replaces a column of that name. Vectors must have as many entries
    as those of the fit.
    """
    mean = whitening.moments.mean
    scaled = whitening.components[:, :components] / np.sqrt(whitening.eigenvalues[:components])

    @F.arrow_udf("array<double>")
    def projected(part: pa.Array) -> pa.Array:
        values = (_matrix(part) - mean) @ scaled
        offsets = np.arange(len(values) + 1) * values.shape[1]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.ravel()))

    return vectors.where(is_usable(column)).withColumn(output, projected(F.col(column).cast("array<double>")))
