"""Whitening of embeddings: uncorrelated components of unit variance.

Entries become whole numbers, so all sums are exact. The covariance of two dimensions
follows from variances alone: that of their sum less both their own is twice the
covariance. One pass therefore adds up squares of centred values, for every dimension and
every sum of two; the small matrix of covariances is then decomposed on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE, SHIFT = 64, 1_000_000
# Scaled entries beyond this size aren't embeddings; their squares wouldn't fit exact sums.
LARGEST = 2**24
# Components with less than this share of the variance are rounding errors.
FLAT = 1e-13
BATCH_ROWS = 4096


class Whitening(NamedTuple):
    """A fitted whitening: how many vectors it saw, their sums, and the components with their variances."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float


def usable(vector: Column) -> Column:
    """Whether a vector has entries and all of them are finite numbers of a usual size."""
    fine = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) * SCALE < LARGEST))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & fine, F.lit(False))


def _whole(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow column as rows of whole numbers."""
    flat = np.asarray(column.flatten(), np.float64)
    return np.floor(SCALE * flat).astype(np.int64).reshape(len(column), -1) + SHIFT


def _summed(vectors: DataFrame, per_batch, width: int) -> list[int]:
    """Add up ``width`` whole numbers that ``per_batch`` makes of each batch of vectors, exactly."""

    def rows_of(total: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(total)], ["place", "part"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                total = total + per_batch(_whole(batch.column(0).slice(start, BATCH_ROWS)))
                # A batch of the largest entries adds less than 2 ** 62.
                if np.abs(total).max() >= 2**61:
                    yield rows_of(total)
                    total = np.zeros(width, np.int64)
        yield rows_of(total)

    parts = vectors.mapInArrow(run, "place long, part long")
    # A part fits a long; the sum over all tasks may not.
    rows = parts.groupBy("place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect()
    return [int(total) for _, total in sorted(map(tuple, rows))]


def covariance(vectors: DataFrame, dimensions: int, n: int, sums: list[int]) -> np.ndarray:
    """Exact covariances, with divisor ``n``, of vectors given as the only column."""
    centre = np.array([s // n for s in sums])
    left, right = np.triu_indices(dimensions, 1)

    def squares(x: np.ndarray) -> np.ndarray:
        x = x - centre
        pairs = [np.square(x[:, i : i + 1] + x[:, i + 1 :]).sum(axis=0) for i in range(dimensions - 1)]
        return np.concatenate([np.square(x).sum(axis=0), *pairs])

    found = _summed(vectors, squares, dimensions + len(left))
    # The centre is the mean rounded down; what it lacks is taken off the sums of squares.
    rest = [s - n * int(c) for s, c in zip(sums, centre, strict=True)]
    own = [n * square - r * r for square, r in zip(found, rest)]
    out = np.diag([float(Fraction(v, n * n)) for v in own])
    for i, j, square in zip(left, right, found[dimensions:], strict=True):
        both = n * square - (rest[i] + rest[j]) ** 2
        out[i, j] = out[j, i] = float(Fraction(both - own[i] - own[j], 2 * n * n))
    return out


def fit(vectors: DataFrame, column: str = "embedding", components: int = 32) -> Whitening | None:
    """Learn the whitening of all usable vectors; None if there are none.

    The driver receives one number per pair of dimensions, whatever the number of vectors.
    Vectors must have equal lengths. Dimensions that don't vary lead to fewer components.
    """
    rows = vectors.where(usable(F.col(column))).select(column)
    n, shortest, dimensions = rows.agg(F.count(F.lit(1)), F.min(F.size(column)), F.max(F.size(column))).first()
    if not n:
        return None
    if shortest != dimensions:
        raise ValueError(f"vectors have from {shortest} to {dimensions} entries")
    sums = _summed(rows, lambda x: x.sum(axis=0), dimensions)
    matrix = covariance(rows, dimensions, n, sums)
    variances, axes = np.linalg.eigh(matrix)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > FLAT * max(np.trace(matrix), 1e-300)]
    return Whitening(n, np.array(sums, object), axes[:, order], variances[order], float(np.trace(matrix)))


def whiten(vectors: DataFrame, model: Whitening, id_col: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Project every usable vector on the components, each scaled to unit variance.

    Returns the id column, ``whitened`` (an array by component) and ``deviation``: the squared
    distance from the mean, times ``n`` squared, exact. Rows without a usable vector are left
    out; repeated rows stay repeated.
    """
    n, centre = model.n, np.array([s // model.n for s in model.sums], np.int64)
    rest = np.array([s - model.n * int(c) for s, c in zip(model.sums, centre)], np.int64)
    scaled = model.axes / np.sqrt(model.variances)
    own = int((rest.astype(object) ** 2).sum())
    kind = vectors.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                x = _whole(part.column(1)) - centre
                found = (x - rest / n) @ scaled
                starts = pa.array(np.arange(len(x) + 1, dtype=np.int32) * found.shape[1])
                lists = pa.ListArray.from_arrays(starts, pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), lists, pa.array(np.square(x).sum(axis=1)), pa.array(x @ rest)],
                    [id_col, "whitened", "squares", "products"],
                )

    rows = vectors.where(usable(F.col(column))).select(id_col, column)
    found = rows.mapInArrow(run, f"`{id_col}` {kind}, whitened array<double>, squares long, products long")
    whole = [F.lit(v).cast("decimal(38,0)") for v in (str(n * n), str(2 * n), str(own))]
    deviation = whole[0] * F.col("squares") - whole[1] * F.col("products") + whole[2]
    return found.select(id_col, "whitened", deviation.cast("decimal(38,0)").alias("deviation"))


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of whitened vectors is from the identity: the largest absolute entry of the difference."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((components, components))
        rows = 0
        for batch in batches:
            found = np.asarray(batch.column(0).flatten()).reshape(batch.num_rows, -1)
            total += found.T @ found
            rows += len(found)
        places = pa.array(np.arange(components * components))
        yield pa.RecordBatch.from_arrays([places, pa.array(total.ravel()), pa.array(np.full(total.size, rows))], ["place", "part", "n"])

    # Whitened vectors are centred already.
    parts = whitened.select("whitened").mapInArrow(run, "place long, part double, n long")
    means = parts.groupBy("place").agg((F.sum("part") / F.sum("n")).alias("value"))
    one = F.when(F.col("place") % (components + 1) == 0, 1.0).otherwise(0.0)
    return means.agg(F.max(F.abs(F.col("value") - one))).first()[0]
