"""Whitening of vectors by shifted Cholesky orthogonalisation.

The centred vectors are a tall matrix A.  Each pass over them sums the small
Gram matrix of A solved by the triangular factor R so far, and the Cholesky
factor of that Gram matrix improves R, until A = QR with orthonormal Q.  A shift
of the diagonal keeps the first passes stable where the vectors nearly lie in a
subspace.  The singular values and vectors of the small R are those of A; the
covariance itself, which would square the condition, is never decomposed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

EPS = float(np.finfo(float).eps)
MAX_PASSES = 8


@dataclass(frozen=True)
class Whitening:
    """What was learnt from ``rows`` vectors.

    ``origin`` is one of the vectors and ``sums`` holds, for each dimension, the
    sum of all differences from it; both are exact where the vectors are whole
    numbers.  ``components`` are unit columns by falling ``variances``, without
    those that have none.
    """

    rows: int
    origin: np.ndarray
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.origin) - self.sums / max(1, self.rows)


def usable(vector: Column | str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    infinite = F.lit(float("inf"))
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != infinite)), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of ``part`` over all blocks of rows; None without rows.

    Each task sends one array, those meet in 64 tasks and then in one, so the
    driver gets a single array however many tasks there are.
    """

    def add(batches: Iterator[pa.RecordBatch], each: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                more = each(matrix(batch.column(0)))
                total = more if total is None else total + more
        if total is not None:
            yield pa.RecordBatch.from_pydict({"part": pa.array([total.ravel()], pa.list_(pa.float64()))})

    parts = vectors.mapInArrow(lambda batches: add(batches, part), "part array<double>")
    for tasks in (64, 1):
        parts = parts.repartition(tasks).mapInArrow(lambda batches: add(batches, lambda rows: rows.sum(axis=0)), "part array<double>")
    found = parts.first()
    return None if found is None else np.array(found["part"])


def fit_whitening(vectors: DataFrame, column: str = "vector") -> Whitening:
    """Learn means and components from all usable vectors of ``column``.

    Vectors that are null or hold null or non-finite entries don't count, nor do
    those of another length than most.  Repeated rows count each.  Without any
    vector, or where all are equal, there are no components.  The table is read
    about five times; store it first if it is costly to make.
    """
    rows = vectors.where(usable(column)).select(F.col(column).cast("array<double>").alias("v"))
    lengths = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths["size"] if lengths else 0
    if not size:
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    rows, n = rows.where(F.size("v") == size), lengths["count"]
    origin = np.array(rows.first()["v"])
    sums = summed(rows, lambda v: (v - origin).sum(axis=0))
    start = Whitening(n, origin, sums, np.zeros((size, 0)), np.zeros(0))

    factor = np.eye(size)
    for _ in range(MAX_PASSES):
        products = gram(rows, lambda v, r=factor: np.linalg.solve(r.T, start.centred(v).T).T) / n
        scale = np.linalg.norm(products, 2)
        if scale == 0:
            return start
        if np.abs(products - np.eye(size)).max() < 100 * size * EPS:
            break
        shift = 0.0 if np.linalg.eigvalsh(products)[0] > 0.01 * scale else 11 * size * (size + 1) * EPS * scale
        factor = np.linalg.cholesky(products + shift * np.eye(size)).T @ factor
    _, deviations, components = np.linalg.svd(factor)
    real = deviations > deviations[0] * size * 1e-14
    return Whitening(n, origin, sums, components[real].T, deviations[real] ** 2)


def gram(rows: DataFrame, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the products of all pairs of columns of the changed rows."""

    def products(v: np.ndarray) -> np.ndarray:
        changed = change(v)
        return changed.T @ changed

    total = summed(rows, products)
    side = round(len(total) ** 0.5)
    return total.reshape(side, side)


def whiten(vectors: DataFrame, model: Whitening, column: str = "vector", components: int | None = None) -> DataFrame:
    """``vectors`` with ``whitened``: their first ``components`` coordinates, each
    of mean 0 and variance 1 over the vectors that the model has learnt from.

    All other columns stay, as do all rows; vectors that cannot be used, or of
    another length, get null.
    """
    turn = model.components[:, :components] / np.sqrt(model.variances[:components])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = np.array(batch.column("v").is_valid())
            turned = model.centred(matrix(batch.column("v").drop_null())) @ turn if good.any() else np.zeros((0, 0))
            ends = np.append(0, np.cumsum(good * turned.shape[1]))
            out = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(turned.ravel()), mask=pa.array(~good))
            yield pa.RecordBatch.from_arrays([batch.column("row"), out], ["row", "whitened"])

    v = F.when(usable(column) & (F.size(column) == len(model.origin)), F.col(column).cast("array<double>"))
    kept = F.struct(*[vectors[f"`{c}`"] for c in vectors.columns if c != "whitened"])
    rows = vectors.select(kept.alias("row"), v.alias("v"))
    schema = StructType([rows.schema["row"], StructField("whitened", ArrayType(DoubleType()))])
    return rows.mapInArrow(project, schema).select("row.*", "whitened")


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """Largest difference between the covariance of whitened vectors and the identity."""
    rows = whitened.where(F.size(column) > 0).select(column)
    n = rows.count()
    if n == 0:
        return 0.0
    mean = summed(rows, lambda v: v.sum(axis=0)) / n
    found = gram(rows, lambda v: v - mean) / n
    return float(np.abs(found - np.eye(len(found))).max())
