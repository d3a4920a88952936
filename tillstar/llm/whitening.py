"""Whitening of embeddings: centred, turned to their main axes, and of unit variance.

The model is fitted to the distinct vectors, so that copies add no weight:

1. Every task sums its vectors by dimension, then, in a second pass, the products of
   their centred entries. The tasks' sums are added up in a few more tasks, and only
   theirs reach the driver. Sums of whole numbers are exact.
2. The covariance is brought to tridiagonal form by Householder reflections. Counting
   sign changes (Sturm sequences) bisects each of the greatest eigenvalues, and inverse
   iteration gives its vector, kept at right angles to those of the same cluster.
3. The axes, as large as the vectors are long, are sent to all tasks to project the rows.

Cases: vectors that are NULL or empty, hold a NULL, NaN or infinite entry, or differ in
length from most others (of equally many, the longer count), have no result; repeated
rows each have one; directions without variance are left out; an empty table, or one
with a single distinct vector, gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.words import map_arrays
from tillstar.session import ensure_checkpoint_dir

#: Eigenvalues closer than this share of the greatest belong to one cluster.
CLUSTER = 1e-3
#: Variances below this share of the greatest count as none.
NO_VARIANCE = 1e-12
_FINAL_TASKS = 8  # that add up the sums of all others
_BLOCK = 1 << 22  # entries of a block of vectors in a task


@dataclass(frozen=True)
class Whitening:
    """``vectors`` distinct vectors with ``sums`` by dimension; one column of ``axes`` per component."""

    vectors: int
    sums: np.ndarray
    variances: np.ndarray
    total_variance: float
    axes: np.ndarray

    def centre(self, values: np.ndarray) -> np.ndarray:
        """Values less the mean; for whole numbers exact up to the last division."""
        if values.dtype == self.sums.dtype == np.int64:
            return (values * self.vectors - self.sums) / self.vectors
        return values - self.sums / self.vectors

    def apply(self, values: np.ndarray) -> np.ndarray:
        return self.centre(values) @ self.axes / np.sqrt(self.variances)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, side diagonal and orthogonal ``q`` with ``matrix = q @ t @ q.T``."""
    a, q = matrix.astype(float), np.eye(len(matrix))
    for k in range(len(a) - 2):
        mirror = a[k + 1:, k].copy()
        mirror[0] += math.copysign(np.linalg.norm(mirror), mirror[0])
        if size := np.linalg.norm(mirror):
            mirror /= size
            a[k + 1:] -= 2 * np.outer(mirror, mirror @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ mirror, mirror)
            q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def count_below(diagonal: np.ndarray, side: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each bound."""
    least = np.finfo(float).tiny / np.finfo(float).eps
    pivot = diagonal[0] - bounds
    count = (pivot < 0).astype(int)
    for entry, beside in zip(diagonal[1:], side):
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        pivot = entry - bounds - beside ** 2 / pivot
        count += pivot < 0
    return count


def greatest_eigenvalues(diagonal: np.ndarray, side: np.ndarray, number: int) -> np.ndarray:
    """The greatest eigenvalues, falling, all bisected at once."""
    beside = np.abs(np.append(side, 0)) + np.abs(np.append(0, side))
    low = np.full(number, (diagonal - beside).min())
    high = np.full(number, (diagonal + beside).max())
    below = len(diagonal) - 1 - np.arange(number)  # eigenvalues less than the one sought
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        under = count_below(diagonal, side, middle) <= below
        low, high = np.where(under, middle, low), np.where(under, high, middle)


def _solve(diagonal: np.ndarray, side: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Solve a tridiagonal system by elimination with row exchanges."""
    size = len(diagonal)
    rows = np.zeros((size + 2, 3))  # each row from its diagonal entry on
    rows[:size, 0] = diagonal
    rows[:size - 1, 1] = side
    right = np.append(right, (0, 0))
    for k in range(size - 1):
        below = np.array([side[k], rows[k + 1, 0], rows[k + 1, 1]])
        if abs(below[0]) > abs(rows[k, 0]):
            rows[k], below = below, rows[k].copy()
            right[k], right[k + 1] = right[k + 1], right[k]
        factor = below[0] / rows[k, 0] if rows[k, 0] else 0.0
        rows[k + 1] = np.append((below - factor * rows[k])[1:], 0)
        right[k + 1] -= factor * right[k]
    for k in range(size - 1, -1, -1):
        pivot = rows[k, 0] if abs(rows[k, 0]) > least else least
        right[k] = (right[k] - rows[k, 1] * right[k + 1] - rows[k, 2] * right[k + 2]) / pivot
    return right[:size]


def leading_eigenvectors(matrix: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns."""
    diagonal, side, turn = tridiagonal(matrix)
    values = greatest_eigenvalues(diagonal, side, min(number, len(matrix)))
    scale = max(np.abs(diagonal).max(), np.abs(side).max(initial=0)) or 1.0
    least = np.finfo(float).eps * scale
    found: list[np.ndarray] = []
    random = np.random.default_rng(0)
    for at, value in enumerate(values):
        vector = random.normal(size=len(matrix))
        cluster = [found[i] for i in range(at) if values[i] - value <= CLUSTER * scale]
        for _ in range(4):
            vector = _solve(diagonal - value, side, vector / np.linalg.norm(vector), least)
            vector /= np.linalg.norm(vector)
            for _ in range(2):
                for other in cluster:
                    vector -= (other @ vector) * other
        found.append(vector / np.linalg.norm(vector))
    return values, turn @ np.array(found).T


def _blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches cut to a bounded size, with their last column as a matrix."""
    step = max(1, _BLOCK // length)
    for batch in batches:
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            yield part, part.column(part.num_columns - 1).flatten().to_numpy().reshape(-1, length)


def usable_vectors(vectors: DataFrame, vector_col: str) -> tuple[DataFrame, int]:
    """Rows whose vector is whole and of the commonest length, and that length."""
    column = F.col(vector_col)
    whole = vectors.where(F.size(column) > 0).where(F.forall(column, lambda entry: F.coalesce(
        F.abs(entry.cast("double")) < F.lit(math.inf), F.lit(False))))
    sizes = whole.groupBy(F.size(column).alias("length")).count()
    commonest = sizes.orderBy(F.desc("count"), F.desc("length")).first()
    length = commonest.length if commonest else 0
    return whole.where(F.size(column) == length), length


def _totals(vectors: DataFrame, length: int, kind: str,
            products: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum, over all vectors, of what ``products`` gives for a block of them."""
    def add(found: Iterator[np.ndarray]) -> Iterable[tuple]:
        total = None
        for values in found:
            total = values if total is None else total + values
        if total is not None:
            yield ([total.ravel()],)

    def add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterable[tuple]:
        return add(products(values) for _, values in _blocks(batches, length))

    def add_sums(batches: Iterator[pa.RecordBatch]) -> Iterable[tuple]:
        return add(np.array(row) for batch in batches for row in batch.column(0).to_pylist())

    # One sum per task, then one per final task.
    sums = map_arrays(vectors, vectors.columns, f"total array<{kind}>", add_blocks).repartition(_FINAL_TASKS)
    return np.sum([row.total for row in map_arrays(sums, ["total"], f"total array<{kind}>", add_sums).collect()],
                  axis=0)


def covariance(vectors: DataFrame, length: int, transform: Callable[[np.ndarray], np.ndarray],
               number: int) -> np.ndarray:
    """Mean outer product of the transformed (centred) vectors."""
    def products(values: np.ndarray) -> np.ndarray:
        done = transform(values)
        return done.T @ done

    total = _totals(vectors, length, "double", products)
    size = math.isqrt(len(total))
    return total.reshape(size, size) / number


def fit_whitening(vectors: DataFrame, vector_col: str, components: int = 16) -> tuple[Whitening | None, float]:
    """The model, and the largest error of its whitened covariance against the identity.

    ``vectors`` are usable ones of one length. Vectors of ``long`` entries are summed
    exactly. Without at least two distinct vectors there is no model.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    distinct = vectors.select(vector_col).distinct().checkpoint()
    number = distinct.count()
    if number < 2:
        return None, 0.0
    length = len(distinct.first()[0])
    exact = distinct.schema[0].dataType.elementType.typeName() == "long"
    sums = _totals(distinct, length, "long" if exact else "double", lambda values: values.sum(axis=0))
    plain = Whitening(number, sums, np.ones(length), 0.0, np.eye(length))
    spread = covariance(distinct, length, plain.centre, number)
    variances, axes = leading_eigenvectors(spread, components)
    some = variances > NO_VARIANCE * max(variances[0], 0)
    model = Whitening(number, sums, variances[some], float(np.trace(spread)), axes[:, some])
    if not some.any():
        return None, 0.0
    whitened = covariance(distinct, length, model.apply, number)
    mean = _totals(distinct, length, "double", lambda values: model.apply(values).sum(axis=0)) / number
    return model, float(np.abs(whitened - np.outer(mean, mean) - np.eye(some.sum())).max())


def whiten(vectors: DataFrame, model: Whitening, vector_col: str, *keep: str) -> DataFrame:
    """The columns to keep and the ``whitened`` vector of every (usable) row."""
    kinds = [f"`{name}` {vectors.schema[name].dataType.simpleString()}" for name in keep]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterable[tuple]:
        for batch, values in _blocks(batches, len(model.sums)):
            yield *batch.columns[:-1], list(model.apply(values))

    return map_arrays(vectors, [*keep, vector_col], ", ".join([*kinds, "whitened array<double>"]), project)
