"""Whitening of embeddings by their leading principal components.

Every task adds up its share of the centred covariance, the sums meet in a
tree, and only the matrix itself (its size is that of a vector, squared)
reaches the session. Its leading eigenvectors travel to all tasks, which
project their vectors and scale each component to variance one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelens.llm.eigen import leading_eigenpairs
from zonelens.llm.vectors import dimension, usable_vectors

COMPONENTS = 8
_LONGEST = 2.0**63


class Whitening(NamedTuple):
    n: int  # vectors it was fitted on
    sums: np.ndarray  # of each dimension; exact for whole numbers below 2^53
    variances: np.ndarray  # along the components, falling
    axes: np.ndarray  # one component per row
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """Each component's share of the total variance."""
        return [float(v / self.total_variance) if self.total_variance else 0.0 for v in self.variances]


def _added(vectors: DataFrame, column: str, size: int, measure: Callable[[np.ndarray], np.ndarray]) -> tuple[int, np.ndarray]:
    """The number of usable vectors, and ``measure`` of their matrices summed over all tasks."""

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0.0
        for batch in batches:
            _, matrix = usable_vectors(batch.column(0), size)
            n, total = n + len(matrix), total + measure(matrix)
        if n:
            yield pa.RecordBatch.from_pydict({"n": [n], "total": [total.tobytes()]})

    def add(a: tuple, b: tuple) -> tuple:
        return a[0] + b[0], a[1] + b[1]

    parts = vectors.select(column).mapInArrow(of_task, "n long, total binary").rdd
    return parts.map(lambda row: (row["n"], np.frombuffer(row["total"]))).treeAggregate((0, 0.0), add, add, depth=2)


def fit(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening of a list column from all its usable vectors.

    Vectors that are null, hold a null or non-finite entry, or have another
    length than most are left out; None if no vector is left."""
    size = dimension(vectors, column)
    n, sums = _added(vectors, column, size, lambda x: x.sum(axis=0)) if size else (0, None)
    if not n:
        return None
    mean = sums / n

    def products(matrix: np.ndarray) -> np.ndarray:
        centred = matrix - mean
        return (centred.T @ centred).ravel()

    covariance = _added(vectors, column, size, products)[1].reshape(size, size) / n
    variances, axes = leading_eigenpairs(covariance, components)
    return Whitening(n, sums, variances, axes, float(np.trace(covariance)))


def whiten(vectors: DataFrame, model: Whitening, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``key``, ``whitened`` (a list with one value per component) and
    ``deviation`` for every usable vector; repeated rows and null keys stay.

    A component without variance has null values. ``deviation`` is the squared
    distance from the mean times n squared: exact for whole numbers, null
    beyond the range of a long."""
    mean, size = model.sums / model.n, len(model.sums)
    # What rounding leaves of a variance of zero is none.
    real = model.variances > size * np.finfo(float).eps * max(model.total_variance, 0)
    scaled = (model.axes[real] / np.sqrt(model.variances[real])[:, None]).T
    whole_sums = model.sums.astype(np.int64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, matrix = usable_vectors(batch.column(1), size)
            whitened = np.full((len(matrix), len(real)), np.nan)
            whitened[:, real] = (matrix - mean) @ scaled
            fits = ((model.n * matrix - model.sums) ** 2).sum(axis=1) < _LONGEST * (1 - 1e-9)
            apart = model.n * np.where(fits[:, None], matrix, 0).astype(np.int64) - whole_sums
            ends = pa.array(np.arange(len(matrix) + 1, dtype=np.int32) * len(real))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(places)),
                    pa.ListArray.from_arrays(ends, pa.array(whitened.ravel(), from_pandas=True)),
                    pa.array((apart * apart).sum(axis=1), mask=~fits),
                ],
                names=[key, "whitened", "deviation"],
            )

    kind = vectors.schema[key].dataType.simpleString()
    return vectors.select(key, column).mapInArrow(project, f"`{key}` {kind}, whitened array<double>, deviation long")


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest absolute difference between the covariance of the
    ``whitened`` lists and the identity matrix; 0 without rows."""
    value = [F.col("whitened")[i] for i in range(components)]
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    row = whitened.select(*(F.abs(F.covar_pop(value[i], value[j]) - float(i == j)) for i, j in pairs)).first()
    return max((error for error in row if error is not None), default=0.0)
