"""Vectors in list columns, as numpy can work on them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dimension(table: DataFrame, column: str) -> int:
    """The length that most vectors have, ties to the longer one; 0 if there are none."""
    lengths = table.where(F.size(column) > 0).groupBy(F.size(column).alias("length")).count()
    found = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return found["length"] if found else 0


def usable_vectors(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and values (a float64 matrix) of the vectors with ``size`` finite entries."""
    lengths = np.nan_to_num(vectors.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    places = np.flatnonzero(lengths == size)
    entries = vectors.take(pa.array(places)).flatten().cast(pa.float64(), safe=False)
    matrix = entries.to_numpy(zero_copy_only=False).reshape(-1, size)  # nulls are NaN now
    whole = np.isfinite(matrix).all(axis=1)
    return places[whole], matrix[whole]
