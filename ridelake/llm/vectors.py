"""Embedding columns as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dimensions(vectors: DataFrame, column: str) -> int:
    """The most common number of components (0 for an empty table)."""
    row = (vectors.where(F.size(column) > 0).groupBy(F.size(column).alias("n")).count()
           .orderBy(F.desc("count"), "n").first())
    return row["n"] if row else 0


def usable_rows(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that hold a vector of ``size`` finite components, not all zero, and those vectors in double precision."""
    rows = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), size), False)
                          .to_numpy(zero_copy_only=False))
    values = pc.cast(column.take(pa.array(rows)).flatten(), pa.float64())
    matrix = values.to_numpy(zero_copy_only=False).reshape(-1, max(size, 1))  # a null becomes NaN
    good = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
    return rows[good], matrix[good]


def as_list_array(matrix: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """A row of numbers per matrix row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel(), kind))


def as_matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    """The matrix of a column whose rows all hold ``size`` numbers."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
