"""Vector columns as numpy matrices inside Arrow tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """True where the vector is not null and has only finite components."""
    v = F.col(vector)
    return v.isNotNull() & (F.size(v) > 0) & F.forall(
        v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))


def matrix(column: pa.Array | pa.ChunkedArray, dtype: type = np.float64) -> np.ndarray:
    """A list column of equal lengths as one matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(dtype)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0), dtype)


def unit_rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of vectors, none of them zero, as rows of length 1 in double precision."""
    x = matrix(column)
    x /= np.maximum(np.abs(x).max(1, keepdims=True, initial=0), 5e-324)  # squares of extreme components stay finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def lists(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A matrix as a list column."""
    n, width = rows.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * width, pa.int32()), pa.array(rows.ravel(), kind))


def widths(rows: DataFrame, vector: str) -> list[int]:
    """The vector lengths in ascending order ([0] without rows): only vectors of one length can be compared."""
    return sorted(r.width for r in rows.select(F.size(vector).alias("width")).distinct().collect()) or [0]
