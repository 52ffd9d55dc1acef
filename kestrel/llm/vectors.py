"""Vectors in Arrow columns as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def usable(column: pa.Array, zero: bool = True) -> tuple[np.ndarray, list[np.ndarray]]:
    """Row numbers and values of the vectors that are not null, not empty and hold finite numbers only.

    With `zero` false, vectors of length zero are left out too.
    """
    rows, vectors = [], []
    for row, vector in enumerate(column):
        if not vector.is_valid or not len(vector.values) or vector.values.null_count:
            continue
        values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
        if np.isfinite(values).all() and (zero or values.any()):
            rows.append(row)
            vectors.append(values)
    return np.array(rows, np.int64), vectors


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equally long float vectors as rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
