"""Executor-side conversion between fixed-length Arrow array columns and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def to_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow list column to a matrix with one row per list, zero-copy where possible."""
    if isinstance(arrays, pa.ChunkedArray):
        arrays = arrays.combine_chunks()
    values = arrays.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(arrays), len(values) // max(len(arrays), 1))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )
