"""Conversions between Arrow list columns and NumPy matrices, for executor-side code."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list. Nulls become NaN."""
    return (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), -1)
    )


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one list of doubles per row."""
    n_rows, n_cols = matrix.shape
    values = np.ascontiguousarray(matrix, dtype=np.float64).ravel()
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, values
    )
