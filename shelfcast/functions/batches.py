"""Conversions between Arrow list arrays and NumPy that avoid creating a Python object per element."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def to_numpy_rows(column: pa.ListArray) -> list[np.ndarray]:
    """Return one NumPy array per row, each a view into a shared buffer."""
    end_offsets = column.value_lengths().fill_null(0).to_numpy().cumsum()
    return np.split(column.flatten().to_numpy(zero_copy_only=False), end_offsets[:-1])


def from_numpy_rows(rows: Sequence[np.ndarray | None]) -> pa.ListArray:
    """Build an Arrow list array of doubles, mapping ``None`` rows to null."""
    offsets = np.cumsum(
        [0, *(0 if row is None else len(row) for row in rows)], dtype=np.int32
    )
    values = np.concatenate([np.empty(0), *(row for row in rows if row is not None)])
    return pa.ListArray.from_arrays(
        offsets, values, mask=pa.array([row is None for row in rows])
    )


def to_matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix, truncating or cycling each row to ``width`` values."""
    lengths = column.value_lengths().to_numpy()[:, None]
    start_offsets = lengths.cumsum(axis=0) - lengths
    return column.flatten().to_numpy(zero_copy_only=False)[
        start_offsets + np.arange(width) % lengths
    ]


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
