"""Tests for buffer-level conversion between Arrow list arrays and NumPy matrices."""

import numpy as np
import pyarrow as pa

from shelfcast.functions import batches


def test_to_matrix_handles_sliced_array_and_pads_short_rows_cyclically():
    column = pa.array([[9], [1, 2, 3, 4], [5], [6, 7]]).slice(1)
    assert batches.to_matrix(column, 3).tolist() == [[1, 2, 3], [5, 5, 5], [6, 7, 6]]


def test_from_matrix_is_zero_copy():
    matrix = np.arange(6.0).reshape(2, 3)
    column = batches.from_matrix(matrix)
    assert column.to_pylist() == matrix.tolist() and np.shares_memory(
        column.values.to_numpy(), matrix
    )
