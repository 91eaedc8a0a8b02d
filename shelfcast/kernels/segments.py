"""Utilities for flat arrays split into contiguous segments, the layout Arrow uses for list columns."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def segment_starts(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment."""
    return np.cumsum(sizes) - sizes


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return the index of each element within its segment."""
    return np.arange(sizes.sum()) - np.repeat(segment_starts(sizes), sizes)


def iter_block_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Group consecutive segments into balanced blocks of up to roughly `limit` elements to bound memory usage."""
    total = max(1, sizes.sum())
    block_ids = segment_starts(sizes) * math.ceil(total / limit) // total
    bounds = [*np.flatnonzero(np.diff(block_ids, prepend=-1)), len(sizes)]
    return map(slice, bounds, bounds[1:])


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the number of elements in each list."""
    return lists.value_lengths().to_numpy().astype(np.intp)


def flatten_to_numpy(values: pa.Array) -> np.ndarray:
    """Flatten a possibly nested column into a NumPy array. Numeric nulls become NaN."""
    while pa.types.is_list(values.type):
        values = values.flatten()
    return values.to_numpy(zero_copy_only=False)


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build a list column from flat values and segment sizes."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_padded_matrix(
    lists: pa.ListArray, padding: float, width: int | None = None
) -> np.ndarray:
    """Convert a list column to a right-padded matrix with one row per list."""
    sizes = list_lengths(lists)
    matrix = np.full((len(sizes), width or sizes.max(initial=1)), padding)
    matrix[segment_ids(sizes), segment_positions(sizes)] = flatten_to_numpy(lists)
    return matrix
