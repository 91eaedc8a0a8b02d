"""Index arithmetic for ragged arrays: variable-length segments stored contiguously in one flat array."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], starts[i] + lengths[i])`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 if it is empty. The offsets must span all of `values`."""
    is_nonempty = np.diff(offsets) > 0
    totals = np.zeros(len(is_nonempty), values[:0].sum().dtype)
    totals[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=totals.dtype
    )
    return totals


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that split an array into runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def find_duplicate_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicate 64-bit hashes, grouped by hash, and the size of each group.

    `sort` is several times faster than `argsort`, so each index is packed into the low bits of its hash. Only hashes
    whose high bits collide are compared in full.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    matches_previous = np.zeros(len(hashes) + 1, bool)
    matches_previous[1:-1] = (packed[1:] ^ packed[:-1]) <= index_mask
    indices = (packed[matches_previous[:-1] | matches_previous[1:]] & index_mask).view(
        np.int64
    )
    indices = indices[np.argsort(hashes[indices], kind="stable")]
    sizes = np.diff(run_offsets(hashes[indices]))
    return indices[np.repeat(sizes > 1, sizes)], sizes[sizes > 1]


def distinct_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the values and their new offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.zeros(len(values) + 1, bool)
    is_first[run_offsets(values)] = is_first[offsets] = True
    return values[is_first[:-1]], lengths_to_offsets(
        segment_sums(is_first[:-1], offsets)
    )


def find_sorted(
    keys: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search `sorted_keys` for `keys`, returning the indices of the matches in `keys` and in `sorted_keys`."""
    positions = np.searchsorted(sorted_keys, keys)
    in_bounds = np.flatnonzero(positions < len(sorted_keys))
    matched = in_bounds[sorted_keys[positions[in_bounds]] == keys[in_bounds]]
    return matched, positions[matched]


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding the last element, is below `limit`."""
    for start, end in pairwise(
        run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist()
    ):
        yield slice(start, end)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return the raw bytes of each segment as an Arrow binary array."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )
