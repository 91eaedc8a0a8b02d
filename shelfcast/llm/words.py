"""Vectorized word splitting using UTF-8 byte offsets, and 64-bit hashing of words and sliding windows (n-grams)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm import ragged

WHITE_SPACE = b" \t\n\v\f\r"

# Lookup tables marking which bytes belong to words. Both treat all non-ASCII characters as word characters.
NOT_WHITE_SPACE = bytes(byte not in WHITE_SPACE for byte in range(256))
LETTERS_AND_DIGITS = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MULTIPLIER, _SECOND_MULTIPLIER = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts.

    Word `i` is `data[starts[i]:ends[i]]`, and text `t` contains words `offsets[t]` to `offsets[t + 1]` (exclusive).
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray, word_bytes: bytes = NOT_WHITE_SPACE) -> Words:
        joined, text_offsets = utf8_bytes(pc.binary_join_element_wise(texts, "", " "))
        data = joined.tobytes() + b" " * 8
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data.translate(word_bytes), bool), prepend=False)
        )
        starts, ends = boundaries[0::2], boundaries[1::2]
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def strings(self) -> pa.StringArray:
        boundaries = np.empty(2 * len(self.starts) + 1, np.int32)
        boundaries[0:-1:2], boundaries[1::2], boundaries[-1] = (
            self.starts,
            self.ends,
            len(self.data),
        )
        words_and_gaps = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(self.data)
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes in 8-byte blocks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hash_sums = mix64(
            uint64_view[self.starts]
            << (np.maximum(8 - lengths, 0) << 3).view(np.uint64)
        )

        # Most words fit in the first block, so only longer words need further hashing.
        long_indices = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_indices] - 1) >> 3
        block_offsets = ragged.lengths_to_offsets(n_extra_blocks)
        block_indices = ragged.concat_ranges(1, n_extra_blocks)
        blocks = uint64_view[
            np.repeat(self.starts[long_indices], n_extra_blocks) + 8 * block_indices
        ]
        blocks[block_offsets[1:] - 1] <<= (8 * (-lengths[long_indices] & 7)).view(
            np.uint64
        )
        blocks += block_indices.view(np.uint64) * _GOLDEN
        hash_sums[long_indices] += ragged.segment_sums(mix64(blocks), block_offsets)
        return mix64(hash_sums + lengths.view(np.uint64))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every `width`-word window within a text, and the window count per text."""
        n_windows = np.maximum(self.counts - width + 1, 0)
        return ragged.concat_ranges(self.offsets[:-1], n_windows), n_windows


def utf8_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their byte offsets."""
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every complete sliding window of `width` words."""
    n_windows = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:n_windows].copy()
    for offset in range(1, width):
        hashes *= _GOLDEN
        hashes += word_hashes[offset : offset + n_windows]
    return mix64(hashes)


def lookup_indices(table: pa.Array, distinct_values: pa.Array) -> np.ndarray:
    """Return the index of each distinct value in the larger `table`, or -1 if absent. Hashes only the smaller side."""
    value_indices = (
        pc.index_in(table, value_set=distinct_values).fill_null(-1).to_numpy()
    )
    table_indices = np.full(len(distinct_values), -1)
    table_indices[value_indices[value_indices >= 0]] = np.flatnonzero(
        value_indices >= 0
    )
    return table_indices
