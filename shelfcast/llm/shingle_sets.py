"""Build word shingle sets from texts and partition them into segments (Deng, Li, Wen and Feng, 2015)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm import ragged
from shelfcast.llm.words import Words, mix64, window_hashes

# Segments per allowed shingle difference. The extra segments let a set skip probing its most frequent ones.
_SEGMENTS_PER_DIFFERENCE = 1.25


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold: a Jaccard index of at least `percent` percent over `shingle_words`-word shingles."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs at least one word, and the similarity must be 1 to 100 percent"
            )

    def holds(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def max_difference(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between a set of `size` shingles and a similar set."""
        return size * (100 - self.percent) // self.percent


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text as sorted integers. A text shorter than the shingle width is one shingle."""

    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def hashed(cls, texts: pa.StringArray, width: int) -> ShingleSets:
        """Encode shingles as hashes, which are consistent across tasks."""
        words = Words.of(pc.ascii_lower(texts))
        padded, starts, offsets = _padded_windows(words, words.hashes(), width)
        return cls(
            *ragged.distinct_per_segment(window_hashes(padded, width)[starts], offsets)
        )

    @classmethod
    def numbered(cls, texts: pa.StringArray, width: int) -> ShingleSets:
        """Dictionary-encode shingles as collision-free ids, which are only comparable within `texts`."""
        words = Words.of(pc.ascii_lower(texts))
        word_ids = words.strings().dictionary_encode().indices.to_numpy() + 1
        padded, starts, offsets = _padded_windows(words, word_ids, width)
        windows = np.column_stack([padded[starts + i] for i in range(width)])
        shingle_bytes = pa.Array.from_buffers(
            pa.binary(width * padded.itemsize),
            len(starts),
            [None, pa.py_buffer(windows)],
        )
        return cls(
            *ragged.distinct_per_segment(
                shingle_bytes.dictionary_encode().indices.to_numpy(), offsets
            )
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def __getitem__(self, text: int) -> np.ndarray:
        return self.shingles[self.offsets[text] : self.offsets[text + 1]]


@dataclass(frozen=True)
class BandAssignments:
    """Assignments of sets to size bands, where band `b` covers sizes 2^(b-1) to 2^b - 1.

    Two sets are compared in the band of the smaller one, so a set is assigned to every band that could contain a
    match no larger than itself. Within a band, it differs from any match by at most `max_difference` shingles.
    """

    text: np.ndarray
    band: np.ndarray
    max_difference: np.ndarray
    n_segments: np.ndarray

    @classmethod
    def of(cls, sizes: np.ndarray, similarity: Similarity) -> BandAssignments:
        max_band = np.frexp(sizes)[1]
        min_band = np.frexp(-(-sizes * similarity.percent // 100))[1]
        n_bands = np.where(sizes > 0, max_band - min_band + 1, 0)
        text_indices = ragged.segment_ids(n_bands)
        band = ragged.concat_ranges(min_band, n_bands)
        max_size = (1 << band) - 1
        n_segments = (
            similarity.max_difference(max_size) * _SEGMENTS_PER_DIFFERENCE
        ).astype(np.int64) + 2
        return cls(
            text_indices,
            band,
            similarity.max_difference(np.minimum(sizes[text_indices], max_size)),
            n_segments,
        )


@dataclass(frozen=True)
class Segments:
    """Shingle sets partitioned by hash into segments, once per band assignment.

    `subsets` holds one signature per segment, including empty segments. `neighbours` holds the one-deletion
    signatures: one for each of a segment's `sizes` shingles, computed with that shingle removed.
    """

    placements: BandAssignments
    placement: np.ndarray
    sizes: np.ndarray
    subsets: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray, similarity: Similarity) -> Segments:
        sets = ShingleSets.hashed(texts, similarity.shingle_words)
        assignments = BandAssignments.of(sets.sizes, similarity)
        set_sizes = sets.sizes[assignments.text]
        segment_offsets = ragged.lengths_to_offsets(assignments.n_segments)
        shingles = sets.shingles[
            ragged.concat_ranges(sets.offsets[assignments.text], set_sizes)
        ]
        # Segments are hash ranges, so a sorted set is already grouped by segment.
        local_segment_ids = (shingles >> 32).view(np.int64) * np.repeat(
            assignments.n_segments, set_sizes
        ) >> 32
        sizes = np.bincount(
            np.repeat(segment_offsets[:-1], set_sizes) + local_segment_ids,
            minlength=segment_offsets[-1],
        )
        segment_seeds = mix64(
            ragged.concat_ranges(assignments.band << 40, assignments.n_segments)
        )
        subsets = segment_seeds + ragged.segment_sums(
            shingles, ragged.lengths_to_offsets(sizes)
        )
        return cls(
            assignments,
            ragged.segment_ids(assignments.n_segments),
            sizes,
            subsets,
            np.repeat(subsets, sizes) - shingles,
        )

    @property
    def text(self) -> np.ndarray:
        return self.placements.text[self.placement]

    def allocate(self, equal_cost: np.ndarray, near_cost: np.ndarray) -> np.ndarray:
        """Return each segment's probe depth: 0 to skip, 1 for equal subsets, 2 to also allow one differing shingle.

        A set missed by a probe at depth `d` differs by at least `d` shingles in that segment, so depths that sum to
        more than `max_difference` find every match. Depths are incremented greedily, cheapest step first.
        """
        step_cost = np.column_stack(
            [equal_cost, np.maximum(equal_cost, near_cost)]
        ).ravel()
        cost_order = np.lexsort((step_cost, np.repeat(self.placement, 2)))
        step_offsets = 2 * ragged.lengths_to_offsets(self.placements.n_segments)[:-1]
        selected_steps = cost_order[
            ragged.concat_ranges(step_offsets, self.placements.max_difference + 1)
        ]
        return np.bincount(selected_steps // 2, minlength=len(self.subsets))


def _padded_windows(
    words: Words, values: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-word values with short texts zero-padded to `width`, window starts, and per-text window offsets."""
    padded_lengths = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    padded_offsets = ragged.lengths_to_offsets(padded_lengths)
    padded = np.zeros(padded_offsets[-1], values.dtype)
    padded[ragged.concat_ranges(padded_offsets[:-1], words.counts)] = values
    n_windows = np.maximum(padded_lengths - width + 1, 0)
    return (
        padded,
        ragged.concat_ranges(padded_offsets[:-1], n_windows),
        ragged.lengths_to_offsets(n_windows),
    )
