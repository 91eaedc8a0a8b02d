"""Detect benchmark contamination in documents with a prefix-filtered set similarity join (Xiao et al., 2008).

Each window of a benchmark item is a set of positional shingles. A document span that meets the containment threshold
must contain one of the window's rarest shingles (its prefix), so only prefix shingles are used as join keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    array_union,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    xxhash64,
)

from shelfcast.llm import ragged
from shelfcast.llm.frames import (
    ID_COLUMNS,
    map_texts,
    count_partitions_needed,
    broadcast_with_worker_cache,
    materialize,
    text_or_empty,
    iter_text_slices,
)
from shelfcast.llm.words import LETTERS_AND_DIGITS, Words, window_hashes
from shelfcast.operators.relational import union_all

# Approximate bytes of benchmark text per broadcast. Larger benchmarks are joined one partition at a time.
BROADCAST_BYTES = 4 << 20

_CANDIDATES_PER_BATCH = 1 << 17
_FILTER_BITS = 23
_RESULT_SCHEMA = "n_words long, hit_words array<int>, items array<string>"


@dataclass(frozen=True)
class OverlapCriteria:
    """Criteria for matching a benchmark item in a document.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. It matches a document
    span of the same length that has at least `min_containment` of its `shingle_words`-word shingles at the same
    positions. A containment of 1 requires an exact word-for-word match.
    """

    window_words: int = 10
    shingle_words: int = 3
    min_containment: float = 1.0

    def __post_init__(self) -> None:
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.min_containment <= 1
        ):
            raise ValueError(
                "windows and shingles need at least one word, and min_containment must be in (0, 1]"
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: OverlapCriteria = OverlapCriteria(),
    keep: Sequence[str] = ID_COLUMNS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Search the `text` column of `docs` for windows of the `benchmark` items (`item_id`, `text`).

    Returns one row per input row with the `keep` columns, `n_words`, `hit_words` (positions of the words covered by
    any match) and `items` (distinct ids of the matched items, sorted as strings). Words are runs of ASCII letters,
    digits and non-ASCII characters. Matching is case-insensitive for ASCII only.

    Null text has no words, and an item without words has no windows. An item with a null id contributes to
    `hit_words` but not to `items`. Each row is searched independently, regardless of its id or length. Result columns
    replace `keep` columns of the same name. An empty benchmark matches nothing, and empty input gives empty output.
    """
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    n_partitions = count_partitions_needed(
        items.agg(F.sum(octet_length("text"))).first()[0], broadcast_bytes
    )
    first_partition, *other_partitions = (
        items.filter(pmod(xxhash64("item_id", "text"), lit(n_partitions)) == i)
        for i in range(n_partitions)
    )
    if not other_partitions:
        return _join_on_rarest_shingles(docs, first_partition, criteria, keep)

    hashed_docs = docs.withColumn("_text_digest", sha2(text_or_empty(), 256))
    partition_hits = (
        _join_on_rarest_shingles(
            hashed_docs, partition, criteria, ["_text_digest"]
        ).filter(size("hit_words") > 0)
        for partition in other_partitions
    )
    other_hits = union_all(materialize(df, "hits") for df in partition_hits).groupBy(
        "_text_digest"
    )
    other_hits = other_hits.agg(
        *(
            flatten(collect_set(name)).alias(f"_more_{name}")
            for name in ("hit_words", "items")
        )
    )
    result = _join_on_rarest_shingles(
        hashed_docs, first_partition, criteria, [*keep, "_text_digest"]
    ).join(other_hits, "_text_digest", "left")
    for name in ("hit_words", "items"):
        result = result.withColumn(
            name, array_sort(array_union(name, coalesce(f"_more_{name}", name)))
        )
    return result.drop(*other_hits.columns)


def _join_on_rarest_shingles(
    docs: DataFrame, items: DataFrame, criteria: OverlapCriteria, keep: Sequence[str]
) -> DataFrame:
    """Count item shingles across `docs`, then join on the rarest. `items` must be small enough to broadcast."""
    spark = docs.sparkSession
    item_table = items.toArrow().combine_chunks()
    get_windows = broadcast_with_worker_cache(
        spark, lambda table: _ItemWindows(table, criteria), item_table
    )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(get_windows().shingles), np.int64)
        for batch in iter_text_slices(batches):
            for _, shingle_ids in (
                get_windows().occurrences(_split_words(batch["text"])).values()
            ):
                counts += np.bincount(shingle_ids, minlength=len(counts))
        yield pa.record_batch(
            {"shingle": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_shingles, "shingle long, n long"
    )
    shingle_counts = (
        partial_counts.groupBy("shingle").agg(F.sum("n").alias("n")).toArrow()
    )
    get_index = broadcast_with_worker_cache(
        spark,
        lambda counts: _PrefixIndex(get_windows(), counts, criteria),
        shingle_counts,
    )
    return map_texts(
        docs, lambda texts: get_index().search(texts), _RESULT_SCHEMA, keep
    )


def _split_words(texts: pa.StringArray) -> Words:
    return Words.of(pc.ascii_lower(texts), LETTERS_AND_DIGITS)


@dataclass(frozen=True)
class _WindowGroup:
    """Distinct windows of equal length, with their word ids, `width`-word shingles and the items containing each."""

    width: int
    words: np.ndarray
    shingles: np.ndarray
    items: np.ndarray
    item_offsets: np.ndarray


class _ItemWindows:
    """Benchmark item windows, dictionary-encoded with `vocabulary`. `shingles` holds their sorted shingle hashes."""

    def __init__(self, items: pa.Table, criteria: OverlapCriteria) -> None:
        words = _split_words(items["text"].combine_chunks())
        encoded = words.strings().dictionary_encode()
        hashes = words.hashes()
        self.item_ids = items["item_id"].to_pylist()
        self.vocabulary = encoded.dictionary
        lengths = np.minimum(words.counts, criteria.window_words)
        self.groups = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            n_windows = np.where(lengths == length, words.counts - length + 1, 0)
            starts = ragged.concat_ranges(words.offsets[:-1], n_windows)
            width = min(length, criteria.shingle_words)
            window_word_ids = encoded.indices.to_numpy()[
                starts[:, None] + np.arange(length)
            ]
            distinct_windows, first_indices, window_ids, n_items = np.unique(
                window_word_ids, True, True, True, axis=0
            )
            shingles = window_hashes(hashes, width)[
                starts[first_indices, None] + np.arange(length - width + 1)
            ]
            item_indices = ragged.segment_ids(n_windows)[np.argsort(window_ids.ravel())]
            self.groups.append(
                _WindowGroup(
                    width,
                    distinct_windows,
                    shingles,
                    item_indices,
                    ragged.lengths_to_offsets(n_items),
                )
            )
        self.shingles = np.unique(
            np.concatenate(
                [hashes[:0], *(group.shingles.ravel() for group in self.groups)]
            )
        )
        self._may_occur = np.zeros(1 << _FILTER_BITS, bool)
        self._may_occur[self.shingles >> (64 - _FILTER_BITS)] = True

    def occurrences(self, words: Words) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Return the start positions and ids of the item shingles found in `words`, keyed by shingle width."""
        hashes, matches_by_width = words.hashes(), {}
        for width in {group.width for group in self.groups}:
            starts, _ = words.windows(width)
            keys = window_hashes(hashes, width)[starts]
            candidates = np.flatnonzero(
                self._may_occur[(keys >> (64 - _FILTER_BITS)).view(np.int64)]
            )
            matched, shingle_ids = ragged.find_sorted(keys[candidates], self.shingles)
            matches_by_width[width] = starts[candidates[matched]], shingle_ids
        return matches_by_width


class _PrefixIndex:
    """Inverted index from prefix shingles to their windows and positions, built per window group."""

    def __init__(
        self, windows: _ItemWindows, counts: pa.Table, criteria: OverlapCriteria
    ) -> None:
        frequency = np.zeros(len(windows.shingles), np.int64)
        frequency[counts["shingle"].to_numpy()] = counts["n"].to_numpy()
        self._windows, self._prefixes = windows, []
        for group in windows.groups:
            shingle_ids = np.searchsorted(windows.shingles, group.shingles)
            min_matches = math.ceil(
                round(criteria.min_containment * shingle_ids.shape[1], 9)
            )
            positions = np.argsort(frequency[shingle_ids], axis=1, kind="stable")[
                :, : shingle_ids.shape[1] - min_matches + 1
            ]
            prefixes = np.take_along_axis(shingle_ids, positions, axis=1).ravel()
            order = np.argsort(prefixes)
            offsets = ragged.lengths_to_offsets(
                np.bincount(prefixes, minlength=len(frequency))
            )
            self._prefixes.append(
                _PrefixPostings(
                    group,
                    min_matches,
                    offsets,
                    order // positions.shape[1],
                    positions.ravel()[order],
                )
            )

    def search(self, texts: pa.StringArray) -> Mapping[str, Sequence]:
        words = _split_words(texts)
        occurrences = self._windows.occurrences(words)
        word_ids = (
            pc.index_in(words.strings(), self._windows.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        is_hit = np.zeros(len(word_ids), bool)
        items: list[set[str | None]] = [set() for _ in range(len(texts))]
        for postings in self._prefixes:
            group = postings.group
            for text_indices, window_ids, spans in postings.matches(
                words, word_ids, *occurrences[group.width]
            ):
                is_hit[spans] = True
                for text_index, window_id in set(
                    zip(text_indices.tolist(), window_ids.tolist())
                ):
                    item_indices = group.items[
                        group.item_offsets[window_id] : group.item_offsets[
                            window_id + 1
                        ]
                    ]
                    items[text_index].update(
                        self._windows.item_ids[item_index]
                        for item_index in item_indices.tolist()
                    )
        hit_counts = ragged.segment_sums(is_hit, words.offsets)
        positions = np.flatnonzero(is_hit) - np.repeat(words.offsets[:-1], hit_counts)
        return {
            "n_words": words.counts,
            "hit_words": ragged.to_list_array(positions.astype(np.int32), hit_counts),
            "items": [sorted(item_ids - {None}) for item_ids in items],
        }


@dataclass(frozen=True)
class _PrefixPostings:
    """Posting lists: shingle `s` is in the prefixes of `windows[offsets[s]:offsets[s + 1]]`, at positions `places`."""

    group: _WindowGroup
    needed: int
    offsets: np.ndarray
    windows: np.ndarray
    places: np.ndarray

    def matches(
        self,
        words: Words,
        word_ids: np.ndarray,
        starts: np.ndarray,
        shingle_ids: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Verify the shingle hits at `starts` and yield matches as (text indices, window ids, word positions)."""
        length = self.group.words.shape[1]
        n_postings = self.offsets[shingle_ids + 1] - self.offsets[shingle_ids]
        for batch in ragged.slice_by_weight(n_postings, _CANDIDATES_PER_BATCH):
            postings = ragged.concat_ranges(
                self.offsets[shingle_ids[batch]], n_postings[batch]
            )
            shingle_starts = np.repeat(starts[batch], n_postings[batch])
            text_indices = (
                np.searchsorted(words.offsets, shingle_starts, side="right") - 1
            )
            window_starts = shingle_starts - self.places[postings]
            # The shingle position determines the window alignment. Drop candidates that overrun either end of the text.
            in_bounds = (window_starts >= words.offsets[text_indices]) & (
                window_starts + length <= words.offsets[text_indices + 1]
            )
            text_indices = text_indices[in_bounds]
            window_ids = self.windows[postings[in_bounds]]
            spans = window_starts[in_bounds, None] + np.arange(length)
            word_matches = word_ids[spans] == self.group.words[window_ids]
            shingle_matches = np.lib.stride_tricks.sliding_window_view(
                word_matches, self.group.width, axis=1
            ).all(axis=2)
            is_match = shingle_matches.sum(axis=1) >= self.needed
            yield text_indices[is_match], window_ids[is_match], spans[is_match]
