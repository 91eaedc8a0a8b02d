"""Tests for vectorized word splitting, hashing and `map_texts`."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings, strategies
from pyspark.sql.functions import array, create_map, lit

from shelfcast.llm import ragged
from shelfcast.llm.frames import map_texts
from shelfcast.llm.words import Words, window_hashes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    sliding_windows,
    split_words,
)

TEXTS_STRATEGY = strategies.lists(
    strategies.text("ab \n\0é", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, strategies.integers(1, 3))
def test_window_hashes_match_iff_words_match(texts, width):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    assert words.strings().to_pylist() == [
        word for text in texts for word in split_words(text)
    ]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    windows = [
        window for text in texts for window in sliding_windows(split_words(text), width)
    ]
    hashes = window_hashes(words.hashes(), width)[words.windows(width)[0]].tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@settings(deadline=None, database=None)
@given(
    strategies.lists(
        strategies.lists(strategies.integers(0, 5), max_size=6), max_size=6
    )
)
def test_sums_and_distinct_values_per_segment(segments):
    values = np.array(sum(segments, []), np.int64)
    offsets = ragged.lengths_to_offsets([len(segment) for segment in segments])
    assert ragged.segment_sums(values, offsets).tolist() == [
        sum(segment) for segment in segments
    ]
    distinct, offsets = ragged.distinct_per_segment(values, offsets)
    assert ragged.to_list_array(distinct, np.diff(offsets)).to_pylist() == [
        sorted(set(segment)) for segment in segments
    ]


def test_map_texts_preserves_input_columns_and_replaces_conflicting_ones(spark):
    extra_columns = {
        "odd.`name": create_map(lit("k"), array(lit(1))),
        "SIZE": lit("replaced"),
    }
    docs_df = make_documents(spark, enumerate(EDGE_CASE_TEXTS)).withColumns(
        extra_columns
    )
    result_df = map_texts(
        docs_df,
        lambda texts: {"size": pc.utf8_length(texts)},
        "size long",
        docs_df.columns,
        slice_bytes=20,
    )
    assert result_df.columns == ["doc_id", "text", "odd.`name", "size"]
    assert sorted(result_df.collect()) == [
        (doc_id, text, {"k": [1]}, len(text or ""))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_word_hash_uses_every_byte_and_ignores_bytes_past_word_end():
    words = [
        "a" * prefix_len + "b" + "a" * suffix_len
        for prefix_len in range(26)
        for suffix_len in range(26)
    ]
    forward_hashes, reversed_hashes = (
        Words.of(pa.array([" ".join(ordering)])).hashes().tolist()
        for ordering in (words, words[::-1])
    )
    assert forward_hashes == reversed_hashes[::-1] and len(set(forward_hashes)) == len(
        words
    )
