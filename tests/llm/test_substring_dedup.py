"""Tests for substring deduplication against a brute-force index of all sliding windows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from shelfcast.llm.substring_dedup import (
    _find_earlier_occurrences,
    remove_duplicate_substrings,
)
from shelfcast.llm.suffix_automaton import SuffixAutomaton
from shelfcast.llm.words import mix64
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    random_words,
    sliding_windows,
    with_conflicting_columns,
    split_words,
)

TEXT_STRATEGY = strategies.text("abc", max_size=14)


@settings(deadline=None, database=None, max_examples=300)
@given(
    strategies.lists(TEXT_STRATEGY, max_size=4),
    TEXT_STRATEGY,
    strategies.integers(0, 4),
)
def test_matching_statistics_use_only_earlier_documents(
    reference_texts, text, before_doc_id
):
    automaton = SuffixAutomaton.of(
        (doc_id, " ".join(passage).encode())
        for doc_id, passage in enumerate(reference_texts)
    )
    earlier_text = "|".join(reference_texts[:before_doc_id])
    expected = [
        max(n for n in range(end + 1) if text[end - n : end] in earlier_text)
        for end in range(1, len(text) + 1)
    ]
    assert (
        list(
            automaton.matching_statistics(
                " ".join(text).encode().split(), before_doc_id
            )
        )
        == expected
    )


def brute_force_dedup(rows, width):
    min_id_by_window = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_id_by_window |= dict.fromkeys(
            sliding_windows(split_words(text), width), doc_id
        )
    for doc_id, text in rows:
        words = split_words(text)
        windows = [] if doc_id is None else sliding_windows(words, width)
        removed_indices = {
            start + offset
            for start, window in enumerate(windows)
            if min_id_by_window[window] < doc_id
            for offset in range(width)
        }
        yield doc_id, len(words), len(removed_indices), " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )


@pytest.mark.parametrize(
    ("width", "delivery"),
    [
        (13, {}),
        (13, {"shard_words": 300, "broadcast_shards": 0}),
        (2, {"shard_words": 3000}),
    ],
)
def test_dedup_matches_brute_force(spark, width, delivery):
    source = random_words(1, 6000)
    licence = random_words(2, 60)
    texts = [
        source,
        apply_random_edits(source, 1, 80),
        source[250:263],
        source[500:512],
        source[10:700] + source[10:700],
    ]
    texts += [
        random_words(10 + seed, 7 * seed) + licence + random_words(100 + seed, seed)
        for seed in range(60)
    ]
    texts += [random_words(200 + seed, 300, vocabulary=2) for seed in range(6)]
    texts = (
        [" ".join(words) for words in texts]
        + ["\n\t".join(licence), " ".join(licence).upper()]
        + 2 * EDGE_CASE_TEXTS
    )
    rows = list(
        zip(random.Random(1).sample(range(-(10**12), 10**12), len(texts)), texts)
    )
    rows += [
        *rows[:8],
        (None, texts[0]),
        (rows[1][0], " ".join(licence + random_words(3, 20))),
    ]

    deduped_df = remove_duplicate_substrings(
        with_conflicting_columns(make_documents(spark, rows), "spans", "n_words"),
        width,
        **delivery,
    )
    assert_same_rows(deduped_df.drop("removed"), list(brute_force_dedup(rows, width)))


def test_removed_spans_are_maximal_and_computed_from_original_text(spark):
    rows = [
        (1, "a b c"),
        (2, "a b c d e"),
        (3, "x c d e y a b c d"),
        (4, "q r s q r s"),
    ]
    deduped_df = remove_duplicate_substrings(
        make_documents(spark, rows), min_words=3
    ).select("doc_id", "removed", "kept_text")
    assert sorted(deduped_df.collect()) == [
        (1, [], "a b c"),
        (2, [(0, 3)], "d e"),
        (3, [(1, 4), (5, 9)], "x y"),
        (4, [], "q r s q r s"),
    ]


def test_routing_sorts_only_candidate_duplicate_fingerprints(monkeypatch):
    keys = mix64(np.arange(5000))
    sort_sizes = []
    original_argsort = np.argsort
    keys[[40, 4000]] = keys[7]
    monkeypatch.setattr(
        np,
        "argsort",
        lambda values, **kwargs: sort_sizes.append(len(values))
        or original_argsort(values, **kwargs),
    )
    is_routed, routes = _find_earlier_occurrences(
        {"key": keys, "doc_id": np.arange(5000), "passage": np.arange(5000) % 3}
    )
    assert np.flatnonzero(is_routed).tolist() == [40, 4000] and max(sort_sizes) == 3
    assert routes.to_numpy().tolist() == [[40, 1, 7, 1], [4000, 1, 7, 1]]
