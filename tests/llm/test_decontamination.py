"""Test contamination detection against a brute-force comparison of every benchmark window at every position."""

from __future__ import annotations

import re

import pytest

from shelfcast.llm.decontamination import OverlapCriteria, find_contamination
from tests.builders import table
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    lower_ascii,
    random_words,
    sliding_windows,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"
QUESTION = random_words(1, 25)
BENCHMARK = [
    (2, " ".join(QUESTION)),
    (2, " ".join(QUESTION)),
    (10, ", ".join(QUESTION[5:20]).upper()),
    (11, "Two; three"),
    (12, "école"),
    (13, "?!"),
    (14, None),
    (15, "la " * 12),
    (None, " ".join(random_words(2, 10))),
    *(
        (20 + seed, " ".join(random_words(50 + seed, 14, vocabulary=2)))
        for seed in range(3)
    ),
]
TEXTS = [
    QUESTION,
    QUESTION[:9],
    QUESTION[9:],
    random_words(3, 40) + QUESTION[3:13] + random_words(4, 5) + QUESTION[3:13],
    random_words(5, 3) + random_words(2, 10),
    random_words(6, 3000, vocabulary=2),
    *(apply_random_edits(QUESTION, seed, 2) for seed in range(10)),
]
ROWS = [
    *enumerate([*map("-".join, TEXTS), *EDGE_CASE_TEXTS]),
    (0, "-".join(QUESTION)),
    (None, "two three"),
]


def normalize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force_contamination(
    text: str | None, overlap: OverlapCriteria
) -> tuple[int, list[int], list[str]]:
    words = normalize_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, normalize_words(item_text))
        for item_id, item_text in BENCHMARK
        if normalize_words(item_text)
    ):
        window_size = min(len(item_words), overlap.window_words)
        shingle_size = min(window_size, overlap.shingle_words)
        doc_shingles = sliding_windows(words, shingle_size)
        for window in set(sliding_windows(item_words, window_size)):
            window_shingles = sliding_windows(list(window), shingle_size)
            for start in range(len(words) - window_size + 1):
                n_matches = sum(
                    a == b
                    for a, b in zip(
                        window_shingles,
                        doc_shingles[start : start + len(window_shingles)],
                    )
                )
                if n_matches >= overlap.min_containment * len(window_shingles):
                    matched_positions.update(range(start, start + window_size))
                    matched_item_ids.add(item_id)
    return (
        len(words),
        sorted(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


@pytest.mark.parametrize(
    ("overlap", "limits"),
    [
        (OverlapCriteria(), {}),
        (OverlapCriteria(), {"broadcast_bytes": 150}),
        (OverlapCriteria(12, 2, 0.8), {}),
    ],
)
def test_finds_all_window_occurrences(spark, overlap, limits):
    docs = with_conflicting_columns(
        make_documents(spark, ROWS), "items", "hit_words", "item_id"
    )
    result = find_contamination(
        docs, table(spark, ITEMS_SCHEMA, BENCHMARK), overlap, **limits
    )
    assert_same_rows(
        result,
        [(doc_id, *brute_force_contamination(text, overlap)) for doc_id, text in ROWS],
    )


@pytest.mark.parametrize("items", [[], [(1, None), (2, "...")]])
def test_benchmark_without_words_produces_no_matches(spark, items):
    result = find_contamination(
        make_documents(spark, [(1, "some words"), (2, None)]),
        table(spark, ITEMS_SCHEMA, items),
    )
    assert sorted(result.collect()) == [(1, 2, [], []), (2, 0, [], [])]
