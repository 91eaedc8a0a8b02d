"""Tests for line- and document-level quality rules. All junk and boilerplate lines are synthetic."""

from __future__ import annotations

from collections import Counter

import numpy as np

from shelfcast.llm import ragged
from shelfcast.llm.quality_rules import apply_quality_rules
from shelfcast.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    sliding_windows,
    with_conflicting_columns,
    split_words,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = sliding_windows(words, 8)
    window_counts = Counter(windows)
    n_repeat_words = len(
        {
            start + offset
            for start, window in enumerate(windows)
            if window_counts[window] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def random_sentence(seed: int, n_words: int) -> str:
    return " ".join(random_words(seed, n_words)) + "."


def test_statistics_match_reference_implementation(spark):
    repeated_phrase = " ".join(random_words(1, 15))
    boundary_texts = [
        f"{repeated_phrase} {random_sentence(2, n_other)} {repeated_phrase}"
        for n_other in (69, 70)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "a\n\n \na\n \nb\r\nb\na",
        *(random_sentence(3, n) for n in (19, 20, 50_000)),
    ]
    rows = [
        *enumerate(texts),
        (None, repeated_phrase),
        (3, "one"),
        (3, repeated_phrase),
    ]
    result_df = apply_quality_rules(
        with_conflicting_columns(make_documents(spark, rows), "kept", "n_words")
    )
    assert_same_rows(
        result_df.select(*BASE_COLUMNS),
        [(doc_id, *compute_base_statistics(text)) for doc_id, text in rows],
    )
    assert result_df.where("base_failed AND kept").isEmpty()


def test_removes_failing_lines_and_rejects_heavily_filtered_documents(spark):
    article = f"{random_sentence(1, 40)}\n\n“{random_sentence(2, 40)}”"
    junk = [
        "Home | Shop | About us | Contact.",
        "Read more",
        "WOW!! BUY!! NOW!!",
        "© Example. All Rights Reserved.",
    ]
    texts = [
        article,
        "\n".join([junk[0], article, *junk[1:]]),
        "\n".join([random_sentence(3, 8), *junk]),
    ]
    clean, with_junk, mostly_junk = sorted(
        apply_quality_rules(make_documents(spark, enumerate(texts))).collect()
    )
    assert (clean.kept, clean.lost_share, clean.clean_text) == (True, 0, article)
    assert (with_junk.kept, with_junk.clean_text) == (True, article)
    assert (
        with_junk.n_navigation_lines,
        with_junk.n_punctuation_lines,
        with_junk.n_boilerplate_lines,
    ) == (1, 2, 1)
    assert (mostly_junk.base_failed, mostly_junk.kept, mostly_junk.clean_text) == (
        False,
        False,
        random_sentence(3, 8),
    )


def test_detects_long_boilerplate_lines_by_phrase_density(spark):
    # Synthetic cookie notice.
    notice = (
        "We use cookies to improve your visit and to measure our audience, and by going on you agree to our "
        "privacy policy and to the terms of use of this site."
    )
    article = f"{random_sentence(1, 80)} They argued about the privacy policy. {random_sentence(2, 80)}"
    texts = [f"{article}\n{line}" for line in (notice, " ".join([notice] * 5))]
    results = apply_quality_rules(make_documents(spark, enumerate(texts))).collect()
    assert [
        (row.n_boilerplate_lines, row.clean_text, row.lost_share > 0) for row in results
    ] == [(1, article, True)] * 2


def test_filter_decisions_agree_with_quality_labels(spark, data_dir):
    result_df = apply_quality_rules(read_table(spark, data_dir, "documents"))
    labelled = result_df.join(
        read_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    assert labelled[(labelled.quality == 1) & ~labelled.base_failed].kept.mean() > 0.99
    assert labelled[labelled.quality == 0].kept.mean() < 0.1


def test_hashes_differing_only_in_low_bits_are_not_duplicates():
    indices, group_sizes = ragged.find_duplicate_hashes(
        np.uint64([2**64 - 1, 1, 0, 2**40, 1, 2, 2**64 - 2, 1, 2**64 - 1])
    )
    assert (indices.tolist(), group_sizes.tolist()) == ([1, 4, 7, 0, 8], [3, 2])
    assert [len(part) for part in ragged.find_duplicate_hashes(np.uint64([]))] == [0, 0]
