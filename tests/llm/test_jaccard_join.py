"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import jaccard_join as join_module
from shelfcast.llm import ragged
from shelfcast.llm.components import find_connected_components
from shelfcast.llm.jaccard_join import jaccard_join, similar_groups
from shelfcast.llm.shingle_sets import Segments, Similarity
from tests.builders import table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    lower_ascii,
    random_words,
    sliding_windows,
    with_conflicting_columns,
    split_words,
)


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = split_words(lower_ascii(text))
    return frozenset(sliding_windows(words, min(width, len(words))) if words else ())


def brute_force_similar_pairs(
    shingle_sets: dict[int, frozenset], percent: int = 80
) -> dict[tuple[int, int], float]:
    sizes = {
        (a, b): (
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(sorted(shingle_sets), 2)
    }
    return {
        pair: intersection / union
        for pair, (intersection, union) in sizes.items()
        if intersection and 100 * intersection >= percent * union
    }


def components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def make_mixed_corpus() -> dict[int, str | None]:
    """Build near-duplicate clusters around the threshold and band limits, a long chain, templated texts and edge cases."""
    texts = [
        apply_random_edits(
            random_words(size, size), seed, seed % 4 * max(1, size // 80)
        )
        for size in (8, 12, 20, 35, 68, 131, 260)
        for seed in range(14)
    ]
    texts += [random_words(1, 400)[start : start + 100] for start in range(0, 300, 10)]
    texts += [random_words(2, 104)[:end] for end in (104, 84, 68, 55)]
    texts += [
        random_words(3, 100) + random_words(100 + seed, 5 + 2 * seed)
        for seed in range(25)
    ]
    texts += [random_words(200 + seed, 40, vocabulary=2) for seed in range(25)]
    texts += [
        random_words(4, 30_000),
        apply_random_edits(random_words(4, 30_000), 1, 500),
    ]
    texts = [" ".join(words) for words in texts] + 2 * EDGE_CASE_TEXTS
    return dict(
        zip(random.Random(1).sample(range(-(10**12), 10**12), len(texts)), texts)
    )


def test_groups_match_brute_force_connected_components(spark):
    texts = make_mixed_corpus()
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    expected = components(shingle_sets, brute_force_similar_pairs(shingle_sets))
    rows = [*texts.items(), *list(texts.items())[::9], (None, "one two three")]
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "n_shingles", "component_id", "anchor", "set_id"
    )
    assert sorted(similar_groups(docs_df, block_bytes=8000).collect()) == [
        (doc_id, len(shingle_sets[doc_id]), expected[doc_id])
        for doc_id in sorted(shingle_sets)
    ]


@pytest.mark.parametrize(
    "similarity", [Similarity(), Similarity(shingle_words=2, percent=45)]
)
def test_join_returns_each_similar_pair_of_distinct_sets_once(spark, similarity):
    texts = make_mixed_corpus()
    shingle_sets = {
        doc_id: shingles(text, similarity.shingle_words)
        for doc_id, text in texts.items()
    }
    min_id_by_set = {
        shingle_set: doc_id
        for doc_id, shingle_set in sorted(shingle_sets.items(), reverse=True)
        if shingle_set
    }
    members_df, edges_df = jaccard_join(
        make_documents(spark, texts.items()), similarity, block_bytes=8000
    )
    assert {row.doc_id: row.set_id for row in members_df.collect()} == {
        doc_id: min_id_by_set.get(shingle_set, doc_id)
        for doc_id, shingle_set in shingle_sets.items()
    }
    expected = brute_force_similar_pairs(
        {doc_id: shingle_set for shingle_set, doc_id in min_id_by_set.items()},
        similarity.percent,
    )
    assert sorted(edges_df.collect()) == [
        (*pair, jaccard) for pair, jaccard in sorted(expected.items())
    ]


def test_large_near_duplicate_cluster_is_connected_by_anchors_only(spark, monkeypatch):
    base_words = random_words(1, 150)
    original_verify = join_module._verify
    candidate_counts = []

    def verify_spy(candidates_df, *args, **kwargs):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args, **kwargs)

    monkeypatch.setattr(join_module, "_verify", verify_spy)
    # Most near-duplicates match only the original, which doesn't have the smallest ID. One ID has two texts.
    rows = [
        (seed, " ".join(apply_random_edits(base_words, seed, 3))) for seed in range(600)
    ] + [(700, " ".join(base_words))]
    rows += [(800, "two different texts"), (800, "under one id")]
    groups = similar_groups(make_documents(spark, rows)).collect()
    assert Counter(row.component_id for row in groups) == {
        0: 601,
        800: 1,
    } and candidate_counts == [0]


@pytest.mark.parametrize("seed", range(30))
def test_search_finds_similar_set_regardless_of_costs(seed):
    rng = np.random.default_rng(seed)
    similarity = Similarity(shingle_words=1)
    words = [f"w{number}" for number in range(5 * int(rng.integers(1, 60)))]
    n_query_only = int(rng.integers(len(words) // 5 + 1))
    pair = [words[: len(words) * 4 // 5 + n_query_only], words[n_query_only:]]
    query, candidate = (
        Segments.of(pa.array([" ".join(side)]), similarity) for side in pair
    )
    is_equal = np.isin(query.subsets, candidate.subsets)
    has_one_extra = (
        ragged.segment_sums(
            np.isin(query.neighbours, candidate.subsets),
            ragged.lengths_to_offsets(query.sizes),
        )
        > 0
    )
    differs_by_one = np.isin(query.subsets, candidate.neighbours) | has_one_extra
    depth = query.allocate(is_equal.astype(float), differs_by_one.astype(float))
    assert ((depth > 0) & is_equal | (depth > 1) & differs_by_one).any()


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(100, 164), 64)
    edges = [
        *zip(path, path[1:]),
        *((50, leaf) for leaf in range(1, 30)),
        (7, 7),
        (70, 70),
        (50, 1),
    ]
    actual = dict(
        find_connected_components(table(spark, "a long, b long", edges)).collect()
    )
    assert actual == dict.fromkeys(range(101, 164), 100) | dict.fromkeys(
        [*range(2, 30), 50], 1
    )


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError, match="percent"):
        Similarity(percent=0)
