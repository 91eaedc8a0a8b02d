"""Tests for the GRU against a reference implementation, and the language model against counts and held-out text."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from shelfcast.llm import gru
from shelfcast.llm.language_model import fit_language_model, score_documents
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    lower_ascii,
    random_words,
    with_conflicting_columns,
    split_words,
)

TINY_NETWORK = gru.NetworkConfig(
    hidden=3, word_classes=2, class_size=3, other_classes=2
)
SMALL_NETWORK = gru.NetworkConfig(word_classes=4, class_size=8, other_classes=4)


@pytest.fixture
def parameters() -> np.ndarray:
    return np.random.default_rng(1).normal(
        size=len(TINY_NETWORK.initial_parameters(np.ones(TINY_NETWORK.n_symbols)))
    )


def reference_score(parameters: np.ndarray, document: list[int]) -> float:
    weights, state, total = TINY_NETWORK.unflatten(parameters), np.zeros(3), 0.0

    def log_softmax(layer: np.ndarray, target: int) -> float:
        logits = layer @ [*state, 1]
        return logits[target] - math.log(np.exp(logits).sum())

    for previous, symbol in zip([gru.END_SYMBOL, *document], document):
        input_proj = weights.input @ [*weights.embedding[:, previous], 1]
        hidden_proj = weights.recurrent @ state
        update, reset = np.split(1 / (1 + np.exp(-input_proj[:6] - hidden_proj[:6])), 2)
        state = update * state + (1 - update) * np.tanh(
            input_proj[6:] + reset * hidden_proj[6:]
        )
        total += log_softmax(
            weights.classes[0], symbol // 3 if symbol < 6 else symbol - 4
        )
        total += (
            log_softmax(weights.words[symbol // 3], symbol % 3) if symbol < 6 else 0
        )
    return total


def test_hidden_state_persists_across_windows_and_resets_between_documents(
    parameters, monkeypatch
):
    monkeypatch.setattr(gru, "_SCORED_AT_ONCE", 16)
    docs = [
        [*random.Random(size).choices(range(1, 8), k=size), gru.END_SYMBOL]
        for size in (3, 0, 200, 41, 41, 7)
    ]
    scores = gru.log_likelihoods(
        TINY_NETWORK,
        parameters,
        np.concatenate(docs),
        np.array([len(doc) for doc in docs]),
    )
    assert scores == pytest.approx([reference_score(parameters, doc) for doc in docs])


def test_large_weights_do_not_overflow(parameters):
    document = [3, 7, 1, gru.END_SYMBOL]
    TINY_NETWORK.unflatten(parameters).classes[:] *= 60
    (score,) = gru.log_likelihoods(
        TINY_NETWORK, parameters.astype(np.float32), np.array(document), np.array([4])
    )
    assert score == pytest.approx(reference_score(parameters, document), rel=1e-4)


@pytest.mark.parametrize(("steps", "lanes"), [(6, 4), (1, 4), (6, 1), (1, 1)])
def test_gradient_matches_finite_differences(parameters, steps, lanes):
    rng = np.random.default_rng(2)
    window = *rng.integers(TINY_NETWORK.n_symbols, size=(2, steps, lanes)), rng.normal(
        size=(3, lanes)
    )

    def compute_loss(delta: np.ndarray) -> float:
        return gru.window_gradient(TINY_NETWORK, parameters + delta, *window)[0]

    expected = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(parameters))
    ]
    assert gru.window_gradient(TINY_NETWORK, parameters, *window)[1] == pytest.approx(
        expected, abs=1e-6
    )


def tokenize(text: str | None) -> list[str | None]:
    return [*split_words(lower_ascii(text)), None]


def test_counts_are_exact_and_scores_match_for_broadcast_and_joined_words(spark):
    train_texts = [
        *EDGE_CASE_TEXTS[:8],
        *(" ".join(random_words(seed, 300, vocabulary=900)) for seed in (1, 1, 2, 3)),
    ]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *train_texts,
                " ".join(random_words(9, 5000, vocabulary=1200)),
            ]
        ),
        (3, "one"),
        (None, "w1 w2"),
    ]
    counts = Counter(token for text in train_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(math.log10((count + 0.1) / smoothed_total) for count in token_counts),
        )
        for doc_id, text in rows
        for token_counts in [[counts[token] for token in tokenize(text)]]
    ]
    model = fit_language_model(
        make_documents(spark, enumerate(train_texts)), SMALL_NETWORK, n_averagings=1
    )
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "score", "word", "n"
    )
    scores_df = score_documents(docs_df, model)
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    assert_same_rows(scores_df.drop("score"), expected)
    small_broadcast_model = type(model)(
        **vars(model) | {"frequent": model.frequent[: SMALL_NETWORK.n_word_symbols]}
    )
    assert_same_rows(score_documents(docs_df, small_broadcast_model), scores_df)


def test_untrained_network_approximates_unigram_baseline(spark):
    docs_df = make_documents(
        spark,
        [
            (seed, " ".join(random_words(seed, 500, vocabulary=300)))
            for seed in range(20)
        ],
    )
    for row in score_documents(
        docs_df, fit_language_model(docs_df, SMALL_NETWORK, n_averagings=0)
    ).collect():
        assert row.score == pytest.approx(row.base_score, rel=1e-4)


def test_network_learns_dependencies_beyond_bigrams(spark):
    def generate_words(seed: int) -> list[str]:
        """Generate four-word phrases whose first and last words share a numeric suffix."""
        numbers = random.Random(seed).choices(range(8), k=40)
        return [
            word
            for number in numbers
            for word in (f"who{number}", "went", "to", f"where{number}")
        ]

    model = fit_language_model(
        make_documents(
            spark, [(seed, " ".join(generate_words(seed))) for seed in range(3000)]
        ),
        SMALL_NETWORK,
    )
    held_out = [
        (0, " ".join(generate_words(5000))),
        (1, " ".join(random.Random(1).sample(generate_words(5000), 160))),
    ]
    ordered, shuffled = (
        score_documents(make_documents(spark, held_out), model)
        .orderBy("doc_id")
        .collect()
    )
    bigram_score = 80 * math.log10(1 / 8)
    optimal_score = 40 * math.log10(1 / 8)
    assert (
        shuffled.score
        < ordered.base_score
        < 0.75 * bigram_score
        < ordered.score
        < optimal_score
    )


def test_model_fit_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    scores = score_documents(
        make_documents(spark, [(1, "a b")]),
        fit_language_model(make_documents(spark, []), SMALL_NETWORK),
    ).first()
    assert scores[:4] == (1, 3, 0, 0) and -math.inf < scores.score < 0


@pytest.mark.filterwarnings("error")
def test_huge_weights_give_finite_scores():
    network = gru.NetworkConfig()
    parameters = 1000 * network.initial_parameters(np.ones(network.n_symbols))
    symbols = np.array([5, 70, network.n_symbols - 1, gru.END_SYMBOL])
    assert np.isfinite(
        gru.log_likelihoods(network, parameters, symbols, np.array([4]))
    ).all()
