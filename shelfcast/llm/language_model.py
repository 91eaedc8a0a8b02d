"""Train a gated recurrent (GRU) language model on a full corpus and score full documents with it.

Text is split on ASCII whitespace, A-Z are lowercased, and each document gets an end token. The network predicts the
most frequent words individually. For any other word it predicts a class derived from the word's prefix, and the
word's corpus count gives its share of that class. Every word therefore has a probability, even an unseen one.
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
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    xxhash64,
)

from shelfcast.llm import gru, ragged
from shelfcast.llm.frames import (
    ID_COLUMNS,
    SLICE_BYTES,
    map_texts,
    broadcast_with_worker_cache,
    materialize,
    text_or_empty,
    iter_text_slices,
)
from shelfcast.llm.words import Words, lookup_indices

# Additive smoothing, applied to every word count and to one unknown word.
SMOOTHING = 0.1
# Maximum number of word counts to broadcast. Counts for rarer words are looked up with a join.
BROADCAST_WORDS = 1 << 19

_MAX_BROADCAST_WORD_LENGTH = 64
_END_TOKEN = ""
# Larger slices let the network process many documents in parallel.
_SLICE_BYTES = 2 * SLICE_BYTES
_PARTIAL_SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double, _rare_words array<string>"


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the word counts of its training corpus.

    `counts` has every `word` with its count `n`. `frequent` is the most frequent subset, with the end token first.
    `class_masses` holds the smoothed total count per class of the words that the network doesn't predict individually.
    """

    network: gru.NetworkConfig
    parameters: np.ndarray
    counts: DataFrame
    frequent: pa.Table
    class_masses: np.ndarray
    n_tokens: int
    n_distinct: int


def fit_language_model(
    docs: DataFrame,
    network: gru.NetworkConfig = gru.NetworkConfig(),
    n_averagings: int = 3,
    broadcast_words: int = BROADCAST_WORDS,
) -> LanguageModel:
    """Count the tokens of every `text` and train the network on them for one epoch.

    The epoch is split into `n_averagings` rounds. In each, every task trains a replica on its own documents, and the
    replicas are averaged, weighted by token count. The parameters thus depend slightly on partitioning; counts don't.

    A null text is treated as empty and has only the end token. Duplicate rows all count, and other columns are ignored.
    Empty input gives a model in which every token is unknown.
    """
    texts = docs.select(text_or_empty().alias("text"))
    counts = materialize(_count_tokens(texts, network), "word-counts")
    frequent = _select_frequent_words(
        counts, max(broadcast_words, network.n_word_symbols)
    )

    n_tokens, n_distinct = np.zeros((2, network.other_classes), np.int64)
    for class_id, token_count, distinct_count in (
        counts.groupBy("class").agg(F.sum("n"), count("*")).collect()
    ):
        n_tokens[class_id], n_distinct[class_id] = token_count, distinct_count
    vocab = frequent[: network.n_word_symbols]
    vocab_counts = vocab["n"].to_numpy()
    vocab_masses = np.bincount(
        vocab["class"].to_numpy(),
        vocab_counts + SMOOTHING * (vocab_counts > 0),
        network.other_classes,
    )
    class_masses = n_tokens + SMOOTHING * (n_distinct + 1) - vocab_masses

    word_masses = np.pad(
        vocab_counts + SMOOTHING, (0, network.n_word_symbols - len(vocab))
    )
    parameters = network.initial_parameters(np.concatenate([word_masses, class_masses]))
    for shard_id in range(n_averagings):
        shard = texts.filter(pmod(xxhash64("text"), lit(n_averagings)) == shard_id)
        parameters = _train_and_average(
            shard, network, parameters, vocab["word"].combine_chunks()
        )
    totals = int(n_tokens.sum()), int(n_distinct.sum())
    return LanguageModel(network, parameters, counts, frequent, class_masses, *totals)


def score_documents(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Compute the log10 probability of each full `text`.

    Returns for each row the columns in `keep`, `n_tokens`, `n_known` (tokens seen in training), `base_score` under
    a smoothed unigram model, and the network's `score`.

    A null text is treated as empty and has only the end token. Rows are scored independently, regardless of id or
    length. Output columns replace `keep` columns of the same name. Empty input gives empty output.
    """
    network = model.network
    base_mass = model.n_tokens + SMOOTHING * (model.n_distinct + 1)
    model_data = (
        model.parameters,
        model.frequent.select(["word", "n"]),
        model.class_masses,
    )
    get_scorer = broadcast_with_worker_cache(
        docs.sparkSession, lambda data: _Scorer(network, base_mass, *data), model_data
    )
    partial_scores = map_texts(
        docs,
        lambda texts: get_scorer().score(texts),
        _PARTIAL_SCORES_SCHEMA,
        keep,
        slice_bytes=_SLICE_BYTES,
    )
    partial_scores = materialize(
        partial_scores.withColumn("_row", monotonically_increasing_id()),
        "partial-scores",
    )

    # Rare words were scored as unknown. Correct the scores for those that were seen in training.
    rare_counts = partial_scores.select(
        "_row", explode("_rare_words").alias("word")
    ).join(model.counts, "word")
    correction = F.sum(log10(1 + col("n") / SMOOTHING))
    corrections = rare_counts.groupBy("_row").agg(
        count("*").alias("_n_seen"), correction.alias("_gain")
    )
    scores = partial_scores.join(corrections, "_row", "left").fillna(
        0, ["_n_seen", "_gain"]
    )
    correction_columns = {"n_known": "_n_seen", "base_score": "_gain", "score": "_gain"}
    scores = scores.withColumns(
        {name: col(name) + col(delta) for name, delta in correction_columns.items()}
    )
    return scores.drop("_rare_words", *corrections.columns)


def _tokenize(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Return the distinct tokens (end token first), each token's index into them, and the token count per text."""
    words = Words.of(pc.ascii_lower(texts))
    encoded = words.strings().dictionary_encode()
    tokens = np.insert(encoded.indices.to_numpy() + 1, words.offsets[1:], 0)
    return (
        pa.concat_arrays([pa.array([_END_TOKEN]), encoded.dictionary]),
        tokens,
        words.counts + 1,
    )


def _assign_word_classes(
    words: pa.StringArray, network: gru.NetworkConfig
) -> np.ndarray:
    """Assign each word a class by hashing its first two characters."""
    prefixes = pc.utf8_slice_codeunits(words, 0, 2).dictionary_encode()
    distinct_prefixes = Words.of(prefixes.dictionary)
    classes = (
        ragged.segment_sums(distinct_prefixes.hashes(), distinct_prefixes.offsets)
        % network.other_classes
    )
    return classes.astype(np.int32)[prefixes.indices.to_numpy()]


def _encode_symbols(
    words: pa.StringArray, ranks: np.ndarray, network: gru.NetworkConfig
) -> np.ndarray:
    """Map words to the network's symbol ids, given their frequency ranks (-1 for unknown words)."""
    in_vocab = (ranks >= 0) & (ranks < network.n_word_symbols)
    return np.where(
        in_vocab, ranks, network.n_word_symbols + _assign_word_classes(words, network)
    )


def _count_tokens(texts: DataFrame, network: gru.NetworkConfig) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, limit=_SLICE_BYTES):
            words, tokens, _ = _tokenize(batch["text"])
            yield pa.record_batch(
                {
                    "word": words,
                    "class": _assign_word_classes(words, network),
                    "n": np.bincount(tokens),
                }
            )

    slice_counts = texts.mapInArrow(count_partition, "word string, class int, n long")
    return slice_counts.groupBy("word", "class").agg(F.sum("n").alias("n"))


def _select_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return the end token followed by fewer than `limit` words in descending order of count.

    The count threshold comes from a histogram with logarithmic bins, so the full vocabulary is never sorted.
    """
    count_bin = floor(8 * log2("n"))
    words = counts.filter(octet_length("word").between(1, _MAX_BROADCAST_WORD_LENGTH))
    min_bin, n_words = math.inf, 0
    for bin_id, bin_size in sorted(
        words.groupBy(count_bin).count().collect(), reverse=True
    ):
        if (n_words := n_words + bin_size) < limit:
            min_bin = bin_id
    top_words = (
        words.filter(count_bin >= min_bin)
        .toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])
    )
    end_token_rows = [
        row.asDict() for row in counts.filter(col("word") == _END_TOKEN).collect()
    ]
    end_token_table = pa.Table.from_pylist(
        end_token_rows or [{"word": _END_TOKEN, "class": 0, "n": 0}], top_words.schema
    )
    return pa.concat_tables([end_token_table, top_words]).combine_chunks()


def _train_and_average(
    texts: DataFrame,
    network: gru.NetworkConfig,
    parameters: np.ndarray,
    vocab: pa.StringArray,
) -> np.ndarray:
    """Train one replica per partition, starting from `parameters`, and average them weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = gru.Trainer(network, parameters)
        n_tokens = 0
        for batch in iter_text_slices(batches, limit=_SLICE_BYTES):
            words, tokens, _ = _tokenize(batch["text"])
            trainer.learn(
                _encode_symbols(words, lookup_indices(vocab, words), network)[tokens]
            )
            n_tokens += len(tokens)
        if n_tokens:
            values = ragged.to_list_array(trainer.parameters, [len(parameters)])
            yield pa.record_batch({"weight": [float(n_tokens)], "values": values})

    replicas = texts.mapInArrow(
        train_partition, "weight double, values array<float>"
    ).select("weight", posexplode("values"))
    means = (
        replicas.groupBy("pos")
        .agg(F.sum(col("col") * col("weight")) / F.sum("weight"))
        .toArrow()
    )
    averaged = parameters.copy()
    averaged[means[0].to_numpy()] = means[1].to_numpy()
    return averaged


@dataclass(frozen=True)
class _Scorer:
    """Scores texts, treating words outside `frequent` as unknown and returning them for later correction."""

    network: gru.NetworkConfig
    base_mass: float
    parameters: np.ndarray
    frequent: pa.Table
    class_masses: np.ndarray

    def score(self, texts: pa.StringArray) -> Mapping[str, Sequence]:
        words, tokens, lengths = _tokenize(texts)
        offsets = ragged.lengths_to_offsets(lengths)
        ranks = lookup_indices(self.frequent["word"], words)
        symbols = _encode_symbols(words, ranks, self.network)
        counts = np.where(ranks >= 0, self.frequent["n"].to_numpy()[ranks], 0)

        class_ids = symbols - self.network.n_word_symbols
        in_class_log_probs = np.log10(
            (counts + SMOOTHING) / self.class_masses[np.maximum(class_ids, 0)]
        ) * (class_ids >= 0)
        network_log_probs = gru.log_likelihoods(
            self.network, self.parameters, symbols[tokens], lengths
        ) / math.log(10)
        is_rare = (ranks < 0)[tokens]
        return {
            "n_tokens": lengths,
            "n_known": ragged.segment_sums((counts > 0)[tokens], offsets),
            "base_score": ragged.segment_sums(
                np.log10((counts + SMOOTHING) / self.base_mass)[tokens], offsets
            ),
            "score": network_log_probs
            + ragged.segment_sums(in_class_log_probs[tokens], offsets),
            "_rare_words": ragged.to_list_array(
                words.take(tokens[is_rare]), ragged.segment_sums(is_rare, offsets)
            ),
        }
