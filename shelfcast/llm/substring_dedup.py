"""Exact substring deduplication across documents, using suffix automata built from reference shards.

Only passages that are duplicated in a later document can trigger a removal, so the reference is limited to those.
N-gram hashes identify candidate passage pairs; the automata then compare the actual words to decide what to remove.

A reference with only a few shards is broadcast, and every document is matched against all of its automata. A larger
reference would not fit in memory, so each shard is instead sent only to the tasks that match its candidate passages.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched, chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    count,
    explode,
    floor,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from shelfcast.llm import ragged
from shelfcast.llm.frames import (
    ID_COLUMNS,
    select_texts_with_id,
    map_texts,
    count_partitions_needed,
    materialize,
    materialize_in,
    text_or_empty,
    iter_text_slices,
)
from shelfcast.llm.packets import Entries, Packets, take
from shelfcast.llm.suffix_automaton import SuffixAutomaton
from shelfcast.llm.words import Words, mix64, window_hashes
from shelfcast.session import create_scratch_folder, scratch_scope

SHARD_WORDS = 100_000
BROADCAST_SHARDS = 2

# Documents are split into overlapping passages, each covering this many consecutive sliding windows.
_WINDOWS_PER_PASSAGE = 256
# Number of adjacent passages assigned to the same shard, so a duplicate rarely has to be matched against two shards.
_PASSAGES_PER_GROUP = 16
# Target ratio of query words to shard words per task. Shards with more queries are replicated across several tasks.
_STREAMED_PER_SHARD = 10
_BYTES_PER_WORD = 6

_PASSAGE_KEYS = ["doc_id", "passage"]
_RESULT_SCHEMA = "n_words long, n_removed long, removed array<struct<start: long, end: long>>, kept_text string"

Span = tuple[int, int]


def remove_duplicate_substrings(
    docs: DataFrame,
    min_words: int = 13,
    keep: Sequence[str] = ID_COLUMNS,
    shard_words: int = SHARD_WORDS,
    broadcast_shards: int = BROADCAST_SHARDS,
) -> DataFrame:
    """Remove substrings of `text` with at least `min_words` words that occur in a document with a smaller `doc_id`.

    Returns one row per input row with the `keep` columns, `n_words`, `n_removed`, `removed` (spans of word positions)
    and `kept_text` (the remaining words joined by spaces). Words are split on ASCII whitespace and compared exactly,
    and matches are based on the original input. A 64-bit hash collision can hide a duplicate window, but never
    causes a false removal.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, and rows with a null
    id are excluded from matching. Result columns replace `keep` columns of the same name. Empty input produces empty
    output.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = select_texts_with_id(docs)
    spans_folder = create_scratch_folder(docs.sparkSession, "repeats")
    with scratch_scope():
        candidates = materialize(
            _find_candidate_passage_pairs(texts, min_words), "routes"
        )
        n_sources = candidates.select("source_id", "source_passage").distinct().count()
        n_shards = count_partitions_needed(
            n_sources * (_WINDOWS_PER_PASSAGE + min_words), shard_words
        )
        passage_group = floor(col("source_passage") / _PASSAGES_PER_GROUP)
        candidates = candidates.withColumn(
            "shard", pmod(xxhash64("source_id", passage_group), lit(n_shards))
        )
        sources = (
            candidates.select("source_id", "source_passage", "shard")
            .distinct()
            .toDF(*_PASSAGE_KEYS, "shard")
        )
        if n_shards <= broadcast_shards:
            return _match_documents(
                docs,
                sources.join(
                    _extract_passages(texts, sources, min_words), _PASSAGE_KEYS
                ),
                min_words,
                keep,
            )
        queries = candidates.select(*_PASSAGE_KEYS, "shard").distinct()
        passages = materialize(
            _extract_passages(texts, sources.union(queries), min_words), "passages"
        )
        spans = materialize_in(
            _match_passages(passages, sources, queries, min_words, shard_words),
            spans_folder,
        )

    def deduplicate_batch(
        texts: pa.StringArray, matched_spans: pa.ListArray
    ) -> Mapping[str, Sequence]:
        return _remove_spans(
            zip(_split(texts), (spans or [] for spans in matched_spans.to_pylist()))
        )

    join_condition = (docs["doc_id"].cast("long") == spans["doc_id"]) & (
        xxhash64(text_or_empty()) == spans["version"]
    )
    docs_with_spans = docs.join(spans, join_condition, "left").select(
        docs["*"], spans["spans"].alias("_repeated_spans")
    )
    return map_texts(
        docs_with_spans,
        deduplicate_batch,
        _RESULT_SCHEMA,
        keep,
        [text_or_empty(), col("_repeated_spans")],
    )


def _find_candidate_passage_pairs(texts: DataFrame, min_words: int) -> DataFrame:
    """For each window whose hash occurs in an earlier document, pair its passage with one matching source passage."""
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    window_packets = Packets.sized_for(
        texts.sparkSession,
        n_bytes // _BYTES_PER_WORD,
        key="u8",
        doc_id="i8",
        passage="i4",
    )
    pair_packets = Packets(
        {"doc_id": "i8", "passage": "i4", "source_id": "i8", "source_passage": "i4"},
        window_packets.n_buckets,
    )

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            words = Words.of(batch["text"])
            starts, n_windows = words.windows(min_words)
            windows = {
                "key": window_hashes(words.hashes(), min_words)[starts],
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), n_windows),
                "passage": ragged.concat_ranges(0, n_windows) // _WINDOWS_PER_PASSAGE,
            }
            # Pair up duplicates within the slice on the map side, and shuffle each window only for its earliest
            # document. The resulting pairs are shuffled under their own keys to avoid skew from hot keys.
            is_duplicate, pairs = _find_earlier_occurrences(windows)
            yield window_packets.pack(take(windows, ~is_duplicate))
            pair_keys = pd.util.hash_pandas_object(pairs, index=False).to_numpy()
            endpoints = pairs.to_numpy().reshape(-1, 2)
            yield window_packets.pack(
                {
                    "key": np.repeat(pair_keys, 2),
                    "doc_id": endpoints[:, 0],
                    "passage": endpoints[:, 1],
                }
            )

    def find_pairs(windows: Entries) -> pa.RecordBatch:
        pairs = {
            name: column.to_numpy()
            for name, column in _find_earlier_occurrences(windows)[1].items()
        }
        return pair_packets.pack(pairs, mix64(pairs["doc_id"]))

    def deduplicate_pairs(pairs: Entries) -> pa.RecordBatch:
        return pa.RecordBatch.from_pandas(
            pd.DataFrame(pairs).drop_duplicates(), preserve_index=False, nthreads=1
        )

    bucket_pairs = window_packets.reduce(
        texts.mapInArrow(hash_windows, window_packets.schema),
        find_pairs,
        pair_packets.schema,
    )
    return pair_packets.reduce(
        bucket_pairs,
        deduplicate_pairs,
        "doc_id long, passage int, source_id long, source_passage int",
    )


def _find_earlier_occurrences(windows: Entries) -> tuple[np.ndarray, pd.DataFrame]:
    """Find windows whose key also occurs in an earlier document.

    Returns a mask of those windows and the distinct passage pairs linking them to the earliest document with that key.
    """
    order, group_sizes = ragged.find_duplicate_hashes(windows["key"])
    group_starts = ragged.lengths_to_offsets(group_sizes)[:-1]
    doc_ids = windows["doc_id"][order]
    passages = windows["passage"][order]
    source_ids = np.repeat(np.minimum.reduceat(doc_ids, group_starts), group_sizes)
    is_later = doc_ids > source_ids
    source_passages = np.repeat(
        np.maximum.reduceat(np.where(is_later, 0, passages), group_starts), group_sizes
    )
    pairs = {
        "doc_id": doc_ids,
        "passage": passages,
        "source_id": source_ids,
        "source_passage": source_passages,
    }
    is_duplicate = np.zeros(len(windows["key"]), bool)
    is_duplicate[order[is_later]] = True
    return is_duplicate, pd.DataFrame(take(pairs, is_later)).drop_duplicates()


def _extract_passages(
    texts: DataFrame, passage_keys: DataFrame, min_words: int
) -> DataFrame:
    """Extract the `words` of the requested passages, once per `version` (text hash) of each document."""
    passage_ids = passage_keys.groupBy("doc_id").agg(
        collect_set("passage").alias("numbers")
    )
    versions = texts.join(passage_ids, "doc_id").withColumn("version", xxhash64("text"))

    def extract_batch(
        texts: pa.StringArray, passage_ids: pa.ListArray
    ) -> Mapping[str, Sequence]:
        def slice_passage(words: list[bytes], passage_id: int) -> tuple[int, bytes]:
            start = passage_id * _WINDOWS_PER_PASSAGE
            return passage_id, b" ".join(
                words[start : start + _WINDOWS_PER_PASSAGE + min_words - 1]
            )

        return {
            "cut": [
                [slice_passage(words, i) for i in ids]
                for words, ids in zip(_split(texts), passage_ids.to_pylist())
            ]
        }

    version_keys = ["doc_id", "version"]
    schema = "cut array<struct<passage: int, words: binary>>"
    passages = map_texts(
        versions.dropDuplicates(version_keys),
        extract_batch,
        schema,
        version_keys,
        [col("text"), col("numbers")],
    )
    return passages.select(*version_keys, inline("cut"))


def _build_automaton(shard: pa.Table) -> SuffixAutomaton:
    return SuffixAutomaton.of(
        zip(shard["doc_id"].to_pylist(), shard["words"].to_pylist())
    )


def _match_documents(
    docs: DataFrame, reference: DataFrame, min_words: int, keep: Sequence[str]
) -> DataFrame:
    """Broadcast the reference automata and deduplicate each full document against them.

    The caller must check that the reference is small enough to broadcast.
    """

    def build_serialized_automaton(shard: pa.Table) -> pa.Table:
        return pa.table({"states": [pickle.dumps(tuple(_build_automaton(shard)))]})

    automaton_rows = (
        reference.groupBy("shard")
        .applyInArrow(build_serialized_automaton, "states binary")
        .collect()
    )
    broadcast_automata = docs.sparkSession.sparkContext.broadcast(
        [bytes(row.states) for row in automaton_rows]
    )

    def deduplicate_batch(
        texts: pa.StringArray, doc_ids: pa.Int64Array
    ) -> Mapping[str, Sequence]:
        automata = [
            SuffixAutomaton(*pickle.loads(states))
            for states in broadcast_automata.value
        ]

        def match_document(
            words: list[bytes], doc_id: int | None
        ) -> tuple[list[bytes], list[Span]]:
            shards = [] if doc_id is None else automata
            return words, [
                span
                for shard in shards
                for span in shard.maximal_spans(words, doc_id, min_words)
            ]

        return _remove_spans(map(match_document, _split(texts), doc_ids.to_pylist()))

    return map_texts(
        docs,
        deduplicate_batch,
        _RESULT_SCHEMA,
        keep,
        [text_or_empty(), col("doc_id").cast("long")],
    )


def _match_passages(
    passages: DataFrame,
    sources: DataFrame,
    queries: DataFrame,
    min_words: int,
    shard_words: int,
) -> DataFrame:
    """Match query passages against their assigned shards and return `spans` per `doc_id` and `version`."""
    queries_per_task = count_partitions_needed(
        _STREAMED_PER_SHARD * shard_words, _WINDOWS_PER_PASSAGE
    )
    task_counts = materialize(
        queries.groupBy("shard").agg(
            ceil(count("*") / queries_per_task).alias("n_tasks")
        ),
        "demand",
    )
    task_ids = explode(sequence(lit(0), col("n_tasks") - 1))
    replicated_sources = (
        sources.join(task_counts, "shard")
        .withColumn("task", task_ids)
        .join(passages, _PASSAGE_KEYS)
    )
    salted_queries = queries.join(task_counts, "shard").withColumn(
        "task", pmod(xxhash64(*_PASSAGE_KEYS), "n_tasks")
    )
    task_inputs = salted_queries.join(passages, _PASSAGE_KEYS).withColumn(
        "is_source", lit(False)
    )
    task_inputs = task_inputs.unionByName(
        replicated_sources.withColumn("is_source", lit(True))
    )

    def match_group(rows: pa.Table) -> pa.Table:
        is_source = rows["is_source"].to_numpy()
        automaton = _build_automaton(rows.filter(is_source))
        matches = []
        for row in rows.filter(~is_source).to_pylist():
            offset = row["passage"] * _WINDOWS_PER_PASSAGE
            for start, end in automaton.maximal_spans(
                row["words"].split(), row["doc_id"], min_words
            ):
                matches.append(
                    (row["doc_id"], row["version"], offset + start, offset + end)
                )
        return pa.table(
            list(np.array(matches, np.int64).reshape(-1, 4).T),
            ["doc_id", "version", "start", "end"],
        )

    spans = task_inputs.groupBy("shard", "task").applyInArrow(
        match_group, "doc_id long, version long, start long, end long"
    )
    return spans.groupBy("doc_id", "version").agg(
        collect_set(array("start", "end")).alias("spans")
    )


def _split(texts: pa.StringArray) -> Iterator[list[bytes]]:
    return (text.split() for text in texts.cast(pa.binary()).to_pylist())


def _remove_spans(
    documents: Iterable[tuple[list[bytes], Iterable[Span]]],
) -> Mapping[str, Sequence]:
    result = {"n_words": [], "n_removed": [], "removed": [], "kept_text": []}
    for words, spans in documents:
        removed = _merged(spans)
        result["n_words"].append(len(words))
        result["n_removed"].append(sum(end - start for start, end in removed))
        result["removed"].append(removed)
        bounds = [0, *chain.from_iterable(removed), len(words)]
        result["kept_text"].append(
            b" ".join(
                chain.from_iterable(
                    words[start:end] for start, end in batched(bounds, 2)
                )
            )
        )
    return result


def _merged(spans: Iterable[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged
