"""Candidate generation for the Jaccard join: an inverted index of segment subsets and their one-deletion neighbours."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from shelfcast.llm import ragged
from shelfcast.llm.frames import count_partitions_needed, iter_text_slices
from shelfcast.llm.packets import Entries, Packets, group_entries_by_key, take
from shelfcast.llm.shingle_sets import Segments, Similarity
from shelfcast.llm.words import mix64

_BYTES_PER_BATCH = 2 << 20

# Statistics per posting list: the number of sets that have its signature as a subset and as a neighbour, and its
# anchor, the most representative set (lowest `oddness`).
_LIST_COLUMNS = {
    "n_subsets": "i8",
    "n_neighbours": "i8",
    "oddness": "u1",
    "anchor": "i8",
}


def count_unique_segments(
    texts: DataFrame, similarity: Similarity, n_shingles: int
) -> DataFrame:
    """Count the segments whose subset occurs in no other document, as `n_unique` per `doc_id` and `band`.

    Probing such a segment has zero cost and returns no candidates. A document with enough of them cannot have a
    match, so it can be pruned before building the larger neighbour index.
    """
    signature_packets = Packets.sized_for(
        texts.sparkSession, n_shingles // 2, key="u8", doc_id="i8", band="u1", alone="?"
    )
    count_packets = Packets(
        {"doc_id": "i8", "band": "u1", "n_unique": "u4"}, signature_packets.n_buckets
    )

    def emit_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            segments = Segments.of(batch["text"], similarity)
            nonempty = np.flatnonzero(segments.sizes)
            _, first_indices, counts = np.unique(
                segments.subsets[nonempty], return_index=True, return_counts=True
            )
            text_order = np.argsort(first_indices)
            distinct_indices = nonempty[first_indices[text_order]]
            yield signature_packets.pack(
                {
                    "key": segments.subsets[distinct_indices],
                    "doc_id": batch["doc_id"].to_numpy()[
                        segments.text[distinct_indices]
                    ],
                    "band": segments.placements.band[
                        segments.placement[distinct_indices]
                    ],
                    "alone": counts[text_order] == 1,
                }
            )

    def count_unique(entries: Entries) -> pa.RecordBatch:
        entries, offsets = group_entries_by_key(entries)
        singletons = offsets[:-1][np.diff(offsets) == 1]
        unique = take(entries, singletons[entries["alone"][singletons]])
        counts = _sum_unique_counts(unique["doc_id"], unique["band"], unique["alone"])
        return count_packets.pack(counts, mix64(counts["doc_id"]))

    def merge_counts(counts: Entries) -> pa.RecordBatch:
        return pa.record_batch(
            {
                name: column.astype(np.int64)
                for name, column in _sum_unique_counts(**counts).items()
            }
        )

    partial_counts = signature_packets.reduce(
        texts.mapInArrow(emit_signatures, signature_packets.schema),
        count_unique,
        count_packets.schema,
    )
    return count_packets.reduce(
        partial_counts, merge_counts, "doc_id long, band long, n_unique long"
    )


def _sum_unique_counts(
    doc_id: np.ndarray, band: np.ndarray, n_unique: np.ndarray
) -> Entries:
    counts = pa.table({"doc_id": doc_id, "band": band, "n": n_unique})
    sums = (
        counts.group_by(["doc_id", "band"], use_threads=False)
        .aggregate([("n", "sum")])
        .sort_by("doc_id")
    )
    return {
        "doc_id": sums["doc_id"].to_numpy(),
        "band": sums["band"].to_numpy(),
        "n_unique": sums["n_sum"].to_numpy(),
    }


def select_posting_lists(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Index `sets` (`doc_id`, `text`, its sizes and `oddness`) and select each set's cheapest probes with full recall.

    Returns one row per set that has a candidate, with `probes` (the posting lists to look up), `postings` (the lists
    in which other sets can find it) and `anchor` (the most representative set in the probed lists).

    Sets are processed in batches. Each batch pre-aggregates its posting lists and gets the global totals back, so
    even a hot key shared by a third of all sets shuffles only one entry per batch.
    """
    spark = sets.sparkSession
    n_shingles, n_bytes = (
        total or 0 for total in sets.agg(F.sum("n_shingles"), F.sum("n_bytes")).first()
    )
    n_batches = max(
        count_partitions_needed(n_bytes, _BYTES_PER_BATCH),
        spark.sparkContext.defaultParallelism,
    )
    partial_packets = Packets.sized_for(
        spark, 2 * n_shingles, key="u8", batch="i4", **_LIST_COLUMNS
    )
    merged_packets = Packets({"key": "u8", **_LIST_COLUMNS}, n_batches)

    def compute_partial_stats(batch: pa.Table) -> pa.Table:
        list_stats = _merge_posting_lists(
            *group_entries_by_key(
                _build_postings(
                    batch, Segments.of(batch["text"].combine_chunks(), similarity)
                )
            )
        )
        batch_ids = np.full(len(list_stats["key"]), batch["bucket"][0].as_py())
        return pa.Table.from_batches(
            [partial_packets.pack({**list_stats, "batch": batch_ids})]
        )

    def merge_stats(entries: Entries) -> pa.RecordBatch:
        entries, offsets = group_entries_by_key(entries)
        list_stats = _merge_posting_lists(entries, offsets)
        list_ids = ragged.segment_ids(np.diff(offsets))
        has_candidates = (list_stats["n_subsets"] > 0) & (
            list_stats["n_subsets"] + list_stats["n_neighbours"] > 1
        )
        selected = np.flatnonzero(has_candidates[list_ids])
        return merged_packets.pack(
            take(list_stats, list_ids[selected]), entries["batch"][selected]
        )

    def plan_batch(batch: pa.Table, totals: pa.Table) -> pa.Table:
        segments = Segments.of(batch["text"].combine_chunks(), similarity)
        return _plan_searches(
            batch["doc_id"].to_numpy(),
            segments,
            group_entries_by_key(merged_packets.unpack(totals))[0],
        )

    bucket = pmod(xxhash64("doc_id"), lit(n_batches)).cast("int")
    batches = sets.select(bucket.alias("bucket"), "doc_id", "text", "oddness")
    totals = partial_packets.reduce(
        batches.groupBy("bucket").applyInArrow(
            compute_partial_stats, partial_packets.schema
        ),
        merge_stats,
        merged_packets.schema,
    )
    with_totals = batches.groupBy("bucket").cogroup(totals.groupBy("bucket"))
    return with_totals.applyInArrow(
        plan_batch, "doc_id long, anchor long, probes array<long>, postings array<long>"
    )


def _build_postings(batch: pa.Table, segments: Segments) -> Entries:
    """Build a single-entry posting list for every subset and neighbour signature."""
    doc_indices = np.concatenate(
        [segments.text, np.repeat(segments.text, segments.sizes)]
    )
    is_subset = np.arange(len(doc_indices)) < len(segments.subsets)
    return {
        "key": np.concatenate([segments.subsets, segments.neighbours]),
        "n_subsets": is_subset,
        "n_neighbours": ~is_subset,
        "oddness": batch["oddness"].to_numpy().astype(np.uint8)[doc_indices],
        "anchor": batch["doc_id"].to_numpy()[doc_indices],
    }


def _merge_posting_lists(partial_stats: Entries, offsets: np.ndarray) -> Entries:
    """Merge the partial statistics of each posting list, with groups delimited by `offsets`."""
    counts = {
        name: ragged.segment_sums(partial_stats[name], offsets)
        for name in ("n_subsets", "n_neighbours")
    }
    return {
        "key": partial_stats["key"][offsets[:-1]],
        **counts,
        **_select_anchors(partial_stats, offsets),
    }


def _select_anchors(list_stats: Entries, offsets: np.ndarray) -> Entries:
    """Select the anchor with the lowest `oddness` in each group of posting lists, breaking ties by smallest id."""
    min_scores = np.minimum.reduceat(list_stats["oddness"], offsets[:-1])
    eligible = np.where(
        list_stats["oddness"] == np.repeat(min_scores, np.diff(offsets)),
        list_stats["anchor"],
        np.iinfo(np.int64).max,
    )
    return {
        "oddness": min_scores,
        "anchor": np.minimum.reduceat(eligible, offsets[:-1]),
    }


def _plan_searches(
    doc_ids: np.ndarray, segments: Segments, list_stats: Entries
) -> pa.Table:
    """Plan a batch's probes from the global statistics of its posting lists that yield candidates, sorted by key.

    Neighbour postings use the bitwise complement of the list's key, so that a neighbour can only match a subset.
    """
    subset_segments, subset_lists = ragged.find_sorted(
        segments.subsets, list_stats["key"]
    )
    neighbour_indices, neighbour_lists = ragged.find_sorted(
        segments.neighbours, list_stats["key"]
    )
    neighbour_segments = ragged.segment_ids(segments.sizes)[neighbour_indices]

    n_equal = list_stats["n_subsets"][subset_lists] - 1
    n_larger = list_stats["n_neighbours"][subset_lists]
    n_segments = len(segments.subsets)
    n_smaller = np.bincount(
        neighbour_segments, list_stats["n_subsets"][neighbour_lists], n_segments
    )
    depth = segments.allocate(
        np.bincount(subset_segments, n_equal, n_segments),
        np.bincount(subset_segments, n_larger, n_segments) + n_smaller,
    )

    keys = list_stats["key"].view(np.int64)
    probe_equal = (depth[subset_segments] > 0) & (n_equal > 0)
    probe_larger = (depth[subset_segments] > 1) & (n_larger > 0)
    probe_smaller = depth[neighbour_segments] > 1
    probe_docs = segments.text[
        np.concatenate(
            [
                subset_segments[probe_equal],
                subset_segments[probe_larger],
                neighbour_segments[probe_smaller],
            ]
        )
    ]
    probed_lists = np.concatenate(
        [
            subset_lists[probe_equal],
            subset_lists[probe_larger],
            neighbour_lists[probe_smaller],
        ]
    )
    probes = np.concatenate(
        [
            keys[subset_lists[probe_equal]],
            ~keys[subset_lists[probe_larger]],
            keys[neighbour_lists[probe_smaller]],
        ]
    )
    posting_docs = segments.text[np.concatenate([subset_segments, neighbour_segments])]
    postings = np.concatenate([keys[subset_lists], ~keys[neighbour_lists]])

    probe_order = np.argsort(probe_docs)
    n_probes = np.bincount(probe_docs, minlength=len(doc_ids))
    docs_with_probes = np.flatnonzero(n_probes)
    postings_by_doc = ragged.to_list_array(
        postings[np.argsort(posting_docs)],
        np.bincount(posting_docs, minlength=len(doc_ids)),
    )
    return pa.table(
        {
            "doc_id": doc_ids[docs_with_probes],
            "anchor": _select_anchors(
                take(list_stats, probed_lists[probe_order]),
                ragged.lengths_to_offsets(n_probes[docs_with_probes]),
            )["anchor"],
            "probes": ragged.to_list_array(
                probes[probe_order], n_probes[docs_with_probes]
            ),
            "postings": postings_by_doc.take(docs_with_probes),
        }
    )
