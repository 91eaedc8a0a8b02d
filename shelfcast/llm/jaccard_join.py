"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Shingles are hashed into segments by size band. By the pigeonhole principle, similar sets differ by at most one shingle
in one of the probed segments, and each set picks the search with the shortest posting lists (`segment_index`).
Candidates are then verified against their actual words.

Documents with identical sets are deduplicated first. Sets that share an anchor form a cluster (the `home` column), and
candidates are pairs of clusters rather than of sets, so no posting list is ever expanded into all its pairs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfcast.llm import ragged
from shelfcast.llm.components import find_connected_components
from shelfcast.llm.frames import (
    SLICE_BYTES,
    broadcast_if_small,
    select_texts_with_id,
    map_texts,
    materialize,
    materialize_in,
)
from shelfcast.llm.segment_index import select_posting_lists, count_unique_segments
from shelfcast.llm.shingle_sets import BandAssignments, ShingleSets, Similarity
from shelfcast.session import create_scratch_folder, scratch_scope

# A task verifies one block against a batch of other blocks. Each side holds about this much text. Every text counts
# as at least `_MIN_TEXT_BYTES`, which also bounds the number of sets.
BLOCK_BYTES = 512 << 10
_MIN_TEXT_BYTES = 1 << 10

_CLUSTER_KEYS = ("anchor", "anchored")
_PROFILE_SCHEMA = "n_shingles long, digest binary, bands array<struct<band: long, max_difference: long>>"


class JaccardJoinResult(NamedTuple):
    """`members` maps each `doc_id` to its `n_shingles` and `set_id`, the smallest id with the same shingle set.

    `links` has one row per pair of similar sets: `set_id`, a greater `other_id`, and their `jaccard` index.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = BLOCK_BYTES,
) -> JaccardJoinResult:
    """Find all similar pairs of distinct sets; n near duplicates yield about n². See `similar_groups` for input handling."""
    members, sets, searches = _search_candidates(docs, similarity)
    clusters = searches.select("doc_id", "anchor", lit(False).alias("anchored"))
    links = _verify(
        _build_comparison_batches(sets, searches, clusters, block_bytes),
        similarity,
        skip_connected=False,
    )
    return JaccardJoinResult(members.select("doc_id", "n_shingles", "set_id"), links)


def similar_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each `doc_id` with its `n_shingles` and `component_id`, the smallest id in its connected component.

    The components match those of `jaccard_join`, but already connected pairs are not verified. Every set is
    compared with its anchor first, which connects a group of near duplicates with one comparison per set.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text shorter than a shingle counts as one shingle.
    A null or blank text has an empty set and matches nothing. Rows with a null `doc_id` are dropped. Rows that share
    a `doc_id` are deduplicated, keeping the text with the greatest hash. Texts are never truncated, other
    columns are ignored, and empty input gives empty output.
    """
    result_folder = create_scratch_folder(docs.sparkSession, "similar-groups")
    with scratch_scope():
        members, sets, searches = _search_candidates(docs, similarity)
        clusters = materialize(
            _assign_anchor_clusters(sets, searches, similarity), "homes"
        )
        verified_links = _verify(
            _build_comparison_batches(sets, searches, clusters, block_bytes),
            similarity,
            skip_connected=True,
        )
        links = verified_links.select("set_id", "other_id").union(
            clusters.filter("anchored").select("doc_id", "anchor")
        )
        with_components = members.join(
            find_connected_components(links), col("set_id") == col("node"), "left"
        )
        component_id = coalesce("component", "set_id").alias("component_id")
        return materialize_in(
            with_components.select("doc_id", "n_shingles", component_id), result_folder
        )


def _search_candidates(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the members of all sets, one text per set that may have a match, and those candidates' index searches."""
    texts = select_texts_with_id(docs)
    versions = texts.withColumn("version", xxhash64("text"))
    members = _group_identical_sets(versions, similarity)
    unique_counts = count_unique_segments(
        texts, similarity, members.agg(F.sum("n_shingles")).first()[0] or 0
    )

    set_bands = members.filter("doc_id = set_id").select(
        "doc_id", "version", "n_shingles", "n_rows", inline("bands")
    )
    # Unique segments are counted per id, so the count can't be used when an id has several rows.
    n_unique = coalesce(when(col("n_rows") == 1, col("n_unique")), lit(0))
    candidate_bands = set_bands.join(unique_counts, ["doc_id", "band"], "left").filter(
        n_unique <= col("max_difference")
    )
    uniqueness = F.min(ceil(255 * n_unique / (col("max_difference") + 1))).alias(
        "oddness"
    )
    candidates = materialize(
        candidate_bands.groupBy("doc_id", "version", "n_shingles").agg(uniqueness),
        "undecided",
    )

    sets = versions.join(
        broadcast_if_small(candidates), ["doc_id", "version"]
    ).dropDuplicates(["doc_id", "version"])
    sets = materialize(
        sets.drop("version").withColumn("n_bytes", octet_length("text")), "sets"
    )
    return (
        members,
        sets,
        materialize(select_posting_lists(sets, similarity), "searches"),
    )


def _group_identical_sets(versions: DataFrame, similarity: Similarity) -> DataFrame:
    row_profiles = map_texts(
        versions,
        partial(_profile_texts, similarity=similarity),
        _PROFILE_SCHEMA,
        ["doc_id", "version"],
    )
    max_version_row = F.max(struct("version", "n_shingles", "digest", "bands")).alias(
        "row"
    )
    profiles = (
        row_profiles.groupBy("doc_id")
        .agg(max_version_row, count("*").alias("n_rows"))
        .select("doc_id", "n_rows", "row.*")
    )
    profiles = materialize(profiles, "profiles")
    non_empty = profiles.filter("n_shingles > 0")
    set_ids = materialize(
        non_empty.groupBy("digest").agg(F.min("doc_id").alias("set_id")), "firsts"
    )
    empty = profiles.filter("n_shingles = 0").withColumn("set_id", col("doc_id"))
    return materialize(
        non_empty.join(set_ids, "digest").unionByName(empty).drop("digest"), "members"
    )


def _profile_texts(
    texts: pa.StringArray, similarity: Similarity
) -> Mapping[str, Sequence]:
    sets = ShingleSets.hashed(texts, similarity.shingle_words)
    assignments = BandAssignments.of(sets.sizes, similarity)
    bands = pa.StructArray.from_arrays(
        [assignments.band, assignments.max_difference], ["band", "max_difference"]
    )
    return {
        "n_shingles": sets.sizes,
        "digest": [xxhash.xxh3_128_digest(sets[i]) for i in range(len(texts))],
        "bands": ragged.to_list_array(
            bands, np.bincount(assignments.text, minlength=len(texts))
        ),
    }


def _assign_anchor_clusters(
    sets: DataFrame, searches: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each set's cluster key: its `anchor`, and `anchored`, which is true if the set is similar to it."""

    def compare_to_anchors(
        texts: pa.StringArray, anchor_texts: pa.StringArray
    ) -> Mapping[str, Sequence]:
        anchors = anchor_texts.cast(pa.string()).dictionary_encode()
        all_sets = ShingleSets.numbered(
            pa.concat_arrays([texts, anchors.dictionary]), similarity.shingle_words
        )
        anchor_indices = len(texts) + anchors.indices.to_numpy()
        overlaps = [
            len(np.intersect1d(all_sets[i], all_sets[j], assume_unique=True))
            for i, j in enumerate(anchor_indices)
        ]
        return {
            "anchored": similarity.holds(
                np.array(overlaps),
                all_sets.sizes[: len(texts)],
                all_sets.sizes[anchor_indices],
            )
        }

    assignments = searches.select("doc_id", "anchor")
    anchors = sets.select(
        col("doc_id").alias("anchor"), col("text").alias("anchor_text")
    )
    pairs = (
        assignments.filter("doc_id <> anchor")
        .join(sets, "doc_id")
        .join(anchors, "anchor")
    )
    inputs = [col("text"), col("anchor_text")]
    compared = map_texts(
        pairs,
        compare_to_anchors,
        "anchored boolean",
        assignments.columns,
        inputs,
        SLICE_BYTES // 2,
    )
    return compared.union(
        assignments.filter("doc_id = anchor").withColumn("anchored", lit(True))
    )


def _find_candidate_cluster_pairs(
    searches: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return the cluster pairs (`first`, `second`) that may have a link not already implied by the anchors.

    Two similar sets always find each other, so a cluster pair is kept only if it matches in both directions.
    """
    clustered_searches = searches.drop("anchor").join(clusters, "doc_id")

    def explode_lists(column: str, side: str) -> DataFrame:
        per_cluster = clustered_searches.select(
            explode(column).alias("list"), *_CLUSTER_KEYS
        ).distinct()
        return per_cluster.select("list", struct(*_CLUSTER_KEYS).alias(side))

    matches = explode_lists("probes", "finder").join(
        explode_lists("postings", "found"), "list"
    )
    matches = (
        matches.filter("finder <> found OR NOT finder.anchored")
        .select("finder", "found")
        .distinct()
    )
    pairs = matches.groupBy(
        least("finder", "found").alias("first"),
        greatest("finder", "found").alias("second"),
    )
    return pairs.count().filter("count = 2 OR first = second").drop("count")


def _build_comparison_batches(
    sets: DataFrame, searches: DataFrame, clusters: DataFrame, block_bytes: int
) -> DataFrame:
    """Assign sets to batches, keyed by `meeting`, that each compare one cluster block (the host) with others (guests).

    The larger block of a pair is the host, so a large cluster is not replicated for every small one it is paired with.
    """
    clustered_sets = clusters.select(
        "doc_id", struct(*_CLUSTER_KEYS).alias("home")
    ).join(sets, "doc_id")
    cluster_bytes = F.sum(greatest("n_bytes", lit(_MIN_TEXT_BYTES)))
    n_blocks = ceil(cluster_bytes / block_bytes)
    sizes = materialize(
        clustered_sets.groupBy("home").agg(
            n_blocks.alias("n_blocks"), (cluster_bytes / n_blocks).alias("weight")
        ),
        "sizes",
    )

    def block_key(block_index: Column) -> Column:
        return struct("weight", "home", block_index.alias("number"))

    pairs = materialize(_find_candidate_cluster_pairs(searches, clusters), "home-pairs")
    for side in pairs.columns:
        block_indices = explode(sequence(lit(0), col("n_blocks") - 1))
        pairs = (
            pairs.withColumnRenamed(side, "home")
            .join(sizes, "home")
            .withColumn("number", block_indices)
        )
        pairs = pairs.withColumn(side, block_key(col("number"))).select(
            "first", "second"
        )
    block_pairs = pairs.select(
        greatest("first", "second").alias("host"),
        least("first", "second").alias("guest"),
    )
    block_pairs = materialize(block_pairs.distinct(), "visits")
    batch_counts = block_pairs.groupBy("host").agg(
        ceil(F.sum("guest.weight") / block_bytes).alias("n_loads")
    )
    batch_key = struct("host", pmod(xxhash64("guest"), "n_loads").alias("load")).alias(
        "meeting"
    )
    both_sides = posexplode(array("host", "guest")).alias("is_guest", "block")
    batch_blocks = (
        block_pairs.join(materialize(batch_counts, "loads"), "host")
        .select(batch_key, both_sides)
        .distinct()
    )

    assigned_block = block_key(pmod(xxhash64("doc_id"), "n_blocks")).alias("block")
    group = (
        when(col("home.anchored"), col("home.anchor"))
        .otherwise(col("doc_id"))
        .alias("group")
    )
    return batch_blocks.join(
        clustered_sets.join(sizes, "home").select(
            assigned_block, group, "doc_id", "text"
        ),
        "block",
    ).drop("block")


def _verify(
    meetings: DataFrame, similarity: Similarity, skip_connected: bool
) -> DataFrame:
    def verify_batch(batch: pa.Table) -> pa.Table:
        return _verify_links(batch, similarity, skip_connected)

    return meetings.groupBy("meeting").applyInArrow(
        verify_batch, "set_id long, other_id long, jaccard double"
    )


def _verify_links(
    batch: pa.Table, similarity: Similarity, skip_connected: bool
) -> pa.Table:
    """Return the similar host-guest pairs whose `group` differs, using exact shingle overlap counts."""
    sets = ShingleSets.numbered(
        batch["text"].combine_chunks(), similarity.shingle_words
    )
    ids = batch["doc_id"].to_numpy()
    group = batch["group"].to_numpy().copy()
    sizes = sets.sizes
    hosts, guests = (
        np.flatnonzero(batch["is_guest"].to_numpy() == side) for side in (0, 1)
    )
    # Avoid comparing each pair twice when a block is paired with itself.
    is_guest_only = ~np.isin(ids[guests], ids[hosts])
    in_host_set = np.zeros(len(sets.shingles), bool)
    links = [(ids[:0], ids[:0], np.zeros(0))]
    for host in hosts:
        candidates = guests[is_guest_only | (ids[guests] > ids[host])]
        passes_size_filter = similarity.holds(
            np.minimum(sizes[host], sizes[candidates]), sizes[host], sizes[candidates]
        )
        candidates = candidates[passes_size_filter & (group[candidates] != group[host])]
        in_host_set[sets[host]] = True
        is_shared = in_host_set[
            sets.shingles[
                ragged.concat_ranges(sets.offsets[candidates], sizes[candidates])
            ]
        ]
        in_host_set[sets[host]] = False
        overlaps = ragged.segment_sums(
            is_shared, ragged.lengths_to_offsets(sizes[candidates])
        )
        matches = np.flatnonzero(
            similarity.holds(overlaps, sizes[host], sizes[candidates])
        )
        if skip_connected:
            matched_groups, first_indices = np.unique(
                group[candidates[matches]], return_index=True
            )
            matches = matches[first_indices]
            group[np.isin(group, matched_groups)] = group[host]
        candidates = candidates[matches]
        overlaps = overlaps[matches]
        jaccard = overlaps / (sizes[host] + sizes[candidates] - overlaps)
        links.append(
            (
                np.minimum(ids[host], ids[candidates]),
                np.maximum(ids[host], ids[candidates]),
                jaccard,
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*links)],
        ["set_id", "other_id", "jaccard"],
    )
