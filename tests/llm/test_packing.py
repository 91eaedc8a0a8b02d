"""Tests for best-fit packing against a list-based reference implementation."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import create_map, lit

from shelfcast.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from tests.builders import table
from tests.compare import assert_same_rows
from tests.llm.corpus import with_conflicting_columns


@settings(deadline=None, database=None)
@given(
    strategies.lists(strategies.integers(1, 20), max_size=60), strategies.integers(1, 5)
)
def test_packer_selects_best_fit_bin_and_evicts_fullest(lengths, open_bins):
    packer, bin_loads = BestFitPacker(20, open_bins), []
    for length in lengths:
        offset = max((load for load in bin_loads if load + length <= 20), default=0)
        assert packer.place(length)[1] == offset
        if offset:
            bin_loads.remove(offset)
        if offset + length < 20:
            bin_loads = [*sorted(bin_loads)[: open_bins - 1], offset + length]


def test_sequences_contain_every_token_once_without_gaps(spark):
    rng = random.Random(1)
    sizes = [1, 63, 64, 65, 128, 1000, *(rng.randint(1, 90) for _ in range(600))]
    rows = [
        (
            doc_id,
            size,
            np.arange(1000 * doc_id, 1000 * doc_id + size, dtype="<u4").tobytes(),
        )
        for doc_id, size in enumerate(sizes)
    ]
    rows += [rows[3], (None, *rows[5][1:])]
    pieces_df = split_into_pieces(
        table(spark, "doc_id long, n_tokens long, ids binary", rows), 64
    )
    expected = [
        (
            doc_id,
            start // 64,
            start,
            min(64, size - start),
            ids[4 * start : 4 * (start + 64)],
        )
        for doc_id, size, ids in rows
        for start in range(0, size, 64)
    ]
    pieces_df = with_conflicting_columns(pieces_df, "offset", "row", "wave").withColumn(
        "tags", create_map(lit("a"), lit(1))
    )
    packed_df = pack_pieces(pieces_df, 64, open_bins=32)
    packed_rows = packed_df.collect()
    assert_same_rows([row[:5] for row in packed_rows], expected)

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )
    assert max(map(len, sequences.values())) == 4 * 64
    assert len(sequences) < 1.03 * sum(size for _, size, _ in rows) / 64
    assert_same_rows(
        pack_pieces(pieces_df.repartition(5), 64, open_bins=32), packed_rows
    )


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 to 64"):
        pack_pieces(table(spark, "length long", [(3,), (length,)]), 64)
