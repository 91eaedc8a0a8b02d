"""Tests for token IDs, counts and files against full-text encoding with the `tokenizers` library."""

from __future__ import annotations

import json
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from shelfcast.llm import rans, tokenizing
from shelfcast.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from shelfcast.llm.token_counts import MergeTable, count_tokens
from shelfcast.llm.token_files import read_token_files, write_token_files
from shelfcast.llm.tokenizing import tokenize, get_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"ab =-.'s1é \n\t\r\x1c\x85\xa0\u0301\u1680\u2003\u2028\u3000あ’😀",
    " ",
    "the",
    "'ll",
    "<|endoftext|>",
]
RANDOM_TEXTS = [
    "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=60)) for seed in range(300)
]
ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, *RANDOM_TEXTS, " ".join(random_words(1, 20_000))]),
    (3, "one"),
    (3, "two"),
    (None, "no id"),
]


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.fixture(scope="module")
def byte_path() -> str:
    return get_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(byte_path) -> Tokenizer:
    return Tokenizer.from_file(byte_path)


@pytest.fixture(scope="module")
def merges(byte_path) -> MergeTable:
    return MergeTable(Path(byte_path).read_text("utf-8"))


@pytest.mark.parametrize(
    ("name", "prefix_space"),
    [(BYTE_TOKENIZER, 0), (WORD_TOKENIZER, 0), (BYTE_TOKENIZER, 1)],
)
def test_token_ids_match_full_text_encoding(spark, tmp_path, name, prefix_space):
    config = json.loads(Path(get_tokenizer_path(name)).read_text("utf-8"))
    path = tmp_path / name
    if prefix_space:
        config["pre_tokenizer"]["add_prefix_space"] = True
    path.write_text(json.dumps(config))
    tokenizer = Tokenizer.from_file(str(path))
    token_rows = tokenize(make_documents(spark, ROWS), str(path), 7).collect()
    expected = [(doc_id, [*encode_text(tokenizer, text), 7]) for doc_id, text in ROWS]
    assert_same_rows(
        [(row.doc_id, unpack_token_ids(row.ids)) for row in token_rows], expected
    )


def test_cache_returns_correct_results_after_eviction(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 500)
    cache = tokenizing.ChunkCache(pc.utf8_upper, pa.string())
    for seed in range(20):
        words = random_words(seed, 50, vocabulary=100)
        assert cache(pa.array(words)).to_pylist() == [word.upper() for word in words]


@settings(deadline=None, database=None, max_examples=200)
@given(
    strategies.lists(
        strategies.text() | strategies.text("aeht=-. ", max_size=70), max_size=6
    )
)
def test_vectorized_bpe_counts_match_reference_tokenizer(library, merges, texts):
    assert merges.count(pa.array(texts, pa.string())).to_pylist() == [
        len(encode_text(library, text)) for text in texts
    ]


def test_counts_tokens_per_document(spark, byte_path, library):
    counts_df = count_tokens(
        with_conflicting_columns(make_documents(spark, ROWS), "n_tokens"), byte_path
    )
    assert_same_rows(
        counts_df,
        [
            (doc_id, len((text or "").encode()), len(encode_text(library, text)))
            for doc_id, text in ROWS
        ],
    )
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(make_documents(spark, ROWS), get_tokenizer_path(WORD_TOKENIZER))


@pytest.mark.parametrize(
    ("n_symbols", "alphabet"),
    [(1, 1), (700, 1), (513, 2), (5000, 70_000), (1_200_001, 500)],
)
def test_rans_block_round_trips_and_compresses_near_entropy_bound(n_symbols, alphabet):
    symbols = (np.random.default_rng(1).zipf(1.3, n_symbols) % alphabet).astype(
        np.uint32
    )
    counts = np.bincount(symbols, minlength=alphabet)
    coder = rans.Coder(rans.quantize(counts))
    block = coder.encode(symbols)
    assert np.array_equal(coder.decode(block), symbols)
    assert len(block) < -np.log2(counts[symbols] / n_symbols).sum() / 8 * 1.05 + 64


def test_decode_rejects_corrupt_blocks_and_mismatched_frequency_table():
    symbols = np.arange(3000) % 7
    coder, mismatched_coder = (
        rans.Coder(rans.quantize(counts))
        for counts in (np.bincount(symbols), np.arange(1, 8))
    )
    block = coder.encode(symbols)
    # Simulate corruption with a bit flip and a truncation.
    flipped = block[:99] + bytes([block[99] ^ 1]) + block[100:]
    for decoder, payload in [
        (coder, flipped),
        (coder, block[:-9]),
        (mismatched_coder, block),
    ]:
        with pytest.raises(rans.CorruptBlockError):
            decoder.decode(payload)


def test_token_files_round_trip_in_order_and_reject_overwrite(
    spark, byte_path, library, out
):
    docs_df = with_conflicting_columns(
        make_documents(spark, ROWS[::-1]), "ids", "file", "start"
    )
    write_token_files(docs_df, out, byte_path, end_id=2, block_tokens=1000)

    def sort_key(row: tuple) -> tuple:
        return -1 if row[0] is None else row[0], zlib.crc32(np.array(row[1], "<u2"))

    expected = sorted(
        ((doc_id, [*encode_text(library, text), 2]) for doc_id, text in ROWS),
        key=sort_key,
    )
    actual = read_token_files(spark, out).orderBy("start").collect()
    assert [(row.doc_id, unpack_token_ids(row.ids)) for row in actual] == expected
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )
    files = [
        pq.read_table(file) for file in sorted(Path(out, "blocks").glob("*.parquet"))
    ]
    assert 1 < len(files) < sum(map(len, files))
    assert [
        doc_id
        for file in files
        for block in file["doc_ids"].to_pylist()
        for doc_id in block
    ] == [doc_id for doc_id, _ in expected]
    with pytest.raises(PySparkException, match="already exists"):
        write_token_files(docs_df, out, byte_path, end_id=2)


def test_reading_incomplete_token_directory_raises(spark, out):
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, out)
