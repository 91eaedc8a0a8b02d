"""End-to-end tests for the built-in report queries on full tables."""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from shelfcast.llm import queries
from shelfcast.llm.tokenizing import get_tokenizer_path
from tests.compare import assert_matches_sql, assert_same_rows

REPORTS = [
    queries.html_extraction,
    queries.ngram_jaccard_join,
    queries.token_files,
    queries.substring_dedup,
    queries.benchmark_decontamination,
    queries.quality_rules,
    queries.token_counts,
    queries.lm_scoring,
    queries.secret_scan,
    queries.best_fit_packing,
]


@pytest.fixture(scope="module")
def texts(small_data_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{small_data_dir}/documents.parquet").to_pylist()
    }


def encode_documents(
    texts: dict[int, str], tokenizer_name: str, end_id: int
) -> dict[int, np.ndarray]:
    encode = Tokenizer.from_file(get_tokenizer_path(tokenizer_name)).encode
    return {
        doc_id: np.array(
            [*encode(texts[doc_id], add_special_tokens=False).ids, end_id], "<u4"
        )
        for doc_id in sorted(texts)
    }


@pytest.mark.parametrize(
    "query", [query for query in REPORTS if queries.reference_sql(query)]
)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), queries.reference_sql(query), data_dir)


def test_html_extraction_returns_article_text(spark, data_dir):
    expected = []
    for page in pq.read_table(f"{data_dir}/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(
        queries.html_extraction(spark, data_dir).drop("n_template_blocks"), expected
    )


def test_token_files_and_counts_match_reference_tokenizer(spark, small_data_dir, texts):
    ids_by_doc = encode_documents(texts, queries.BYTE_TOKENIZER, 2)
    starts = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, ids), start in zip(ids_by_doc.items(), starts)
    ]
    assert_same_rows(queries.token_files(spark, small_data_dir), expected)
    expected_counts = [
        (doc_id, len(texts[doc_id].encode()), len(ids) - 1, len(ids) > 1025)
        for doc_id, ids in ids_by_doc.items()
    ]
    assert_same_rows(queries.token_counts(spark, small_data_dir), expected_counts)


def test_packing_is_near_optimal(spark, small_data_dir, texts):
    expected_pieces = [
        (
            doc_id,
            start // 4096,
            start,
            len(ids[start:][:4096]),
            zlib.crc32(ids[start:][:4096]),
        )
        for doc_id, ids in encode_documents(texts, queries.WORD_TOKENIZER, 1).items()
        for start in range(0, len(ids), 4096)
    ]
    packed_rows = queries.best_fit_packing(spark, small_data_dir).collect()
    assert_same_rows([row[:5] for row in packed_rows], expected_pieces)
    sequence_lengths = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id] <= 4096 - row.length
        sequence_lengths[row.sequence_id] += row.length
    assert len(sequence_lengths) < sequence_lengths.total() / 4096 + 2


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    scores = queries.lm_scoring(spark, data_dir).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in scores.doc_id
    ]
    assert set(scores.train_tokens) == {scores[~scores.held_out].n_tokens.sum()}
    held_out = scores[scores.held_out]
    assert (held_out.score > held_out.base_score).mean() > 0.9


def test_secret_scan_reports_only_pattern_matches_in_prose(spark, data_dir):
    results = queries.secret_scan(spark, data_dir).collect()
    assert all(
        hashlib.sha256(row.spans.encode()).hexdigest() == row.base_sha256
        for row in results
    )
    assert all(
        row.n_assign + row.n_access + row.n_hex == row.spans.count(":") / 2
        for row in results
    )
    assert any(row.spans for row in results)


@pytest.mark.parametrize("query", REPORTS)
def test_empty_input_returns_no_rows(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []


@pytest.mark.parametrize(("rows_per_group", "is_shuffled"), [(10, False), (None, True)])
def test_large_file_is_repartitioned_only_when_scan_parallelism_is_too_low(
    spark, tmp_path, capsys, monkeypatch, rows_per_group, is_shuffled
):
    session = spark.newSession()
    n_rows = 100 * spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    monkeypatch.setattr(queries, "TASK_BYTES", 2000)
    arrow_table = pa.table(
        {"text": [hashlib.sha256(bytes(n)).hexdigest() for n in range(n_rows)]}
    )
    pq.write_table(
        arrow_table, tmp_path / "documents.parquet", row_group_size=rows_per_group
    )
    docs_df = queries.read_corpus(session, str(tmp_path))
    docs_df.explain()
    assert ("Exchange" in capsys.readouterr().out) == is_shuffled
    assert (
        docs_df.count() == n_rows
        and docs_df.rdd.getNumPartitions() > spark.sparkContext.defaultParallelism
    )
