"""Corpus pipeline tests, using one synthetic case per stage. The password in the test data is fake."""

from __future__ import annotations

import numpy as np
from pyspark.sql.functions import col, length
from tokenizers import Tokenizer

import corpus_pipeline
from shelfcast.llm.frames import materialize
from shelfcast.llm.queries import WORD_TOKENIZER
from shelfcast.llm.tokenizing import get_tokenizer_path
from tests.builders import table
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents,
    apply_random_edits,
    random_words,
    with_conflicting_columns,
)


def make_article(words: list[str]) -> str:
    return " ".join(words) + "."


def test_each_stage_processes_previous_stage_output(spark, out):
    rows = [
        (1, make_article(random_words(1, 200)) + "\nHome | Shop | Contact"),
        (2, make_article(apply_random_edits(random_words(1, 200), 1, 2))),
        (3, "too short."),
        (4, None),
        (5, make_article(random_words(2, 50) + random_words(3, 12))),
        (
            6,
            make_article(
                [*random_words(4, 30), "password=hunter22", *random_words(5, 30)]
            ),
        ),
        (7, make_article(random_words(6, 5000))),
        (7, make_article(random_words(6, 5000))),
        (None, make_article(random_words(7, 40))),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows),
        "kept",
        "row",
        "items",
        "secrets",
        "component_id",
        "length",
    )
    docs = docs.withColumn("n_chars", length("text").cast("long"))
    table(
        spark, "item_id long, text string", [(1, make_article(random_words(3, 12)))]
    ).write.parquet(f"{out}/benchmark.parquet")

    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    expected_ids_by_stage = [
        [None, 1, 2, 5, 6, 7, 7],
        [1, 5, 6, 7],
        [1, 6, 7],
        [1, 6, 7],
    ]
    for (name, stage), expected_ids in zip(
        filter_stages, expected_ids_by_stage, strict=True
    ):
        input_dtypes, docs = docs.dtypes, materialize(stage(spark, docs, out), name)
        assert docs.dtypes == input_dtypes
        output_rows = docs.orderBy("doc_id").collect()
        assert [row.doc_id for row in output_rows] == expected_ids
        assert all(
            row.n_chars == len(row.text) and row.kept == row.secrets == "extra"
            for row in output_rows
        )
    redacted = rows[5][1].replace("hunter22", "[SECRET]")
    assert [row.text for row in output_rows] == [
        make_article(random_words(1, 200)),
        redacted,
        make_article(random_words(6, 5000)),
    ]

    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    packed = b"".join(
        row.ids
        for row in pack_stage(spark, docs, out).orderBy("doc_id", "piece").collect()
    )
    assert np.frombuffer(packed, "<u4").tolist() == [
        token_id
        for row in output_rows
        for token_id in (*tokenizer.encode(row.text).ids, 1)
    ]


def test_each_stage_handles_edge_cases_in_isolation(spark, small_data_dir):
    text = make_article(random_words(1, 40))
    rows = [
        (1, None, None),
        (2, "", 0),
        (3, text, len(text)),
        (3, text, len(text)),
        (None, text, len(text)),
    ]
    docs = table(spark, "doc_id long, text string, n_chars long", rows)
    *filtered, packed = (
        stage(spark, docs, small_data_dir) for _, stage in corpus_pipeline.STAGES
    )
    for result, expected in zip(
        filtered, [rows[2:], rows[:3], rows, rows], strict=True
    ):
        assert_same_rows(result, expected)
    single_token_flags = packed.select("doc_id", col("length") == 1)
    assert_same_rows(
        single_token_flags, [(doc_id, not doc_text) for doc_id, doc_text, _ in rows]
    )


def test_pipeline_retains_most_sample_documents(spark, small_data_dir):
    packed = corpus_pipeline.run(spark, small_data_dir)
    assert 0.6 < packed.select("doc_id").distinct().count() / 200 < 0.95


def test_empty_corpus_produces_no_sequences(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []
