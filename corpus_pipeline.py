"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the directory of input tables.
All stages except the last preserve their input columns, regardless of column names. Every stage supports text of any
length and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    length,
    lit,
    max_by,
    size,
    struct,
    when,
    xxhash64,
)

from shelfcast.llm.decontamination import find_contamination
from shelfcast.llm.frames import materialize_in
from shelfcast.llm.jaccard_join import similar_groups
from shelfcast.llm.packing import pack_pieces
from shelfcast.llm.quality_rules import apply_quality_rules
from shelfcast.llm.queries import SEQUENCE_TOKENS, read_corpus, build_training_pieces
from shelfcast.llm.secret_scan import scan_secrets
from shelfcast.session import create_scratch_folder, scratch_scope
from shelfcast.sources.tables import read_table


def clean_and_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines and documents that fail the quality rules.

    Null and empty texts are rejected. Rows are evaluated independently, so duplicates and null ids may remain.
    """
    evaluated_df = apply_quality_rules(_nest_columns(docs), keep=["row"])
    return _unnest_with_text(evaluated_df.filter("kept"), "clean_text")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of near duplicates.

    Null and empty texts never match another document. Rows are also deduplicated by id, and null ids are dropped.
    """
    canonical_ids_df = (
        similar_groups(docs).filter("doc_id = component_id").select("doc_id")
    )
    canonical_df = docs.select("doc_id", struct("*").alias("row")).join(
        canonical_ids_df, "doc_id", "left_semi"
    )
    text_hash = xxhash64(coalesce("row.text", lit("")))
    return (
        canonical_df.groupBy("doc_id")
        .agg(max_by("row", text_hash).alias("row"))
        .select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Rows are evaluated independently, and null texts are kept."""
    nested_df = docs.select("text", struct("*").alias("row"))
    scanned_df = find_contamination(
        nested_df, read_table(spark, sf_dir, "benchmark"), keep=["row"]
    )
    return scanned_df.filter(size("hit_words") == 0).select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. No rows are dropped, and null text stays null."""
    return _unnest_with_text(
        scan_secrets(_nest_columns(docs), keep=["row"]), "redacted_text"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence.

    All rows are packed, including duplicates and rows with a null id. Null text produces only the end token.
    """
    return pack_pieces(build_training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", clean_and_filter),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result to shared storage for the next stage."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        folder = create_scratch_folder(spark, name)
        with scratch_scope():
            docs = materialize_in(stage(spark, docs, sf_dir), folder)
    return docs


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Select `text` and nest the other columns in `row` to avoid name collisions. `row.text` flags non-null text."""
    return docs.select(
        "text", struct("*").withField("text", isnotnull("text")).alias("row")
    )


def _unnest_with_text(nested_df: DataFrame, text_col: str) -> DataFrame:
    """Flatten `row`, replacing non-null text with `text_col` and recomputing `n_chars` if present."""
    text = when(col("row.text"), col(text_col))
    row = col("row").withField("text", text)
    row_schema = nested_df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        row = row.withField(
            "n_chars", length(text).cast(row_schema["n_chars"].dataType)
        )
    return nested_df.select(row.alias("row")).select("row.*")
