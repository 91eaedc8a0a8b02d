"""Predefined queries over the `documents`, `pages` and `benchmark` tables, each taking `(spark, data_dir)`.

Each runs one operator over a full table. Long outputs are reported as digests, so that two runs are cheap
to compare.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    spark_partition_id,
    transform,
)

from shelfcast.files import count_input_files, estimate_input_bytes
from shelfcast.llm.decontamination import find_contamination
from shelfcast.llm.frames import count_partitions_needed
from shelfcast.llm.html_extraction import extract_main_text
from shelfcast.llm.jaccard_join import similar_groups
from shelfcast.llm.language_model import fit_language_model, score_documents
from shelfcast.llm.packing import split_into_pieces, pack_pieces
from shelfcast.llm.quality_rules import apply_quality_rules
from shelfcast.llm.secret_scan import PATTERN_KINDS, scan_secrets
from shelfcast.llm.substring_dedup import remove_duplicate_substrings
from shelfcast.llm.token_counts import count_tokens
from shelfcast.llm.token_files import read_token_files, write_token_files
from shelfcast.llm.tokenizing import tokenize, get_tokenizer_path
from shelfcast.session import create_scratch_folder
from shelfcast.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 2
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 1
CONTEXT_TOKENS = 1024
SEQUENCE_TOKENS = 4096
HOLDOUT_MODULUS = 10
TASK_BYTES = 64 << 20


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table of texts, repartitioning it if the scan would leave cores idle, since text processing is CPU-heavy.

    Every pass over the table repeats that shuffle. It is skipped for large files with enough row groups for all cores.
    """
    df = read_table(spark, data_dir, name)
    n_cores = spark.sparkContext.defaultParallelism
    if count_input_files(df) >= n_cores:
        return df
    n_bytes = estimate_input_bytes(df)
    if (
        n_bytes > TASK_BYTES
        and df.select(spark_partition_id()).distinct().count() >= n_cores
    ):
        return df
    return df.repartition(
        n_cores * count_partitions_needed(n_bytes, n_cores * TASK_BYTES)
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing the site template and other boilerplate."""
    extracted = extract_main_text(read_corpus(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_template_blocks")


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components at 80% Jaccard similarity on 5-word shingles."""
    return similar_groups(read_corpus(spark, data_dir))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, read them back, and return each document's position and a checksum of its token ids."""
    folder = create_scratch_folder(spark, "token-files")
    write_token_files(
        read_corpus(spark, data_dir),
        folder,
        get_tokenizer_path(BYTE_TOKENIZER),
        BYTE_END_ID,
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 13 or more words that occur in an earlier document, and report the words removed per document."""
    deduplicated = remove_duplicate_substrings(read_corpus(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items they match."""
    contamination = find_contamination(
        read_corpus(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("items").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, failed line counts, and whether it passes the quality filter."""
    return apply_quality_rules(read_corpus(spark, data_dir)).drop("clean_text")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a 1,024-token context window."""
    counts = count_tokens(
        read_corpus(spark, data_dir), get_tokenizer_path(BYTE_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the corpus, and a unigram baseline."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % HOLDOUT_MODULUS
    docs = read_corpus(spark, data_dir).select(
        "doc_id", "text", fold.eqNullSafe(0).alias("held_out")
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    scores = score_documents(docs, model, keep=["doc_id", "held_out"])
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of the pattern-based matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scan_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            _array_size(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into training sequences of 4,096 tokens and return each piece's placement."""
    pieces = build_training_pieces(read_corpus(spark, data_dir))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize and split documents into pieces that fit a training sequence, with `ids` and checksum `ids_crc32`."""
    pieces = split_into_pieces(
        tokenize(docs, get_tokenizer_path(WORD_TOKENIZER), WORD_END_ID), SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def reference_sql(query: Callable[[SparkSession, str], DataFrame]) -> str | None:
    """Return the query's reference implementation in DuckDB SQL, or None if it has no SQL equivalent."""
    sql_file = files(__package__) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text("utf-8") if sql_file.is_file() else None


def _array_size(array: Column | str) -> Column:
    return size(array).cast("long")
