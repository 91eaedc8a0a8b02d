"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import table

DOCS_SCHEMA = "doc_id long, text string"

# Edge cases for word splitting, byte encoding and tokenization.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f",
    "one",
    "One TWO three",
    "one two three",
    "ÉCOLE école İstanbul ſtraße \N{KELVIN SIGN}",
    "no\xa0break \u2003 em\u2003space\xa0 \n line\u2028separator \x85 next\x1cfile \u3000 end",
    "nul\0inside \0 and 😀 emoji 👩\u200d👧 e\u0301 \u0301accent",
    "日本語の文章です。改行\nもあります。",
    "it's  we'll   I'M\n\n\n 'quoted'\r\nwindows 1234567 3.14  \n",
    "<|endoftext|> a  <|endoftext|>b<|startoftext|> <|endoftext <|ENDOFTEXT|>",
    "a" * 5000,
    "la " * 3000,
]


def random_words(seed: int, n_words: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def apply_random_edits(words: list[str], seed: int, n_edits: int) -> list[str]:
    """Return a copy of `words` with random substitutions, deletions and insertions."""
    rng, words = random.Random(seed), list(words)
    for edit_index in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [f"e{seed}x{edit_index}"][
            : rng.randrange(3)
        ]
    return words


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, DOCS_SCHEMA, rows).repartition(3)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return docs.withColumns(
        {name: lit("extra") for name in (*names, "_0", "bucket", "count", "version")}
    )


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def sliding_windows(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
