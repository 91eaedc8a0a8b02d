"""Rule-based quality filtering: drop non-prose lines, then reject documents that had too much text removed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfcast.llm import ragged
from shelfcast.llm.frames import ID_COLUMNS, map_texts
from shelfcast.llm.words import Words, mix64, utf8_bytes, window_hashes

_SYMBOLS = "#*$%&|<>"
_IS_SYMBOL = bytes(chr(byte) in _SYMBOLS for byte in range(256))

_SENTENCE_END_PATTERN = r"""[.!?…:;]["')\]”’»]*(\s|$)|[。！？।؟]"""
_PUNCTUATION_RUN_PATTERN = rf"[!?{_SYMBOLS}]{{2,}}"
_MENU_SEPARATOR_PATTERN = r"\||\s[>»›·•/]\s"
# Phrases typical of legal notices, consent banners and calls to action.
_BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "privacy policy",
    "cookie policy",
    "uses? cookies",
    "terms of (use|service)",
    "enable javascript",
    "subscribe to our",
    "sign up for",
    "click here",
    "lorem ipsum",
)

_RESULT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    kept boolean, n_navigation_lines long, n_punctuation_lines long, n_boilerplate_lines long, lost_share double,
    clean_text string
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level rules.

    A line fails as *navigation* if it has two or more menu separators and exceeds `max_separators_per_word`.
    It fails on *punctuation* if it has no sentence terminator, or exceeds `max_runs_per_word` with runs such as `!!` or
    `###`. It is *boilerplate* if it has at most `max_notice_words` words per match of a `boilerplate` pattern.

    A document fails the base rules if it has fewer than `min_words` words, or if more than `max_repeat_percent` of them
    are in repeated n-grams of `repeat_words` words. It is also rejected if its failed lines contain more than
    `max_lost_share` of its non-whitespace characters.
    """

    max_separators_per_word: float = 0.15
    max_runs_per_word: float = 0.3
    boilerplate: tuple[str, ...] = _BOILERPLATE_PHRASES
    max_notice_words: int = 20
    min_words: int = 20
    repeat_words: int = 8
    max_repeat_percent: int = 30
    max_lost_share: float = 0.5


def apply_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    keep: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Apply the line-level rules and then the document-level rules, in one pass without a shuffle.

    Returns for each row the columns in `keep`; `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and
    `n_repeat_words` of the full `text`; `base_failed`; the `kept` flag; the number of lines failing each rule;
    `lost_share`; and `clean_text`, the text with failed lines removed. Blank lines never fail.

    A null text is treated as empty, so it fails the base rules. Rows are evaluated independently, regardless of id or
    length. Output columns replace `keep` columns of the same name. Empty input gives empty output.
    """
    return map_texts(docs, partial(_evaluate_rules, rules=rules), _RESULT_SCHEMA, keep)


def _evaluate_rules(
    texts: pa.StringArray, rules: QualityRules
) -> Mapping[str, Sequence]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    line_offsets = lines_by_text.offsets.to_numpy().astype(np.int64)
    line_words = Words.of(lines)
    words = Words(
        line_words.data,
        line_words.starts,
        line_words.ends,
        line_words.offsets[line_offsets],
    )
    n_whitespace = pc.binary_length(lines).to_numpy() - ragged.segment_sums(
        words.ends - words.starts, line_words.offsets
    )
    line_chars = pc.utf8_length(lines).to_numpy() - n_whitespace

    failures = _flag_failed_lines(lines, line_words.counts, rules)
    is_failed = np.logical_or.reduce(list(failures.values()))
    word_chars = ragged.segment_sums(line_chars, line_offsets)
    removed_fraction = ragged.segment_sums(
        line_chars * is_failed, line_offsets
    ) / np.maximum(word_chars, 1)
    valid_lines = ragged.to_list_array(
        lines.filter(~is_failed), ragged.segment_sums(~is_failed, line_offsets)
    )

    n_repeat_words = _count_repeat_words(words, rules.repeat_words)
    base_failed = (words.counts < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * words.counts
    )
    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": _count_symbols(texts),
        "n_dup_lines": _count_repeated_lines(
            lines, line_offsets, line_words.counts > 0
        ),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (removed_fraction <= rules.max_lost_share),
        **{
            f"n_{rule}_lines": ragged.segment_sums(failed, line_offsets)
            for rule, failed in failures.items()
        },
        "lost_share": removed_fraction,
        "clean_text": pc.binary_join(valid_lines, "\n"),
    }


def _flag_failed_lines(
    lines: pa.StringArray, n_words: np.ndarray, rules: QualityRules
) -> dict[str, np.ndarray]:
    def count_matches(pattern: str) -> np.ndarray:
        return pc.count_substring_regex(lines, pattern).to_numpy()

    n_separators = count_matches(_MENU_SEPARATOR_PATTERN)
    has_sentence_end = pc.match_substring_regex(lines, _SENTENCE_END_PATTERN).to_numpy(
        zero_copy_only=False
    )
    is_noisy = count_matches(_PUNCTUATION_RUN_PATTERN) > np.maximum(
        rules.max_runs_per_word * n_words, 1
    )
    n_phrases = (
        count_matches("(?i)" + "|".join(rules.boilerplate))
        if rules.boilerplate
        else np.zeros_like(n_words)
    )
    is_boilerplate = (n_phrases > 0) & (
        n_words / np.maximum(n_phrases, 1) <= rules.max_notice_words
    )
    return {
        "navigation": n_separators
        > np.maximum(rules.max_separators_per_word * n_words, 1),
        "punctuation": (n_words > 0) & (~has_sentence_end | is_noisy),
        "boilerplate": is_boilerplate,
    }


def _count_symbols(texts: pa.StringArray) -> np.ndarray:
    data, offsets = utf8_bytes(texts)
    symbol_positions = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(_IS_SYMBOL), bool)
    )
    return np.diff(np.searchsorted(symbol_positions, offsets))


def _count_repeated_lines(
    lines: pa.StringArray, offsets: np.ndarray, has_word: np.ndarray
) -> np.ndarray:
    n_lines = ragged.segment_sums(has_word, offsets)
    line_ids = lines.dictionary_encode().indices.to_numpy()[has_word]
    return n_lines - np.diff(
        ragged.distinct_per_segment(line_ids, ragged.lengths_to_offsets(n_lines))[1]
    )


def _count_repeat_words(words: Words, ngram_size: int) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text."""
    starts, n_windows = words.windows(ngram_size)
    keys = window_hashes(words.hashes(), ngram_size)[starts] + np.repeat(
        mix64(np.arange(len(n_windows))), n_windows
    )
    repeated_starts = starts[ragged.find_duplicate_hashes(keys)[0]]
    is_covered = np.zeros(len(words.starts), bool)
    for offset in range(ngram_size):
        is_covered[repeated_starts + offset] = True
    return ragged.segment_sums(is_covered, words.offsets)
