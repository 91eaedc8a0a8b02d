"""Byte-level BPE token counting, with merges vectorized in NumPy across all pre-tokens of a batch."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from shelfcast.llm import ragged
from shelfcast.llm.frames import ID_COLUMNS, map_texts, broadcast_with_worker_cache
from shelfcast.llm.tokenizing import TOKENIZING_SLICE_BYTES, ChunkCache, split_chunks

_NO_MERGE = np.iinfo(np.int32).max


def count_tokens(
    docs: DataFrame, tokenizer_path: str, keep: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Return the `keep` columns plus `n_bytes` and `n_tokens` for each `text`, matching the `tokenizers` library.

    The tokenizer file must define a plain byte-level BPE. No special tokens are added, but one that appears literally
    in the text counts as a single token. Null text is treated as empty and has no tokens. Each row is counted
    independently, regardless of its id and without truncation. Result columns replace `keep` columns of the same
    name. Empty input produces empty output.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    _require_byte_level_bpe(json.loads(tokenizer_json))
    get_counter = broadcast_with_worker_cache(
        docs.sparkSession,
        lambda text: ChunkCache(MergeTable(text).count, pa.int32()),
        tokenizer_json,
    )

    def count_batch(texts: pa.StringArray) -> Mapping[str, Sequence]:
        chunks, offsets = split_chunks(texts)
        return {
            "n_bytes": pc.binary_length(texts),
            "n_tokens": ragged.segment_sums(get_counter()(chunks).to_numpy(), offsets),
        }

    return map_texts(
        docs,
        count_batch,
        "n_bytes long, n_tokens long",
        keep,
        slice_bytes=TOKENIZING_SLICE_BYTES,
    )


def _require_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
        *(re.search(r"[\s,.]", token["content"]) for token in config["added_tokens"]),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only a plain byte-level BPE can be counted by merging; use tokenize() for other tokenizers"
        )


class MergeTable:
    """Byte-level BPE merge rules, stored as sorted arrays."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        vocabulary = config["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        pairs = np.array(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            np.int64,
        )
        self._ranks = np.argsort(pairs).astype(np.int32)
        self._pairs = pairs[self._ranks]
        self._merged = np.array(
            [vocabulary[left + right] for left, right in merges], np.int64
        )

        alphabet = ByteLevel.alphabet()
        self._symbol_of_char = np.zeros(ord(max(alphabet)) + 1, np.int64)
        self._symbol_of_char[[ord(char) for char in alphabet]] = [
            vocabulary[char] for char in alphabet
        ]
        self._splitter = ByteLevel(add_prefix_space=False)
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

    def count(self, texts: pa.StringArray) -> pa.Int32Array:
        pre_tokens, offsets, n_special = [], [0], []
        for text in texts.to_pylist():
            segments = self._special.split(text)
            pre_tokens += [
                piece
                for segment in segments
                for piece, _ in self._splitter.pre_tokenize_str(segment)
            ]
            offsets.append(len(pre_tokens))
            n_special.append(len(segments) - 1)
        symbols = self._symbol_of_char[
            np.frombuffer("".join(pre_tokens).encode("utf-16-le"), "<u2")
        ]
        token_counts = self.surviving_symbols(
            symbols, np.fromiter(map(len, pre_tokens), np.int64)
        )
        return pa.array(
            ragged.segment_sums(token_counts, np.array(offsets)) + n_special, pa.int32()
        )

    def surviving_symbols(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the number of symbols in each sequence after applying all merges. Sequences must be non-empty.

        Each iteration merges every occurrence of each sequence's lowest-ranked pair. Sequences with no remaining
        merges are removed from the active set.
        """
        final_lengths = lengths.copy()
        active_ids = np.arange(len(lengths))
        # Terminate each sequence with a -1 sentinel. It never merges, so merges cannot cross sequence boundaries.
        symbols = np.insert(symbols, ragged.lengths_to_offsets(lengths)[1:], -1)
        lengths = lengths + 1
        ranks = self._ranks_of(symbols, np.roll(symbols, -1))
        while len(active_ids):
            offsets = ragged.lengths_to_offsets(lengths)
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            can_merge = min_ranks < _NO_MERGE
            final_lengths[active_ids[~can_merge]] = lengths[~can_merge] - 1
            keep_mask = np.repeat(can_merge, lengths)
            left = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )

            symbols[left] = self._merged[ranks[left]]
            ranks[left] = self._ranks_of(symbols[left], symbols[left + 2])
            ranks[left - 1] = self._ranks_of(symbols[left - 1], symbols[left])
            keep_mask[left + 1] = False
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            active_ids = active_ids[can_merge]
            lengths = ragged.segment_sums(keep_mask, offsets)[can_merge]
        return final_lengths

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = np.full(len(left), _NO_MERGE, np.int32)
        matched, pair_indices = ragged.find_sorted(left << 32 | right, self._pairs)
        ranks[matched] = self._ranks[pair_indices]
        return ranks


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in `aaaa`), starting with the leftmost."""
    run_lengths = np.diff(ragged.run_offsets(positions - np.arange(len(positions))))
    return positions[ragged.concat_ranges(0, run_lengths) % 2 == 0]
