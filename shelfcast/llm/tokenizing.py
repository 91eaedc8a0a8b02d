"""Token ids from a `tokenizers` file, with each distinct word encoded once per worker."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shelfcast.llm import ragged
from shelfcast.llm.frames import (
    ID_COLUMNS,
    SLICE_BYTES,
    map_texts,
    broadcast_with_worker_cache,
)
from shelfcast.llm.words import lookup_indices, utf8_bytes

# Twice the usual slice, because every slice searches the whole cache once.
TOKENIZING_SLICE_BYTES = 2 * SLICE_BYTES

_CACHE_BYTES = 64 << 20
_BYTES_PER_CALL = 8 << 10
_UNCACHED_BYTES_PER_BATCH = 256 << 10

# Between two such chunks `split_chunks` would always cut.
_ORDINARY_CHUNK_PATTERN = r"(?s)^[ \n].*[!-~\x{c0}-\x{fff}]$"
# Has the places at which common tokenizers look across white space.
_PROBE_TEXT = "One two,\n\nthree  4 56.\r\n it's \t  (é) \n"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(definition: str) -> Tokenizer:
    # A task has one core, so the library's own threads would only compete with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def tokenize(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    keep: Sequence[str] = ID_COLUMNS,
    id_type: str = "<u4",
    with_tallies: bool = False,
) -> DataFrame:
    """The columns in `keep`, `n_tokens` and `ids`: the ids of the whole `text` and then `end_id`, packed as `id_type`.

    No other special token is added. A null text is empty and so has just the end id. `with_tallies`, a few rows also
    get a `tally` of ids and counts. These add up to the counts in all rows, and are far cheaper to read than the ids.
    """
    definition = Path(tokenizer_path).read_text("utf-8")
    encoder = broadcast_with_worker_cache(
        docs.sparkSession,
        lambda text: _Encoder(load_tokenizer(text), np.dtype(id_type)),
        definition,
    )

    def encode(texts: pa.StringArray) -> Mapping[str, Sequence]:
        ids, lengths = encoder().encode(texts)
        ended = np.insert(ids, ragged.lengths_to_offsets(lengths)[1:], end_id)
        result = {
            "n_tokens": lengths + 1,
            "ids": ragged.to_binary_array(
                ended, ragged.lengths_to_offsets(lengths + 1)
            ),
        }
        if with_tallies:
            counts = np.bincount(ended)
            tally = pa.StructArray.from_arrays(
                [np.flatnonzero(counts), counts[counts > 0]], ["id", "n"]
            )
            result["tally"] = ragged.to_list_array(
                tally, [len(tally)] + [0] * (len(texts) - 1)
            )
        return result

    schema = (
        "n_tokens long, ids binary"
        + ", tally array<struct<id: long, n: long>>" * with_tallies
    )
    return map_texts(docs, encode, schema, keep, slice_bytes=TOKENIZING_SLICE_BYTES)


def split_chunks(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Cut texts into words with their leading white space. Returns these chunks and each text's offsets in them.

    A cut lies before a space or line feed that follows a visible character. Characters whose first byte is 0xC2 or
    0xE1 to 0xE3 don't count, since all white space outside ASCII is among them. A comma or full stop is cut from an
    ASCII letter before it too, because it would make a known word look new.
    """
    data, text_offsets = utf8_bytes(texts)
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    last = padded[2:-1]
    second_last = padded[1:-2]
    third_last = padded[:-3]
    follows_visible = (
        (last > 0x20)
        & (second_last != 0xC2)
        & ((third_last < 0xE1) | (third_last > 0xE3))
    )
    is_cut = np.append(
        ((data == ord(" ")) | (data == ord("\n"))) & follows_visible, True
    )
    stops = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    is_cut[stops] = (last[stops] >= ord("a")) & (last[stops] <= ord("z"))
    is_cut[text_offsets] = True
    cuts = np.flatnonzero(is_cut).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(cuts, text_offsets)


class ChunkCache:
    """A function of chunks that remembers its results. When full, it forgets the newer half, which is the rarer."""

    def __init__(
        self, compute: Callable[[pa.StringArray], pa.Array], result_type: pa.DataType
    ) -> None:
        self._compute = compute
        self._chunks = pa.array([], pa.string())
        self._results = pa.array([], result_type)

    def __call__(self, chunks: pa.StringArray) -> pa.Array:
        while self._chunks.nbytes + self._results.nbytes > _CACHE_BYTES:
            half = len(self._chunks) // 2
            self._chunks, self._results = self._chunks[:half], self._results[:half]
        encoded = chunks.dictionary_encode()
        positions = lookup_indices(self._chunks, encoded.dictionary)
        new = encoded.dictionary.filter(positions < 0)
        positions[positions < 0] = len(self._chunks) + np.arange(len(new))
        computed = [
            self._compute(part)
            for part in _batch_by_size(new, _UNCACHED_BYTES_PER_BATCH)
        ]
        self._chunks = pa.concat_arrays([self._chunks, new])
        self._results = pa.concat_arrays([self._results, *computed])
        return self._results.take(positions).take(encoded.indices)


class _Encoder:
    """Encodes chunk by chunk, or text by text if the tokenizer gives other ids for the chunks of a probe text."""

    def __init__(self, tokenizer: Tokenizer, id_type: np.dtype) -> None:
        self._tokenizer = tokenizer
        self._id_type = id_type
        added = {
            number: token.content
            for number, token in tokenizer.get_added_tokens_decoder().items()
        }
        probe = pa.array([_PROBE_TEXT + " ".join(added.values())])
        self._by_chunk = (
            self._encode_each(probe).flatten()
            == self._encode_each(split_chunks(probe)[0]).flatten()
        )

        # In a plain byte-level vocabulary, each character of a token stands for one byte of the text.
        is_byte_level = tokenizer.normalizer is None and isinstance(
            tokenizer.pre_tokenizer, ByteLevel
        )
        sizes = {number: len(token) for token, number in tokenizer.get_vocab().items()}
        sizes |= {number: len(content.encode()) for number, content in added.items()}
        self._token_bytes = np.bincount(list(sizes), list(sizes.values())).astype(
            np.int64
        )
        encode = (
            self._encode_joined
            if self._by_chunk and is_byte_level
            else self._encode_each
        )
        self._cache = ChunkCache(encode, pa.list_(pa.from_numpy_dtype(id_type)))

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        chunks, offsets = (
            split_chunks(texts)
            if self._by_chunk
            else (texts, np.arange(len(texts) + 1))
        )
        ids = self._cache(chunks)
        return ids.flatten().to_numpy(), np.diff(
            ids.offsets.to_numpy()[offsets]
        ).astype(np.int64)

    def _encode_joined(self, chunks: pa.StringArray) -> pa.ListArray:
        """Encode ordinary words as running text, which is twice as fast, and part their ids by the bytes they cover."""
        is_ordinary = pc.match_substring_regex(
            chunks, _ORDINARY_CHUNK_PATTERN
        ).to_numpy(zero_copy_only=False)
        words = chunks.filter(is_ordinary)
        texts = [
            utf8_bytes(part)[0].tobytes().decode()
            for part in _batch_by_size(words, _BYTES_PER_CALL)
        ]
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self._id_type
        )
        offsets = np.searchsorted(
            ragged.lengths_to_offsets(self._token_bytes[ids]), utf8_bytes(words)[1]
        )
        others = self._encode_each(chunks.filter(~is_ordinary))
        both = pa.concat_arrays([ragged.to_list_array(ids, np.diff(offsets)), others])
        return both.take(
            np.where(
                is_ordinary, is_ordinary.cumsum(), len(words) + (~is_ordinary).cumsum()
            )
            - 1
        )

    def _encode_each(self, chunks: pa.StringArray) -> pa.ListArray:
        ids = [np.zeros(0, self._id_type)]
        lengths = [np.zeros(0, np.int64)]
        for part in _batch_by_size(chunks, _BYTES_PER_CALL):
            encoding = self._tokenizer.encode(
                part.to_pylist(), is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, self._id_type))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(part))
            )
        return ragged.to_list_array(np.concatenate(ids), np.concatenate(lengths))


def _batch_by_size(chunks: pa.StringArray, limit: int) -> list[pa.StringArray]:
    return [
        chunks[part]
        for part in ragged.slice_by_weight(pc.binary_length(chunks).to_numpy(), limit)
    ]
