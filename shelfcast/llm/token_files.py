"""Read and write a corpus as compressed token ids in document order.

A token folder contains `blocks/`, with Parquet files ordered by name, and `manifest.json`, which is written last.
Each Parquet row is one `rans` block of complete documents, along with their ids and lengths. The manifest stores the
frequency table shared by all blocks and the offset of each file's first token. This lets any task decode any block,
while Spark's commit protocol keeps output from lost executors out of the folder.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, inline, spark_partition_id
from tokenizers import Tokenizer

from shelfcast.files import Folder
from shelfcast.llm import ragged, rans
from shelfcast.llm.frames import (
    count_partitions_needed,
    broadcast_with_worker_cache,
    materialize,
)
from shelfcast.llm.tokenizing import tokenize
from shelfcast.session import scratch_scope

BLOCK_TOKENS = 1 << 20
FILE_TOKENS = 1 << 26

_MANIFEST, _BLOCKS = "manifest.json", "blocks"
_BLOCK_SCHEMA = "file int, start long, n_tokens long, doc_ids array<long>, lengths array<long>, data binary"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Tokenize each full `text`, append `end_id`, and write the token ids to a new folder in ascending `doc_id` order.

    Null text is treated as empty and produces only `end_id`. Null ids sort first, and rows with duplicate ids are all
    retained, ordered by the checksum of their tokens. Documents are never split, so a very long one produces an
    oversized block. Other columns are ignored. Empty input produces a folder that reads back as an empty DataFrame.
    """
    spark = docs.sparkSession
    folder = Folder(docs.sparkSession, path)
    vocab_size = (
        max(end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()) + 1
    )
    id_type = "<u2" if vocab_size <= 1 << 16 else "<u4"
    with scratch_scope():
        texts = docs.select(col("doc_id").cast("long"), "text")
        tokens = materialize(
            tokenize(texts, tokenizer_path, end_id, id_type=id_type, with_tallies=True),
            "tokens",
        )
        counts = _count_ids(tokens, vocab_size)
        frequencies = rans.quantize(counts)
        get_coder = broadcast_with_worker_cache(spark, rans.Coder, frequencies)

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            start = 0
            for block in _group_into_blocks(batches, block_tokens):
                ids = np.frombuffer(b"".join(block["ids"].to_pylist()), id_type)
                yield pa.record_batch(
                    {
                        "file": block["file"].chunk(0)[:1],
                        "start": [start],
                        "n_tokens": [len(ids)],
                        "doc_ids": ragged.to_list_array(
                            block["doc_id"].combine_chunks(), [len(block)]
                        ),
                        "lengths": ragged.to_list_array(
                            block["n_tokens"].combine_chunks(), [len(block)]
                        ),
                        "data": [get_coder().encode(ids)],
                    }
                )
                start += len(ids)

        total_tokens = int(counts.sum())
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_files = max(
            count_partitions_needed(total_tokens, file_tokens),
            min(
                shuffle_partitions, count_partitions_needed(total_tokens, block_tokens)
            ),
        )
        sort_keys = ["doc_id", crc32("ids")]
        sorted_tokens = (
            tokens.drop("tally")
            .repartitionByRange(n_files, *sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        blocks = sorted_tokens.withColumn("file", spark_partition_id()).mapInArrow(
            encode_partition, _BLOCK_SCHEMA
        )
        blocks.write.parquet(folder / _BLOCKS, compression="none")

    tokens_by_file = dict(
        _read_blocks(spark, folder).groupBy("file").agg(F.sum("n_tokens")).collect()
    )
    file_offsets = ragged.lengths_to_offsets(
        [
            tokens_by_file.get(file_id, 0)
            for file_id in range(max(tokens_by_file, default=0) + 1)
        ]
    )
    folder.create_text(
        _MANIFEST,
        json.dumps(
            {"frequencies": frequencies.tolist(), "starts": file_offsets.tolist()}
        ),
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a token folder into one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` contains little-endian unsigned 32-bit integers. A corrupt block fails the read with `CorruptBlockError`.
    """
    folder = Folder(spark, path)
    if not folder.has(_MANIFEST):
        raise FileNotFoundError(f"{path} holds no finished token files")

    def parse_manifest(manifest_json: str) -> tuple[rans.Coder, list[int]]:
        manifest = json.loads(manifest_json)
        return rans.Coder(np.array(manifest["frequencies"])), manifest["starts"]

    get_manifest = broadcast_with_worker_cache(
        spark, parse_manifest, folder.read_text(_MANIFEST)
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, file_offsets = get_manifest()
        for batch in batches:
            for row_index in range(len(batch)):
                [block] = batch[row_index : row_index + 1].to_pylist()
                offsets = ragged.lengths_to_offsets(block["lengths"])
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(block["doc_ids"], pa.int64()),
                        "start": file_offsets[block["file"]]
                        + block["start"]
                        + offsets[:-1],
                        "n_tokens": block["lengths"],
                        "ids": ragged.to_binary_array(
                            coder.decode(block["data"]), offsets
                        ),
                    }
                )

    return _read_blocks(spark, folder).mapInArrow(
        decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_blocks(spark: SparkSession, folder: Folder) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(folder / _BLOCKS)


def _count_ids(tokens: DataFrame, vocab_size: int) -> np.ndarray:
    """Count the occurrences of each token id across the corpus."""
    totals = tokens.select(inline("tally")).groupBy("id").agg(F.sum("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _group_into_blocks(
    batches: Iterable[pa.RecordBatch], block_tokens: int
) -> Iterator[pa.Table]:
    """Group consecutive documents into blocks, flushing each block once it reaches `block_tokens` tokens."""
    buffer, buffered_tokens = [], 0
    for batch in batches:
        start = 0
        for end, n_tokens in enumerate(batch["n_tokens"].to_numpy().tolist(), start=1):
            buffered_tokens += n_tokens
            if buffered_tokens >= block_tokens:
                yield pa.Table.from_batches([*buffer, batch[start:end]])
                buffer, buffered_tokens, start = [], 0, end
        if start < len(batch):
            buffer.append(batch[start:])
    if buffer:
        yield pa.Table.from_batches(buffer)
