"""Shuffle fingerprints (about one per word) in binary packets to avoid the overhead of one Spark row each."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm import ragged
from shelfcast.llm.frames import count_partitions_needed, get_shuffle_partitions

Entries = Mapping[str, np.ndarray]

ENTRIES_PER_BUCKET = 1 << 20


def take(entries: Entries, indices: np.ndarray) -> Entries:
    return {name: column[indices] for name, column in entries.items()}


def group_entries_by_key(entries: Entries) -> tuple[Entries, np.ndarray]:
    """Return the entries sorted by `key`, and the offsets of each group of equal keys."""
    entries = take(entries, np.argsort(entries["key"]))
    return entries, ragged.run_offsets(entries["key"])


@dataclass(frozen=True)
class Packets:
    """A columnar shuffle format in which each row holds all of one mapper's entries for one bucket.

    `types` maps each column to its NumPy dtype. A bucket is loaded whole, so mappers first pre-aggregate each key to a
    few entries. Columns use byte stream split encoding (all first bytes, then all second, etc.), which compresses well.
    """

    types: Mapping[str, str]
    n_buckets: int

    @classmethod
    def sized_for(cls, spark: SparkSession, n_entries: int, **types: str) -> Packets:
        n_partitions = get_shuffle_partitions(spark)
        return cls(
            types,
            n_partitions
            * count_partitions_needed(n_entries, n_partitions * ENTRIES_PER_BUCKET),
        )

    @property
    def schema(self) -> str:
        return ", ".join(["bucket int", *(f"{name} binary" for name in self.types)])

    def pack(
        self, entries: Entries, partition_keys: np.ndarray | None = None
    ) -> pa.RecordBatch:
        """Serialize entries into one row per bucket, assigned by partition key (default: `key`) modulo `n_buckets`."""
        buckets = (
            entries["key"] if partition_keys is None else partition_keys
        ) % self.n_buckets
        order = np.argsort(
            buckets.astype(np.min_scalar_type(self.n_buckets)), kind="stable"
        )
        offsets = ragged.run_offsets(buckets[order])
        columns = {"bucket": buckets[order[offsets[:-1]]].astype(np.int32)}
        for name, dtype in self.types.items():
            byte_planes = (
                entries[name][order].astype(dtype, copy=False)[:, None].view(np.uint8).T
            )
            columns[name] = pa.array(
                [
                    byte_planes[:, start:end].tobytes()
                    for start, end in pairwise(offsets)
                ],
                pa.binary(),
            )
        return pa.record_batch(columns)

    def unpack(self, packets: pa.Table) -> Entries:
        entries = {}
        for name, dtype in self.types.items():
            itemsize = np.dtype(dtype).itemsize
            byte_planes = [
                np.frombuffer(payload, np.uint8).reshape(itemsize, -1)
                for payload in [b"", *packets[name].to_pylist()]
            ]
            entries[name] = (
                np.column_stack(tuple(np.hstack(byte_planes))).view(dtype).ravel()
            )
        return entries

    def reduce(
        self,
        packets: DataFrame,
        reducer: Callable[[Entries], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Group entries by bucket and reduce each bucket to rows of `schema`. Buckets are partitioned round-robin."""

        def reduce_bucket(bucket: pa.Table) -> pa.Table:
            return pa.Table.from_batches([reducer(self.unpack(bucket))])

        partitioned = packets.repartitionById(
            get_shuffle_partitions(packets.sparkSession), "bucket"
        )
        return partitioned.groupBy("bucket").applyInArrow(reduce_bucket, schema)
