"""Helpers for starting streaming jobs and replaying files as streams."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfcast.files import count_input_files, estimate_input_bytes
from shelfcast.session import (
    default_settings,
    create_scratch_folder,
    scratch_scope,
    single_machine_defaults,
)
from shelfcast.sources.stored import PartitionedTable

REPLAY_BATCHES = 3
REPLAY_BATCH_BYTES = 64 << 30

# State never expires, so keep it on disk rather than on the heap, and checkpoint only each batch's changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(NamedTuple):
    """A streaming query and its output table."""

    query: StreamingQuery
    table: PartitionedTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read its output table."""
        self.query.awaitTermination()
        return self.table.read()


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch's changed rows and batch ID, resuming from the checkpoint.

    An interrupted batch is reprocessed on restart, so `process_batch` must be idempotent. With an `interval` such as
    "5 minutes" the query keeps running; otherwise it stops after processing all available data.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch_with_cleanup)
        .trigger(**trigger)
    )
    with default_settings(
        stream_df.sparkSession,
        _STATE_STORE_CONF | single_machine_defaults(stream_df.sparkSession),
    ):
        return writer.start(checkpointLocation=checkpoint_path)


def create_empty_batch(stream_df: DataFrame) -> DataFrame:
    """Create an empty DataFrame with the stream's schema, used to initialize tables before any data arrives."""
    return stream_df.sparkSession.createDataFrame([], stream_df.schema).limit(0)


def replay_as_stream(
    spark: SparkSession,
    path: str,
    n_batches: int = REPLAY_BATCHES,
    batch_bytes: int = REPLAY_BATCH_BYTES,
) -> DataFrame:
    """Stream a Parquet table for a backfill in about `n_batches` batches, or more to keep each within `batch_bytes`.

    A table with enough files is read in place. Otherwise it is first copied into smaller files.
    """
    source_df = spark.read.parquet(path)
    if count_input_files(source_df) < n_batches:
        path = f"{create_scratch_folder(spark, 'replay')}/files"
        rows_per_file = math.ceil(
            source_df.count() / (n_batches * spark.sparkContext.defaultParallelism)
        )
        source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        source_df = spark.read.schema(source_df.schema).parquet(path)
    reader = spark.readStream.schema(source_df.schema)
    if estimate_input_bytes(source_df) > n_batches * batch_bytes:
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)
    return reader.option(
        "maxFilesPerTrigger", math.ceil(count_input_files(source_df) / n_batches)
    ).parquet(path)
