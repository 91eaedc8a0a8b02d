"""Streaming jobs that maintain sales tables from file uploads and change feeds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfcast.operators.relational import latest_per_key
from shelfcast.operators.updates import get_latest_updates
from shelfcast.operators.uploads import (
    LINE_KEYS,
    get_accepted_lines,
    validate_lines,
    explode_lines,
    get_rejected_lines,
)
from shelfcast.schema import DAY_KEYS, SALES_COLUMNS
from shelfcast.session import materialize, repartition_for_compute
from shelfcast.sources.csv_files import (
    STREAM_BATCH_BYTES,
    number_lines,
    list_skipped_files,
    watch_csv_folder,
)
from shelfcast.sources.stored import PartitionedTable, month_layout
from shelfcast.sources.versions import PartitionSpec
from shelfcast.streaming.runner import (
    StreamJob,
    create_empty_batch,
    start_foreach_batch,
)


def start_upload_ingest(
    uploads: DataFrame, output_path: str, interval: str | None = None
) -> tuple[StreamJob, StreamJob]:
    """Upsert daily sales from uploads, keeping the newest file's last line per key, and quarantine invalid lines.

    Returns the sales and quarantine jobs, which share one query. Each batch parses its files once and reads only
    the month partitions that they affect.
    """
    # Each file arrives as one row. Repartition its lines so that a large file isn't parsed by a single task.
    return _start_ingest(
        uploads,
        lambda files: repartition_for_compute(explode_lines(files), LINE_KEYS),
        explode_lines(create_empty_batch(uploads)),
        output_path,
        interval,
    )


def start_folder_ingest(
    spark: SparkSession,
    path: str,
    output_path: str,
    interval: str | None = None,
    batch_bytes: int = STREAM_BATCH_BYTES,
) -> tuple[StreamJob, StreamJob]:
    """Ingest CSV files moved into a folder, like `start_upload_ingest`. Large files are split across tasks.

    The streaming source skips empty and hidden files, so any in the folder are quarantined each time the job starts.
    """
    lines = watch_csv_folder(spark, path, batch_bytes)
    return _start_ingest(
        lines, number_lines, list_skipped_files(spark, path), output_path, interval
    )


def start_panel_merge(
    panel: DataFrame, updates: DataFrame, output_path: str, interval: str | None = None
) -> StreamJob:
    """Write the panel on the first start, then merge a stream of updates into it. The highest `update_id` wins.

    The state store holds the latest update for each day, so a batch writes without reading the target table.
    """
    table = init_panel_table(panel, f"{output_path}/panel", month_layout())
    query = start_foreach_batch(
        get_latest_updates(updates),
        lambda batch_df, _: apply_latest_updates(table, batch_df),
        f"{output_path}/checkpoint",
        interval,
    )
    return StreamJob(query, table)


def init_panel_table(
    panel: DataFrame, path: str, partition_spec: PartitionSpec
) -> PartitionedTable:
    """Return the table at `path`, initializing it from the panel if new. `update_id` is null until a row is updated."""
    initial_df = panel.withColumn("update_id", lit(None).cast("long"))
    return PartitionedTable(
        panel.sparkSession, path, DAY_KEYS, partition_spec
    ).start_with(initial_df)


def apply_latest_updates(
    panel_table: PartitionedTable, latest_updates: DataFrame
) -> PartitionedTable:
    """Upsert a batch from `get_latest_updates`, deleting withdrawn days."""
    return panel_table.upsert(latest_updates, removed=col("withdrawn"))


def _start_ingest(
    stream_df: DataFrame,
    to_lines: Callable[[DataFrame], DataFrame],
    skipped_files: DataFrame,
    output_path: str,
    interval: str | None,
) -> tuple[StreamJob, StreamJob]:
    """Quarantine the placeholder lines in `skipped_files`, then convert each batch with `to_lines` and ingest it."""
    spark = stream_df.sparkSession
    columns = [*SALES_COLUMNS, *LINE_KEYS]
    initial_lines = validate_lines(skipped_files)
    sales_table = PartitionedTable(
        spark, f"{output_path}/sales", DAY_KEYS, month_layout()
    ).start_with(initial_lines.select(*columns).limit(0))
    quarantine_table, rejected_lines = PartitionedTable(
        spark, f"{output_path}/quarantine", LINE_KEYS
    ), get_rejected_lines(initial_lines)
    quarantine_table = (
        quarantine_table.upsert(rejected_lines)
        if quarantine_table.exists()
        else quarantine_table.replace(rejected_lines)
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        validated_lines = materialize(validate_lines(to_lines(batch_df)), "lines")
        quarantine_table.upsert(get_rejected_lines(validated_lines))
        new_sales = get_accepted_lines(validated_lines).select(*columns)
        sales_table.upsert(
            latest_per_key(
                new_sales.unionByName(sales_table.read_matching(new_sales, DAY_KEYS)),
                DAY_KEYS,
                LINE_KEYS,
            )
        )

    query = start_foreach_batch(
        stream_df, process_batch, f"{output_path}/checkpoint", interval
    )
    return StreamJob(query, sales_table), StreamJob(query, quarantine_table)
