"""Incremental updates to the stored panel and feature table. Only changed rows are written."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shelfcast.operators.features import add_features
from shelfcast.operators.panel import has_keys, sales_columns
from shelfcast.operators.relational import latest_per_key
from shelfcast.operators.updates import get_latest_updates, get_updated_series
from shelfcast.plans.ingest import Loaded
from shelfcast.schema import DAY_KEYS, SERIES_KEYS
from shelfcast.session import materialize, repartition_if_large
from shelfcast.sources.stored import PartitionedTable, month_layout, store_bucket_layout

# Use more partitions: each task sorts its feature rows before writing, and they are several times wider than the input.
_PARTITION_MULTIPLIER = 2


def store_panel(panel: DataFrame, path: str) -> PartitionedTable:
    """Write a panel with the metadata columns needed to merge updates. Read it with `read_active_days`."""
    metadata_defaults = {
        "origin": lit("history"),
        "update_id": lit(None).cast("long"),
        "withdrawn": lit(False),
    }
    return PartitionedTable(panel.sparkSession, path, DAY_KEYS, month_layout()).replace(
        panel.withColumns(metadata_defaults)
    )


def read_active_days(panel: PartitionedTable) -> DataFrame:
    """Read the rows that aren't soft-deleted, each with its `origin`: 'history', 'updated' or 'inserted'."""
    return panel.read().filter(~col("withdrawn")).drop("update_id", "withdrawn")


def merge_updates(
    panel: PartitionedTable, updates: DataFrame, quarantine_path: str
) -> Loaded:
    """Atomically upsert updates into a stored panel, and quarantine those with missing keys.

    Each row keeps the ID of the last update applied to it, including soft deletes. The merge is therefore idempotent
    and ignores stale updates that arrive out of order in a later run.
    """
    invalid_updates = (
        updates.filter(~has_keys()).distinct().withColumn("reason", lit("missing_key"))
    )
    quarantine = PartitionedTable(updates.sparkSession, quarantine_path, ["update_id"])
    quarantine = (
        quarantine.upsert(invalid_updates)
        if quarantine.exists()
        else quarantine.replace(invalid_updates)
    )

    latest_updates = materialize(get_latest_updates(updates), "updates")
    existing_rows = panel.read_matching(latest_updates, DAY_KEYS).select(
        *DAY_KEYS, col("update_id").alias("merged_id"), "origin"
    )
    changes = (
        latest_updates.join(existing_rows, list(DAY_KEYS), "left")
        .filter(col("merged_id").isNull() | (col("update_id") > col("merged_id")))
        .withColumn(
            "origin", when(col("origin") != "inserted", "updated").otherwise("inserted")
        )
    )
    return Loaded(panel.upsert(changes), quarantine)


def store_features(panel: DataFrame, path: str) -> PartitionedTable:
    """Write the feature table for a full panel, overwriting any existing table and resetting its update log."""
    table = PartitionedTable(
        panel.sparkSession, path, DAY_KEYS, store_bucket_layout(gather=False)
    )
    return table.replace(
        add_features(repartition_if_large(panel, finer=_PARTITION_MULTIPLIER)),
        label=uuid.uuid4().hex,
    )


def refresh_features(features: PartitionedTable, updates: DataFrame) -> DataFrame:
    """Incrementally refresh a stored feature table to match a full rebuild, and return the refreshed rows.

    Each updated series is refreshed from its earliest updated date; other series are unchanged. An update log next
    to the table tracks the latest update per series and date, so stale updates are ignored even in later runs.
    """
    label = features.current().label
    incoming_updates = materialize(get_latest_updates(updates), "updates")
    update_log = PartitionedTable(
        features.spark, features.root / f"updates-{label}", DAY_KEYS, month_layout()
    )
    if update_log.exists():
        update_log.upsert(
            latest_per_key(
                incoming_updates.unionByName(
                    update_log.read_matching(incoming_updates, DAY_KEYS)
                ),
                DAY_KEYS,
                ["update_id"],
            )
        )
    latest_updates = update_log.start_with(incoming_updates).last_written()

    start_dates = latest_updates.groupBy(*SERIES_KEYS).agg(F.min("date").alias("start"))
    existing_rows = features.read_matching(latest_updates, SERIES_KEYS)
    recomputed_rows = add_features(
        get_updated_series(
            existing_rows.select(*sales_columns(existing_rows)), latest_updates
        )
    )
    affected_rows = recomputed_rows.join(start_dates, list(SERIES_KEYS)).filter(
        col("date") >= col("start")
    )
    return features.upsert(
        affected_rows, latest_updates.filter("withdrawn"), label
    ).last_written()
