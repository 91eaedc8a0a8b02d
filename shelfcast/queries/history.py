"""Queries that load, validate, clean and export the sales history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.panel import aggregate_order_lines
from shelfcast.operators.quality import audit_history, fill_calendar, find_sales_gaps
from shelfcast.operators.uploads import validate_lines, describe_uploads
from shelfcast.plans.ingest import (
    export_panel,
    ingest_lines,
    load_panel,
    quarantine_lines,
)
from shelfcast.plans.updates import read_active_days, merge_updates, store_panel
from shelfcast.schema import DAY_KEYS, EXTRAS_COLUMN
from shelfcast.session import create_scratch_folder
from shelfcast.sources.stored import PartitionedTable
from shelfcast.sources.tables import (
    read_history,
    read_order_lines,
    read_panel,
    read_table,
    read_upload_lines,
)


def load_sales_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history deduplicated by store, SKU and date, with the source record count per key."""
    return load_panel(
        read_history(spark, data_dir), create_scratch_folder(spark, "panel")
    ).table.read()


def ingest_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the valid lines of all uploaded files into one typed table. Use `ingest_folder` for files on disk."""
    return (
        ingest_lines(
            read_upload_lines(spark, data_dir), create_scratch_folder(spark, "ingest")
        )
        .table.read()
        .drop(EXTRAS_COLUMN)
    )


def quarantine_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return invalid uploaded lines and files, each with the first validation rule it fails."""
    return quarantine_lines(
        validate_lines(read_upload_lines(spark, data_dir)),
        create_scratch_folder(spark, "ingest"),
    ).read()


def check_upload_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each uploaded file's missing and extra columns, and the model features it can supply."""
    return describe_uploads(read_table(spark, data_dir, "sales_uploads"))


def audit_sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate, corrected, missing-key and suspect source rows per store."""
    return audit_history(read_history(spark, data_dir))


def find_missing_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges with missing sales, which misalign lags and reduce the number of training rows."""
    return find_sales_gaps(read_panel(spark, data_dir))


def fill_calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add rows for missing dates to the panel so that row offsets equal day offsets."""
    return fill_calendar(read_panel(spark, data_dir))


def export_sorted_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the panel to sorted CSV files and read it back with each row's position."""
    return export_panel(
        read_panel(spark, data_dir), create_scratch_folder(spark, "export")
    ).read_in_order()


def panel_from_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order lines into a stored daily panel, mapping suppliers to stores and parts to SKUs."""
    panel = aggregate_order_lines(read_order_lines(spark, data_dir))
    return (
        PartitionedTable(spark, create_scratch_folder(spark, "panel"), DAY_KEYS)
        .replace(panel)
        .read()
    )


def merge_sales_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge inserts, updates and deletes into the stored panel and return its active rows."""
    scratch_dir = create_scratch_folder(spark, "merge")
    panel = store_panel(read_panel(spark, data_dir), f"{scratch_dir}/panel")
    merge_updates(
        panel, read_table(spark, data_dir, "sales_updates"), f"{scratch_dir}/quarantine"
    )
    return read_active_days(panel)
