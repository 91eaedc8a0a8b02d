"""Readers for the retail chain's input tables, stored as one Parquet dataset per table in a common folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.files import count_input_files
from shelfcast.operators.issues import deduplicate_forecasts, get_latest_forecasts
from shelfcast.operators.models import get_latest_models
from shelfcast.operators.panel import build_panel
from shelfcast.operators.updates import get_latest_updates, apply_updates
from shelfcast.operators.uploads import LINE_KEYS, explode_lines
from shelfcast.session import repartition_for_compute

# Maps the library's column names to source expressions on the transaction table.
_ORDER_LINE_COLUMNS = {
    "date": "to_date(l_shipdate)",
    "store_id": "l_suppkey",
    "sku_id": "l_partkey",
    "quantity": "l_quantity",
    "amount": "l_extendedprice",
    "discount": "l_discount",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales records, including duplicates and corrections."""
    return read_table(spark, data_dir, "daily_sales").drop("received_at")


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales history, deduplicated to one row per store, SKU and day."""
    return build_panel(read_history(spark, data_dir)).drop("record_id")


def read_updated_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the panel and apply the updates that arrived after the history cutoff."""
    return apply_updates(
        read_panel(spark, data_dir),
        get_latest_updates(read_table(spark, data_dir, "sales_updates")),
    )


def read_current_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest saved model for each series."""
    return get_latest_models(read_table(spark, data_dir, "saved_models"))


def read_issued_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the planner forecasts, deduplicated to one per series, day and forecast issue."""
    return deduplicate_forecasts(read_table(spark, data_dir, "planner_forecasts"))


def read_latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest planner forecast for each series and day."""
    return get_latest_forecasts(read_table(spark, data_dir, "planner_forecasts"))


def read_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all upload lines. Parsing is CPU-intensive, so repartition if there are fewer input files than cores."""
    uploads = read_table(spark, data_dir, "sales_uploads")
    has_few_files = count_input_files(uploads) < spark.sparkContext.defaultParallelism
    return (
        repartition_for_compute(explode_lines(uploads), LINE_KEYS)
        if has_few_files
        else explode_lines(uploads)
    )


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read transaction lines in the schema expected by `aggregate_order_lines`."""
    lines = read_table(spark, data_dir, "lineitem")
    return lines.selectExpr(
        *(f"{source} AS {name}" for name, source in _ORDER_LINE_COLUMNS.items())
    )
