"""Backfills for the streaming jobs. Each replays stored tables in micro-batches and returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.plans.retraining import import_models
from shelfcast.schema import SERIES_KEYS
from shelfcast.session import create_scratch_folder
from shelfcast.sources.tables import read_panel, read_table, table_path
from shelfcast.streaming.feed import (
    start_feed_delays,
    start_next_day_features,
    start_weekly_totals,
)
from shelfcast.streaming.forecasts import (
    start_error_tracking,
    start_order_recommendations,
)
from shelfcast.streaming.retraining import start_continuous_planning
from shelfcast.streaming.runner import replay_as_stream
from shelfcast.streaming.sales import start_panel_merge, start_upload_ingest


def stream_ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all uploaded files and return the ingested sales table."""
    uploads = replay_as_stream(spark, table_path(data_dir, "sales_uploads"))
    sales, _ = start_upload_ingest(uploads, create_scratch_folder(spark, "stream"))
    return sales.result()


def stream_merge_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all sales updates and return the merged panel."""
    updates = replay_as_stream(spark, table_path(data_dir, "sales_updates"))
    return start_panel_merge(
        read_panel(spark, data_dir), updates, create_scratch_folder(spark, "stream")
    ).result()


def stream_weekly_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sales feed and return weekly totals per store."""
    sales_stream = replay_as_stream(spark, table_path(data_dir, "daily_sales"))
    return start_weekly_totals(
        sales_stream, create_scratch_folder(spark, "stream")
    ).result()


def stream_next_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sales feed and return each series' next-day features."""
    sales_stream = replay_as_stream(spark, table_path(data_dir, "daily_sales"))
    return (
        start_next_day_features(sales_stream, create_scratch_folder(spark, "stream"))
        .result()
        .drop("past")
    )


def stream_feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sales feed and return record counts and delays by store and arrival date."""
    sales_stream = replay_as_stream(spark, table_path(data_dir, "daily_sales"))
    return start_feed_delays(
        sales_stream, create_scratch_folder(spark, "stream")
    ).result()


def stream_order_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all planner forecasts and return the latest order recommendations."""
    forecasts = replay_as_stream(spark, table_path(data_dir, "planner_forecasts"))
    return start_order_recommendations(
        forecasts, read_panel(spark, data_dir), create_scratch_folder(spark, "stream")
    ).result()


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay forecasts and sales updates, and return the error of each forecast whose target date has new sales."""
    forecasts = replay_as_stream(spark, table_path(data_dir, "planner_forecasts"))
    updates = replay_as_stream(spark, table_path(data_dir, "sales_updates"))
    return start_error_tracking(
        forecasts, updates, create_scratch_folder(spark, "stream")
    ).result()


def stream_continuous_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all sales updates and return the plan with each saved model's error metrics and a `retrained` flag."""
    scratch_dir = create_scratch_folder(spark, "stream")
    model_store = import_models(
        read_table(spark, data_dir, "saved_models"), f"{scratch_dir}/models"
    )
    updates = replay_as_stream(spark, table_path(data_dir, "sales_updates"))
    job = start_continuous_planning(
        read_panel(spark, data_dir), updates, model_store, scratch_dir
    )
    job.query.awaitTermination()
    retrained = job.retrained.read().select(*SERIES_KEYS, lit(True).alias("retrained"))
    error_metrics = job.health.read().select(*SERIES_KEYS, "usual_mae", "recent_mae")
    enriched_plan = (
        job.plan.read()
        .join(error_metrics, list(SERIES_KEYS), "left")
        .join(retrained, list(SERIES_KEYS), "left")
    )
    return enriched_plan.fillna(False, "retrained")
