"""Forecasts submitted by planners. Issues overlap, and a row can be resubmitted with a higher `forecast_id`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lag, max_by, min_by

from shelfcast.functions.numbers import finite_or_null
from shelfcast.operators.panel import has_keys
from shelfcast.operators.relational import latest_per_key, prefilter_by_range
from shelfcast.schema import DAY_KEYS

ISSUE_KEYS = (*DAY_KEYS, "issued_on")


def filter_valid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Drop rows with a null or empty key, a null issue date, or a null or non-finite forecast."""
    return forecasts.filter(
        has_keys()
        & col("issued_on").isNotNull()
        & finite_or_null(col("forecast")).isNotNull()
    )


def deduplicate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Keep the valid row with the highest `forecast_id` per store, SKU, date and issue date."""
    return latest_per_key(
        filter_valid_forecasts(forecasts), ISSUE_KEYS, ["forecast_id"]
    )


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest valid forecast per store, SKU and date, by `issued_on` and then `forecast_id`."""
    return latest_per_key(
        filter_valid_forecasts(forecasts), DAY_KEYS, ["issued_on", "forecast_id"]
    )


def lead_days() -> Column:
    """Return the forecast lead time in days."""
    return datediff("date", "issued_on")


def join_actual_sales(forecasts: DataFrame, panel: DataFrame) -> DataFrame:
    """Join each forecast to the actual `sales` for its date, dropping forecasts without actuals."""
    actuals = prefilter_by_range(panel, forecasts, "date").filter(
        col("sales").isNotNull()
    )
    return forecasts.join(actuals.select(*DAY_KEYS, "sales"), list(DAY_KEYS))


def compute_revisions(forecasts: DataFrame) -> DataFrame:
    """Summarize the changes between consecutive issues for each store, SKU and date forecast more than once."""
    previous_forecast = lag("forecast").over(
        Window.partitionBy(*DAY_KEYS).orderBy("issued_on")
    )
    return (
        forecasts.withColumn("change", F.abs(col("forecast") - previous_forecast))
        .groupBy("date", "store_id", "sku_id")
        .agg(
            count("*").alias("n_issues"),
            min_by("forecast", "issued_on").alias("first_forecast"),
            max_by("forecast", "issued_on").alias("last_forecast"),
            F.sum("change").alias("total_change"),
            F.max("change").alias("largest_change"),
        )
        .filter(col("n_issues") > 1)
    )
