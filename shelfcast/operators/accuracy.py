"""Forecast accuracy metrics. The operators take *pairs*: forecasts joined to actual sales for the forecast date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_if, lit, try_divide

from shelfcast.operators.issues import lead_days
from shelfcast.operators.relational import top_n_per_key
from shelfcast.operators.scoring import error_metrics, prediction_error
from shelfcast.schema import SERIES_KEYS


def errors_by_step(pairs: DataFrame) -> DataFrame:
    """Compute error metrics per store and forecast horizon step (days ahead)."""
    return pairs.groupBy("store_id", "step").agg(
        count("*").alias("n"), *error_metrics("forecast")
    )


def accuracy_rollup(pairs: DataFrame) -> DataFrame:
    """Compute error metrics overall and by store, SKU and lead time in a single aggregation."""
    dimensions = {
        "all": lit("all"),
        "store": col("store_id"),
        "sku": col("sku_id"),
        "lead": lead_days(),
    }
    with_dimensions = pairs.withColumns(
        {level: column.cast("string") for level, column in dimensions.items()}
    )
    return (
        with_dimensions.unpivot(
            ["forecast", "sales"], list(dimensions), "level", "member"
        )
        .groupBy("level", "member")
        .agg(
            count("*").alias("n"),
            F.sum("forecast").alias("forecast_total"),
            F.sum("sales").alias("sales_total"),
            *error_metrics("forecast"),
            try_divide(
                F.sum(F.abs(prediction_error("forecast"))), F.sum(F.abs("sales"))
            ).alias("wape"),
        )
    )


def worst_series(pairs: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` SKUs per store with the largest total absolute forecast error, in units."""
    series_errors = pairs.groupBy(*SERIES_KEYS).agg(
        count("*").alias("n"),
        F.sum(F.abs(prediction_error("forecast"))).alias("abs_error"),
        count_if(col("forecast") < col("sales")).alias("n_under"),
    )
    ranked = top_n_per_key(
        series_errors,
        ["store_id"],
        [F.round("abs_error", 6).desc(), asc("sku_id")],
        top_n,
    )
    return ranked.select("store_id", "position", "sku_id", "n", "abs_error", "n_under")


def interval_coverage(pairs: DataFrame) -> DataFrame:
    """Count forecast errors within one and two `sigma`, and beyond two `sigma` in each direction, per lead time."""
    z_score = col("score")
    return (
        pairs.withColumn(
            "score", F.round(prediction_error("forecast") / col("sigma"), 9)
        )
        .groupBy(lead_days().alias("lead_days"))
        .agg(
            count("*").alias("n"),
            count_if(F.abs(z_score) <= 1).alias("n_within_1"),
            count_if(F.abs(z_score) <= 2).alias("n_within_2"),
            count_if(z_score > 2).alias("n_above"),
            count_if(z_score < -2).alias("n_below"),
        )
    )
