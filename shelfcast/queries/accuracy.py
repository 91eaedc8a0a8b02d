"""Queries for forecast accuracy against actual sales, and for revisions between forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.accuracy import (
    accuracy_rollup,
    errors_by_step,
    interval_coverage,
    worst_series,
)
from shelfcast.operators.forecasting import backtest_forecasts
from shelfcast.operators.issues import lead_days, compute_revisions, join_actual_sales
from shelfcast.operators.scoring import prediction_error
from shelfcast.operators.sketches import estimate_quantiles
from shelfcast.operators.volatility import join_sales_and_sigma_as_of_issue
from shelfcast.sources.tables import (
    read_current_models,
    read_issued_forecasts,
    read_panel,
    read_latest_forecasts,
)


def backtest_recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the recursive forecast from past origins and return errors by store and horizon step."""
    return errors_by_step(
        backtest_forecasts(
            read_panel(spark, data_dir), read_current_models(spark, data_dir)
        )
    )


def forecast_accuracy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the errors of issued forecasts overall and by store, SKU and lead time."""
    return accuracy_rollup(
        join_actual_sales(
            read_issued_forecasts(spark, data_dir), read_panel(spark, data_dir)
        )
    )


def worst_series_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five SKUs per store whose latest forecasts have the largest error in units."""
    return worst_series(
        join_actual_sales(
            read_latest_forecasts(spark, data_dir), read_panel(spark, data_dir)
        )
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change between consecutively issued forecasts for each target date."""
    return compute_revisions(read_issued_forecasts(spark, data_dir))


def forecast_interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one- and two-sigma interval coverage, using sigma as of each forecast's issue date."""
    forecasts_with_actuals = join_sales_and_sigma_as_of_issue(
        read_issued_forecasts(spark, data_dir), read_panel(spark, data_dir)
    )
    return interval_coverage(forecasts_with_actuals)


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate empirical prediction intervals by store and lead time."""
    forecasts_with_actuals = join_actual_sales(
        read_issued_forecasts(spark, data_dir), read_panel(spark, data_dir)
    )
    quantile_levels = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    return estimate_quantiles(
        forecasts_with_actuals,
        ["store_id", lead_days().alias("lead_days")],
        prediction_error("forecast"),
        quantile_levels,
    )
