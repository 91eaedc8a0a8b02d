"""Standalone queries for each planning pipeline step, in execution order, for tracing a value back to its source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, date_sub, desc, lead, lit

from shelfcast.operators import (
    costs,
    dataset,
    features,
    forecasting,
    holdout,
    models,
    orders,
    panel,
    scoring,
    volatility,
)
from shelfcast.operators.relational import top_n_per_key, with_prefix_sum
from shelfcast.plans.pipeline import UPLOAD_HORIZONS
from shelfcast.plans.retraining import import_models
from shelfcast.schema import DAY_KEYS, SERIES_KEYS
from shelfcast.session import create_scratch_folder
from shelfcast.sources.csv_files import CsvExport
from shelfcast.sources.tables import (
    read_current_models,
    read_order_lines,
    read_panel,
    read_latest_forecasts,
    read_table,
)

SAMPLE_ROWS = 5


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines with numeric store and SKU IDs converted to strings."""
    return panel.normalize_keys(read_order_lines(spark, data_dir))


def sort_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales with a global row number, `position`, ordered by store, SKU and date."""
    daily_sales = read_panel(spark, data_dir).select("date", *SERIES_KEYS, "sales")
    indexed_sales = with_prefix_sum(daily_sales, "rows_before", lit(1), DAY_KEYS)
    return indexed_sales.select(
        (col("rows_before") + 1).alias("position"), *daily_sales.columns
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the sorted panel."""
    return read_panel(spark, data_dir).orderBy(*DAY_KEYS).limit(SAMPLE_ROWS)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekday, ISO week, month, year and weekend flag for every panel row."""
    return features.add_calendar_features(
        read_panel(spark, data_dir).select("date", *SERIES_KEYS)
    )


def sales_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales lagged by 1, 2, 3, 7, 14 and 28 rows."""
    return _compute_lookback_features(spark, data_dir, features.lag_features())


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean of sales over the preceding 7, 14 and 28 rows."""
    return _compute_lookback_features(
        spark, data_dir, features.rolling_features(["mean"])
    )


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling sample standard deviation of sales over the preceding 7, 14 and 28 rows."""
    return _compute_lookback_features(
        spark, data_dir, features.rolling_features(["std"])
    )


def promo_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of the preceding 7 rows that were on promotion."""
    return _compute_lookback_features(spark, data_dir, features.promo_features())


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each row's keys and sales, followed by the feature columns in model input order."""
    features_df = features.add_features(read_panel(spark, data_dir))
    return features_df.select(
        "date", *SERIES_KEYS, "sales", *features.feature_columns(features_df.columns)
    )


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop feature rows with missing values, since models train only on complete rows."""
    return dataset.drop_incomplete_rows(
        features.add_features(read_panel(spark, data_dir))
    )


def fill_missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing feature values with 0, as is done at inference time."""
    return features.fill_missing_features(
        features.add_features(read_panel(spark, data_dir))
    )


def eligible_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series that are eligible for training."""
    return (
        holdout.compute_eligibility(read_panel(spark, data_dir))
        .filter("eligible")
        .select(*SERIES_KEYS, "n_complete")
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train/holdout split for each eligible series."""
    return dataset.training_rows(read_panel(spark, data_dir)).select(
        "date", *SERIES_KEYS, "sales", "is_test"
    )


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scaling divisor for each feature of each eligible series."""
    training_rows = dataset.training_rows(read_panel(spark, data_dir))
    return dataset.summarize_features(training_rows).select(
        *SERIES_KEYS, "feature", "scale"
    )


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout metrics for the seasonal naive baseline (7-row lag) that a new model must outperform."""
    holdout_rows = holdout.get_holdout_rows(read_panel(spark, data_dir))
    return scoring.compute_holdout_metrics(
        holdout_rows.withColumnRenamed("sales_lag_7", "prediction")
    )


def model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the current models through a model store and return one row per tree node."""
    store = import_models(
        read_table(spark, data_dir, "saved_models"),
        create_scratch_folder(spark, "models"),
    )
    return models.explode_tree_nodes(store.read())


def series_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the panel to the series that have a saved model."""
    return panel.semi_join_series(
        read_panel(spark, data_dir), read_current_models(spark, data_dir)
    )


def series_last_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and price at each series' forecast origin."""
    return forecasting.get_last_state(read_panel(spark, data_dir))


def future_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates in the forecast horizon with their assumed demand drivers."""
    return forecasting.build_future_frame(read_panel(spark, data_dir))


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 60 days recursively with the saved models, long enough to reveal convergence or drift."""
    current_models = read_current_models(spark, data_dir)
    return forecasting.recursive_forecast(
        read_panel(spark, data_dir), current_models, max(UPLOAD_HORIZONS)
    )


def latest_sigma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' latest sigma, with the end dates of its estimation window and of the series."""
    return volatility.latest_sigma(read_panel(spark, data_dir)).drop("used_default")


def attach_sigma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest forecasts to the sigma of their series."""
    latest_forecasts = read_latest_forecasts(spark, data_dir).select(
        "date", *SERIES_KEYS, "forecast"
    )
    return volatility.attach_sigma(
        latest_forecasts, volatility.latest_sigma(read_panel(spark, data_dir))
    )


def service_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's service level history. `valid_to` is inclusive, and null for the latest record."""
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("sku_id").orderBy("valid_from")
    )
    timeline = costs.build_cost_timeline(read_table(spark, data_dir, "sku_costs"))
    return timeline.select(
        "sku_id", "valid_from", date_sub(next_valid_from, 1).alias("valid_to"), "alpha"
    )


def safety_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the safety factor (z-score) implied by each SKU's latest costs."""
    timeline = costs.build_cost_timeline(read_table(spark, data_dir, "sku_costs"))
    return top_n_per_key(timeline, ["sku_id"], [desc("valid_from")]).select(
        "sku_id", "valid_from", "alpha", "z"
    )


def order_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order quantities for the latest forecasts using the default costs."""
    return orders.add_order_quantity(attach_sigma(spark, data_dir))


def write_table_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest forecasts to CSV and read them back."""
    latest_forecasts = read_latest_forecasts(spark, data_dir).select(
        "date", *SERIES_KEYS, "issued_on", "forecast"
    )
    return (
        CsvExport(spark, create_scratch_folder(spark, "export"))
        .write(latest_forecasts)
        .read()
    )


def _compute_lookback_features(
    spark: SparkSession, data_dir: str, columns: dict[str, Column]
) -> DataFrame:
    return features.with_lookback_columns(read_panel(spark, data_dir), columns).select(
        "date", *SERIES_KEYS, *columns
    )
