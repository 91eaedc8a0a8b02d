"""Queries for the feature table and model training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.dataset import (
    summarize_features,
    scale_features,
    training_rows,
)
from shelfcast.operators.features import feature_columns
from shelfcast.operators.holdout import compute_eligibility
from shelfcast.plans.updates import refresh_features, store_features
from shelfcast.schema import SERIES_KEYS
from shelfcast.session import create_scratch_folder
from shelfcast.sources.tables import read_panel, read_table


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feature table: calendar fields, lags, rolling statistics and recent promotion share."""
    return store_features(
        read_panel(spark, data_dir), create_scratch_folder(spark, "features")
    ).read()


def refresh_changed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply late-arriving updates to the stored feature table and return the refreshed rows."""
    features = store_features(
        read_panel(spark, data_dir), create_scratch_folder(spark, "features")
    )
    return refresh_features(features, read_table(spark, data_dir, "sales_updates"))


def training_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each series has enough complete rows for training, along with its holdout period."""
    return compute_eligibility(read_panel(spark, data_dir))


def scaled_training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features of all eligible series, scaled using statistics from their training rows only."""
    scaled_df = scale_features(training_rows(read_panel(spark, data_dir)))
    return scaled_df.select(
        "date", *SERIES_KEYS, "is_test", "sales", *feature_columns(scaled_df.columns)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift since the training period per series and feature, normalized by the training scale."""
    return summarize_features(training_rows(read_panel(spark, data_dir)))
