"""Reports on historical demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.functions.newsvendor import chain_service_level
from shelfcast.operators import demand
from shelfcast.operators.profiles import cluster_profiles, compute_weekday_profiles
from shelfcast.operators.sketches import estimate_assortment_counts, estimate_quantiles
from shelfcast.settings import DEFAULTS
from shelfcast.sources.tables import read_history, read_panel


def monthly_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly units and revenue for each series, store, SKU and the whole chain."""
    return demand.aggregate_monthly_sales(read_panel(spark, data_dir))


def promo_holiday_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute promotion and holiday sales uplift per SKU, relative to comparable baseline days."""
    return demand.compute_special_day_uplift(read_panel(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the within-store price elasticity of demand for each SKU."""
    return demand.compute_price_elasticities(read_panel(spark, data_dir))


def demand_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in daily sales relative to each series' recent range."""
    return demand.detect_outliers(read_panel(spark, data_dir))


def lag_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' sales autocorrelation at the lags used by the models."""
    return demand.compute_autocorrelations(read_panel(spark, data_dir))


def classify_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each series by its share of chain-wide volume and report its demand variability."""
    return demand.classify_by_volume(read_panel(spark, data_dir))


def cluster_weekday_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster series by weekday sales profile to identify those that could share a model."""
    return cluster_profiles(compute_weekday_profiles(read_panel(spark, data_dir)))


def approx_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily demand quantiles per SKU at 50%, the default service level and 99%."""
    quantile_levels = {
        "p50": 0.5,
        "p_service": chain_service_level(DEFAULTS.economics),
        "p99": 0.99,
    }
    return estimate_quantiles(
        read_panel(spark, data_dir), ["sku_id"], col("sales"), quantile_levels
    )


def approx_assortment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct SKU and series counts per month, for sizing jobs and detecting missing feeds."""
    return estimate_assortment_counts(read_history(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the SKUs that account for at least 1% of a month's units."""
    return demand.find_best_sellers(read_panel(spark, data_dir))
