"""Synthetic sales data for tests, with trend, seasonality, promotions and holidays.

Random values are derived by hashing the seed and the row's keys, so the data is deterministic regardless of
partitioning or task retries.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bround,
    col,
    cos,
    date_add,
    datediff,
    expr,
    greatest,
    lit,
    log,
    rint,
    shiftrightunsigned,
    sin,
    sqrt,
    xxhash64,
)

from shelfcast.schema import DAY_KEYS, SERIES_KEYS, Keys
from shelfcast.settings import require_at_least

# Sampling ranges for each series' base demand, seasonal amplitude, daily noise scale and list price.
BASE_DEMAND_RANGE = (20, 120)
SEASONAL_AMPLITUDE_RANGE = (2, 25)
NOISE_SCALE_RANGE = (2, 12)
LIST_PRICE_RANGE = (8, 20)
# Period in days and weight of each seasonal component, and the trend in units per day.
SEASONAL_COMPONENTS = ((7, 0.3), (365, 0.7))
DAILY_GROWTH = 0.01
# Frequency and demand lift of promotions and holidays, and the promotional discount.
PROMO_RATE, HOLIDAY_RATE = 0.12, 0.06
PROMO_LIFT, HOLIDAY_LIFT = 0.25, 0.15
PROMO_DISCOUNT = 0.10

START_DATE = "2023-01-01"
SEED = 7


def generate_sales(
    spark: SparkSession,
    n_days: int = 730,
    n_stores: int = 3,
    n_skus: int = 5,
    start_date: str = START_DATE,
    seed: int = SEED,
) -> DataFrame:
    """Generate a panel with one row per store, SKU and day. Store and SKU IDs start at 1."""
    require_at_least(
        "each of n_days, n_stores and n_skus", min(n_days, n_stores, n_skus), 1
    )
    keys_df = spark.range(n_stores * n_skus * n_days).select(
        date_add(lit(start_date), (col("id") % n_days).cast("int")).alias("date"),
        expr(f"id div {n_days * n_skus} + 1").cast("string").alias("store_id"),
        expr(f"id div {n_days} % {n_skus} + 1").cast("string").alias("sku_id"),
    )
    return add_synthetic_sales(keys_df, start_date, seed)


def add_synthetic_sales(
    keys_df: DataFrame, start_date: str = START_DATE, seed: int = SEED
) -> DataFrame:
    """Add synthetic sales and demand drivers per store, SKU and date. Trend and seasonality begin at `start_date`."""

    def sample_uniform(name: str, keys: Keys) -> Column:
        return (
            shiftrightunsigned(xxhash64(lit(f"{seed}:{name}"), *keys), 12) + 0.5
        ) / 2**52

    def sample_series_param(name: str, bounds: tuple[float, float]) -> Column:
        low, high = bounds
        return low + (high - low) * sample_uniform(name, SERIES_KEYS)

    elapsed_days = datediff("date", lit(start_date))
    seasonality = 1 + sum(
        weight * sin(elapsed_days * (math.tau / period))
        for period, weight in SEASONAL_COMPONENTS
    )
    gaussian_noise = sqrt(-2 * log(sample_uniform("radius", DAY_KEYS))) * cos(
        math.tau * sample_uniform("angle", DAY_KEYS)
    )
    expected_demand = (
        sample_series_param("level", BASE_DEMAND_RANGE)
        + DAILY_GROWTH * elapsed_days
        + sample_series_param("swing", SEASONAL_AMPLITUDE_RANGE) * seasonality
    )
    demand = greatest(
        lit(0.0),
        expected_demand
        + sample_series_param("noise", NOISE_SCALE_RANGE) * gaussian_noise,
    )
    on_promo = (sample_uniform("promo", DAY_KEYS) < PROMO_RATE).cast("int")
    holiday = (sample_uniform("holiday", DAY_KEYS) < HOLIDAY_RATE).cast("int")
    return keys_df.select(
        "date",
        *SERIES_KEYS,
        rint(demand * (1 + PROMO_LIFT * on_promo + HOLIDAY_LIFT * holiday)).alias(
            "sales"
        ),
        on_promo.alias("on_promo"),
        holiday.alias("holiday"),
        bround(
            sample_series_param("price", LIST_PRICE_RANGE)
            * (1 - PROMO_DISCOUNT * on_promo),
            2,
        ).alias("price"),
    )
