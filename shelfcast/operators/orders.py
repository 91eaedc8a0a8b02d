"""Compute order quantities and their costs from forecasts.

Each day is an independent single-period problem, with no on-hand inventory and no lead time.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_if,
    get,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
)

from shelfcast.functions.newsvendor import (
    chain_safety_factor,
    chain_underage_cost,
    order_quantity,
)
from shelfcast.functions.normal import normal_tail_loss
from shelfcast.functions.numbers import snap_to_zero, finite_or_null
from shelfcast.functions.rolling import run_deviation
from shelfcast.operators.panel import collect_histories, attach_sales_from_history
from shelfcast.operators.relational import with_expensive_columns
from shelfcast.operators.volatility import (
    SIGMA_ROWS,
    attach_sigma,
    latest_sigma,
    sigma_or_default,
)
from shelfcast.schema import DAY_KEYS, DRIVERS, SERIES_KEYS, Keys
from shelfcast.settings import DEFAULTS, Economics

ORDER_QTY_COLUMN = "recommended_order_qty"

PREVIEW_ROWS = 20
_MAX_PREVIEW_ROWS = 10_000


def add_order_quantity(
    df: DataFrame, economics: Economics = DEFAULTS.economics
) -> DataFrame:
    """Add the newsvendor order quantity, computed from the `forecast` and `sigma` columns."""
    return df.withColumn(
        ORDER_QTY_COLUMN,
        order_quantity(col("forecast"), col("sigma"), chain_safety_factor(economics)),
    )


def recommend_orders(
    forecasts: DataFrame,
    panel: DataFrame,
    economics: Economics = DEFAULTS.economics,
    keys: Keys = SERIES_KEYS,
) -> DataFrame:
    """Add the series' latest `sigma` and the order quantity to each forecast. Assumes few rows per series and day."""
    return recommend_orders_with_sigmas(
        forecasts, latest_sigma(panel, keys), economics, keys
    )


def recommend_orders_with_sigmas(
    forecasts: DataFrame,
    sigmas: DataFrame,
    economics: Economics = DEFAULTS.economics,
    keys: Keys = SERIES_KEYS,
) -> DataFrame:
    """Add `sigma` from a `latest_sigma` table and the order quantity, which is 0 for null or non-finite forecasts."""
    forecasts = forecasts.withColumn("forecast", finite_or_null(col("forecast")))
    return add_order_quantity(attach_sigma(forecasts, sigmas, keys), economics)


def preview_orders(
    forecasts: DataFrame,
    panel: DataFrame,
    economics: Economics = DEFAULTS.economics,
    n_rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Run `recommend_orders` on the first `n_rows` forecasts by store, SKU and date, reading only their history."""
    if n_rows > _MAX_PREVIEW_ROWS:
        raise ValueError(
            f"a preview has at most {_MAX_PREVIEW_ROWS} rows; use recommend_orders for more"
        )
    sort_order = [asc_nulls_last(name) for name in (*DAY_KEYS, "forecast_id")]
    first_rows = forecasts.orderBy(*sort_order).limit(n_rows).toArrow()
    positions = pa.array(range(1, len(first_rows) + 1), pa.int32())
    preview_df = forecasts.sparkSession.createDataFrame(
        first_rows.add_column(0, "position", positions)
    )
    store_filter, sku_filter = (
        col(name).isin(first_rows[name].to_pylist()) for name in SERIES_KEYS
    )
    return recommend_orders(
        preview_df, panel.filter(store_filter & sku_filter), economics
    )


def compute_safety_stock(
    panel: DataFrame, economics: Economics = DEFAULTS.economics
) -> DataFrame:
    """Return `latest_sigma` with each series' `safety_stock`, the units ordered in excess of the forecast."""
    return latest_sigma(panel).withColumn(
        "safety_stock", col("sigma") * chain_safety_factor(economics)
    )


def recommend_future_orders(
    forecasts: DataFrame, panel: DataFrame, economics: Economics = DEFAULTS.economics
) -> DataFrame:
    """Recommend orders like `recommend_orders`, but only for dates after the end of each series' history."""
    return add_order_quantity(
        _filter_future_rows(
            attach_sigma(forecasts, latest_sigma(panel), also=["last_date"])
        ),
        economics,
    )


def recommend_orders_from_errors(
    forecasts: DataFrame, panel: DataFrame, economics: Economics = DEFAULTS.economics
) -> DataFrame:
    """Like `recommend_future_orders`, but estimate sigma from each series' latest `n_errors` forecast errors.

    Using errors instead of sales avoids safety stock for variation that the forecast captures, such as weekends.
    """
    newest_first = sort_array(collect_list(struct("date", "forecast")), asc=False)
    series = forecasts.groupBy(*SERIES_KEYS).agg(newest_first.alias("forecasts"))
    series = series.join(
        collect_histories(panel.drop(*DRIVERS)), list(SERIES_KEYS), "left"
    )
    pairs = F.slice(attach_sales_from_history(col("forecasts")), 1, SIGMA_ROWS)
    series = with_expensive_columns(
        series, {"errors": transform(pairs, lambda pair: pair.sales - pair.forecast)}
    )
    error_stddev = run_deviation([f"get(errors, {i})" for i in range(SIGMA_ROWS)])
    exploded_df = with_expensive_columns(series, {"deviation": error_stddev}).select(
        *SERIES_KEYS,
        inline("forecasts"),
        get("days", 0).date.alias("last_date"),
        size("errors").alias("n_errors"),
        sigma_or_default(snap_to_zero(col("deviation"))).alias("sigma"),
    )
    return add_order_quantity(_filter_future_rows(exploded_df), economics)


def _filter_future_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("last_date").isNull() | (col("date") > col("last_date"))).drop(
        "last_date"
    )


def compute_realized_costs(
    orders: DataFrame, economics: Economics = DEFAULTS.economics
) -> DataFrame:
    """Compute stockouts, leftovers and cost per series for orders with known `sales`. Negative sales count as zero."""
    surplus = col(ORDER_QTY_COLUMN) - greatest("sales", lit(0.0))
    totals = orders.groupBy(*SERIES_KEYS).agg(
        count("*").alias("n_days"),
        count_if(surplus < 0).alias("n_stockouts"),
        F.sum(ORDER_QTY_COLUMN).alias("ordered"),
        F.sum(_positive_part(-surplus)).alias("shortage"),
        F.sum(_positive_part(surplus)).alias("leftover"),
    )
    return totals.withColumn("cost", _mismatch_cost("shortage", "leftover", economics))


def compute_expected_costs(
    orders: DataFrame, economics: Economics = DEFAULTS.economics
) -> DataFrame:
    """Compute expected shortage, leftover and cost per series, for demand normally distributed around the forecast."""
    surplus = col(ORDER_QTY_COLUMN) - col("forecast")
    # Demand uncertainty adds the same amount to both shortage and leftover, on top of their deterministic values.
    uncertainty_loss = col("sigma") * normal_tail_loss(surplus / col("sigma"))
    totals = orders.groupBy(*SERIES_KEYS).agg(
        count("*").alias("n_days"),
        F.sum(ORDER_QTY_COLUMN).alias("ordered"),
        snap_to_zero(F.sum(_positive_part(-surplus) + uncertainty_loss), 1e-6).alias(
            "expected_short"
        ),
        snap_to_zero(F.sum(_positive_part(surplus) + uncertainty_loss), 1e-6).alias(
            "expected_leftover"
        ),
    )
    return totals.withColumn(
        "expected_cost",
        _mismatch_cost("expected_short", "expected_leftover", economics),
    )


def _positive_part(value: Column) -> Column:
    return greatest(lit(0.0), value)


def _mismatch_cost(
    shortage_col: str, leftover_col: str, economics: Economics
) -> Column:
    return (
        col(shortage_col) * chain_underage_cost(economics)
        + col(leftover_col) * economics.holding_cost
    )


def compute_purchase_totals(
    orders: DataFrame, economics: Economics = DEFAULTS.economics
) -> DataFrame:
    """Sum store orders per SKU and day, and compute the pooled-inventory order assuming independent store demand."""
    pooled_sigma = sqrt(F.sum(col("sigma") * col("sigma")))
    return orders.groupBy("sku_id", "date").agg(
        count("*").alias("n_stores"),
        F.sum(ORDER_QTY_COLUMN).alias("order_total"),
        pooled_sigma.alias("pooled_sigma"),
        order_quantity(
            F.sum("forecast"), pooled_sigma, chain_safety_factor(economics)
        ).alias("pooled_order_qty"),
    )
