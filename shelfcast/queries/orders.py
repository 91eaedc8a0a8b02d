"""Queries for order quantities, costs and risks based on planner forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import orders
from shelfcast.operators.allocation import allocate_supply
from shelfcast.operators.costs import (
    add_service_levels,
    order_at_sku_costs,
    sweep_scenarios,
)
from shelfcast.operators.orders import ORDER_QTY_COLUMN
from shelfcast.operators.volatility import (
    DEMAND_STD,
    add_daily_volatility,
    join_sales_and_sigma_as_of_issue,
)
from shelfcast.plans.daily import write_orders
from shelfcast.schema import SERIES_KEYS
from shelfcast.session import create_scratch_folder
from shelfcast.sources.tables import read_panel, read_latest_forecasts, read_table


def plan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the newsvendor order quantity for every input forecast row."""
    forecasts = read_table(spark, data_dir, "planner_forecasts")
    return write_orders(
        forecasts, read_panel(spark, data_dir), create_scratch_folder(spark, "orders")
    ).read()


def preview_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 recommendations, sorted by store, SKU and date."""
    preview = orders.preview_orders(
        read_table(spark, data_dir, "planner_forecasts"), read_panel(spark, data_dir)
    )
    return preview.select(
        "position", "forecast_id", "date", *SERIES_KEYS, "forecast", ORDER_QTY_COLUMN
    )


def demand_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 28-row rolling standard deviation and the sigma used for ordering, per series and date."""
    return add_daily_volatility(read_panel(spark, data_dir)).select(
        "date", *SERIES_KEYS, "sales", DEMAND_STD, "sigma"
    )


def safety_stock_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' current sigma and safety stock, flagging those that use the default sigma."""
    return orders.compute_safety_stock(read_panel(spark, data_dir)).drop("last_date")


def service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the service level and safety factor for every SKU cost record."""
    levels = add_service_levels(read_table(spark, data_dir, "sku_costs"))
    return levels.select(
        "cost_id", "sku_id", "valid_from", "used_default", "underage_cost", "alpha", "z"
    )


def orders_with_sku_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend orders using the SKU-level costs in effect on each forecast's target date."""
    latest_forecasts = read_latest_forecasts(spark, data_dir).select(
        "date", *SERIES_KEYS, "forecast"
    )
    return order_at_sku_costs(
        latest_forecasts,
        read_panel(spark, data_dir),
        read_table(spark, data_dir, "sku_costs"),
    )


def cost_scenario_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's total order quantity and purchase cost under every cost scenario."""
    return sweep_scenarios(
        _recommend_latest_orders(spark, data_dir),
        read_table(spark, data_dir, "cost_scenarios"),
    )


def orders_from_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend future orders with sigma estimated from past forecast errors instead of raw sales."""
    recommendations = orders.recommend_orders_from_errors(
        read_latest_forecasts(spark, data_dir), read_panel(spark, data_dir)
    )
    return recommendations.select(
        "date", *SERIES_KEYS, "forecast", "n_errors", "sigma", ORDER_QTY_COLUMN
    )


def realized_order_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized stockouts and overstock per series for past orders based on point-in-time data."""
    forecasts_with_actuals = join_sales_and_sigma_as_of_issue(
        read_latest_forecasts(spark, data_dir), read_panel(spark, data_dir)
    )
    return orders.compute_realized_costs(
        orders.add_order_quantity(forecasts_with_actuals)
    )


def expected_order_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected shortage, overstock and cost of future orders per series."""
    future_orders = orders.recommend_future_orders(
        read_latest_forecasts(spark, data_dir), read_panel(spark, data_dir)
    )
    return orders.compute_expected_costs(future_orders)


def sku_purchase_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chain-wide purchase totals by SKU and date, alongside the quantity needed with pooled inventory."""
    return orders.compute_purchase_totals(_recommend_latest_orders(spark, data_dir))


def allocate_limited_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate supply across stores when only 80% of the quantity ordered per SKU and date is available."""
    return allocate_supply(_recommend_latest_orders(spark, data_dir))


def _recommend_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.recommend_orders(
        read_latest_forecasts(spark, data_dir), read_panel(spark, data_dir)
    )
