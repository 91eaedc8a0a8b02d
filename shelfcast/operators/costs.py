"""Per-SKU and per-scenario costs, and the service levels and orders derived from them."""

from __future__ import annotations

import json
from dataclasses import asdict
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, from_json, inline, lit

from shelfcast.functions.newsvendor import (
    chain_safety_factor,
    chain_service_level,
    order_quantity,
    safety_factor,
    service_level,
    underage_cost,
    round_to_units,
)
from shelfcast.functions.numbers import finite_or_null
from shelfcast.operators.orders import ORDER_QTY_COLUMN
from shelfcast.operators.relational import as_of_join, latest_per_key, union_all
from shelfcast.operators.volatility import attach_sigma, latest_sigma
from shelfcast.settings import DEFAULTS, Economics

SCENARIOS_PER_PASS = 256


def add_service_levels(
    costs: DataFrame, defaults: Economics = DEFAULTS.economics
) -> DataFrame:
    """Add `underage_cost`, the service level `alpha` and its safety factor `z` to rows with the four cost columns.

    Null or non-finite costs are replaced with their defaults, and the row is flagged with `used_default`.
    """
    finite_costs = {name: finite_or_null(col(name)) for name in asdict(defaults)}
    used_default = reduce(or_, (cost.isNull() for cost in finite_costs.values()))
    filled_costs = {
        name: coalesce(cost, lit(float(getattr(defaults, name))))
        for name, cost in finite_costs.items()
    }
    return (
        costs.withColumns({"used_default": used_default, **filled_costs})
        .withColumns({"underage_cost": underage_cost(), "alpha": service_level()})
        .withColumn("z", safety_factor(col("alpha")))
    )


def build_cost_timeline(
    costs: DataFrame, defaults: Economics = DEFAULTS.economics
) -> DataFrame:
    """Deduplicate valid cost entries to the latest per SKU and `valid_from`, and add their service levels."""
    valid_costs = costs.filter((col("sku_id") != "") & col("valid_from").isNotNull())
    return add_service_levels(
        latest_per_key(valid_costs, ["sku_id", "valid_from"], ["cost_id"]), defaults
    )


def order_at_sku_costs(
    forecasts: DataFrame,
    panel: DataFrame,
    costs: DataFrame,
    defaults: Economics = DEFAULTS.economics,
) -> DataFrame:
    """Compute each forecast's order quantity from the SKU costs effective on its date, falling back to the defaults."""
    timeline = build_cost_timeline(costs, defaults).select(
        "sku_id", "valid_from", "cost_id", "alpha", "z"
    )
    sku_days = forecasts.select("sku_id", "date").distinct()
    effective_costs = as_of_join(
        sku_days, timeline, ["sku_id"], at="date", since="valid_from"
    )
    z = coalesce("z", lit(chain_safety_factor(defaults)))
    return attach_sigma(
        forecasts.join(effective_costs, ["sku_id", "date"], "left"), latest_sigma(panel)
    ).select(
        *forecasts.columns,
        "cost_id",
        coalesce("alpha", lit(chain_service_level(defaults))).alias("alpha"),
        "sigma",
        round_to_units(F.round(col("forecast") + z * col("sigma"), 9)).alias(
            ORDER_QTY_COLUMN
        ),
    )


def sweep_scenarios(
    forecasts: DataFrame, scenarios: DataFrame, batch_size: int = SCENARIOS_PER_PASS
) -> DataFrame:
    """Compute total order quantity and purchase cost per store and scenario, for forecasts with a `sigma`.

    Scenarios are settings rather than data, so they enter the query plan as a literal and the orders are summed in
    the task that reads the forecast. Each literal holds at most `batch_size` scenarios; more require extra passes.
    """
    service_levels = add_service_levels(scenarios).select(
        "scenario_id", "unit_cost", "alpha", "z"
    )
    batches = list(
        batched((row.asDict() for row in service_levels.toLocalIterator()), batch_size)
    ) or [()]
    order_qty = order_quantity(col("forecast"), col("sigma"), col("z"))

    def aggregate_batch(batch: tuple[dict, ...]) -> DataFrame:
        batch_literal = from_json(
            lit(json.dumps(batch)), f"array<{service_levels.schema.simpleString()}>"
        )
        return (
            forecasts.select("store_id", "forecast", "sigma", inline(batch_literal))
            .groupBy("scenario_id", "store_id", "alpha", "unit_cost")
            .agg(
                count("*").alias("n"),
                count_if(order_qty == 0).alias("n_zero"),
                F.sum(order_qty).alias("order_total"),
            )
        )

    totals = union_all(map(aggregate_batch, batches))
    return totals.withColumn(
        "purchase_cost", col("order_total") * col("unit_cost")
    ).drop("unit_cost")
