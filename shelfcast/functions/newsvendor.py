"""The newsvendor model: order up to the demand quantile that balances underage and overage costs.

The cost functions read the columns `unit_cost`, `unit_price`, `holding_cost` and `stockout_cost`.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, rint, when

from shelfcast.functions.normal import normal_quantile
from shelfcast.settings import Economics

MIN_SERVICE_LEVEL = 0.01
MAX_SERVICE_LEVEL = 0.99
NEUTRAL_SERVICE_LEVEL = 0.5


def underage_cost() -> Column:
    """Return the cost of a lost sale: the lost margin or the stockout penalty, whichever is larger."""
    return greatest(col("unit_price") - col("unit_cost"), col("stockout_cost"))


def service_level() -> Column:
    """Return the target probability of covering demand: the critical ratio, clamped to the allowed range."""
    total_cost = underage_cost() + col("holding_cost")
    critical_ratio = when(total_cost > 0, underage_cost() / total_cost).otherwise(
        NEUTRAL_SERVICE_LEVEL
    )
    return least(
        greatest(critical_ratio, lit(MIN_SERVICE_LEVEL)), lit(MAX_SERVICE_LEVEL)
    )


def safety_factor(alpha: Column) -> Column:
    """Return the safety stock z-score for service level `alpha`."""
    return when(F.abs(alpha - NEUTRAL_SERVICE_LEVEL) <= 1e-12, 0.0).otherwise(
        normal_quantile(alpha)
    )


def chain_underage_cost(economics: Economics) -> float:
    """Compute `underage_cost` as a scalar from chain-wide costs."""
    return max(economics.unit_price - economics.unit_cost, economics.stockout_cost)


def chain_service_level(economics: Economics) -> float:
    """Compute `service_level` as a scalar from chain-wide costs."""
    underage = chain_underage_cost(economics)
    total_cost = underage + economics.holding_cost
    if total_cost <= 0:
        return NEUTRAL_SERVICE_LEVEL
    return max(MIN_SERVICE_LEVEL, min(underage / total_cost, MAX_SERVICE_LEVEL))


def chain_safety_factor(economics: Economics) -> float:
    """Compute `safety_factor` as a scalar from chain-wide costs."""
    return NormalDist().inv_cdf(chain_service_level(economics))


def round_to_units(quantity: Column) -> Column:
    """Round to whole units using half-even rounding. Negative and null quantities become 0."""
    return rint(greatest(lit(0.0), quantity))


def order_quantity(forecast: Column, sigma: Column, z: Column | float) -> Column:
    """Return the forecast plus `z` standard deviations of safety stock, rounded with `round_to_units`."""
    return round_to_units(forecast + sigma * z)
