"""Allocate a limited supply of a SKU among the stores that ordered it for the same day.

Unit u of a store's order scores (u - forecast) / sigma, and the supply goes to the lowest scores: the units most
likely to sell. Orders are never exploded into units. The number of a store's units that score up to a given cutoff
has a closed form, so each *pool* (one SKU on one day) only needs a search for the cutoff that exhausts its supply.

A regular pool is collected into one row and solved by bisection. A pool with too many stores for that stays
distributed, and its cutoff is narrowed by a few passes of partial aggregation.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    rint,
    sequence,
    struct,
    transform,
    when,
)

from shelfcast.operators.orders import ORDER_QTY_COLUMN
from shelfcast.operators.relational import exclusive_running_sum, with_prefix_sum
from shelfcast.schema import SERIES_KEYS
from shelfcast.session import materialize, repartition_for_compute

SUPPLY_SHARE = Fraction(4, 5)
STORES_PER_ROW = 20_000

_POOL_KEYS = ["sku_id", "date"]
# Scores are compared to 9 decimal places, so a cutoff is an integer number of steps of this size.
_SCORE_RESOLUTION = 1e-9
# Keeps the search finite even if a forecast is extremely large.
_MAX_ABS_CUTOFF = 1e300
_PROBES_PER_PASS = 128


def allocate_supply(
    orders: DataFrame,
    supply_share: Fraction = SUPPLY_SHARE,
    max_stores_per_row: int = STORES_PER_ROW,
) -> DataFrame:
    """Compute each order's `allocated_qty` given `supply_share` of its pool's units. Ties go to the lower store_id."""
    if not 0 <= supply_share < 1:
        raise ValueError(
            f"a short supply is a share from 0 to below 1, got {supply_share}"
        )
    claim = struct("forecast", "sigma", col(ORDER_QTY_COLUMN).alias("units"))
    claims = materialize(
        orders.select("date", *SERIES_KEYS, claim.alias("claim")), "claims"
    )
    large_pools = _init_pools(claims, supply_share).filter(
        col("n_stores") > max_stores_per_row
    )
    if large_pools.isEmpty():
        return _allocate_in_rows(claims, supply_share)
    large_pools = materialize(large_pools, "cutoffs")
    regular_claims = claims.join(large_pools, _POOL_KEYS, "left_anti")
    return _allocate_in_rows(regular_claims, supply_share).union(
        _allocate_in_passes(claims, large_pools)
    )


def _init_pools(
    claims: DataFrame, supply_share: Fraction, *extra_aggs: Column
) -> DataFrame:
    """Compute each pool's `supply` and initial `bracket`: a cutoff that the supply covers, and one that it doesn't."""
    claim = col("claim")
    low = rint(F.min(-claim.forecast / claim.sigma) / _SCORE_RESOLUTION) - 1
    high = (
        rint(
            F.max((claim.units + 1 - claim.forecast) / claim.sigma) / _SCORE_RESOLUTION
        )
        + 1
    )
    return claims.groupBy(*_POOL_KEYS).agg(
        count("*").alias("n_stores"),
        _round_down(
            F.sum(claim.units) * supply_share.numerator / supply_share.denominator
        ).alias("supply"),
        _make_bracket(
            greatest(low, lit(-_MAX_ABS_CUTOFF)), least(high, lit(_MAX_ABS_CUTOFF))
        ).alias("bracket"),
        *extra_aggs,
    )


def _allocate_in_rows(claims: DataFrame, supply_share: Fraction) -> DataFrame:
    supply = col("supply")
    initial_bracket = col("bracket")

    def demand_up_to(cutoff: Column) -> Column:
        def sum_units_below(limit: Column) -> Column:
            return aggregate(
                "claims", lit(0.0), lambda acc, claim: acc + _units_below(limit, claim)
            )

        return _evaluate_once(_score_limit(cutoff), sum_units_below)

    def bisect_bracket(bracket: Column, _: Column) -> Column:
        midpoint = _interpolate_cutoff(bracket, 0.5)

        def select_half(demand: Column) -> Column:
            """Pick the half to search next. If demand equals supply, both bounds become the midpoint and the search ends."""
            low = when(demand <= supply, midpoint).otherwise(bracket.low)
            return _make_bracket(
                low, when(demand >= supply, midpoint).otherwise(bracket.high)
            )

        return when(
            bracket.low < bracket.high,
            _evaluate_once(demand_up_to(midpoint), select_half),
        ).otherwise(bracket)

    list_aggs = collect_list("claim").alias("claims"), collect_list(
        struct("store_id", "claim")
    ).alias("stores")
    iterations = sequence(
        lit(0), ceil(log2(greatest(initial_bracket.high - initial_bracket.low, lit(1))))
    )
    store_claims = (
        _init_pools(
            repartition_for_compute(claims, _POOL_KEYS), supply_share, *list_aggs
        )
        .withColumn("bracket", aggregate(iterations, initial_bracket, bisect_bracket))
        .withColumn("spare", supply - demand_up_to(col("bracket.low")))
        .select(*_POOL_KEYS, "bracket", "spare", inline("stores"))
    )
    pool_window = Window.partitionBy(*_POOL_KEYS).orderBy("store_id")
    return _finalize_allocation(
        store_claims.withColumn(
            "tied_before", exclusive_running_sum(_tied_units(), pool_window)
        )
    )


def _allocate_in_passes(claims: DataFrame, pools: DataFrame) -> DataFrame:
    claims = materialize(claims.join(pools, _POOL_KEYS, "left_semi"), "claims")
    bracket = col("bracket")
    can_narrow = (bracket.low < _interpolate_cutoff(bracket, 0.5)) & (
        _interpolate_cutoff(bracket, 0.5) < bracket.high
    )
    pools = materialize(_narrow_brackets(claims, pools), "cutoffs")
    while not pools.filter(can_narrow).isEmpty():
        pools = materialize(_narrow_brackets(claims, pools), "cutoffs")
    return _finalize_allocation(
        with_prefix_sum(
            claims.join(pools, _POOL_KEYS),
            "tied_before",
            _tied_units(),
            ["store_id"],
            _POOL_KEYS,
        )
    )


def _narrow_brackets(claims: DataFrame, pools: DataFrame) -> DataFrame:
    """Evaluate evenly spaced cutoffs, and keep the two between which the supply runs out."""
    steps = sequence(lit(0), lit(_PROBES_PER_PASS - 1))
    cutoffs = transform(
        steps, lambda step: _interpolate_cutoff(col("bracket"), step / _PROBES_PER_PASS)
    )
    probes = pools.select(
        *_POOL_KEYS, "supply", "bracket.high", array_distinct(cutoffs).alias("cutoffs")
    )
    demand_by_cutoff = (
        claims.join(probes, _POOL_KEYS)
        .withColumn("cutoff", explode("cutoffs"))
        .groupBy(*_POOL_KEYS, "supply", "high", "cutoff")
        .agg(F.sum(_units_up_to(col("cutoff"), col("claim"))).alias("demand"))
    )
    is_covered = col("demand") <= col("supply")
    low = F.max(when(is_covered, col("cutoff")))
    high = F.min(when(is_covered, col("high")).otherwise(col("cutoff")))
    remaining_supply = F.min(when(is_covered, col("supply") - col("demand")))
    return demand_by_cutoff.groupBy(*_POOL_KEYS, "supply").agg(
        _make_bracket(low, high).alias("bracket"), remaining_supply.alias("spare")
    )


def _finalize_allocation(store_claims: DataFrame) -> DataFrame:
    """Allocate every unit up to the low cutoff, then the remaining supply (`spare`) to tied units in store order."""
    tied_allocation = greatest(
        lit(0.0), least(col("spare") - col("tied_before"), _tied_units())
    )
    allocated_qty = _units_up_to(col("bracket.low"), col("claim")) + tied_allocation
    return store_claims.select(
        "date",
        *SERIES_KEYS,
        col("claim.units").alias(ORDER_QTY_COLUMN),
        allocated_qty.try_cast("long").alias("allocated_qty"),
    )


def _units_up_to(cutoff: Column, claim: Column) -> Column:
    """Count a store's units whose score rounds to the cutoff or less."""
    return _units_below(_score_limit(cutoff), claim)


def _score_limit(cutoff: Column) -> Column:
    return (cutoff + 0.5) * _SCORE_RESOLUTION


def _units_below(limit: Column, claim: Column) -> Column:
    return greatest(
        lit(0.0), least(_round_down(claim.forecast + claim.sigma * limit), claim.units)
    )


def _tied_units() -> Column:
    return _units_up_to(col("bracket.high"), col("claim")) - _units_up_to(
        col("bracket.low"), col("claim")
    )


def _make_bracket(low: Column, high: Column) -> Column:
    return struct(low.alias("low"), high.alias("high"))


def _interpolate_cutoff(bracket: Column, fraction: Column | float) -> Column:
    return bracket.low + rint((bracket.high - bracket.low) * fraction)


def _round_down(value: Column) -> Column:
    return floor(value).cast("double")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once. Inside a higher-order function, Spark would recompute it."""
    return transform(array(value), func)[0]
