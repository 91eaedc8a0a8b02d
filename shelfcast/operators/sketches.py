"""Approximate quantiles and distinct counts using mergeable sketches, whose size is independent of group size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    percentile_approx,
)

from shelfcast.functions.dates import month_start
from shelfcast.operators.panel import has_keys

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# 2 ** 14 HyperLogLog registers estimate a distinct count with a standard error of 0.8%.
_REGISTER_BITS = 14


def estimate_quantiles(
    rows: DataFrame,
    keys: Sequence[Column | str],
    value: Column,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute each group's non-null count `n` and one approximate quantile column per entry in `quantiles`."""
    estimates = percentile_approx(value, list(quantiles.values()), QUANTILE_ACCURACY)
    return (
        rows.filter(value.isNotNull())
        .groupBy(*keys)
        .agg(
            count("*").alias("n"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def estimate_assortment_counts(history: DataFrame) -> DataFrame:
    """Count rows and estimate distinct SKUs and series per month and store. Chain-wide totals have an empty `store_id`."""
    store_sketches = (
        history.filter(has_keys())
        .groupBy(month_start("date").alias("month_start"), "store_id")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("sku_id", _REGISTER_BITS).alias("skus"),
        )
    )
    return (
        store_sketches.groupingSets(
            [["month_start", "store_id"], ["month_start"]], "month_start", "store_id"
        )
        .agg(
            F.sum("n_rows").alias("n_rows"),
            _estimate_distinct_count(hll_union_agg("skus")).alias("n_skus"),
            F.sum(_estimate_distinct_count(col("skus"))).alias("n_series"),
        )
        .fillna("", "store_id")
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count after a self-union, because an unmerged sketch's estimate depends on row order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))
