"""Demand analytics on the sales history: volumes, driver effects, outliers and patterns.

Store, SKU and chain metrics are rolled up from per-series aggregates, so a store or SKU with a large share of the
rows does not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    log,
    map_from_arrays,
    regr_sxx,
    regr_sxy,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    weekday,
    when,
)

from shelfcast.functions.dates import month_start
from shelfcast.functions.numbers import (
    NOISE_TOLERANCE,
    snap_to_zero,
    total,
    has_variation,
)
from shelfcast.operators.features import rolling_features, with_lookback_columns
from shelfcast.operators.panel import series_window
from shelfcast.operators.relational import with_prefix_sum
from shelfcast.schema import LAGS, SERIES_KEYS

OUTLIER_WINDOW_ROWS = 28
OUTLIER_SCORE_THRESHOLD = 3

# The (on_promo, holiday) flags of a baseline day, and of each kind of special day.
BASELINE_DAY_FLAGS = (0, 0)
SPECIAL_DAYS = {"promo": (1, 0), "holiday": (0, 1), "both": (1, 1)}

# A series qualifies for a class if the series ranked above it account for less than this percentage of all units.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def aggregate_monthly_sales(panel: DataFrame) -> DataFrame:
    """Sum monthly units and revenue for each series, store, SKU and the chain. Rolled-up keys are empty strings."""
    measures = {
        "units": col("sales"),
        "promo_units": when(col("on_promo") == 1, col("sales")),
        "revenue": col("sales") * col("price"),
    }
    series_totals = panel.groupBy(
        month_start("date").alias("month_start"), *SERIES_KEYS
    ).agg(
        count("*").alias("n_rows"),
        *(F.sum(measure).alias(name) for name, measure in measures.items()),
    )
    grouping_sets = [
        ["month_start", *keys] for keys in (SERIES_KEYS, ["store_id"], ["sku_id"], [])
    ]
    return (
        series_totals.groupingSets(grouping_sets, "month_start", *SERIES_KEYS)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(total(col(name)).alias(name) for name in measures),
        )
        .fillna("", list(SERIES_KEYS))
    )


def compute_special_day_uplift(panel: DataFrame) -> DataFrame:
    """Compute sales lift per SKU and kind of special day, relative to baseline days of the same store and weekday."""

    def sales_on(flags: tuple[int, int]) -> Column:
        return when(
            (col("on_promo") == flags[0]) & (col("holiday") == flags[1]), col("sales")
        )

    special_day_aggs = [
        struct(
            lit(kind).alias("kind"),
            count(sales_on(flags)).alias("n"),
            F.sum(sales_on(flags)).alias("units"),
        )
        for kind, flags in SPECIAL_DAYS.items()
    ]
    weekday_stats = panel.groupBy(*SERIES_KEYS, weekday("date")).agg(
        avg(sales_on(BASELINE_DAY_FLAGS)).alias("baseline"),
        array(*special_day_aggs).alias("kinds"),
    )
    return (
        weekday_stats.select("sku_id", "baseline", inline("kinds"))
        .filter(col("baseline").isNotNull() & (col("n") > 0))
        .groupBy("sku_id", "kind")
        .agg(
            F.sum("n").alias("n_days"),
            F.sum("units").alias("units"),
            F.sum(col("n") * col("baseline")).alias("baseline_units"),
        )
        .withColumn(
            "lift",
            when(
                col("baseline_units") > NOISE_TOLERANCE,
                col("units") / col("baseline_units"),
            ),
        )
    )


def compute_price_elasticities(panel: DataFrame) -> DataFrame:
    """Compute each SKU's least-squares slope of log sales on log price, with a separate intercept per store."""
    log_sales = log("sales")
    log_price = log("price")
    series_stats = (
        panel.filter((col("sales") > 0) & (col("price") > 0))
        .groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("n"),
            when(has_variation("price"), regr_sxy(log_sales, log_price)).alias(
                "co_movement"
            ),
            when(has_variation("price"), regr_sxx(log_sales, log_price)).alias(
                "price_movement"
            ),
        )
    )
    return series_stats.groupBy("sku_id").agg(
        F.sum("n").alias("n"),
        count("*").alias("n_stores"),
        snap_to_zero(try_divide(F.sum("co_movement"), F.sum("price_movement"))).alias(
            "elasticity"
        ),
    )


def detect_outliers(panel: DataFrame) -> DataFrame:
    """Return the days whose sales are more than three standard deviations from the mean of the preceding 28 rows."""
    rolling_stats = rolling_features(lengths=[OUTLIER_WINDOW_ROWS])
    mean, stddev = map(col, rolling_stats)
    is_special_day = col("on_promo").eqNullSafe(1) | col("holiday").eqNullSafe(1)
    return (
        with_lookback_columns(panel, rolling_stats)
        .withColumn("score", try_divide(col("sales") - mean, stddev))
        .filter(
            (F.abs("score") > OUTLIER_SCORE_THRESHOLD)
            & (F.round(F.abs("score"), 6) > OUTLIER_SCORE_THRESHOLD)
        )
        .select(
            "date",
            *SERIES_KEYS,
            "sales",
            *rolling_stats,
            "score",
            is_special_day.alias("explained"),
        )
    )


def compute_autocorrelations(panel: DataFrame) -> DataFrame:
    """Compute the autocorrelation of sales per series and model lag. Lags are counted in rows."""
    sales_by_lag = map_from_arrays(
        lit(list(LAGS)),
        array(*(F.lag("sales", lag).over(series_window()) for lag in LAGS)),
    )
    pairs = panel.withColumn("by_lag", sales_by_lag).select(
        "*", explode("by_lag").alias("lag_rows", "earlier")
    )
    current = when(isnotnull("earlier"), col("sales"))
    lagged = when(isnotnull("sales"), col("earlier"))
    correlation = try_divide(
        covar_pop(current, lagged), stddev_pop(current) * stddev_pop(lagged)
    )
    return pairs.groupBy(*SERIES_KEYS, "lag_rows").agg(
        count(current).alias("n_pairs"),
        when(
            (count(current) >= 3) & has_variation(current) & has_variation(lagged),
            snap_to_zero(correlation),
        ).alias("correlation"),
    )


def classify_by_volume(panel: DataFrame) -> DataFrame:
    """Compute each series' units, demand variability and ABC class by share of chain volume. Negative sales count as 0."""
    demand = greatest("sales", lit(0.0))
    stddev = when(has_variation(demand), stddev_samp(demand)).when(count("*") > 1, 0.0)
    series_stats = (
        panel.filter(col("sales").isNotNull())
        .groupBy(*SERIES_KEYS)
        .agg(
            F.sum(demand).alias("units"),
            avg((demand == 0).cast("int")).alias("zero_share"),
            try_divide(stddev, avg(demand)).alias("variation"),
        )
    )
    ranked = with_prefix_sum(
        series_stats,
        "units_before",
        col("units"),
        [F.round("units", 6).desc(), *SERIES_KEYS],
    )
    chain_units = ranked.agg(F.sum("units")).scalar()
    units_before_x100 = when(col("units") > 0, 100 * col("units_before"))
    volume_class = when(units_before_x100 < CLASS_A_PERCENT * chain_units, "A").when(
        units_before_x100 < CLASS_B_PERCENT * chain_units, "B"
    )
    return ranked.select(
        *series_stats.columns, volume_class.otherwise("C").alias("volume_class")
    )


def find_best_sellers(panel: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the SKUs with at least `min_share` of a month's units.

    Partial aggregation already reduces the panel to one row per month and SKU, so no approximate sketch is needed.
    """
    positive_sales = panel.filter(col("sales") > 0)
    sku_totals = positive_sales.groupBy(
        month_start("date").alias("month_start"), "sku_id"
    ).agg(F.sum("sales").alias("units"))
    month_totals = sku_totals.groupBy("month_start").agg(
        F.sum("units").alias("month_units")
    )
    return sku_totals.join(month_totals, "month_start").filter(
        col("units") >= (min_share - NOISE_TOLERANCE) * col("month_units")
    )
