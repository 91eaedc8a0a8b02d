"""Build training and holdout rows from a feature table.

Every step is a filter or a window over the series, so all of them reuse the shuffle that built the features.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    expr,
    forall,
    lit,
    map_values,
    posexplode,
    stddev_pop,
    when,
)

from shelfcast.functions.numbers import snap_to_zero
from shelfcast.operators.features import add_features, feature_columns, feature_vector
from shelfcast.operators.panel import series_window, cumulative_window
from shelfcast.schema import (
    CONSTANT_FEATURE_TOLERANCE,
    EXTRAS_COLUMN,
    SERIES_KEYS,
    Keys,
)
from shelfcast.settings import DEFAULTS, require_at_least

# A series needs more training rows than this to be eligible for training.
TRAINING_ROWS_THRESHOLD = 30


def is_complete(features: DataFrame) -> Column:
    """Check whether a row is non-null in every column, including non-feature columns and the values in `extras`."""
    condition = expr(
        " AND ".join(
            f"`{name}` IS NOT NULL"
            for name in features.columns
            if name != EXTRAS_COLUMN
        )
    )
    if EXTRAS_COLUMN in features.columns:
        condition &= col(EXTRAS_COLUMN).isNull() | forall(
            map_values(EXTRAS_COLUMN), lambda value: value.isNotNull()
        )
    return condition


def drop_incomplete_rows(features: DataFrame) -> DataFrame:
    """Keep the rows that satisfy `is_complete`. One missing sales value drops its own row and the next 28."""
    return features.filter(is_complete(features))


def build_complete_rows(panel: DataFrame, keys: Keys = SERIES_KEYS) -> DataFrame:
    """Add features to the panel and keep only the complete rows, which are usable for training.

    `n_complete` counts the complete rows in the row's series, and `rows_after` those that are later than the row.
    """
    features = add_features(panel, keys, before_window=True)
    full_window = series_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    complete_count = count_if("is_complete")
    return (
        features.withColumn("is_complete", is_complete(features))
        .withColumns(
            {
                "n_complete": complete_count.over(full_window),
                "n_so_far": complete_count.over(cumulative_window(keys)),
            }
        )
        .filter("is_complete")
        .select(
            *features.columns,
            "n_complete",
            (col("n_complete") - col("n_so_far")).alias("rows_after"),
        )
    )


def is_eligible(test_days: int) -> Column:
    """Check whether a series' `n_complete` rows leave enough to train on after excluding the holdout."""
    require_at_least("test_days", test_days, 1)
    return col("n_complete") > test_days + TRAINING_ROWS_THRESHOLD


def is_held_out(test_days: int) -> Column:
    """Check whether a row from `build_complete_rows` belongs to the holdout of an eligible series."""
    return is_eligible(test_days) & (col("rows_after") < test_days)


def split_holdout(complete_rows: DataFrame, test_days: int) -> DataFrame:
    """Keep the eligible series from `build_complete_rows`, and flag their last `test_days` rows with `is_test`."""
    eligible_rows = complete_rows.filter(is_eligible(test_days))
    return eligible_rows.withColumn("is_test", is_held_out(test_days)).drop(
        "n_complete", "rows_after"
    )


def training_rows(
    panel: DataFrame, test_days: int = DEFAULTS.test_days, keys: Keys = SERIES_KEYS
) -> DataFrame:
    """Return the complete rows of all eligible series, with their features and `is_test`."""
    return split_holdout(build_complete_rows(panel, keys), test_days)


def scale_features(training_rows: DataFrame) -> DataFrame:
    """Divide the features from `training_rows` by their series' training scales, without centring."""
    feature_cols = feature_columns(training_rows.columns)
    over_clause = f"OVER (PARTITION BY {', '.join(SERIES_KEYS)})"
    # Spark evaluates every occurrence of a window function separately, so each gets its own column.
    with_stats = training_rows.selectExpr(
        "*",
        *(
            f"IF(is_test, NULL, double({name})) AS _train_{name}"
            for name in feature_cols
        ),
    )
    stat_specs = product(("avg", "stddev_pop"), feature_cols)
    with_stats = with_stats.selectExpr(
        "*",
        *(
            f"{stat}(_train_{name}) {over_clause} _{stat}_{name}"
            for stat, name in stat_specs
        ),
    )
    scaled_cols = {
        name: col(name) / _scale(f"_avg_{name}", f"_stddev_pop_{name}")
        for name in feature_cols
    }
    return with_stats.withColumns(scaled_cols).select(*training_rows.columns)


def summarize_features(training_rows: DataFrame) -> DataFrame:
    """Compute the training mean, scale and holdout drift per series and feature from `training_rows`."""
    feature_cols = feature_columns(training_rows.columns)
    train_value = when(~col("is_test"), col("value"))
    holdout_value = when(col("is_test"), col("value"))
    feature_stats = (
        training_rows.select(
            *SERIES_KEYS,
            "is_test",
            posexplode(feature_vector(feature_cols)).alias("index", "value"),
        )
        .groupBy(*SERIES_KEYS, "index")
        .agg(
            avg(train_value).alias("train_mean"),
            avg(holdout_value).alias("holdout_mean"),
            stddev_pop(train_value).alias("deviation"),
        )
    )
    scale = _scale("train_mean", "deviation")
    return feature_stats.select(
        *SERIES_KEYS,
        lit(feature_cols)[col("index")].alias("feature"),
        "train_mean",
        "holdout_mean",
        scale.alias("scale"),
        snap_to_zero((col("holdout_mean") - col("train_mean")) / scale).alias("drift"),
    )


def _scale(mean_col: str, stddev_col: str) -> Column:
    """Return a feature's divisor: its population standard deviation on the training rows, or 1 if it is constant."""
    return expr(
        f"IF({stddev_col} > {CONSTANT_FEATURE_TOLERANCE} * abs({mean_col}), {stddev_col}, 1D)"
    )
