"""Compute model features for every row of a panel.

Lookbacks count a series' rows, not days, and exclude the current row to prevent target leakage. A single window
adds the lagged values as columns and generated code does the arithmetic. That takes one shuffle and sort, and is
several times faster than sliding window frames, which re-aggregate the whole frame for every row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col

from shelfcast.functions.dates import calendar_fields
from shelfcast.functions.rolling import null_if_missing, run_deviation, run_mean
from shelfcast.operators.relational import with_expensive_columns
from shelfcast.schema import (
    CALENDAR_FEATURES,
    DRIVERS,
    LAGS,
    LOOKBACK_PREFIXES,
    LOOKBACK_ROWS,
    PROMO_FEATURE,
    PROMO_ROWS,
    ROLLING_ROWS,
    SERIES_KEYS,
    Keys,
)

# The source columns of the lookback features, and the maximum lag of each in rows.
MAX_LAG_BY_COLUMN = {"sales": LOOKBACK_ROWS, "on_promo": PROMO_ROWS}

_NAN = "double('NaN')"


def lag_column_name(column: str, rows_back: int) -> str:
    """Return the name that `with_lookback_columns` gives to `column` lagged by `rows_back` rows."""
    return f"_{column}_{rows_back}"


def window_column_names(column: str, length: int, rows_back: int = 1) -> list[str]:
    """Return the names of `length` consecutive lag columns, newest first, starting at lag `rows_back`."""
    return [lag_column_name(column, rows_back + offset) for offset in range(length)]


def with_lookback_columns(
    panel: DataFrame,
    columns: Mapping[str, Column],
    keys: Keys = SERIES_KEYS,
    before_window: bool = False,
) -> DataFrame:
    """Add columns computed from lagged sales and promotions of the same series (see `lag_column_name`).

    Set `before_window` if the next step is another window over the series. That window blocks filter pushdown into
    the expressions just as `with_expensive_columns` does, and can then reuse this window's sort.
    """
    over_clause = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY date)"
    with_lags = _with_lag_columns(
        panel,
        lambda column, lag: f"lag({_null_to_nan(column)}, {lag}, {_NAN}) {over_clause}",
    )
    with_lookbacks = (
        with_lags.withColumns(dict(columns))
        if before_window
        else with_expensive_columns(with_lags, columns)
    )
    return with_lookbacks.select(*panel.columns, *columns)


def _with_lag_columns(
    df: DataFrame, build_lag_expr: Callable[[str, int], str]
) -> DataFrame:
    lag_exprs = [
        f"{build_lag_expr(column, lag)} AS {lag_column_name(column, lag)}"
        for column, max_lag in MAX_LAG_BY_COLUMN.items()
        if column not in DRIVERS or column in df.columns
        for lag in range(max_lag + 1)
    ]
    return df.selectExpr("*", *lag_exprs)


def _null_to_nan(expr: str) -> str:
    return f"coalesce(double({expr}), {_NAN})"


def lag_features() -> dict[str, Column]:
    """Return sales lagged by fixed numbers of rows; null where the series has no such row."""
    return {
        f"sales_lag_{lag}": null_if_missing(lag_column_name("sales", lag))
        for lag in LAGS
    }


def rolling_features(
    stats: Sequence[str] = ("mean", "std"), lengths: Sequence[int] = ROLLING_ROWS
) -> dict[str, Column]:
    """Return rolling means and sample standard deviations of sales; null if any value in the window is missing."""
    stat_funcs = {"mean": run_mean, "std": run_deviation}
    return {
        f"sales_roll{stat}_{length}": stat_funcs[stat](
            window_column_names("sales", length)
        )
        for length in lengths
        for stat in stats
    }


def promo_features() -> dict[str, Column]:
    """Return the rolling share of rows on promotion; null if any flag in the window is missing."""
    return {PROMO_FEATURE: run_mean(window_column_names("on_promo", PROMO_ROWS))}


def add_calendar_features(df: DataFrame) -> DataFrame:
    """Add only the calendar fields, which do not depend on other rows."""
    return df.withColumns(calendar_fields(col("date")))


def add_features(
    panel: DataFrame, keys: Keys = SERIES_KEYS, before_window: bool = False
) -> DataFrame:
    """Add all features, replacing columns of the same name. The promotion share is omitted without `on_promo`."""
    feature_exprs = _all_feature_exprs(panel)
    return with_lookback_columns(
        panel.drop(*feature_exprs), feature_exprs, keys, before_window
    )


def add_features_from_past(df: DataFrame) -> DataFrame:
    """Like `add_features`, but read each row's history from its `past` array, ordered newest first."""
    feature_exprs = _all_feature_exprs(df)
    with_lags = _with_lag_columns(
        df, lambda column, lag: _null_to_nan(f"get(past, {lag - 1}).{column}")
    )
    return with_expensive_columns(with_lags, feature_exprs).select(
        *df.columns, *feature_exprs
    )


def _all_feature_exprs(df: DataFrame) -> dict[str, Column]:
    promo_exprs = promo_features() if "on_promo" in df.columns else {}
    return (
        calendar_fields(col("date")) | lag_features() | rolling_features() | promo_exprs
    )


def feature_columns(columns: Sequence[str]) -> list[str]:
    """Return the model inputs among `columns`: calendar fields, drivers, then lookback features in table order."""
    same_day_cols = [name for name in (*CALENDAR_FEATURES, *DRIVERS) if name in columns]
    return same_day_cols + [
        name for name in columns if name.startswith(LOOKBACK_PREFIXES)
    ]


def feature_vector(feature_cols: Sequence[str]) -> Column:
    """Assemble the named columns into an array of doubles, the input format that models expect."""
    return array(*feature_cols).cast("array<double>")


def fill_missing_features(features: DataFrame) -> DataFrame:
    """Fill missing feature values with 0, matching the inputs a model receives."""
    return features.fillna(0, feature_columns(features.columns))
