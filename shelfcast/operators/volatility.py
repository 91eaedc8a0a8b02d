"""Demand volatility (sigma), used to size each series' safety stock.

Sigma is the sample standard deviation of sales over the latest window of 28 consecutive rows with non-null sales.
It falls back to a fixed default if the series has no such window, or if sales in that window are constant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    get,
    inline,
    last,
    lit,
    struct,
    when,
)

from shelfcast.functions.rolling import run_deviation
from shelfcast.functions.runs import find_first_run
from shelfcast.operators.features import window_column_names, with_lookback_columns
from shelfcast.operators.panel import (
    collect_histories,
    cumulative_window,
    attach_sales_from_history,
)
from shelfcast.operators.relational import with_expensive_columns
from shelfcast.schema import DRIVERS, SERIES_KEYS, Keys

SIGMA_ROWS = 28
DEFAULT_SIGMA = 3.0
DEMAND_STD = f"demand_std_{SIGMA_ROWS}"


def sigma_or_default(stddev: Column) -> Column:
    """Return `stddev`, or `DEFAULT_SIGMA` if it is null or 0."""
    return when(stddev > 0, stddev).otherwise(DEFAULT_SIGMA)


def add_daily_volatility(panel: DataFrame) -> DataFrame:
    """Add the rolling standard deviation ending at each row, and the `sigma` in effect for orders on that date."""
    return (
        with_lookback_columns(panel, _trailing_demand_std(), before_window=True)
        .withColumn(
            "sigma", last(DEMAND_STD, ignorenulls=True).over(cumulative_window())
        )
        .withColumn("sigma", sigma_or_default(col("sigma")))
    )


def latest_sigma(panel: DataFrame, keys: Keys = SERIES_KEYS) -> DataFrame:
    """Compute the current sigma for each series in a panel. See `compute_sigma_from_histories`."""
    return compute_sigma_from_histories(
        collect_histories(panel.drop(*DRIVERS), keys), keys
    )


def compute_sigma_from_histories(
    histories: DataFrame, passthrough_columns: Keys = SERIES_KEYS
) -> DataFrame:
    """Compute each history's current `sigma`, with its `last_date`, the sigma's `window_end` and a `used_default` flag.

    Only the latest complete window is evaluated, which is much cheaper than a rolling standard deviation on every row.
    """
    sales, start = col("days.sales"), col("start")
    series = histories.withColumn("start", find_first_run(sales, SIGMA_ROWS))
    series = series.withColumn(
        "run", when(start >= 0, F.slice(sales, start + 1, SIGMA_ROWS))
    )
    stddev = run_deviation([f"run[{index}]" for index in range(SIGMA_ROWS)])
    return with_expensive_columns(series, {"deviation": stddev}).select(
        *passthrough_columns,
        get("days", 0).date.alias("last_date"),
        get("days", start).date.alias("window_end"),
        (coalesce("deviation", lit(0)) == 0).alias("used_default"),
        sigma_or_default(col("deviation")).alias("sigma"),
    )


def attach_sigma(
    rows: DataFrame, sigmas: DataFrame, keys: Keys = SERIES_KEYS, also: Keys = ()
) -> DataFrame:
    """Left join `sigma` and the `also` columns from a per-series table. Unmatched or null keys get the default sigma."""
    joined = rows.join(sigmas.select(*keys, *also, "sigma"), list(keys), "left")
    return joined.select(
        *rows.columns, *also, sigma_or_default(col("sigma")).alias("sigma")
    )


def join_sales_and_sigma_as_of_issue(
    forecasts: DataFrame, panel: DataFrame
) -> DataFrame:
    """Join each forecast to the actual `sales` for its date, if any, and the `sigma` as of its issue date.

    Forecasts are grouped by series and issue date before joining the history, so the panel is read once and sigma is
    computed once per group.
    """
    issue_keys = [*SERIES_KEYS, "issued_on"]
    forecasts_by_issue = forecasts.groupBy(*issue_keys).agg(
        collect_list(struct("date", "forecast")).alias("forecasts")
    )
    histories_as_of_issue = forecasts_by_issue.join(
        collect_histories(panel.drop(*DRIVERS)), list(SERIES_KEYS)
    ).select(
        *issue_keys,
        attach_sales_from_history(col("forecasts")).alias("pairs"),
        F.filter("days", lambda day: day.date <= col("issued_on")).alias("days"),
    )
    return compute_sigma_from_histories(
        histories_as_of_issue, [*issue_keys, "pairs"]
    ).select(*issue_keys, inline("pairs"), "sigma")


def _trailing_demand_std() -> dict[str, Column]:
    return {
        DEMAND_STD: run_deviation(window_column_names("sales", SIGMA_ROWS, rows_back=0))
    }
