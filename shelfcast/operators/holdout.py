"""Select each series' holdout set without computing features for its full history.

A row has complete features if and only if the values in its lookback window are present. This depends only on
the null pattern, so jobs that need just the holdout skip feature computation for all other rows. The selected rows
match those flagged by `dataset.training_rows`.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    get,
    lit,
    posexplode,
    sequence,
    size,
    when,
)

from shelfcast.functions.runs import followed_by_run
from shelfcast.operators.dataset import is_complete, is_eligible
from shelfcast.operators.features import MAX_LAG_BY_COLUMN, add_features_from_past
from shelfcast.operators.panel import collect_histories
from shelfcast.operators.relational import with_expensive_columns
from shelfcast.schema import LOOKBACK_ROWS, SERIES_KEYS, Keys
from shelfcast.settings import DEFAULTS


def locate_holdouts(
    panel: DataFrame, test_days: int = DEFAULTS.test_days, keys: Keys = SERIES_KEYS
) -> DataFrame:
    """Return the output of `collect_histories` with each series' count of complete rows as `n_complete`.

    `holdout` lists the indexes of the latest `test_days` complete days, or is null if the series isn't eligible.
    """
    lookback_checks = {
        f"has_earlier_{name}": followed_by_run(col("days")[name], max_lag)
        for name, max_lag in MAX_LAG_BY_COLUMN.items()
        if name in panel.columns
    }

    def has_all_features(index: Column) -> Column:
        return reduce(
            and_,
            (col(name)[index] for name in lookback_checks),
            col("days")[index].is_whole,
        )

    histories = collect_histories(
        panel.withColumn("is_whole", is_complete(panel)), keys, also=["is_whole"]
    )
    series = with_expensive_columns(histories, lookback_checks)
    indexes = sequence(lit(0), size("days") - 1)
    return (
        with_expensive_columns(
            series, {"complete": F.filter(indexes, has_all_features)}
        )
        .withColumn("n_complete", size("complete").cast("long"))
        .withColumn(
            "holdout", when(is_eligible(test_days), F.slice("complete", 1, test_days))
        )
        .select(*keys, "days", "n_complete", "holdout")
    )


def get_holdout_rows(
    panel: DataFrame, test_days: int = DEFAULTS.test_days
) -> DataFrame:
    """Return the holdout rows of all eligible series with their features. `rows_after` counts later holdout rows."""
    return extract_holdout_rows(locate_holdouts(panel, test_days))


def extract_holdout_rows(holdouts: DataFrame) -> DataFrame:
    """Explode the output of `locate_holdouts` into the rows returned by `get_holdout_rows`."""
    index = col("index")
    exploded_df = (
        holdouts.select(
            *SERIES_KEYS, "days", posexplode("holdout").alias("rows_after", "index")
        )
        .withColumns(
            {
                "day": col("days")[index],
                "past": F.slice("days", index + 2, LOOKBACK_ROWS),
            }
        )
        .select(*SERIES_KEYS, "rows_after", "day.*", "past")
    )
    return add_features_from_past(exploded_df).drop("is_whole", "past")


def compute_eligibility(
    panel: DataFrame, test_days: int = DEFAULTS.test_days
) -> DataFrame:
    """Return each series' row counts, training eligibility and holdout date range."""
    eligible = col("holdout").isNotNull()
    return locate_holdouts(panel, test_days).select(
        *SERIES_KEYS,
        size("days").cast("long").alias("n_rows"),
        "n_complete",
        eligible.alias("eligible"),
        when(eligible, col("n_complete") - test_days).alias("n_train"),
        get("days", array_max("holdout")).date.alias("holdout_start"),
        get("days", array_min("holdout")).date.alias("holdout_end"),
    )
