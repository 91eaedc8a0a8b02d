"""Predict order quantities as the service-level quantile of demand, conditional on each day's features.

The newsvendor rule assumes normal errors around a mean forecast. Per-series quantile regression minimizes
underage and overage costs directly, regardless of the demand distribution.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr

from shelfcast.functions.levels import DEPARTURE, LEVEL, SALES_OF_DEPARTURE, level_free
from shelfcast.functions.newsvendor import chain_service_level, round_to_units
from shelfcast.kernels.quantile import predict_quantile
from shelfcast.kernels.segments import flatten_to_numpy
from shelfcast.operators.features import feature_columns
from shelfcast.schema import CALENDAR_FEATURES, SERIES_KEYS
from shelfcast.settings import DEFAULTS, Economics


def predict_quantile_orders(
    rows: DataFrame, economics: Economics = DEFAULTS.economics
) -> DataFrame:
    """Predict `order_qty` for each holdout row from `training_rows`, fitting only on its series' training rows."""
    alpha = chain_service_level(economics)
    # Week and month numbers are not meaningful linear features, so only the one-hot encoded weekday is used.
    weekday_flags = [(col("dow") == weekday).cast("double") for weekday in range(7)]
    numeric_features = [
        expr(level_free(name))
        for name in feature_columns(rows.columns)
        if name not in CALENDAR_FEATURES
    ]
    features_df = rows.withColumns(
        {
            "departure": expr(DEPARTURE),
            "inputs": array(*weekday_flags, *numeric_features),
        }
    )
    passthrough_columns = ["date", *SERIES_KEYS, "sales", LEVEL]

    def fit_predict_series(series: pa.Table) -> pa.Table:
        series = series.sort_by("date")
        inputs = flatten_to_numpy(series["inputs"].combine_chunks()).reshape(
            len(series), -1
        )
        is_test = series["is_test"].to_numpy()
        predictions = predict_quantile(
            inputs, series["departure"].to_numpy(), is_test, alpha
        )
        return (
            series.select(passthrough_columns)
            .filter(is_test)
            .append_column("departure", pa.array(predictions))
        )

    return (
        features_df.select(*passthrough_columns, "departure", "is_test", "inputs")
        .groupBy(*SERIES_KEYS)
        .applyInArrow(
            fit_predict_series,
            features_df.select(*passthrough_columns, "departure").schema,
        )
        .select(
            "date",
            *SERIES_KEYS,
            "sales",
            round_to_units(expr(SALES_OF_DEPARTURE)).alias("order_qty"),
        )
    )
