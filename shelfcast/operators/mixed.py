"""Forecast from a model table that mixes boosted trees and seasonal ARIMA, and compare the two model types."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, when

from shelfcast.functions.numbers import NOISE_TOLERANCE
from shelfcast.operators.arima import ARIMA_COLUMNS, fit_arima, forecast_arima
from shelfcast.operators.forecasting import fit_and_forecast, forecast_histories
from shelfcast.operators.relational import union_all
from shelfcast.operators.scoring import prediction_error, join_models
from shelfcast.schema import DAY_KEYS, LOOKBACK_ROWS, SERIES_KEYS
from shelfcast.session import default_settings, materialize
from shelfcast.settings import DEFAULTS, Settings

TREES, ARIMA = "trees", "arima"

# Limit the Arrow batch size: each row holds an entire series, and a task keeps several off-heap copies of its batch.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "16m"}


def forecast_by_kind(
    histories: DataFrame, models: DataFrame, horizon: int = DEFAULTS.horizon
) -> DataFrame:
    """Return the `forecast` and `model_kind` for every history that has a model.

    `models` may have the columns of either or both model types. A row's type is given by which ones are non-null.
    """
    forecasts = {}
    if "trees" in models.columns:
        forecasts[TREES] = forecast_histories(join_models(histories, models), horizon)
    if "arima_orders" in models.columns:
        arima_models = models.filter(col("arima_orders").isNotNull()).select(
            *SERIES_KEYS, *ARIMA_COLUMNS
        )
        forecasts[ARIMA] = forecast_arima(
            histories.join(arima_models, list(SERIES_KEYS)), horizon
        )
    return union_all(
        df.select("date", *SERIES_KEYS, lit(kind).alias("model_kind"), "forecast")
        for kind, df in forecasts.items()
    )


def trim_histories_for_models(histories: DataFrame, models: DataFrame) -> DataFrame:
    """Trim histories to the trees' lookback window, unless `models` has ARIMA columns: ARIMA needs the full history."""
    can_trim = "arima_orders" not in models.columns
    return (
        histories.withColumn("days", F.slice("days", 1, LOOKBACK_ROWS))
        if can_trim
        else histories
    )


def compare_model_types(panel: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Backtest both model types on each series and report the one with the lower absolute error as `chosen`.

    Each series' cutoff is the latest date that leaves a full horizon. Both models fit and forecast using only rows
    on or before the cutoff. Returns their forecasts with the actual `sales`; ties go to the tree model.
    """
    window = Window.partitionBy(*SERIES_KEYS)
    is_known = datediff(F.max("date").over(window), "date") >= settings.horizon
    flagged_df = materialize(panel.withColumn("is_known", is_known), "cut-off")
    train_df = flagged_df.filter("is_known").drop("is_known")
    # Materialize each step before the next starts, so that no task needs more than one Python worker.
    with default_settings(panel.sparkSession, _SMALL_BATCH_CONF):
        arima_models = materialize(
            fit_arima(train_df, settings).select(*SERIES_KEYS, *ARIMA_COLUMNS, "days"),
            "models",
        )
        forecasts = {
            TREES: materialize(fit_and_forecast(train_df, settings), "forecast"),
            ARIMA: materialize(
                forecast_arima(arima_models, settings.horizon), "forecast"
            ),
        }
    test_df = flagged_df.filter(~col("is_known") & col("sales").isNotNull()).select(
        *DAY_KEYS, "sales"
    )
    for kind, df in forecasts.items():
        test_df = test_df.join(
            df.select(*DAY_KEYS, col("forecast").alias(f"{kind}_forecast")),
            list(DAY_KEYS),
        )
    abs_errors = {
        kind: F.sum(F.abs(prediction_error(f"{kind}_forecast"))).over(window)
        for kind in forecasts
    }
    chosen = when(
        abs_errors[TREES] - abs_errors[ARIMA] > NOISE_TOLERANCE, ARIMA
    ).otherwise(TREES)
    return test_df.select(
        "date",
        *SERIES_KEYS,
        "sales",
        *(f"{kind}_forecast" for kind in forecasts),
        chosen.alias("chosen"),
    )
