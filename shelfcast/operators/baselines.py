"""Baseline forecasts used as fallbacks or benchmarks for a trained model, or blended with it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    reverse,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from shelfcast.functions.numbers import NOISE_TOLERANCE, snap_to_zero
from shelfcast.operators.forecasting import forecast_histories, future_days
from shelfcast.operators.holdout import extract_holdout_rows, locate_holdouts
from shelfcast.operators.panel import collect_histories, get_latest_rows
from shelfcast.operators.relational import with_expensive_columns
from shelfcast.operators.scoring import predict, join_models
from shelfcast.schema import DAY_KEYS, DRIVERS, LOOKBACK_ROWS, SERIES_KEYS
from shelfcast.settings import DEFAULTS, Settings

SMOOTHING_WEIGHTS = tuple(tenths / 10 for tenths in range(1, 10))
# Weights whose sums of squared errors (SSE) differ by no more than this are treated as tied.
_FIT_TOLERANCE = 1e-6


def recent_mean_forecast(
    panel: DataFrame, horizon: int = DEFAULTS.horizon
) -> DataFrame:
    """Return a flat forecast per series: the mean of non-null sales in its latest 28 rows, or null if there are none."""
    series = get_latest_rows(panel, LOOKBACK_ROWS).groupBy(*SERIES_KEYS)
    series = series.agg(
        F.max("date").alias("last_date"), avg("sales").alias("forecast")
    )
    dates = future_days(col("last_date"), lit(None), horizon).date
    return series.select(explode(dates).alias("date"), *SERIES_KEYS, "forecast")


def exponential_smoothing(
    panel: DataFrame, weights: Sequence[float] = SMOOTHING_WEIGHTS
) -> DataFrame:
    """Return each series' final smoothed level as `forecast`, using the best-fitting weight (the smallest on ties)."""

    def smooth(weight: Column) -> Column:
        def make_state(level: Column, sse: Column) -> Column:
            return struct(
                level.alias("level"), sse.alias("squares"), weight.alias("weight")
            )

        def update_state(state: Column, sales: Column) -> Column:
            error = sales - state.level
            return make_state(
                state.level + weight * error, state.squares + error * error
            )

        return aggregate("sales", make_state(col("sales")[0], lit(0.0)), update_state)

    histories = collect_histories(panel.drop(*DRIVERS).filter(col("sales").isNotNull()))
    series = with_expensive_columns(
        histories, {"sales": reverse("days.sales"), "n": size("days").cast("long")}
    )
    fits = with_expensive_columns(
        series, {"fits": transform(lit(sorted(weights)), smooth)}
    )
    min_sse = array_min("fits.squares")
    best_fits = fits.withColumn(
        "best", F.filter("fits", lambda fit: fit.squares <= min_sse + _FIT_TOLERANCE)[0]
    )
    return best_fits.select(
        *SERIES_KEYS,
        "n",
        "best.weight",
        col("best.level").alias("forecast"),
        snap_to_zero(sqrt(try_divide("best.squares", col("n") - 1))).alias("rmse"),
    )


def blend(
    panel: DataFrame,
    models: DataFrame,
    planner_forecasts: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Blend model and planner forecasts using the `weight` that best fits each series' holdout.

    The weight is the least-squares solution, clipped to [0, 1]. If the two are indistinguishable on the holdout, or
    there is no planner forecast, only the model forecast is used.
    """
    histories = locate_holdouts(panel, settings.test_days)
    model_forecasts = forecast_histories(
        join_models(histories, models), settings.horizon
    )
    holdout_predictions = predict(extract_holdout_rows(histories), models)

    planner_rows = planner_forecasts.select(
        *DAY_KEYS, col("forecast").alias("planner_forecast")
    )
    planner_forecast = col("planner_forecast")
    weight = col("weight")
    forecast_diff = col("prediction") - planner_forecast
    slope = try_divide(
        F.sum(forecast_diff * (col("sales") - planner_forecast)),
        F.sum(forecast_diff * forecast_diff),
    )
    weights = (
        holdout_predictions.join(planner_rows, list(DAY_KEYS))
        .groupBy(*SERIES_KEYS)
        .agg(
            count("*").cast("int").alias("n_pairs"),
            when(
                F.max(F.abs(forecast_diff)) > NOISE_TOLERANCE,
                greatest(lit(0.0), least(lit(1.0), slope)),
            ).alias("weight"),
        )
    )
    blended_forecast = weight * col("model_forecast") + (1 - weight) * planner_forecast
    return (
        model_forecasts.withColumnRenamed("forecast", "model_forecast")
        .join(planner_rows, list(DAY_KEYS), "left")
        .join(weights, list(SERIES_KEYS), "left")
        .fillna({"n_pairs": 0, "weight": 1.0})
        .select(
            "date",
            *SERIES_KEYS,
            "n_pairs",
            "weight",
            "model_forecast",
            "planner_forecast",
        )
        .withColumn("forecast", coalesce(blended_forecast, "model_forecast"))
    )
