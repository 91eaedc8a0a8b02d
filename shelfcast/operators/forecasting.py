"""Forecast the days after each series' own last date.

Spark reduces each history to one or a few forecast *origins*: 28 rows of history and the future days that follow,
with their calendar fields and drivers. The day-by-day recursion then runs inside the task, for all series of an
Arrow batch at once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    flatten,
    get,
    inline,
    lit,
    map_from_entries,
    max_by,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from shelfcast.functions.dates import calendar_fields
from shelfcast.functions.numbers import snap_to_zero, finite_or_null
from shelfcast.kernels.predictors import Predictors
from shelfcast.kernels.segments import (
    to_list_array,
    to_padded_matrix,
    flatten_to_numpy,
    segment_ids,
    matrix_to_list_array,
    list_lengths,
)
from shelfcast.operators.features import (
    add_features_from_past,
    feature_columns,
    feature_vector,
)
from shelfcast.operators.panel import (
    day_fields,
    collect_histories,
    has_keys,
    get_latest_rows,
)
from shelfcast.operators.relational import latest_per_key, with_expensive_columns
from shelfcast.operators.scoring import apply_models, join_models
from shelfcast.operators.training import (
    fit_and_apply,
    build_training_sets_with_histories,
)
from shelfcast.schema import (
    DAY_KEYS,
    DRIVERS,
    FEATURES,
    LOOKBACK_ROWS,
    SERIES_KEYS,
    Keys,
)
from shelfcast.settings import DEFAULTS, Settings, require_at_least

BACKTEST_DAYS_BACK = (14, 28, 42, 56)


def get_last_state(panel: DataFrame) -> DataFrame:
    """Return each series' `last_date` and that row's price as `last_price`, even if null; 0 without a price column."""
    last_price = max_by("price", "date") if "price" in panel.columns else lit(0.0)
    return panel.groupBy(*SERIES_KEYS).agg(
        F.max("date").alias("last_date"), last_price.alias("last_price")
    )


def future_days(last_date: Column, last_price: Column, horizon: int) -> Column:
    """Build the array of days after `last_date`, assuming no promotion, no holiday and an unchanged price."""
    require_at_least("horizon", horizon, 1)
    return transform(
        sequence(lit(1), lit(horizon)),
        lambda step: struct(
            date_add(last_date, step).alias("date"),
            last_price.alias("price"),
            lit(0).alias("on_promo"),
            lit(0).alias("holiday"),
            step.alias("step"),
        ),
    )


def build_future_frame(panel: DataFrame, horizon: int = DEFAULTS.horizon) -> DataFrame:
    """Return one row for each of the `future_days` of each series."""
    return get_last_state(panel).select(
        *SERIES_KEYS, inline(future_days(col("last_date"), col("last_price"), horizon))
    )


def append_future_frame(panel: DataFrame, horizon: int = DEFAULTS.horizon) -> DataFrame:
    """Union the panel, as `step` 0, with its future frame. Columns missing from either side are filled with null."""
    return panel.withColumn("step", lit(0)).unionByName(
        build_future_frame(panel, horizon), allowMissingColumns=True
    )


def future_days_from_history(
    histories: DataFrame, horizon: int, origin_index: Column | int = 0
) -> Column:
    """Return the `future_days` after each history's day at `origin_index`, by default its last day."""
    origin_day = get("days", origin_index)
    return future_days(
        origin_day.date,
        origin_day.price if "price" in day_fields(histories) else lit(0.0),
        horizon,
    )


def build_next_day_rows(histories: DataFrame) -> DataFrame:
    """Return each history's first future day, with the preceding days in the `past` array."""
    return histories.select(
        *SERIES_KEYS,
        inline(future_days_from_history(histories, 1)),
        col("days").alias("past"),
    ).drop("step")


def collect_recent_histories(
    panel: DataFrame, n_rows: int = LOOKBACK_ROWS, also: Keys = ()
) -> DataFrame:
    """Run `collect_histories` on each series' latest `n_rows` rows, by default just the forecast lookback window."""
    return collect_histories(get_latest_rows(panel, n_rows), also=also)


def forecast_histories(
    series: DataFrame, horizon: int = DEFAULTS.horizon, keys: Keys = SERIES_KEYS
) -> DataFrame:
    """Compute an unclipped `forecast` for each `step` of the horizon, from rows holding a history and its model.

    Each day's forecast, or 0 if it is negative, counts as that day's sales in the features of the later days.
    Nothing is shuffled, which matters because a model is many times larger than its history.
    """
    origins = array(_forecast_origin(series, future_days_from_history(series, horizon)))
    return _forecast_from_origins(series.withColumn("origins", origins), keys).select(
        "date", *keys, "step", "forecast"
    )


def fit_and_forecast(
    panel: DataFrame, settings: Settings = DEFAULTS, keys: Keys = SERIES_KEYS
) -> DataFrame:
    """Fit new models and forecast as in `forecast_histories`, for analyses that don't need the fitted trees."""
    training_sets = build_training_sets_with_histories(panel, settings, keys)
    training_sets = training_sets.withColumn(
        "origins",
        array(
            _forecast_origin(
                training_sets, future_days_from_history(training_sets, settings.horizon)
            )
        ),
    )
    apply_func = partial(fit_and_apply, boosting=settings.boosting)
    return _forecast_from_origins(training_sets, keys, apply_func).select(
        "date", *keys, "step", "forecast"
    )


def recursive_forecast(
    panel: DataFrame, models: DataFrame, horizon: int = DEFAULTS.horizon
) -> DataFrame:
    """Run `forecast_histories` for every series that has both rows and a model."""
    return forecast_histories(
        join_models(collect_recent_histories(panel.drop("holiday")), models), horizon
    )


def forecast_with_driver_plans(
    panel: DataFrame,
    models: DataFrame,
    plans: DataFrame,
    horizon: int = DEFAULTS.horizon,
) -> DataFrame:
    """Compute the `forecast` with the latest planned drivers, and a `base_forecast` that ignores the plans."""
    plans = (
        plans.filter(has_keys())
        .select(*DAY_KEYS, "plan_id", *DRIVERS)
        .withColumn("price", finite_or_null(col("price")))
    )
    drivers_by_date = map_from_entries(collect_list(struct("date", struct(*DRIVERS))))
    series_plans = (
        latest_per_key(plans, DAY_KEYS, ["plan_id"])
        .groupBy(*SERIES_KEYS)
        .agg(drivers_by_date.alias("plans"))
    )
    series = collect_recent_histories(panel.drop("holiday")).join(
        series_plans, list(SERIES_KEYS), "left"
    )

    def build_origin(is_planned: bool) -> Column:
        def resolve_drivers(day: Column) -> Column:
            plan = when(lit(is_planned), try_element_at("plans", day.date))
            drivers = [coalesce(plan[name], day[name]).alias(name) for name in DRIVERS]
            return struct(
                day.date.alias("date"), *drivers, lit(is_planned).alias("is_planned")
            )

        return _forecast_origin(
            series,
            transform(future_days_from_history(series, horizon), resolve_drivers),
        )

    origins = series.select(
        *SERIES_KEYS, array(build_origin(False), build_origin(True)).alias("origins")
    )
    planned_aggs = [
        max_by(name, "is_planned").alias(name) for name in (*DRIVERS, "forecast")
    ]
    return (
        _forecast_from_origins(join_models(origins, models), SERIES_KEYS)
        .groupBy("date", *SERIES_KEYS)
        .agg(*planned_aggs, min_by("forecast", "is_planned").alias("base_forecast"))
    )


def backtest_forecasts(
    panel: DataFrame,
    models: DataFrame,
    horizon: int = DEFAULTS.horizon,
    days_back: Sequence[int] = BACKTEST_DAYS_BACK,
) -> DataFrame:
    """Forecast from historical cutoffs, and pair each forecast with the actual `sales`.

    The cutoffs are `days_back` days before a series' last date, and are skipped if it has no row on that day.
    """
    series = collect_recent_histories(
        panel.drop("holiday"), max(days_back) + LOOKBACK_ROWS
    )
    series = with_expensive_columns(series, {"dates": col("days.date")})

    def index_of(date: Column) -> Column:
        return array_position("dates", date).cast("int") - 1

    def with_actual_sales(day: Column) -> Column:
        return day.withField("sales", get("days", index_of(day.date)).sales)

    def build_origin(origin_index: Column) -> Column:
        return _forecast_origin(
            series,
            transform(
                future_days_from_history(series, horizon, origin_index),
                with_actual_sales,
            ),
            origin_index,
        )

    cutoff_indices = array_remove(
        array(*(index_of(date_sub(get("dates", 0), days)) for days in days_back)), -1
    )
    origins = series.filter(size(cutoff_indices) > 0).select(
        *SERIES_KEYS, transform(cutoff_indices, build_origin).alias("origins")
    )
    forecasts = _forecast_from_origins(
        join_models(origins, models), SERIES_KEYS
    ).filter(col("sales").isNotNull())
    return forecasts.select("date", *SERIES_KEYS, "step", "forecast", "sales")


def explain_next_day(panel: DataFrame, models: DataFrame) -> DataFrame:
    """Attribute the change from a model's prediction for the last known day to its next-day forecast to its features.

    Each `contribution` is an exact Shapley value, so a series' contributions add up to the change.
    """
    same_day_cols = [name for name in ("date", *DRIVERS) if name in panel.columns]
    last_day_cols = [col("past")[0][name].alias(name) for name in same_day_cols]
    day_pair = array(
        struct(*last_day_cols, F.slice("past", 2, LOOKBACK_ROWS).alias("past")),
        struct(*same_day_cols, "past"),
    )
    features = add_features_from_past(
        build_next_day_rows(collect_recent_histories(panel, LOOKBACK_ROWS + 1)).select(
            *SERIES_KEYS, inline(day_pair)
        )
    )
    feature_cols = feature_columns(features.columns)
    day_features = struct("date", feature_vector(feature_cols).alias("features"))
    input_pairs = features.groupBy(*SERIES_KEYS).agg(
        sort_array(collect_list(day_features)).features.alias("inputs")
    )

    def explain_batch(predictors: Predictors, inputs: pa.ListArray) -> pa.StructArray:
        baseline, target = (
            flatten_to_numpy(inputs).reshape(-1, 2, len(feature_cols)).swapaxes(0, 1)
        )
        model_indices = np.arange(len(inputs))
        contributions = matrix_to_list_array(predictors.explain(target, baseline))
        predictions = [
            pa.array(predictors.predict(rows, model_indices))
            for rows in (target, baseline)
        ]
        return pa.StructArray.from_arrays(
            [contributions, *predictions], ["contributions", "target", "baseline"]
        )

    result_type = (
        "struct<contributions: array<double>, target: double, baseline: double>"
    )
    explanations = apply_models(
        join_models(input_pairs, models),
        [*SERIES_KEYS, "feature_cols"],
        feature_cols,
        explain_batch,
        result_type,
    )
    return explanations.select(
        *SERIES_KEYS, "result", posexplode("feature_cols").alias("position", "feature")
    ).select(
        *SERIES_KEYS,
        "feature",
        snap_to_zero(col("result.contributions")[col("position")]).alias(
            "contribution"
        ),
        col("result.target").alias("forecast"),
        col("result.baseline").alias("baseline_prediction"),
    )


def _forecast_origin(
    histories: DataFrame, future: Column, origin_index: Column | int = 0
) -> Column:
    """Build a struct of the `future` days to forecast and their lookback window, ending on the day at `origin_index`."""

    def slice_lookback(name: str) -> Column:
        values = (
            F.slice(f"days.{name}", origin_index + 1, LOOKBACK_ROWS)
            if name in day_fields(histories)
            else array()
        )
        return values.cast("array<double>").alias(name)

    return struct(
        slice_lookback("sales"), slice_lookback("on_promo"), future.alias("future")
    )


def _forecast_from_origins(
    series: DataFrame, keys: Keys, apply_func: Callable[..., DataFrame] = apply_models
) -> DataFrame:
    """Return one forecast row per future day of each series' `origins`, which all share a single copy of its model."""

    def build_known_inputs(day: Column) -> Column:
        return array(
            *calendar_fields(day.date).values(), *(day[name] for name in DRIVERS)
        )

    def to_model_input(origin: Column) -> Column:
        return origin.withField("future", transform(origin.future, build_known_inputs))

    def forecast_batch(predictors: Predictors, inputs: pa.ListArray) -> pa.ListArray:
        origins = inputs.flatten()
        origins_per_series = list_lengths(inputs)
        sales, promo = (
            to_padded_matrix(origins.field(name), np.nan, LOOKBACK_ROWS)
            for name in ("sales", "on_promo")
        )
        horizon = len(origins.field("future")[0])
        known_inputs = flatten_to_numpy(origins.field("future")).reshape(
            len(origins), horizon, -1
        )
        forecasts = predictors.forecast(
            sales, promo, known_inputs, segment_ids(origins_per_series)
        )
        return to_list_array(forecasts.ravel(), origins_per_series * horizon)

    series = series.withColumns(
        {
            "day": flatten("origins.future"),
            "inputs": transform("origins", to_model_input),
        }
    )
    return (
        apply_func(series, [*keys, "day"], FEATURES, forecast_batch)
        .select(*keys, inline(arrays_zip("day", "result")))
        .select(*keys, "day.*", col("result").alias("forecast"))
    )
