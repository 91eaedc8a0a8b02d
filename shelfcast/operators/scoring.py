"""Score feature rows with saved models and compute error metrics.

A model can be a megabyte in size, so it is never joined to individual daily rows. Each series is collected into
a single row, which is joined to its model once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    col,
    collect_list,
    count,
    inline,
    least,
    lit,
    struct,
    transform,
    when,
)

from shelfcast.functions.numbers import (
    NOISE_TOLERANCE,
    snap_to_zero,
    mean_absolute,
    root_mean_square,
)
from shelfcast.kernels.predictors import Predictors, iter_model_blocks
from shelfcast.kernels.segments import (
    to_list_array,
    flatten_to_numpy,
    segment_ids,
    list_lengths,
)
from shelfcast.kernels.trees import PACKED_TREES
from shelfcast.operators.features import feature_columns, feature_vector
from shelfcast.operators.models import MODEL_COLUMNS
from shelfcast.schema import SERIES_KEYS, Keys


def join_models(
    series: DataFrame, models: DataFrame, extra_columns: Keys = ()
) -> DataFrame:
    """Join one row per series to its model, including the model's `extra_columns`. Series without a model are dropped."""
    fitted_models = models.filter(col("base_score").isNotNull())
    return series.join(
        fitted_models.select(*SERIES_KEYS, *MODEL_COLUMNS, *extra_columns),
        list(SERIES_KEYS),
    )


def feature_positions(features: Sequence[str]) -> Column:
    """Return the 1-based position in `features` of each of a model's `feature_cols`, or 0 if it is missing."""
    available_features = lit(list(features))
    return transform(
        "feature_cols", lambda name: array_position(available_features, name)
    )


def apply_models(
    series: DataFrame,
    kept: Keys,
    features: Sequence[str],
    compute: Callable[[Predictors, pa.Array], pa.Array],
    result_type: str = "array<double>",
) -> DataFrame:
    """Apply `compute` to rows that each contain a model and its `inputs`, returning the `kept` columns and `result`.

    `features` lists the features that `compute` passes to the models, in order.
    """
    model_columns = (
        [*Predictors.COLUMNS, PACKED_TREES]
        if PACKED_TREES in series.columns
        else Predictors.COLUMNS
    )
    input_df = series.withColumn("input_positions", feature_positions(features)).select(
        *kept, "inputs", *model_columns
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_model_blocks(batch):
                yield block.select(kept).append_column(
                    "result", compute(Predictors(block), block["inputs"])
                )

    return input_df.mapInArrow(
        score_batches, f"{series.select(*kept).schema.toDDL()}, result {result_type}"
    )


def predict(
    rows: DataFrame,
    models: DataFrame,
    columns: Keys = ("date", "sales"),
    model_columns: Keys = (),
) -> DataFrame:
    """Return the unclipped `prediction` for each feature row that has a model, with `columns` and `model_columns`."""
    features = feature_columns(rows.columns)
    day_struct = struct(
        struct(*columns).alias("day"), feature_vector(features).alias("inputs")
    )
    series_inputs = (
        rows.groupBy(*SERIES_KEYS)
        .agg(collect_list(day_struct).alias("days"))
        .select(*SERIES_KEYS, "days.day", "days.inputs")
    )

    def predict_block(predictors: Predictors, inputs: pa.ListArray) -> pa.ListArray:
        lengths = list_lengths(inputs)
        return to_list_array(
            predictors.predict(
                flatten_to_numpy(inputs).reshape(-1, len(features)),
                segment_ids(lengths),
            ),
            lengths,
        )

    series_columns = [*SERIES_KEYS, *model_columns]
    return (
        apply_models(
            join_models(series_inputs, models, model_columns),
            [*series_columns, "day"],
            features,
            predict_block,
        )
        .select(*series_columns, inline(arrays_zip("day", "result")))
        .select(*series_columns, "day.*", col("result").alias("prediction"))
    )


def prediction_error(prediction_column: str = "prediction") -> Column:
    """Return the residual, sales minus prediction, which is positive when sales exceed the prediction."""
    return col("sales") - col(prediction_column)


def error_metrics(prediction_column: str = "prediction") -> list[Column]:
    """Return aggregate expressions for the `mae` and `rmse` of a prediction column against sales."""
    return [
        mean_absolute(prediction_error(prediction_column)).alias("mae"),
        root_mean_square(prediction_error(prediction_column)).alias("rmse"),
    ]


def compute_holdout_metrics(
    predictions: DataFrame, keys: Keys = SERIES_KEYS, *aggregates: Column
) -> DataFrame:
    """Compute `mae`, `rmse`, the prediction count `n_test` and any additional `aggregates` per series."""
    return predictions.groupBy(*keys).agg(
        *error_metrics(), count("*").alias("n_test"), *aggregates
    )


def compare_with_naive(holdout: DataFrame, models: DataFrame) -> DataFrame:
    """Compare each model's holdout errors with the lag-7 and 28-row rolling mean baselines, and label the `best`."""
    predictions = predict(
        holdout, models, columns=("sales", "sales_lag_7", "sales_rollmean_28")
    )
    metrics = compute_holdout_metrics(
        predictions,
        SERIES_KEYS,
        mean_absolute(prediction_error("sales_lag_7")).alias("lag7_mae"),
        mean_absolute(prediction_error("sales_rollmean_28")).alias("mean28_mae"),
    )
    errors = [
        snap_to_zero(col(name)).alias(name)
        for name in ("mae", "rmse", "lag7_mae", "mean28_mae")
    ]
    mae_threshold = least("mae", "lag7_mae", "mean28_mae") + NOISE_TOLERANCE
    best = (
        when(col("mae") <= mae_threshold, "model")
        .when(col("lag7_mae") <= mae_threshold, "lag7")
        .otherwise("mean28")
    )
    return metrics.select(*SERIES_KEYS, "n_test", *errors).withColumn("best", best)
