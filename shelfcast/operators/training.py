"""Train one boosted-tree model per series.

Spark collects each series' rows into one *training set*, reusing the partitioning of the feature windows. A Java
UDF fits each set in the same task, so neither rows nor trees are serialized to a Python worker. Only
`fit_and_apply` fits with NumPy, so that its trees stay in the worker that uses them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_except,
    col,
    collect_list,
    count_if,
    flatten,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shelfcast.functions.java import call_java_udf
from shelfcast.kernels.boosting import boost, training_scales
from shelfcast.kernels.predictors import Predictors
from shelfcast.kernels.segments import (
    iter_block_slices,
    flatten_to_numpy,
    segment_ids,
    matrix_to_list_array,
    list_lengths,
)
from shelfcast.kernels.trees import PACKED_TREES
from shelfcast.operators.dataset import TRAINING_ROWS_THRESHOLD, training_rows
from shelfcast.operators.features import feature_columns, feature_vector
from shelfcast.operators.models import MODEL_COLUMNS
from shelfcast.operators.panel import collect_histories
from shelfcast.operators.scoring import compute_holdout_metrics, feature_positions
from shelfcast.schema import (
    CONSTANT_FEATURE_TOLERANCE,
    LOOKBACK_ROWS,
    SERIES_KEYS,
    Keys,
)
from shelfcast.session import repartition_for_compute
from shelfcast.settings import DEFAULTS, BoostingParams, Settings

HOLDOUT_TYPE = "array<struct<date: date, sales: double, prediction: double>>"

# Training set columns with these names override the run's hyperparameters for that model.
PER_MODEL_PARAMS = ("max_depth", "n_estimators")

# Use extra partitions: each task sorts its models before writing, and models are much larger than their input data.
_PARTITION_MULTIPLIER = 4

_ROWS_PER_BLOCK = 10_000
_FIT_INPUT_COLUMNS = ["rows", "input_positions"]
_FIT_OUTPUT_COLUMNS = ["scale", "base_score", "trees"]
_PREDICTIONS_TYPE = "array<struct<index: int, n_trees: int, prediction: double>>"


def train_models(
    panel: DataFrame, settings: Settings = DEFAULTS, keys: Keys = SERIES_KEYS
) -> DataFrame:
    """Train a model for each series in the panel that has enough history. See `fit_models`."""
    return fit_models(
        build_panel_training_sets(panel, settings, keys), settings.boosting
    )


def train_with_histories(
    panel: DataFrame,
    settings: Settings = DEFAULTS,
    keys: Keys = SERIES_KEYS,
    packed: bool = False,
) -> DataFrame:
    """Like `train_models`, but include each series' latest `days` so the model can forecast without the panel."""
    return fit_models(
        build_training_sets_with_histories(panel, settings, keys),
        settings.boosting,
        packed,
    )


def build_training_sets_with_histories(
    panel: DataFrame, settings: Settings = DEFAULTS, keys: Keys = SERIES_KEYS
) -> DataFrame:
    """Join the output of `build_panel_training_sets` to each series' latest `days`."""
    recent_histories = collect_histories(
        repartition_for_compute(panel, keys, _PARTITION_MULTIPLIER), keys
    ).withColumn("days", F.slice("days", 1, LOOKBACK_ROWS))
    return build_panel_training_sets(panel, settings, keys).join(
        recent_histories, list(keys)
    )


def build_panel_training_sets(
    panel: DataFrame, settings: Settings = DEFAULTS, keys: Keys = SERIES_KEYS
) -> DataFrame:
    """Build a training set for each eligible series, repartitioned across the cluster."""
    return collect_training_sets(
        training_rows(
            repartition_for_compute(panel, keys, _PARTITION_MULTIPLIER),
            settings.test_days,
            keys,
        ),
        keys,
    )


def collect_training_sets(rows: DataFrame, keys: Keys = SERIES_KEYS) -> DataFrame:
    """Aggregate `training_rows` output into one row per model, with `feature_cols`, `n_train` and `trained_through`.

    Each model uses all feature columns except those listed in the optional `absent_features` column.
    """
    features = feature_columns(rows.columns)
    feature_names = lit(features)
    is_training = ~col("is_test")
    row_struct = struct(
        "date", "is_test", "sales", feature_vector(features).alias("features")
    )
    absent_features = (
        any_value("absent_features") if "absent_features" in rows.columns else array()
    )
    sets = rows.groupBy(*keys).agg(
        array_except(feature_names, absent_features).alias("feature_cols"),
        count_if(is_training).alias("n_train"),
        F.max(when(is_training, col("date"))).alias("trained_through"),
        sort_array(collect_list(row_struct)).alias("rows"),
    )
    return sets.withColumn("input_positions", feature_positions(features))


def truncate_training_sets(sets: DataFrame, n_rows_to_drop: Column | int) -> DataFrame:
    """Drop the last `n_rows_to_drop` rows of each set, shift its holdout back, and keep only sets that remain eligible."""
    sets = sets.withColumn("n_train", col("n_train") - n_rows_to_drop).filter(
        col("n_train") > TRAINING_ROWS_THRESHOLD
    )
    n_train = col("n_train").cast("int")
    truncated_rows = F.slice("rows", 1, size("rows") - n_rows_to_drop)
    rows = transform(
        truncated_rows, lambda row, index: row.withField("is_test", index >= n_train)
    )
    return sets.withColumns(
        {"rows": rows, "trained_through": get("rows", n_train - 1).date}
    )


def fit_models(
    sets: DataFrame, boosting: BoostingParams = DEFAULTS.boosting, packed: bool = False
) -> DataFrame:
    """Fit a model on each set's training split, replacing its rows with the model and its `holdout` predictions.

    Fitting is the expensive step of a run, so materialize the result before reusing it. If `packed` is true, `trees`
    is null and `packed_trees` stores them in a format that is much cheaper to write and to forecast from.
    """
    holdout = _predictions_with_row_fields(["date", "sales"], ["prediction"])
    model_columns = (
        [*_FIT_OUTPUT_COLUMNS, PACKED_TREES] if packed else _FIT_OUTPUT_COLUMNS
    )
    fitted = _fit_training_sets(sets, boosting, pack_trees=packed)
    return fitted.select(
        *sets.drop(*_FIT_INPUT_COLUMNS).columns,
        *model_columns,
        holdout.alias("holdout"),
    )


def fit_and_apply(
    sets: DataFrame,
    kept: Keys,
    features: Sequence[str],
    compute: Callable[[Predictors, pa.Array], pa.Array],
    boosting: BoostingParams = DEFAULTS.boosting,
) -> DataFrame:
    """Fit models block by block, apply them in the same worker as in `scoring.apply_models`, then discard them."""
    param_columns = [name for name in PER_MODEL_PARAMS if name in sets.columns]
    input_df = sets.select(
        *kept,
        *param_columns,
        "inputs",
        "feature_cols",
        *_FIT_INPUT_COLUMNS,
        feature_positions(features).alias("offered"),
    )

    def fit_and_score_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _fit_blocks(batches, boosting):
            predictors = Predictors(
                block.models().append_column("input_positions", block.sets["offered"])
            )
            yield block.sets.select(kept).append_column(
                "result", compute(predictors, block.sets["inputs"])
            )

    return input_df.mapInArrow(
        fit_and_score_batches,
        f"{sets.select(*kept).schema.toDDL()}, result array<double>",
    )


def fit_and_predict(
    sets: DataFrame,
    boosting: BoostingParams = DEFAULTS.boosting,
    holdout_only: bool = True,
    tree_counts: Sequence[int] = (),
) -> DataFrame:
    """Fit models as in `fit_models` and return one row per prediction, for analyses that don't need the trees.

    Each row also includes its training set's keys, `n_train` and `train_mean`. If `tree_counts` is given, each row is
    scored once per `n_trees` value in it, using only that many trees.
    """
    passthrough_columns = sets.drop(
        *_FIT_INPUT_COLUMNS, "feature_cols", "trained_through"
    ).columns
    predictions = _predictions_with_row_fields(
        ["date", "is_test", "sales"], ["n_trees", "prediction"]
    )
    fitted = _fit_training_sets(
        sets, boosting, holdout_only, tree_counts, keep_trees=False
    )
    return fitted.select(
        *passthrough_columns, col("base_score").alias("train_mean"), inline(predictions)
    )


def compute_training_metrics(models: DataFrame, keys: Keys = SERIES_KEYS) -> DataFrame:
    """Compute holdout metrics for newly fitted models. On a saved table, column pruning avoids reading the trees."""
    predictions = models.select(*keys, "n_train", inline("holdout"))
    return compute_holdout_metrics(predictions, [*keys, "n_train"]).select(
        *keys, "mae", "rmse", "n_train", "n_test"
    )


def _fit_training_sets(
    sets: DataFrame,
    boosting: BoostingParams,
    holdout_only: bool = True,
    tree_counts: Sequence[int] = (),
    keep_trees: bool = True,
    pack_trees: bool = False,
) -> DataFrame:
    """Add each training set's fitted model and `predictions`. Each prediction has an `index` into `rows`."""
    params = asdict(boosting) | {
        "seed": str(boosting.seed),
        "constant_feature": CONSTANT_FEATURE_TOLERANCE,
    }
    settings = {name: lit(value) for name, value in params.items()}
    settings |= {name: col(name) for name in PER_MODEL_PARAMS if name in sets.columns}
    tree_count_exprs = [lit(count) for count in tree_counts] or [
        settings["n_estimators"]
    ]
    request = struct(
        flatten("rows.features").alias("features"),
        col("rows.sales").alias("sales"),
        col("rows.is_test").alias("is_test"),
        "input_positions",
        struct(*(value.alias(name) for name, value in settings.items())).alias(
            "settings"
        ),
        array(*tree_count_exprs).cast("array<int>").alias("tree_counts"),
        lit(holdout_only).alias("holdout_only"),
        lit(keep_trees).alias("keep_trees"),
        lit(pack_trees).alias("pack_trees"),
    )
    model_schema = (
        ", ".join(f"{name} {MODEL_COLUMNS[name]}" for name in _FIT_OUTPUT_COLUMNS)
        + f", {PACKED_TREES} binary"
    )
    fit_result = call_java_udf(
        sets.sparkSession,
        "SeriesBoosting",
        f"{model_schema}, predictions {_PREDICTIONS_TYPE}",
        request,
    )
    # Use a generator so the UDF is evaluated once, even if several downstream expressions reference its output.
    return sets.select("*", inline(array(fit_result)))


def _predictions_with_row_fields(row_fields: Keys, prediction_fields: Keys) -> Column:
    """Combine the `prediction_fields` of each `_fit_training_sets` prediction with the `row_fields` of its input row."""

    def enrich_prediction(prediction: Column) -> Column:
        row = get("rows", prediction["index"])
        fields = {name: row[name] for name in row_fields} | {
            name: prediction[name] for name in prediction_fields
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    return transform("predictions", enrich_prediction)


class _FittedBlock:
    """A block of training sets with the same feature count and hyperparameters, and their fitted models."""

    def __init__(self, sets: pa.RecordBatch, boosting: BoostingParams) -> None:
        self.boosting = boosting
        self.sets = sets.drop_columns(_FIT_INPUT_COLUMNS)
        self.rows = sets["rows"].flatten()
        self.series = segment_ids(list_lengths(sets["rows"]))
        self.is_test = flatten_to_numpy(self.rows.field("is_test"))
        available_features = flatten_to_numpy(self.rows.field("features")).reshape(
            len(self.rows), -1
        )
        positions = flatten_to_numpy(sets["input_positions"]).reshape(len(sets), -1)
        features = np.take_along_axis(
            available_features, positions[self.series] - 1, axis=1
        )
        sales = flatten_to_numpy(self.rows.field("sales"))
        train_mask = ~self.is_test
        self.scale = training_scales(features[train_mask], self.count(train_mask))
        self._inputs = features / self.scale[self.series]
        self.base_score, self.trees = boost(
            self._inputs[train_mask],
            sales[train_mask],
            self.count(train_mask),
            boosting,
        )

    def models(self) -> pa.RecordBatch:
        return (
            self.sets.append_column("scale", matrix_to_list_array(self.scale))
            .append_column("base_score", pa.array(self.base_score))
            .append_column("trees", self.trees.to_arrow())
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        return np.bincount(self.series[mask], minlength=len(self.sets))


def _fit_blocks(
    batches: Iterator[pa.RecordBatch], boosting: BoostingParams
) -> Iterator[_FittedBlock]:
    """Group each batch's training sets by feature count and hyperparameters, and fit them in blocks of bounded size."""
    for batch in batches:
        param_columns = [
            name for name in PER_MODEL_PARAMS if name in batch.schema.names
        ]
        group_keys = np.column_stack(
            [
                *(flatten_to_numpy(batch[name]) for name in param_columns),
                list_lengths(batch["feature_cols"]),
            ]
        )
        for group_key in np.unique(group_keys, axis=0):
            group = batch.filter((group_keys == group_key).all(axis=1))
            settings = replace(boosting, **dict(zip(param_columns, group_key.tolist())))
            for block_slice in iter_block_slices(
                list_lengths(group["rows"]), _ROWS_PER_BLOCK
            ):
                yield _FittedBlock(group[block_slice], settings)
