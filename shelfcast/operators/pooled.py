"""Distributed training of one boosted-tree model for all series, saved as an MLlib pipeline.

Series differ in scale by orders of magnitude, so the target is a day's relative deviation from its series' recent
level, and lookback features are normalized by the same level. Each row is scaled using only its own features.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, closing

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from shelfcast.functions.levels import DEPARTURE, SALES_OF_DEPARTURE, UNIT, level_free
from shelfcast.operators.features import feature_columns
from shelfcast.operators.pooled_trees import Booster, TreeEnsembleModel
from shelfcast.schema import DAY_KEYS
from shelfcast.session import default_settings, create_scratch_folder, scratch_scope
from shelfcast.settings import BoostingParams

# Each level of each tree costs a pass over the data, so use a high learning rate to need fewer trees.
POOLED_BOOSTING = BoostingParams(
    max_depth=5,
    n_estimators=400,
    learning_rate=0.3,
    subsample=1.0,
    colsample_bytree=1.0,
)

# One in this many training rows goes into the validation set for early stopping.
_VALIDATE_ONE_IN = 5
# Each new tree must reduce the validation error by at least _MIN_IMPROVEMENT * max(error, _SMALL_ERROR).
_MIN_IMPROVEMENT = 1e-4
_SMALL_ERROR = 0.01
# AQE has nothing to optimize in a training pass, and replanning after each stage takes as long as a small pass.
_DISABLE_AQE_CONF = {"spark.sql.adaptive.enabled": "false"}


def fit_pooled(
    df: DataFrame, boosting: BoostingParams = POOLED_BOOSTING
) -> PipelineModel:
    """Fit on complete feature rows. The model adds a `prediction` in sales units to any table with the same features.

    Early stopping on a validation set selects the number of trees, up to `n_estimators`. The final model fits that
    many on all rows. Rows are weighted by level, so large relative errors in low-volume series have little influence.
    """
    inputs = {f"input_{name}": level_free(name) for name in feature_columns(df.columns)}
    stages = [
        _add_columns_transformer(inputs),
        VectorAssembler(inputCols=list(inputs), outputCol="features"),
    ]
    df = PipelineModel(stages).transform(
        df.withColumns({"label": expr(DEPARTURE), "weight": expr(UNIT)})
    )
    trees = _fit_with_early_stopping(
        df, pmod(xxhash64(*DAY_KEYS), lit(_VALIDATE_ONE_IN)) == 0, boosting
    )
    return PipelineModel(
        [
            *stages,
            TreeEnsembleModel.of(trees),
            _add_columns_transformer({"prediction": SALES_OF_DEPARTURE}),
        ]
    )


def _fit_with_early_stopping(
    df: DataFrame, is_validation: Column, boosting: BoostingParams
) -> list[np.ndarray]:
    """Train the trial and final models concurrently, so each keeps the cores busy while the other selects splits."""
    spark = df.sparkSession
    with default_settings(
        spark, _DISABLE_AQE_CONF
    ), scratch_scope(), ExitStack() as stack, ThreadPoolExecutor(2) as pool:
        folder = create_scratch_folder(spark, "pooled")

        def create_booster(is_held_out: Column) -> Booster:
            return stack.enter_context(
                closing(Booster(df, is_held_out, boosting, folder))
            )

        def train_round(booster: Booster) -> float | None:
            booster.add_tree()
            return booster.validation_error() if booster is trial else None

        trial, final = pool.map(
            inheritable_thread_target(spark)(create_booster),
            [is_validation, lit(False)],
        )
        best_error, best_n_trees = math.inf, 1
        for n_trees in range(1, boosting.n_estimators + 1):
            error, _ = pool.map(
                inheritable_thread_target(spark)(train_round), [trial, final]
            )
            if not best_error - error >= _MIN_IMPROVEMENT * max(error, _SMALL_ERROR):
                break
            best_error, best_n_trees = error, n_trees
        return final.trees[:best_n_trees]


def _add_columns_transformer(columns: dict[str, str]) -> SQLTransformer:
    select_list = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")
