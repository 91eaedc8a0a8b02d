"""Continuous planning: score incoming sales, retrain degraded models, and refresh the plan.

Model selection for a series depends only on its saved model and its merged sales. The result is therefore
independent of update order and batch boundaries, and reprocessing a batch is idempotent.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.numbers import NOISE_TOLERANCE, mean_absolute
from shelfcast.operators.dataset import build_complete_rows
from shelfcast.operators.holdout import get_holdout_rows
from shelfcast.operators.panel import anti_join_series, semi_join_series
from shelfcast.operators.relational import union_all
from shelfcast.operators.scoring import prediction_error, predict
from shelfcast.operators.training import (
    fit_models,
    compute_training_metrics,
    collect_training_sets,
)
from shelfcast.operators.updates import get_latest_updates
from shelfcast.plans.daily import replace_series, store_plan
from shelfcast.schema import SERIES_KEYS
from shelfcast.session import materialize, repartition_for_compute
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.model_store import model_store, models_of, staged_models
from shelfcast.sources.stored import PartitionedTable, store_bucket_layout
from shelfcast.streaming.runner import start_foreach_batch
from shelfcast.streaming.sales import apply_latest_updates, init_panel_table

# A saved model is degraded if its MAE on the series' latest rows exceeds its baseline MAE by this ratio.
RECENT_ROWS = 7
MAE_DEGRADATION_RATIO = 1.5


class ContinuousPlanning(NamedTuple):
    """The streaming query and its output tables. `retrained` holds the models that override saved ones."""

    query: StreamingQuery
    panel: PartitionedTable
    health: PartitionedTable
    retrained: PartitionedTable
    plan: PartitionedTable


def start_continuous_planning(
    panel: DataFrame,
    updates: DataFrame,
    models_table: PartitionedTable,
    output_path: str,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> ContinuousPlanning:
    """Maintain the panel, models and plan from a stream of sales updates. `models_table` is never modified.

    A saved model's baseline, `usual_mae`, is its holdout MAE at the first start. While its `recent_mae` is degraded
    relative to that baseline, it is compared on the same recent rows with a challenger trained without them. A
    winning challenger is refit on all rows and promoted.

    Each batch processes only the affected series and reads only the partitions for their stores.
    """
    spark = panel.sparkSession
    panel_table = init_panel_table(panel, f"{output_path}/panel", store_bucket_layout())
    health_table, plan_table = (
        PartitionedTable(
            spark, f"{output_path}/{name}", SERIES_KEYS, store_bucket_layout()
        )
        for name in ("health", "plan")
    )
    retrained_table = model_store(spark, f"{output_path}/retrained").start_with(
        models_table.read().limit(0)
    )
    if not plan_table.exists():
        history = panel_table.read().drop("update_id")
        baseline_mae = _compute_recent_mae(
            history, models_table.read(), settings.test_days, "usual_mae"
        )
        health_table.replace(
            baseline_mae.withColumns(
                {"recent_mae": lit(None).cast("double"), "error_rose": lit(False)}
            )
        )
        store_plan(history, models_table.read(), plan_table.root.path, settings)

    def process_batch(latest_updates: DataFrame, _: int) -> None:
        latest_updates = materialize(latest_updates, "updates")
        history = (
            apply_latest_updates(panel_table, latest_updates)
            .read_matching(latest_updates, SERIES_KEYS)
            .drop("update_id")
        )
        history = materialize(history, "touched")
        saved_models = staged_models(
            models_table.read_matching(latest_updates, SERIES_KEYS)
        )

        baseline_mae = health_table.read_matching(latest_updates, SERIES_KEYS).select(
            *SERIES_KEYS, "usual_mae"
        )
        metrics = baseline_mae.join(
            _compute_recent_mae(history, saved_models, RECENT_ROWS, "recent_mae"),
            list(SERIES_KEYS),
            "left",
        )
        is_degraded = (
            col("recent_mae")
            > MAE_DEGRADATION_RATIO * col("usual_mae") + NOISE_TOLERANCE
        )
        health_table.upsert(
            metrics.withColumn("error_rose", is_degraded.eqNullSafe(True))
        )

        promoted_models = _train_winning_challengers(
            history, health_table.last_written().filter("error_rose"), settings
        )
        promoted_models = retrained_table.upsert(
            promoted_models,
            removed=retrained_table.read_matching(latest_updates, SERIES_KEYS),
        ).last_written()
        replace_series(
            plan_table,
            latest_updates,
            history,
            union_all(
                [promoted_models, anti_join_series(saved_models, promoted_models)]
            ),
            settings,
        )

    query = start_foreach_batch(
        get_latest_updates(updates),
        process_batch,
        f"{output_path}/checkpoint",
        interval,
    )
    return ContinuousPlanning(
        query, panel_table, health_table, retrained_table, plan_table
    )


def _compute_recent_mae(
    panel: DataFrame, models: DataFrame, n_rows: int, output_col: str
) -> DataFrame:
    """Compute each model's mean absolute error on the latest `n_rows` complete rows of its series."""
    return (
        predict(get_holdout_rows(panel, n_rows), models)
        .groupBy(*SERIES_KEYS)
        .agg(mean_absolute(prediction_error()).alias(output_col))
    )


def _train_winning_challengers(
    history: DataFrame, degraded_series: DataFrame, settings: Settings
) -> DataFrame:
    """Return models fit on all rows for the series whose challenger beats `recent_mae` on the held-out recent rows."""
    trial_flags = explode(lit([True, False]))
    training_df = build_complete_rows(
        repartition_for_compute(semi_join_series(history, degraded_series))
    ).withColumn("is_trial", trial_flags)
    training_df = training_df.withColumn(
        "is_test", col("is_trial") & (col("rows_after") < RECENT_ROWS)
    )
    models = staged_models(
        fit_models(
            collect_training_sets(training_df, [*SERIES_KEYS, "is_trial"]),
            settings.boosting,
        )
    )
    trial_metrics = compute_training_metrics(models.filter("is_trial")).join(
        degraded_series, list(SERIES_KEYS)
    )
    return models_of(
        models.filter(~col("is_trial")),
        trial_metrics.filter(col("mae") < col("recent_mae") - NOISE_TOLERANCE),
    )
