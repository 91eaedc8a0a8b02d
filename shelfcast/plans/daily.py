"""Daily planning from saved models (no training), and incremental replanning for late-arriving sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfcast.operators.baselines import recent_mean_forecast
from shelfcast.operators.mixed import forecast_by_kind, trim_histories_for_models
from shelfcast.operators.orders import recommend_orders_with_sigmas, recommend_orders
from shelfcast.operators.panel import (
    collect_histories,
    anti_join_series,
    semi_join_series,
)
from shelfcast.operators.relational import prepare_for_skew_join
from shelfcast.operators.updates import get_latest_updates, get_updated_series
from shelfcast.operators.volatility import latest_sigma, compute_sigma_from_histories
from shelfcast.schema import SERIES_KEYS
from shelfcast.session import materialize, scratch_scope
from shelfcast.settings import DEFAULTS, Economics, Settings
from shelfcast.sources.csv_files import CsvExport, Publication
from shelfcast.sources.stored import PartitionedTable, store_bucket_layout

# Schemas of the two outputs written by `publish_plan`.
PUBLISHED_FORECAST_SCHEMA = "date date, store_id string, sku_id string, forecast double"
PUBLISHED_ORDERS_SCHEMA = (
    f"{PUBLISHED_FORECAST_SCHEMA}, sigma double, recommended_order_qty double"
)


def write_forecast(
    panel: DataFrame,
    models: DataFrame,
    output_path: str,
    horizon: int = DEFAULTS.horizon,
    run_id: str | None = None,
) -> CsvExport:
    """Write the forecast for every series with a model, unless it is already complete for `run_id`."""
    return _write_forecast(
        trim_histories_for_models(_collect_plan_histories(panel), models),
        models,
        output_path,
        horizon,
        run_id,
    )


def write_orders(
    forecasts: DataFrame,
    panel: DataFrame,
    output_path: str,
    economics: Economics = DEFAULTS.economics,
) -> CsvExport:
    """Write every forecast row with its sigma and order quantity, without deduplicating."""
    orders = recommend_orders_with_sigmas(
        forecasts, prepare_for_skew_join(latest_sigma(panel)), economics
    )
    return CsvExport(panel.sparkSession, f"{output_path}/recommendations").write(orders)


def run_daily_plan(
    panel: DataFrame,
    models: DataFrame,
    output_path: str,
    run_id: str,
    settings: Settings = DEFAULTS,
) -> CsvExport:
    """Write the forecast and then the order recommendations.

    Each series is forecast by its own model, whose type is recorded in `model_kind`. `run_id` identifies the inputs,
    e.g. by business date. When rerun with the same `run_id`, the job reuses a complete forecast and recomputes an
    incomplete one. The panel is scanned once for both stages.
    """
    with scratch_scope():
        histories = materialize(
            trim_histories_for_models(
                compute_sigma_from_histories(
                    _collect_plan_histories(panel), [*SERIES_KEYS, "days"]
                ),
                models,
            ),
            "histories",
        )
        forecast_export = _write_forecast(
            histories.select(*SERIES_KEYS, "days"),
            models,
            output_path,
            settings.horizon,
            run_id,
        )
        orders = recommend_orders_with_sigmas(
            forecast_export.read(), histories, settings.economics
        )
        return CsvExport(panel.sparkSession, f"{output_path}/recommendations").write(
            orders
        )


def model_plan(
    panel: DataFrame, models: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the forecast, sigma and order quantity over the horizon for every series with a model."""
    histories = _collect_plan_histories(panel)
    forecast = forecast_by_kind(histories, models, settings.horizon).drop("model_kind")
    return recommend_orders_with_sigmas(
        forecast, compute_sigma_from_histories(histories), settings.economics
    )


def publish_plan(
    panel: DataFrame,
    models: DataFrame,
    publication: Publication,
    settings: Settings = DEFAULTS,
) -> None:
    """Atomically publish the `model_plan` output as `forecast` and `recommendations` for downstream consumers."""
    with scratch_scope():
        plan = materialize(model_plan(panel, models, settings), "plan")
        publication.publish(
            {
                "forecast": plan.select("date", *SERIES_KEYS, "forecast"),
                "recommendations": plan,
            }
        )


def build_fallback_plan(
    panel: DataFrame, models: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the forecast, sigma and order quantity for series without a model, using their recent mean."""
    unmatched_panel = anti_join_series(panel, models)
    return recommend_orders(
        recent_mean_forecast(unmatched_panel, settings.horizon),
        unmatched_panel,
        settings.economics,
    )


def store_plan(
    panel: DataFrame, models: DataFrame, path: str, settings: Settings = DEFAULTS
) -> PartitionedTable:
    """Write the `model_plan` output to a table that supports replanning individual series."""
    plan = model_plan(panel, models, settings).withColumn("replanned", lit(False))
    return PartitionedTable(
        panel.sparkSession, path, SERIES_KEYS, store_bucket_layout()
    ).replace(plan)


def replan(
    plan: PartitionedTable,
    panel: DataFrame,
    updates: DataFrame,
    models: DataFrame,
    settings: Settings = DEFAULTS,
) -> PartitionedTable:
    """Replan only the series affected by `updates`, using their merged history."""
    latest_updates = materialize(get_latest_updates(updates), "updates")
    return replace_series(
        plan,
        latest_updates,
        materialize(get_updated_series(panel, latest_updates), "merged"),
        models,
        settings,
    )


def replace_series(
    plan: PartitionedTable,
    changed_series: DataFrame,
    history: DataFrame,
    models: DataFrame,
    settings: Settings = DEFAULTS,
) -> PartitionedTable:
    """Replace all stored rows for `changed_series` with a plan recomputed from `history`."""
    changed_keys = changed_series.select(*SERIES_KEYS).distinct()
    new_plan = model_plan(history, semi_join_series(models, changed_keys), settings)
    return plan.upsert(
        new_plan.withColumn("replanned", lit(True)), removed=changed_keys
    )


def _collect_plan_histories(panel: DataFrame) -> DataFrame:
    return collect_histories(panel.drop("holiday"))


def _write_forecast(
    histories: DataFrame,
    models: DataFrame,
    output_path: str,
    horizon: int,
    run_id: str | None,
) -> CsvExport:
    forecast_export = CsvExport(histories.sparkSession, f"{output_path}/forecast")
    label = f"{run_id}, {horizon} days"
    if run_id is not None and forecast_export.is_labelled(label):
        return forecast_export
    return forecast_export.write(forecast_by_kind(histories, models, horizon), label)
