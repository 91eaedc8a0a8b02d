"""Queries for demand forecasts and the order plans derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, size

from shelfcast.operators.baselines import blend, exponential_smoothing
from shelfcast.operators.forecasting import (
    append_future_frame,
    forecast_with_driver_plans,
)
from shelfcast.operators.orders import ORDER_QTY_COLUMN
from shelfcast.operators.panel import build_panel
from shelfcast.operators.relational import union_all
from shelfcast.plans.daily import (
    PUBLISHED_FORECAST_SCHEMA,
    PUBLISHED_ORDERS_SCHEMA,
    build_fallback_plan,
    run_daily_plan,
    publish_plan,
    replan,
    store_plan,
    write_forecast,
)
from shelfcast.plans.pipeline import plan_uploads
from shelfcast.plans.retraining import add_arima_models, import_models
from shelfcast.schema import DAY_KEYS, SERIES_KEYS, UPLOAD_SERIES_KEYS
from shelfcast.session import materialize, create_scratch_folder
from shelfcast.sources.csv_files import Publication
from shelfcast.sources.model_store import model_store
from shelfcast.sources.tables import (
    read_current_models,
    read_history,
    read_panel,
    read_latest_forecasts,
    read_table,
    read_updated_panel,
    read_upload_lines,
)


def extend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend each series' history with future dates and their assumed demand drivers."""
    return append_future_frame(build_panel(read_history(spark, data_dir)))


def forecast_from_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the recursive forecast for every series with a saved model."""
    panel = read_panel(spark, data_dir)
    models = read_current_models(spark, data_dir)
    return (
        write_forecast(panel, models, create_scratch_folder(spark, "forecast"))
        .read()
        .drop("model_kind")
    )


def plan_from_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the inference-only daily job and return its exported recommendations."""
    panel = read_panel(spark, data_dir)
    models = read_current_models(spark, data_dir)
    return (
        run_daily_plan(
            panel, models, create_scratch_folder(spark, "plan"), run_id=data_dir
        )
        .read()
        .drop("model_kind")
    )


def plan_from_mixed_model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on updated sales after replacing some saved tree models with ARIMA models."""
    scratch_dir = create_scratch_folder(spark, "mixed")
    panel = read_panel(spark, data_dir)
    add_arima_models(
        panel,
        import_models(
            read_table(spark, data_dir, "saved_models"), f"{scratch_dir}/models"
        ),
    )
    models = model_store(spark, f"{scratch_dir}/models").read()
    return run_daily_plan(
        read_updated_panel(spark, data_dir), models, scratch_dir, run_id=data_dir
    ).read()


def publish_current_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish plans for the original and then the updated sales, and return what a consumer reads after each `run`."""
    path = create_scratch_folder(spark, "published")
    models = read_current_models(spark, data_dir)
    publisher = Publication(spark, path)
    snapshots = []
    for run, panel in enumerate(
        [read_panel(spark, data_dir), read_updated_panel(spark, data_dir)], start=1
    ):
        publish_plan(panel, models, publisher)
        consumer = Publication(spark, path)
        orders = consumer.read("recommendations", PUBLISHED_ORDERS_SCHEMA).select(
            *DAY_KEYS, ORDER_QTY_COLUMN
        )
        published_plan = consumer.read("forecast", PUBLISHED_FORECAST_SCHEMA).join(
            orders, list(DAY_KEYS), "full"
        )
        snapshots.append(
            materialize(published_plan.withColumn("run", lit(run)), "reading")
        )
    return union_all(snapshots).select(
        "run", "date", *SERIES_KEYS, "forecast", ORDER_QTY_COLUMN
    )


def replan_changed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replan the series with new or corrected sales and return the full stored plan."""
    panel = read_panel(spark, data_dir)
    models = read_current_models(spark, data_dir)
    plan = store_plan(panel, models, create_scratch_folder(spark, "plan"))
    return replan(
        plan, panel, read_table(spark, data_dir, "sales_updates"), models
    ).read()


def plan_each_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend orders for each uploaded file, using models trained only on that file."""
    run = plan_uploads(
        read_upload_lines(spark, data_dir), create_scratch_folder(spark, "uploads")
    )
    feature_counts = run.models.read().select(
        *UPLOAD_SERIES_KEYS, size("feature_cols").alias("n_features")
    )
    orders = run.recommendations.read().join(feature_counts, list(UPLOAD_SERIES_KEYS))
    return orders.select(
        "upload_id",
        "date",
        *SERIES_KEYS,
        "n_features",
        "forecast",
        "sigma",
        ORDER_QTY_COLUMN,
    )


def forecast_with_planned_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with planned prices, promotions and holidays, alongside the baseline forecast without them."""
    driver_plans = read_table(spark, data_dir, "planned_drivers")
    return forecast_with_driver_plans(
        read_panel(spark, data_dir), read_current_models(spark, data_dir), driver_plans
    )


def forecast_series_without_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fallback forecasts and orders for series without a model, which the daily job skips."""
    return build_fallback_plan(
        read_panel(spark, data_dir), read_current_models(spark, data_dir)
    )


def smoothing_baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every series with exponential smoothing, as a baseline for the trained models."""
    return exponential_smoothing(read_panel(spark, data_dir))


def blend_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend saved-model and planner forecasts using the weights that best fit each holdout set."""
    panel = read_panel(spark, data_dir)
    models = read_current_models(spark, data_dir)
    return blend(panel, models, read_latest_forecasts(spark, data_dir))
