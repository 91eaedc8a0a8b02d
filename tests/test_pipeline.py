"""End-to-end tests for the pipeline entry points, from CSV input to order recommendations."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import avg, raise_error

from shelfcast.__main__ import main
from shelfcast.operators.orders import ORDER_QTY_COLUMN
from shelfcast.operators.panel import get_latest_rows
from shelfcast.operators.uploads import validate_lines, build_upload_panels
from shelfcast.plans.daily import (
    PUBLISHED_ORDERS_SCHEMA,
    run_daily_plan,
    write_forecast,
)
from shelfcast.queries.forecasts import plan_each_upload
from shelfcast.schema import UPLOAD_SERIES_KEYS
from shelfcast.session import materialize
from shelfcast.settings import DEFAULTS, load_settings
from shelfcast.sources.csv_files import CsvExport, Publication
from shelfcast.sources.tables import read_upload_lines
from tests.builders import (
    MODELS_SCHEMA,
    RAMP_SALES,
    column,
    make_leaf,
    make_model,
    make_panel,
    series,
    table,
)
from tests.compare import assert_same_rows

CONFIG_DIR = Path(__file__).parents[1] / "config"


def as_csv(panel_df) -> str:
    return panel_df.toPandas().to_csv(index=False)


def write(path: Path, text: str) -> str:
    path.write_text(text)
    return str(path)


def test_bundled_settings_file_matches_defaults():
    assert load_settings(CONFIG_DIR / "settings.yaml") == DEFAULTS


def test_empty_uploads_table_returns_no_orders(spark, empty_data_dir):
    assert plan_each_upload(spark, empty_data_dir).collect() == []


def test_restarted_daily_run_reuses_only_completed_forecast_with_same_run_id(
    spark, out
):
    panel_df = make_panel(spark, series(RAMP_SALES))
    model_10_df, model_20_df = (
        table(spark, MODELS_SCHEMA, [make_model(["dow"], make_leaf(value))])
        for value in (10, 20)
    )
    failing_model_df = model_10_df.withColumn(
        "base_score", raise_error("stopped").cast("double")
    )
    with pytest.raises(PySparkException, match="stopped"):
        run_daily_plan(panel_df, failing_model_df, out, "monday")
    write_forecast(panel_df, model_10_df, out, run_id="monday")
    for _ in range(2):
        assert (
            column(
                run_daily_plan(panel_df, failing_model_df, out, "monday").read(),
                ORDER_QTY_COLUMN,
            )
            == [21] * 14
        )
    assert (
        column(
            run_daily_plan(panel_df, model_20_df, out, "tuesday").read(),
            ORDER_QTY_COLUMN,
        )
        == [31] * 14
    )


def test_upload_forecasts_are_close_to_recent_sales(spark, data_dir):
    validated_df = materialize(
        validate_lines(read_upload_lines(spark, data_dir)), "lines"
    )
    recent_df = get_latest_rows(
        build_upload_panels(validated_df), 28, UPLOAD_SERIES_KEYS
    )
    avg_sales_df = recent_df.groupBy(*UPLOAD_SERIES_KEYS).agg(
        avg("sales").alias("sales")
    )
    avg_forecast_df = (
        plan_each_upload(spark, data_dir)
        .groupBy(*UPLOAD_SERIES_KEYS)
        .agg(avg("forecast").alias("forecast"))
    )
    means_pdf = avg_forecast_df.join(avg_sales_df, list(UPLOAD_SERIES_KEYS)).toPandas()
    assert (means_pdf.forecast - means_pdf.sales).abs().sum(
        skipna=False
    ) < means_pdf.sales.sum() / 2


def test_cli_trains_plans_and_publishes_from_csv_export(spark, demo_panel, out, capsys):
    input_dir = f"{out}/demo"
    CsvExport(spark, input_dir).write(demo_panel).write(
        demo_panel.where("sku_id = '1'")
    )
    main(
        [
            "train",
            "--data",
            input_dir,
            "--models",
            f"{out}/models",
            "--out",
            f"{out}/training",
        ]
    )
    main(
        [
            "daily",
            "--data",
            input_dir,
            "--models",
            f"{out}/models",
            "--out",
            f"{out}/daily",
            "--run-id",
            "today",
        ]
    )
    forecast_export = CsvExport(spark, f"{out}/training/forecast")
    orders_export = CsvExport(spark, f"{out}/daily/recommendations")
    assert (
        orders_export.read().count() == 28
        and orders_export.folder() in capsys.readouterr().out
    )
    assert_same_rows(
        orders_export.read().drop("model_kind", "sigma", ORDER_QTY_COLUMN),
        forecast_export.read().drop("step"),
    )
    main(
        [
            "publish",
            "--data",
            input_dir,
            "--models",
            f"{out}/models",
            "--out",
            f"{out}/published",
        ]
    )
    published_df = Publication(spark, f"{out}/published").read(
        "recommendations", PUBLISHED_ORDERS_SCHEMA
    )
    assert_same_rows(published_df, orders_export.read().drop("model_kind"))
