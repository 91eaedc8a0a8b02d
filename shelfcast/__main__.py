"""Command-line interface: `python -m shelfcast --help`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.panel import build_panel
from shelfcast.plans.daily import PUBLISHED_ORDERS_SCHEMA, run_daily_plan, publish_plan
from shelfcast.plans.ingest import ingest_folder
from shelfcast.plans.pipeline import (
    Run,
    forecast_demand,
    load_history,
    plan_demand,
    plan_uploads,
)
from shelfcast.session import get_session
from shelfcast.settings import DEFAULTS, resolve_settings
from shelfcast.sources.csv_files import (
    CsvExport,
    Publication,
    read_csv_lines,
    read_sales_csv,
)
from shelfcast.sources.model_store import model_store

_PREVIEW_ROWS = 5


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.command(get_session(), options)


def _plan(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train, forecast and order for a sales history in CSV files."""
    _report_run(
        plan_demand(
            spark,
            options.data,
            options.out,
            options.horizon,
            options.config,
            options.multiline,
        )
    )


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train and forecast, without ordering."""
    paths = options.data, options.models, options.out
    _report_run(
        forecast_demand(
            spark, *paths, options.horizon, options.test_days, options.multiline
        )
    )


def _daily(spark: SparkSession, options: argparse.Namespace) -> None:
    """Forecast and order with the saved models of an earlier run."""
    settings = resolve_settings(options.config, options.horizon)
    models = model_store(spark, options.models).read()
    panel = load_history(spark, options.data, options.out, options.multiline)
    _report(
        "recommendations",
        run_daily_plan(panel, models, options.out, options.run_id, settings),
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Forecast and order with saved models, and make both current for other tools in one step."""
    settings = resolve_settings(options.config, options.horizon)
    panel = build_panel(read_sales_csv(spark, options.data, options.multiline))
    publication = Publication(spark, options.out)
    publish_plan(
        panel, model_store(spark, options.models).read(), publication, settings
    )
    print(f"forecast and recommendations: {publication.folder()}")
    _sort_by_keys(publication.read("recommendations", PUBLISHED_ORDERS_SCHEMA)).show(
        _PREVIEW_ROWS
    )


def _uploads(spark: SparkSession, options: argparse.Namespace) -> None:
    """Plan each CSV file of a folder as a data set of its own."""
    settings = resolve_settings(options.config, options.horizon)
    _report_run(
        plan_uploads(read_csv_lines(spark, options.data), options.out, settings)
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a folder of CSV files into a typed table, and quarantine what can't be read."""
    result = ingest_folder(spark, options.data, options.out)
    print(f"{result.table.read().count()} lines accepted; rejected:")
    result.quarantine.read().groupBy("reason").count().orderBy("reason").show()


_OPTIONS = {
    "data": {
        "required": True,
        "help": "CSV file, folder or glob, or the root of an export",
    },
    "out": {"required": True, "help": "folder for the outputs"},
    "models": {"required": True, "help": "folder of the model store"},
    "config": {"help": "YAML settings file"},
    "horizon": {"type": int, "help": "days to forecast"},
    "test-days": {
        "type": int,
        "default": DEFAULTS.test_days,
        "help": "rows held out per series",
    },
    "run-id": {
        "required": True,
        "help": "name of the inputs; a restart under it reuses a finished forecast",
    },
    "multiline": {"action": "store_true", "help": "quoted fields may hold line breaks"},
}
_COMMANDS = {
    "plan": (_plan, ["data", "out", "config", "horizon", "multiline"]),
    "train": (_train, ["data", "out", "models", "horizon", "test-days", "multiline"]),
    "daily": (
        _daily,
        ["data", "out", "models", "run-id", "config", "horizon", "multiline"],
    ),
    "publish": (_publish, ["data", "out", "models", "config", "horizon", "multiline"]),
    "uploads": (_uploads, ["data", "out", "config", "horizon"]),
    "ingest": (_ingest, ["data", "out"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelfcast", description="Demand forecasts and order quantities on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    for name, (command, option_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in option_names:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    subparsers.choices["train"].set_defaults(horizon=DEFAULTS.horizon)
    return parser


def _report_run(run: Run) -> None:
    for name in ("metrics", "forecast", "recommendations"):
        if export := getattr(run, name):
            _report(name, export)


def _report(name: str, export: CsvExport) -> None:
    print(f"{name}: {export.folder()}")
    _sort_by_keys(export.read()).show(_PREVIEW_ROWS)


def _sort_by_keys(df: DataFrame) -> DataFrame:
    return df.orderBy(
        *(
            key
            for key in ("upload_id", "store_id", "sku_id", "date")
            if key in df.columns
        )
    )


if __name__ == "__main__":
    main()
