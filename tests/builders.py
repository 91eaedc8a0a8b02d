"""Builders for small test datasets."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.operators.models import MODEL_COLUMNS
from shelfcast.settings import BoostingParams, Settings

NAN, INFINITY = float("nan"), float("inf")
RAMP_SALES = range(1, 101)

# Just enough trees to fit a usable model, for tests of how a job handles its models.
FAST_SETTINGS = Settings(boosting=BoostingParams(n_estimators=20, learning_rate=0.3))

DAY_KEY_SCHEMA = "date date, store_id string, sku_id string"
PANEL_SCHEMA = (
    f"{DAY_KEY_SCHEMA}, sales double, price double, on_promo int, holiday int"
)
HISTORY_SCHEMA = f"{PANEL_SCHEMA}, record_id bigint"
UPDATES_SCHEMA = f"{PANEL_SCHEMA}, update_id bigint, withdrawn boolean"
FORECASTS_SCHEMA = (
    f"forecast_id bigint, {DAY_KEY_SCHEMA}, forecast double, issued_on date"
)
MODELS_SCHEMA = "model_id bigint, store_id string, sku_id string, " + ", ".join(
    map(" ".join, MODEL_COLUMNS.items())
)


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is Sunday, 1 January 2023."""
    return date(2023, 1, 1) + timedelta(day_number - 1)


def table(spark: SparkSession, schema: str, rows: Iterable[dict | tuple]) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_sale(day_number: int, sales: float | None, **overrides: object) -> dict:
    defaults = {
        "store_id": "s",
        "sku_id": "k",
        "price": 2.0,
        "on_promo": 0,
        "holiday": 0,
    }
    return {"date": day(day_number), "sales": sales, **defaults, **overrides}


def series(
    sales: Iterable[float | None], every: int = 1, **overrides: object
) -> list[dict]:
    return [
        make_sale(1 + index * every, value, **overrides)
        for index, value in enumerate(sales)
    ]


def make_panel(spark: SparkSession, *row_lists: list[dict]) -> DataFrame:
    return table(spark, PANEL_SCHEMA, [row for rows in row_lists for row in rows])


def make_leaf(value: float) -> dict:
    return {
        "feature": [-1],
        "threshold": [0.0],
        "left_child": [-1],
        "right_child": [-1],
        "value": [value],
    }


def make_stump(feature: int, threshold: float, below: float, otherwise: float) -> dict:
    return {
        "feature": [feature, -1, -1],
        "threshold": [threshold, 0.0, 0.0],
        "left_child": [1, -1, -1],
        "right_child": [2, -1, -1],
        "value": [0.0, below, otherwise],
    }


def make_model(features: Sequence[str], *trees: dict, **overrides: object) -> dict:
    defaults = {
        "model_id": 1,
        "store_id": "s",
        "sku_id": "k",
        "scale": [1.0] * len(features),
        "base_score": 0.0,
    }
    return {
        "feature_cols": list(features),
        "trees": list(trees),
        **defaults,
        **overrides,
    }


def column(df: DataFrame, name: str, *order_by: str) -> list:
    return [row[name] for row in df.orderBy(*(order_by or ["date"])).collect()]


def index_by_key(df: DataFrame, *key_cols: str) -> dict[object, Row]:
    """Collect rows into a dict indexed by `key_cols`, asserting that the keys are unique."""
    rows = df.collect()
    by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(by_key) == len(rows)
    return by_key


def reference_predict(model: dict, inputs: dict) -> float:
    """Compute a reference prediction by traversing each tree node by node."""
    prediction = model["base_score"]
    for tree in model["trees"]:
        node = 0
        while (feature := tree["feature"][node]) != -1:
            value = (inputs[model["feature_cols"][feature]] or 0) / model["scale"][
                feature
            ]
            node = tree[
                "left_child" if value < tree["threshold"][node] else "right_child"
            ][node]
        prediction += tree["value"][node]
    return prediction
