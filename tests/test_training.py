"""Tests for model training on Spark: holdout metrics, data leakage and determinism."""

from __future__ import annotations

import math
from dataclasses import replace

import pytest
from pyspark.sql.functions import arrays_zip, col, inline, rand, when
from shelfcast.operators.dataset import summarize_features, training_rows
from shelfcast.operators.holdout import get_holdout_rows
from shelfcast.operators.models import MODEL_COLUMNS
from shelfcast.operators.scoring import compute_holdout_metrics, predict
from shelfcast.operators.training import train_models, compute_training_metrics
from shelfcast.queries.definitions import load_definition
from shelfcast.schema import FEATURES, SERIES_KEYS
from shelfcast.session import materialize
from tests.builders import FAST_SETTINGS, day
from tests.compare import assert_same_rows, connect_duckdb

KEYS = list(SERIES_KEYS)


@pytest.fixture(scope="module")
def rows(data_dir):
    """Return all training and holdout rows with each series' mean training sales."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(
            "SELECT * REPLACE (date::VARCHAR AS date),"
            " avg(sales) FILTER (NOT is_test) OVER (PARTITION BY store_id, sku_id) AS train_mean"
            f" FROM ({load_definition('training_rows')})"
        ).df()


@pytest.fixture(scope="module")
def spoiled_holdout(demo_panel):
    return demo_panel.withColumn(
        "sales", when(col("date") > day(132), 1e4).otherwise(col("sales"))
    )


def join_with_expected(result, expected):
    """Join the result to the expected rows, asserting that all rows match one-to-one."""
    result = result.withColumn("date", col("date").cast("string")).toPandas()
    joined = result.merge(expected, validate="one_to_one")
    assert len(joined) == len(result) == len(expected)
    return joined


def total_absolute_error(df, prediction_col: str) -> float:
    return (df.sales - df[prediction_col]).abs().sum(skipna=False)


def test_model_is_independent_of_holdout_sales_row_order_and_other_series(
    demo_panel, spoiled_holdout
):
    def train_series_model(panel):
        return (
            train_models(panel, FAST_SETTINGS)
            .where("store_id = '1' AND sku_id = '2'")
            .select(*MODEL_COLUMNS)
            .collect()
        )

    assert train_series_model(
        spoiled_holdout.where("sku_id = '2'").repartition(5).orderBy(rand(1))
    ) == train_series_model(demo_panel)


def test_saved_models_reproduce_holdout_metrics_and_feature_scales(demo_panel):
    models = materialize(train_models(demo_panel, FAST_SETTINGS), "models")
    assert all(
        row.feature_cols == list(FEATURES) and len(row.trees) == 20
        for row in models.collect()
    )
    holdout_metrics = compute_holdout_metrics(
        predict(get_holdout_rows(demo_panel), models)
    )
    assert_same_rows(holdout_metrics, compute_training_metrics(models).drop("n_train"))
    scales = summarize_features(training_rows(demo_panel)).select(
        *SERIES_KEYS, "feature", "scale"
    )
    assert_same_rows(
        models.select(*SERIES_KEYS, inline(arrays_zip("feature_cols", "scale"))), scales
    )
