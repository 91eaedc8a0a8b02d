"""Tests for JVM tree fitting, which must match the NumPy reference and run without Python workers."""

from __future__ import annotations

import re

import numpy as np
import pytest
from shelfcast.operators.dataset import training_rows
from shelfcast.operators.training import (
    truncate_training_sets,
    fit_models,
    build_panel_training_sets,
    collect_training_sets,
)
from shelfcast.settings import BoostingParams
from tests.builders import FAST_SETTINGS, make_panel, series

SETTINGS = [
    BoostingParams(),
    BoostingParams(
        max_depth=12,
        n_estimators=10,
        reg_lambda=0,
        subsample=1,
        colsample_bytree=1,
        max_bin=4096,
        seed=0,
    ),
    BoostingParams(
        max_depth=1, n_estimators=10, colsample_bytree=0.01, max_bin=2, seed=2**130 + 7
    ),
    BoostingParams(n_estimators=3, subsample=1e-9),
]


@pytest.fixture(scope="module")
def sets(spark):
    """Build training sets for three synthetic series: more distinct values than bins, many ties, and constant."""
    rng = np.random.default_rng(1)
    sales = {
        "long": rng.gamma(2, 20, 420),
        "slow": rng.poisson(0.3, 120) * 1.0,
        "flat": np.full(90, 0.1),
    }
    return build_panel_training_sets(
        make_panel(
            spark,
            *(series(values.tolist(), sku_id=sku) for sku, values in sales.items()),
        )
    )


def count_fits_and_python_workers(df, capsys) -> tuple[int, int]:
    """Count the model-fitting calls and Python operators in the physical plan."""
    df.explain("formatted")
    plan = capsys.readouterr().out
    return plan.count("shelfcast_seriesboosting("), len(
        re.findall(r"InArrow|InPandas|EvalPython", plan)
    )


def test_boosting_function_is_registered_in_new_session(spark):
    panel_df = make_panel(spark.newSession(), series([1.0, 5.0] * 50))
    assert (
        len(
            fit_models(build_panel_training_sets(panel_df), FAST_SETTINGS.boosting)
            .first()
            .trees
        )
        == 20
    )


def test_per_series_hyperparameters_are_applied_in_single_pass(sets, capsys):
    actual_df = fit_models(
        sets.selectExpr("*", "2 AS max_depth", "30 AS n_estimators"),
        BoostingParams(n_estimators=5),
    )
    expected_df = fit_models(sets, BoostingParams(max_depth=2, n_estimators=30))
    assert (
        actual_df.select(*expected_df.columns).orderBy("sku_id").collect()
        == expected_df.orderBy("sku_id").collect()
    )
    assert count_fits_and_python_workers(actual_df, capsys) == (1, 0)


def test_splits_on_precomputed_lag_feature_without_python_worker(spark, capsys):
    panel_df = make_panel(spark, series(np.random.default_rng(2).random(100).tolist()))
    models_df = fit_models(
        build_panel_training_sets(panel_df.withColumn("sales_lag_364", panel_df.sales)),
        BoostingParams(colsample_bytree=1),
    )
    model = models_df.first()
    assert model.feature_cols[
        model.trees[0].feature[0]
    ] == "sales_lag_364" and count_fits_and_python_workers(models_df, capsys) == (1, 0)


def test_training_sets_with_different_driver_columns_are_fitted_in_single_pass(
    demo_panel, capsys
):
    absent_expr = "IF(sku_id = '1', array('price'), array()) AS absent_features"
    mixed_df = fit_models(
        collect_training_sets(training_rows(demo_panel).selectExpr("*", absent_expr)),
        FAST_SETTINGS.boosting,
    )
    no_price_df = fit_models(
        build_panel_training_sets(demo_panel.where("sku_id = '1'").drop("price")),
        FAST_SETTINGS.boosting,
    )
    models = mixed_df.orderBy("sku_id", "store_id").collect()
    assert [len(model.scale) for model in models] == [20, 20, 21, 21, 21, 21]
    assert models[:2] == no_price_df.orderBy(
        "store_id"
    ).collect() and count_fits_and_python_workers(mixed_df, capsys) == (1, 0)


def test_truncated_training_sets_match_sets_built_from_shorter_history(spark):
    def build_sets_without_last(n_rows: int):
        return build_panel_training_sets(
            make_panel(
                spark,
                *(
                    series(range(size - n_rows), sku_id=str(size))
                    for size in (96, 97, 150)
                ),
            )
        )

    truncated = (
        truncate_training_sets(build_sets_without_last(0), 10)
        .orderBy("sku_id")
        .collect()
    )
    assert (
        len(truncated) == 2
        and truncated == build_sets_without_last(10).orderBy("sku_id").collect()
    )
