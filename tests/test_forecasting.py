from __future__ import annotations

import pytest
from pyspark.sql.functions import coalesce, col, greatest, lit

from shelfcast.operators.features import add_features
from shelfcast.operators.forecasting import (
    append_future_frame,
    explain_next_day,
    forecast_with_driver_plans,
    recursive_forecast,
)
from shelfcast.operators.training import train_models
from shelfcast.plans.daily import build_fallback_plan, model_plan
from shelfcast.schema import DAY_KEYS, DRIVERS, SERIES_KEYS
from shelfcast.session import materialize
from tests.builders import (
    MODELS_SCHEMA,
    PANEL_SCHEMA,
    FAST_SETTINGS,
    RAMP_SALES,
    column,
    day,
    index_by_key,
    make_model,
    make_panel,
    make_sale,
    series,
    make_stump,
    table,
    reference_predict,
)
from tests.compare import assert_same_rows

OSCILLATING_MODEL = make_model(
    ["sales_lag_1"], make_stump(0, 30, below=50, otherwise=-5)
)


@pytest.fixture(scope="module")
def trained(demo_panel):
    return materialize(train_models(demo_panel, FAST_SETTINGS), "models")


def forecast(spark, rows, *models, horizon=4):
    return recursive_forecast(
        make_panel(spark, rows), table(spark, MODELS_SCHEMA, models), horizon
    )


def test_forecast_is_used_as_lag_for_next_day(spark):
    assert column(
        forecast(spark, series(RAMP_SALES), OSCILLATING_MODEL), "forecast"
    ) == [-5, 50, -5, 50]


def test_negative_forecast_is_reported_but_fed_back_as_zero(spark):
    negative_lag_detector = make_model(
        ["sales_lag_1"], make_stump(0, -1, below=99, otherwise=-5)
    )
    assert (
        column(forecast(spark, series(RAMP_SALES), negative_lag_detector), "forecast")
        == [-5] * 4
    )


def test_forecast_starts_after_series_end_and_requires_history_and_model(spark):
    rows = (
        series(RAMP_SALES)
        + series([1], sku_id="short")
        + series(RAMP_SALES, sku_id="no model")
    )
    models = [OSCILLATING_MODEL | {"sku_id": sku} for sku in ("k", "short", "no rows")]
    dates_df = forecast(spark, rows, *models, horizon=1).select("sku_id", "date")
    assert_same_rows(dates_df, [("k", day(101)), ("short", day(2))])


@pytest.mark.parametrize(("last_price", "expected"), [(9.0, 2), (1.0, 2), (None, 1)])
def test_last_price_is_carried_forward_and_threshold_ties_take_right_branch(
    spark, last_price, expected
):
    rows = [make_sale(1, 5, price=10.0), make_sale(2, 5, price=last_price, on_promo=1)]
    price_model = make_model(
        ["price", "on_promo"],
        make_stump(0, 0.5, 1, 2),
        make_stump(1, 0.5, 0, 100),
        scale=[2.0, 1.0],
    )
    assert column(forecast(spark, rows, price_model), "forecast") == [expected] * 4


def test_missing_driver_columns_default_to_zero(spark):
    models_df = table(
        spark,
        MODELS_SCHEMA,
        [
            make_model(
                ["promo_last7", "price"],
                make_stump(0, 0.1, 1, 2),
                make_stump(1, 0.1, 10, 20),
            )
        ],
    )
    panel_df = make_panel(spark, series(RAMP_SALES)).drop(*DRIVERS)
    assert column(recursive_forecast(panel_df, models_df, 1), "forecast") == [11]
    assert column(explain_next_day(panel_df, models_df), "forecast", "feature") == [
        11,
        11,
    ]


def test_planned_promotion_updates_promo_share_on_later_days(spark):
    models_df = table(
        spark,
        MODELS_SCHEMA,
        [
            make_model(
                ["on_promo", "promo_last7"],
                make_stump(0, 0.5, 0, 10),
                make_stump(1, 0.1, 0, 1),
            )
        ],
    )
    plans = [
        make_sale(102, None, on_promo=1, plan_id=1),
        make_sale(103, None, on_promo=1, plan_id=2),
        make_sale(103, None, plan_id=3),
    ]
    plans = table(spark, f"{PANEL_SCHEMA}, plan_id bigint", plans)
    forecast_rows = (
        forecast_with_driver_plans(
            make_panel(spark, series(RAMP_SALES)), models_df, plans, horizon=10
        )
        .orderBy("date")
        .collect()
    )
    assert [row.forecast for row in forecast_rows] == [0, 10, 1, 1, 1, 1, 1, 1, 1, 0]
    assert {row.base_forecast for row in forecast_rows} == {0}


def test_recursive_forecast_features_match_feature_table(demo_panel, trained):
    forecast_df = recursive_forecast(demo_panel, trained, 35).drop("step")
    extended_df = append_future_frame(demo_panel, 35).join(
        forecast_df, list(DAY_KEYS), "left"
    )
    filled_df = extended_df.withColumn(
        "sales", coalesce("sales", greatest("forecast", lit(0.0)))
    )
    future_rows = add_features(filled_df).filter("step > 0").collect()
    models = index_by_key(trained, *SERIES_KEYS)
    assert len(future_rows) == 6 * 35
    for row in future_rows:
        assert row.forecast == pytest.approx(
            reference_predict(models[row.store_id, row.sku_id], row)
        )


def test_shorter_horizon_matches_prefix_of_longer_horizon(demo_panel, trained):
    long_horizon_df = recursive_forecast(demo_panel, trained, 14)
    assert_same_rows(
        recursive_forecast(demo_panel, trained, 7), long_horizon_df.filter("step <= 7")
    )


def test_contributions_sum_to_forecast_minus_baseline(demo_panel, trained):
    delta = col("forecast") - col("baseline_prediction")
    totals = (
        explain_next_day(demo_panel, trained)
        .groupBy(*SERIES_KEYS, delta)
        .sum("contribution")
        .collect()
    )
    assert len(totals) == 6 and all(row[-1] == pytest.approx(row[-2]) for row in totals)


def test_model_and_fallback_plans_cover_every_series_once(demo_panel, trained):
    model_subset_df = trained.filter("sku_id = '1'")
    assert (
        len(
            index_by_key(
                model_plan(demo_panel, model_subset_df).unionByName(
                    build_fallback_plan(demo_panel, model_subset_df)
                ),
                *DAY_KEYS,
            )
        )
        == 6 * 14
    )


def test_rejects_horizon_below_one(demo_panel, trained):
    with pytest.raises(ValueError, match="horizon"):
        recursive_forecast(demo_panel, trained, 0)
    with pytest.raises(ValueError, match="horizon"):
        append_future_frame(demo_panel, 0)
