"""Tests for reports on small inputs with hand-calculated expected results."""

from __future__ import annotations

import math
from statistics import NormalDist

from shelfcast.operators import (
    accuracy,
    baselines,
    costs,
    demand,
    issues,
    models,
    orders,
    quality,
)
from shelfcast.operators.forecasting import backtest_forecasts
from shelfcast.operators.volatility import join_sales_and_sigma_as_of_issue
from shelfcast.settings import Settings
from tests.builders import (
    FORECASTS_SCHEMA,
    HISTORY_SCHEMA,
    MODELS_SCHEMA,
    day,
    make_leaf,
    make_model,
    make_panel,
    make_sale,
    series,
    make_stump,
    table,
)
from tests.compare import assert_same_rows

# 28 days with a mean of 10 and a sample standard deviation of exactly 2.
STEADY_SALES = [7, 13] * 6 + [10] * 16


def make_forecasts(spark, *entries, sku_id="k"):
    """Build a forecasts DataFrame from (target day, forecast, issue day) tuples."""
    rows = [
        (n, day(target_day), "s", sku_id, float(value), day(issue_day))
        for n, (target_day, value, issue_day) in enumerate(entries)
    ]
    return table(spark, FORECASTS_SCHEMA, rows)


def test_elasticity_is_measured_within_stores(spark):
    store_s_sales = [
        make_sale(1, 16, price=1.0),
        make_sale(2, 4, price=2.0),
        make_sale(3, 0, price=9.0),
    ]
    store_t_sales = [
        make_sale(1, 100, price=5.0, store_id="t"),
        make_sale(2, 50, price=10.0, store_id="t"),
    ]
    result = demand.compute_price_elasticities(
        make_panel(spark, store_s_sales, store_t_sales, series([1, 2], sku_id="fixed"))
    )
    assert_same_rows(result, [("k", 4, 2, -1.5), ("fixed", 2, 1, None)])


def test_uplift_uses_same_weekday_baseline(spark):
    sundays = [
        make_sale(1, 8),
        make_sale(8, 12),
        make_sale(15, 15, on_promo=1),
        make_sale(22, 30, on_promo=1, holiday=1),
    ]
    without_baseline = [make_sale(2, 99, holiday=1), make_sale(29, 99, on_promo=2)]
    result = demand.compute_special_day_uplift(
        make_panel(spark, sundays, without_baseline)
    )
    assert_same_rows(
        result, [("k", "promo", 1, 15.0, 10.0, 1.5), ("k", "both", 1, 30.0, 10.0, 3.0)]
    )


def test_autocorrelation_sign_of_alternating_sales_depends_on_lag_parity(spark):
    result = demand.compute_autocorrelations(
        make_panel(spark, series([1, 5, 1, 5, 1, 5, None, 5]))
    ).drop("store_id", "sku_id")
    assert_same_rows(
        result,
        [
            (1, 5, -1.0),
            (2, 5, 1.0),
            (3, 4, -1.0),
            (7, 1, None),
            (14, 0, None),
            (28, 0, None),
        ],
    )


def test_abc_classification_uses_cumulative_share_of_higher_volume_series(spark):
    sales_by_sku = {"a": [40, 40], "b": [15, -3], "c": [5], "d": [0, 0]}
    result = demand.classify_by_volume(
        make_panel(
            spark, *(series(sales, sku_id=sku) for sku, sales in sales_by_sku.items())
        )
    )
    expected = [
        ("a", 80.0, 0.0, 0.0, "A"),
        ("b", 15.0, 0.5, math.sqrt(2), "B"),
        ("c", 5.0, 0.0, None, "C"),
    ]
    assert_same_rows(result.drop("store_id"), [*expected, ("d", 0.0, 1.0, None, "C")])


def test_outliers_must_exceed_three_standard_deviations(spark):
    panel = make_panel(
        spark,
        series(STEADY_SALES),
        [make_sale(29, 17, holiday=1)],
        series([*STEADY_SALES, 16], sku_id="just"),
    )
    assert_same_rows(
        demand.detect_outliers(panel), [(day(29), "s", "k", 17.0, 10.0, 2.0, 3.5, True)]
    )


def test_consecutive_missing_and_null_days_form_one_gap(spark):
    panel = make_panel(
        spark,
        [
            make_sale(1, None),
            make_sale(2, 0),
            make_sale(4, None),
            make_sale(6, -1),
            make_sale(7, 1),
            make_sale(9, None),
        ],
    )
    gaps = quality.find_sales_gaps(panel).drop("store_id", "sku_id")
    assert_same_rows(
        gaps, [(day(1), day(1), 1, 1), (day(3), day(5), 3, 1), (day(8), day(9), 2, 1)]
    )


def test_audit_accounts_for_every_row(spark):
    duplicate_row = make_sale(1, 5, record_id=1)
    missing_key_row = make_sale(1, 5, sku_id="", record_id=4)
    rows = [
        duplicate_row,
        duplicate_row,
        make_sale(1, -2, record_id=2),
        make_sale(2, None, holiday=2, record_id=3),
        missing_key_row,
    ]
    assert_same_rows(
        quality.audit_history(table(spark, HISTORY_SCHEMA, rows)),
        [("s", 5, 1, 1, 1, 2, 1, 1, 1, 1)],
    )


def test_monthly_totals_cover_all_four_grouping_levels(spark):
    panel = make_panel(
        spark,
        [
            make_sale(1, 3, on_promo=1),
            make_sale(31, -1),
            make_sale(2, 5, store_id="t", price=None),
        ],
    )
    totals_by_store = {
        "s": (2, 2.0, 3.0, 4.0),
        "t": (1, 5.0, 0.0, 0.0),
        "": (3, 7.0, 3.0, 4.0),
    }
    expected = [
        (day(1), store, sku, *totals)
        for store, totals in totals_by_store.items()
        for sku in ("k", "")
    ]
    assert_same_rows(demand.aggregate_monthly_sales(panel), expected)


def test_smoothing_selects_high_alpha_for_step_change_and_low_alpha_for_constant_series(
    spark,
):
    panel = make_panel(
        spark,
        series([0, 10, None, 10]),
        series([4, 4], sku_id="flat"),
        series([7], sku_id="once"),
    )
    expected = [
        ("k", 3, 0.9, 9.9, math.sqrt(101 / 2)),
        ("flat", 2, 0.1, 4.0, 0.0),
        ("once", 1, 0.1, 7.0, None),
    ]
    assert_same_rows(baselines.exponential_smoothing(panel).drop("store_id"), expected)


def test_blend_selects_weight_with_lowest_holdout_error(spark):
    saved_models = table(spark, MODELS_SCHEMA, [make_model(["dow"], make_leaf(16))])
    planner_forecasts = make_forecasts(spark, (100, 8, 1), (101, 4, 1))
    blended = baselines.blend(
        make_panel(spark, series([10] * 100)),
        saved_models,
        planner_forecasts,
        Settings(horizon=2),
    )
    expected = [
        (day(101), 1, 0.25, 16.0, 4.0, 7.0),
        (day(102), 1, 0.25, 16.0, None, 16.0),
    ]
    assert_same_rows(blended.drop("store_id", "sku_id"), expected)


def test_backtest_forecasts_from_each_cutoff_present_in_panel(spark):
    panel = make_panel(
        spark,
        [
            make_sale(1, 0),
            make_sale(2, 13),
            make_sale(15, 10),
            make_sale(16, 6),
            make_sale(29, 10),
        ],
    )
    pairs = backtest_forecasts(
        panel, table(spark, MODELS_SCHEMA, [make_model(["dow"], make_leaf(10))])
    )
    assert_same_rows(
        accuracy.errors_by_step(pairs),
        [("s", 1, 2, 3.5, math.sqrt(12.5)), ("s", 14, 2, 0.0, 0.0)],
    )


def test_resubmitted_forecast_is_not_counted_as_revision(spark):
    forecasts = make_forecasts(
        spark, (9, 99, 1), (9, 10, 1), (9, 16, 2), (9, 12, 3), (10, 1, 1), (10, 2, 1)
    )
    assert_same_rows(
        issues.compute_revisions(issues.deduplicate_forecasts(forecasts)),
        [(day(9), "s", "k", 3, 10.0, 12.0, 10.0, 6.0)],
    )


def test_accuracy_by_lead_time_and_overall(spark):
    forecasts = make_forecasts(spark, (2, 13, 1), (3, 6, 1), (4, 1, 1))
    result = accuracy.accuracy_rollup(
        issues.join_actual_sales(
            forecasts, make_panel(spark, series([0, 10, 10, None]))
        )
    )
    overall_metrics = 2, 19.0, 20.0, 3.5, math.sqrt(12.5), 0.35
    lead_time_rows = [
        ("lead", "1", 1, 13.0, 10.0, 3.0, 3.0, 0.3),
        ("lead", "2", 1, 6.0, 10.0, 4.0, 4.0, 0.4),
    ]
    assert_same_rows(
        result,
        [
            ("all", "all", *overall_metrics),
            ("store", "s", *overall_metrics),
            ("sku", "k", *overall_metrics),
            *lead_time_rows,
        ],
    )


def test_past_forecasts_are_evaluated_with_sigma_as_of_issue_date(spark):
    """Sigma defaults to 3 on day 27 because the 28-row window is incomplete. On day 28 it is 2."""
    forecasts = make_forecasts(
        spark, (29, 10, 27), (30, 10, 28), (31, 10, 28), (32, 10, 28)
    )
    pairs = join_sales_and_sigma_as_of_issue(
        forecasts, make_panel(spark, series([*STEADY_SALES, 15, 15, -2, None]))
    )
    assert_same_rows(
        accuracy.interval_coverage(pairs), [(2, 2, 0, 1, 1, 0), (3, 1, 0, 0, 0, 1)]
    )
    # The order quantities are 14, 13 and 13.
    assert_same_rows(
        orders.compute_realized_costs(orders.add_order_quantity(pairs)),
        [("s", "k", 3, 2, 40.0, 3.0, 13.0, 21.5)],
    )


def test_expected_shortage_matches_normal_loss_function(spark):
    future_orders = orders.recommend_future_orders(
        make_forecasts(spark, (28, 50, 1), (29, 10, 1)),
        make_panel(spark, series(STEADY_SALES)),
    )
    shortage = 2 * (NormalDist().pdf(1.5) - 1.5 * NormalDist().cdf(-1.5))
    assert_same_rows(
        orders.compute_expected_costs(future_orders),
        [("s", "k", 1, 13.0, shortage, 3 + shortage, 5.5 * shortage + 1.5)],
    )


def test_sigma_from_errors_excludes_predicted_variation(spark):
    predictions = [100 * (i % 2) for i in range(29)]
    panel = make_panel(
        spark,
        series(
            [
                prediction + error
                for prediction, error in zip(predictions, [500, *STEADY_SALES])
            ]
        ),
    )
    forecasts = make_forecasts(
        spark,
        *((i + 1, prediction, 1) for i, prediction in enumerate(predictions)),
        (30, 10, 1),
    )
    recommendations = orders.recommend_orders_from_errors(
        forecasts.union(make_forecasts(spark, (5, 10, 1), sku_id="new")), panel
    )
    assert_same_rows(
        recommendations.select(
            "sku_id", "date", "n_errors", "sigma", orders.ORDER_QTY_COLUMN
        ),
        [("k", day(30), 28, 2.0, 13.0), ("new", day(5), 0, 3.0, 14.0)],
    )


def test_orders_use_costs_effective_on_order_date(spark):
    columns = "cost_id long, sku_id string, valid_from date, unit_cost double, unit_price double, holding_cost double"
    cost_rows = [
        (1, "k", day(30), 1.0, 2.0, 9.0),
        (2, "k", day(30), None, None, 5.0),
        (3, "k", day(31), 1.0, 999.0, 1.0),
    ]
    forecasts = make_forecasts(spark, (29, 10, 1), (30, 10.5, 1), (31, 10, 1))
    recommendations = costs.order_at_sku_costs(
        forecasts,
        make_panel(spark, series(STEADY_SALES)),
        table(spark, f"{columns}, stockout_cost double", cost_rows),
    )
    expected = [(None, 10 / 11, 13.0), (2, 0.5, 10.0), (3, 0.99, 15.0)]
    assert_same_rows(
        recommendations.select("cost_id", "alpha", orders.ORDER_QTY_COLUMN), expected
    )


def test_feature_usage_resolves_feature_indices_per_model(spark):
    first_stump = make_stump(0, 1, 0, 0)
    second_stump = make_stump(1, 1, 0, 0)
    model_rows = [
        make_model(
            ["dow", "price"], first_stump, first_stump, first_stump, second_stump
        ),
        make_model(["price", "week"], first_stump),
    ]
    model_rows.append(make_model(["dow"], make_leaf(1)))
    usage = models.compute_feature_usage(table(spark, MODELS_SCHEMA, model_rows))
    assert_same_rows(
        usage,
        [
            ("dow", 2, 1, 3, 3, 0.375),
            ("price", 2, 2, 2, 2, 0.625),
            ("week", 1, 0, 0, 0, 0.0),
        ],
    )
