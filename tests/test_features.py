from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, create_map, lit, when

from shelfcast.operators.dataset import (
    drop_incomplete_rows,
    summarize_features,
    training_rows,
)
from shelfcast.operators.features import add_features, feature_columns
from shelfcast.operators.holdout import compute_eligibility, get_holdout_rows
from shelfcast.operators.quality import fill_calendar
from shelfcast.queries.history import panel_from_order_lines
from shelfcast.schema import DRIVERS, FEATURES, LAG_FEATURES, ROLLING_FEATURES
from tests.builders import (
    PANEL_SCHEMA,
    RAMP_SALES,
    column,
    day,
    index_by_key,
    make_panel,
    series,
    table,
)

LOOKBACK_FEATURES = [*LAG_FEATURES, *ROLLING_FEATURES]


def test_lookback_features_exclude_current_row_and_are_null_until_window_is_full(spark):
    rows = index_by_key(add_features(make_panel(spark, series(RAMP_SALES))), "date")
    expected = [28, 27, 26, 22, 15, 1, 25, 2.160247, 21.5, 4.183300, 14.5, 8.225975]
    assert [rows[day(29)][name] for name in LOOKBACK_FEATURES] == pytest.approx(
        expected
    )
    assert (
        rows[day(28)].sales_rollmean_28 is None and rows[day(7)].sales_rollstd_7 is None
    )


def test_lookback_windows_are_row_based_and_partitioned_by_series(spark):
    panel_df = make_panel(
        spark,
        series(RAMP_SALES),
        series(RAMP_SALES, every=2, sku_id="gaps"),
        series([1000] * 100, sku_id="other"),
    )
    features_df = add_features(panel_df).orderBy("date")
    daily_rows, sparse_rows = (
        features_df.filter(col("sku_id") == sku).select(*LOOKBACK_FEATURES).collect()
        for sku in ("k", "gaps")
    )
    assert daily_rows == sparse_rows


def test_rolling_stddev_is_zero_for_constants_and_stable_for_large_values(spark):
    panel_df = make_panel(
        spark,
        series([0.1] * 29),
        series([1e12 + value for value in range(29)], sku_id="high"),
    )
    last_rows = index_by_key(
        add_features(panel_df).filter(col("date") == day(29)), "sku_id"
    )
    assert last_rows["k"].sales_rollstd_28 == 0
    assert last_rows["high"].sales_rollstd_28 == pytest.approx(
        8.225975119502044, rel=1e-12
    )


def test_promo_share_covers_previous_seven_rows(spark):
    rows = series(range(17))
    rows[7]["on_promo"] = 1
    assert column(add_features(make_panel(spark, rows)), "promo_last7") == [
        None
    ] * 7 + [0] + [1 / 7] * 7 + [0, 0]


def test_driver_columns_are_optional(spark):
    panel_df = make_panel(spark, series(RAMP_SALES))
    assert feature_columns(add_features(panel_df).columns) == list(FEATURES)
    no_drivers_df = training_rows(panel_df.drop(*DRIVERS))
    assert feature_columns(no_drivers_df.columns) == [*FEATURES[:5], *LOOKBACK_FEATURES]
    assert no_drivers_df.count() == 72


def test_adds_features_to_order_line_panel(spark, small_data_dir):
    panel_df = panel_from_order_lines(spark, small_data_dir)
    features_df = add_features(panel_df)
    assert (
        len(feature_columns(features_df.columns)) == 20
        and features_df.count() == panel_df.count()
    )


def test_eligibility_requires_87_rows_and_null_sale_invalidates_29(spark):
    sales_with_null = [None if value == 50 else value for value in RAMP_SALES]
    panel_df = make_panel(
        spark,
        series(RAMP_SALES[:86], sku_id="86"),
        series(RAMP_SALES[:87], sku_id="87"),
        series(sales_with_null),
    )
    eligibility = index_by_key(compute_eligibility(panel_df), "sku_id")
    assert eligibility["86"][2:] == (86, 58, False, None, None, None)
    assert eligibility["87"][2:] == (87, 59, True, 31, day(60), day(87))
    assert eligibility["k"].n_complete == 43


@pytest.mark.parametrize("absent", [[], ["on_promo", "price"]])
def test_holdout_rows_match_test_split_of_full_feature_table(spark, absent):
    rng = random.Random(1)
    rows = [
        row
        for sku in range(30)
        for row in series(rng.choices(RAMP_SALES, k=140), sku_id=str(sku), note="fine")
    ]
    for row in rng.sample(rows, 150):
        row[rng.choice(["sales", *DRIVERS, "note"])] = None
    panel_df = table(spark, f"{PANEL_SCHEMA}, note string", rows).drop(*absent)
    holdout_df = get_holdout_rows(panel_df).drop("rows_after")
    assert 0 < holdout_df.count() < 30 * 28
    assert sorted(holdout_df.collect()) == sorted(
        training_rows(panel_df).filter("is_test").select(*holdout_df.columns).collect()
    )


def test_drops_rows_with_null_in_any_column(spark):
    note = when(col("date") != day(60), "fine")
    panel_df = make_panel(spark, series(RAMP_SALES))
    for with_note_df in (
        panel_df.withColumn("note", note),
        panel_df.withColumn("extras", create_map(lit("note"), note)),
    ):
        assert drop_incomplete_rows(add_features(with_note_df)).count() == 71


def test_feature_scales_use_training_rows_and_are_one_for_constants(spark):
    sales_with_spike = [*RAMP_SALES[:80], *[1e6] * 20]
    summaries = index_by_key(
        summarize_features(training_rows(make_panel(spark, series(sales_with_spike)))),
        "feature",
    )
    assert summaries["sales_lag_1"].scale == pytest.approx(12.698425)
    assert summaries["year"].scale == summaries["sales_rollstd_7"].scale == 1


def test_fill_calendar_adds_no_rows_on_second_pass(spark):
    filled_df = fill_calendar(
        make_panel(spark, series([1, 2, 3], every=3)).drop("price")
    )
    assert column(filled_df, "sales") == [1, 0, 0, 2, 0, 0, 3]
    assert column(fill_calendar(filled_df), "is_filled") == [False] * 7
