"""Tests for loading sales history and applying late-arriving updates to stored tables."""

from __future__ import annotations

import pytest

from shelfcast.operators.features import add_features
from shelfcast.plans.daily import model_plan, replan, store_plan
from shelfcast.plans.updates import (
    read_active_days,
    merge_updates,
    refresh_features,
    store_features,
    store_panel,
)
from tests.builders import (
    MODELS_SCHEMA,
    RAMP_SALES,
    UPDATES_SCHEMA,
    day,
    make_model,
    make_panel,
    make_sale,
    series,
    make_stump,
    table,
)
from tests.compare import assert_same_rows

CHANGES = [
    make_sale(50, 7, update_id=1),
    make_sale(70, None, update_id=2, withdrawn=True),
    make_sale(101, 1, update_id=3),
    make_sale(1, None, sku_id="gone", update_id=4, withdrawn=True),
]
ROWS_BEFORE = (
    series(RAMP_SALES)
    + series(RAMP_SALES, sku_id="untouched")
    + series([1], sku_id="gone")
)
ROWS_AFTER = [
    *(
        make_sale(day_number, {50: 7, 101: 1}.get(day_number, day_number))
        for day_number in range(1, 102)
        if day_number != 70
    ),
    *series(RAMP_SALES, sku_id="untouched"),
]


def test_merge_is_idempotent_and_ignores_stale_updates(spark, out):
    panel = store_panel(make_panel(spark, series([1, 2, 3])), f"{out}/panel")
    latest_updates = [
        make_sale(2, 20, update_id=12),
        make_sale(3, 0, update_id=13, withdrawn=True),
        make_sale(4, 40, update_id=14),
    ]
    latest_updates.append(make_sale(1, 0, store_id=None, update_id=15))
    stale_updates = [
        make_sale(day_number, -1, update_id=day_number) for day_number in (2, 3, 4)
    ]
    for updates in (latest_updates, latest_updates, stale_updates):
        merged = merge_updates(
            panel, table(spark, UPDATES_SCHEMA, updates), f"{out}/quarantine"
        )
        expected = [
            (day(1), 1.0, "history"),
            (day(2), 20.0, "updated"),
            (day(4), 40.0, "inserted"),
        ]
        assert_same_rows(
            read_active_days(panel).select("date", "sales", "origin"), expected
        )
        assert merged.quarantine.read().select("update_id", "reason").collect() == [
            (15, "missing_key")
        ]


def test_feature_refresh_matches_full_rebuild_and_rewrites_only_affected_rows(
    spark, out
):
    features = store_features(make_panel(spark, ROWS_BEFORE), out)
    for _ in range(2):
        refreshed = refresh_features(features, table(spark, UPDATES_SCHEMA, CHANGES))
        assert_same_rows(features.read(), add_features(make_panel(spark, ROWS_AFTER)))
    assert_same_rows(
        refreshed, features.read().filter(f"sku_id = 'k' AND date >= '{day(50)}'")
    )


def test_feature_refresh_ignores_stale_updates(spark, out):
    features = store_features(make_panel(spark, ROWS_BEFORE), out)
    stale_updates = [
        make_sale(50, 999, update_id=-1),
        make_sale(70, 999, update_id=-2),
        make_sale(101, 0, update_id=-3, withdrawn=True),
    ]
    for updates in (CHANGES, stale_updates):
        refresh_features(features, table(spark, UPDATES_SCHEMA, updates))
    assert_same_rows(features.read(), add_features(make_panel(spark, ROWS_AFTER)))


def test_replan_matches_full_rebuild_and_forecasts_only_affected_series(spark, out):
    model_rows = [
        make_model(["sales_lag_1"], make_stump(0, 30, 50, 5), sku_id=sku)
        for sku in ("k", "untouched", "gone")
    ]
    panel = make_panel(spark, ROWS_BEFORE)
    models = table(spark, MODELS_SCHEMA, model_rows)
    plan = store_plan(panel, models, out)
    for _ in range(2):
        replan(plan, panel, table(spark, UPDATES_SCHEMA, CHANGES), models)
        assert_same_rows(
            plan.read().drop("replanned"),
            model_plan(make_panel(spark, ROWS_AFTER), models),
        )
    assert (
        plan.last_written().select("sku_id", "replanned").collect()
        == [("k", True)] * 14
    )
