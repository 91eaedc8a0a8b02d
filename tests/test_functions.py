from __future__ import annotations

import csv
import io
import random
from dataclasses import astuple
from datetime import date
from statistics import NormalDist

import pytest
from pyspark.sql.functions import col
from shelfcast.functions.newsvendor import chain_safety_factor, chain_service_level
from shelfcast.functions.normal import normal_quantile, normal_tail_loss
from shelfcast.operators.costs import add_service_levels
from shelfcast.operators.features import add_calendar_features
from shelfcast.settings import Economics
from tests.builders import table

NORMAL = NormalDist()


def apply(spark, column_fn, data_type, values):
    df = table(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def test_calendar_features_use_iso_weeks_and_calendar_years(spark):
    expected = [
        (date(2021, 1, 2), 5, 53, 1, 2021, 1),
        (date(2023, 1, 1), 6, 52, 1, 2023, 1),
        (date(2023, 1, 2), 0, 1, 1, 2023, 0),
        (date(2024, 2, 29), 3, 9, 2, 2024, 0),
        (date(2024, 12, 30), 0, 1, 12, 2024, 0),
    ]
    assert (
        add_calendar_features(table(spark, "date date", expected)).collect() == expected
    )


def test_normal_quantile_matches_inverse_cdf_including_tails(spark):
    levels = [1e-9, *(step / 200 for step in range(1, 200)), 1 - 1e-9]
    expected = list(map(NORMAL.inv_cdf, levels))
    assert apply(spark, normal_quantile, "double", levels) == pytest.approx(
        expected, rel=1e-13
    )


def test_normal_tail_loss_matches_closed_form(spark):
    z_scores = [step / 4 for step in range(-40, 41)] + [1e200]
    expected = [NORMAL.pdf(z) - abs(z) * NORMAL.cdf(-abs(z)) for z in z_scores]
    assert apply(spark, normal_tail_loss, "double", z_scores) == pytest.approx(
        expected, abs=1e-14
    )


@pytest.mark.parametrize(
    ("economics", "alpha", "z"),
    [
        (Economics(), 0.909091, 1.335178),
        (Economics(10, 20, 0.5, 5), 0.952381, 1.668391),
        (Economics(10, 12, 0.5, 8), 0.941176, 1.564726),
        (Economics(10, 11, 4, 1), 0.2, -0.841621),
        (Economics(10, 15, 0, 5), 0.99, 2.326348),
        (Economics(10, 10, 1, 0), 0.01, -2.326348),
        (Economics(10, 10, 0, 0), 0.5, 0),
    ],
)
def test_service_level_is_the_same_for_settings_and_columns(spark, economics, alpha, z):
    schema = (
        "unit_cost double, unit_price double, holding_cost double, stockout_cost double"
    )
    row = add_service_levels(table(spark, schema, [astuple(economics)])).first()
    assert (row.alpha, row.z) == pytest.approx((alpha, z), abs=1e-6)
    assert (
        chain_service_level(economics),
        chain_safety_factor(economics),
    ) == pytest.approx((row.alpha, row.z))
