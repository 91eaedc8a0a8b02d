"""Tests for keeping tree and seasonal ARIMA models in one model store and comparing them."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from shelfcast.operators.forecasting import fit_and_forecast, forecast_histories
from shelfcast.operators.panel import semi_join_series
from shelfcast.operators.training import train_with_histories
from shelfcast.sources.tables import read_table
from tests.builders import FAST_SETTINGS, column, series
from tests.compare import assert_same_rows


def test_fit_and_forecast_uses_one_arrow_operator_without_emitting_trees(
    demo_panel, capsys
):
    panel_df = demo_panel.drop("price")
    forecast_df = fit_and_forecast(panel_df, FAST_SETTINGS)
    forecast_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("MapInArrow") == 1 and "trees#" not in plan
    assert_same_rows(
        forecast_df, forecast_histories(train_with_histories(panel_df, FAST_SETTINGS))
    )
