"""Tests for jobs that update the model store."""

from __future__ import annotations

import re

import pytest

from shelfcast.operators.forecasting import recursive_forecast
from shelfcast.operators.models import MODEL_COLUMNS
from shelfcast.schema import SERIES_KEYS
from shelfcast.sources.tables import read_table
from shelfcast.streaming.retraining import _train_winning_challengers
from tests.builders import FAST_SETTINGS, index_by_key, make_model, series, table


def collect_models_by_series(models_df) -> dict:
    return index_by_key(models_df.select(*SERIES_KEYS, *MODEL_COLUMNS), *SERIES_KEYS)


def get_shuffled_columns(df, capsys) -> set[str]:
    df.explain("formatted")
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out, re.MULTILINE
    )
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def test_selects_winning_challengers_without_shuffle(spark, demo_panel, capsys):
    degraded_df = table(
        spark,
        "store_id string, sku_id string, recent_mae double",
        [("1", "1", 1e9), ("1", "2", 0.0)],
    )
    winners_df = _train_winning_challengers(demo_panel, degraded_df, FAST_SETTINGS)
    assert get_shuffled_columns(winners_df, capsys) == set() and winners_df.select(
        *SERIES_KEYS
    ).collect() == [("1", "1")]
