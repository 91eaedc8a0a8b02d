"""Tests for the packed format, which losslessly serializes each model's trees as a single value."""

from __future__ import annotations

import numpy as np
import pytest

from shelfcast.kernels import predictors
from shelfcast.operators.forecasting import forecast_histories
from shelfcast.operators.models import MODEL_COLUMNS
from shelfcast.operators.training import train_with_histories
from shelfcast.schema import SERIES_KEYS
from tests.builders import FAST_SETTINGS, column, series


def collect_sorted_models(models_df) -> list:
    return sorted(models_df.select(*SERIES_KEYS, *MODEL_COLUMNS).collect())


def test_packed_and_unpacked_models_in_same_batch_produce_same_forecasts(
    demo_panel, monkeypatch
):
    monkeypatch.setattr(predictors, "_PACKED_BYTES_PER_BLOCK", 15_000)
    unpacked_df, packed_df = (
        train_with_histories(demo_panel, FAST_SETTINGS, packed=is_packed)
        for is_packed in (False, True)
    )
    mixed_df = packed_df.unionByName(unpacked_df, allowMissingColumns=True).repartition(
        1
    )
    assert sorted(forecast_histories(mixed_df).collect()) == sorted(
        forecast_histories(unpacked_df).collect() * 2
    )
