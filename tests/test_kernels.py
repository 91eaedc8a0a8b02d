"""Tests that check the executor-side NumPy kernels against naive reference implementations."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from shelfcast.kernels.quantile import predict_quantile
from shelfcast.kernels.segments import iter_block_slices
from shelfcast.settings import BoostingParams

NO_SUBSAMPLING = {"subsample": 1.0, "colsample_bytree": 1.0}


def make_regression_data(
    seed: int, n_rows: int, n_features: int = 5
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(n_rows, n_features))
    return features, 50 + 10 * np.sin(2 * features[:, 0]) + 5 * features[:, 1] * (
        features[:, 2] > 0
    ) + rng.normal(size=n_rows)


def fit_exhaustive_tree(
    features: np.ndarray, residual: np.ndarray, depth: int, boosting: BoostingParams
) -> np.ndarray:
    def score(node_residual: np.ndarray) -> float:
        return node_residual.sum() ** 2 / (len(node_residual) + boosting.reg_lambda)

    fitted = np.full(
        len(residual),
        boosting.learning_rate * residual.sum() / (len(residual) + boosting.reg_lambda),
    )
    splits = [
        feature < threshold
        for feature in features.T
        for threshold in np.unique(feature)[1:]
    ]
    gains = [
        score(residual[left_mask]) + score(residual[~left_mask]) - score(residual)
        for left_mask in splits
    ]
    if depth and gains and max(gains) > 0:
        left_mask = splits[np.argmax(gains)]
        for child_mask in (left_mask, ~left_mask):
            fitted[child_mask] = fit_exhaustive_tree(
                features[child_mask], residual[child_mask], depth - 1, boosting
            )
    return fitted


@settings(deadline=None, database=None)
@given(
    strategies.lists(strategies.integers(1, 50), max_size=30),
    strategies.integers(1, 100),
)
def test_blocks_cover_every_segment_once(sizes, limit):
    blocks = [sizes[block] for block in iter_block_slices(np.array(sizes, int), limit)]
    assert sum(blocks, []) == sizes
    assert all(sum(block[:-1]) <= limit for block in blocks)


def simulate_arima(seed: int, n_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sales and shocks from a seasonal ARIMA with AR 0.4, MA -0.7, seasonal AR 0.2 and seasonal MA -0.6."""
    shock = np.random.default_rng(seed).normal(size=n_days)
    diff = np.zeros(n_days)
    sales = np.zeros(n_days)
    for t in range(8, n_days):
        diff[t] = 0.4 * diff[t - 1] + 0.2 * diff[t - 7] - 0.08 * diff[t - 8]
        diff[t] += (
            shock[t] - 0.7 * shock[t - 1] - 0.6 * shock[t - 7] + 0.42 * shock[t - 8]
        )
        sales[t] = diff[t] + sales[t - 1] + sales[t - 7] - sales[t - 8]
    return 100 + sales[:, None], shock


def test_quantile_regression_fits_heteroscedastic_data():
    rng = np.random.default_rng(1)
    features = np.column_stack([rng.uniform(1, 5, 6000), np.ones(6000)])
    sales = 10 + features[:, 0] * rng.exponential(size=6000)
    is_test = np.arange(6000) >= 5900
    expected = 10 + features[is_test, 0] * np.log(10)
    assert predict_quantile(features, sales, is_test, 0.9) == pytest.approx(
        expected, rel=0.05
    )
