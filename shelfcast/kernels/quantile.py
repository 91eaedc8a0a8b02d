"""Linear quantile regression by iteratively reweighted least squares.

See Hunter and Lange, "Quantile Regression via an MM Algorithm" (2000).
"""

from __future__ import annotations

import numpy as np

_NUM_ITERATIONS = 20
# L2 penalty on the slopes, with roughly the weight of this many rows. Prevents overfitting on short series.
_RIDGE_PENALTY = 15.0
# Floor on absolute residuals, in mean absolute deviations. Smooths the loss and speeds up convergence.
_MIN_RESIDUAL = 0.15
# Clip features to this many standard deviations from the mean, so a bulk order in a lag doesn't skew predictions.
_MAX_INPUT = 4.0


def predict_quantile(
    features: np.ndarray, target: np.ndarray, is_test: np.ndarray, quantile: float
) -> np.ndarray:
    """Fit a quantile regression on one series' training rows and return predictions for its test rows."""
    train_features = features[~is_test]
    std = train_features.std(axis=0)
    has_variance = std > 1e-9 * np.abs(train_features).max(axis=0)
    standardized = (features - train_features.mean(axis=0))[:, has_variance] / std[
        has_variance
    ]
    design = np.column_stack(
        [np.ones(len(features)), standardized.clip(-_MAX_INPUT, _MAX_INPUT)]
    )

    median = np.median(target[~is_test])
    scale = np.abs(target[~is_test] - median).mean()
    if scale == 0:
        return np.full(is_test.sum(), median)
    return median + scale * design[is_test] @ _fit(
        design[~is_test], (target[~is_test] - median) / scale, quantile
    )


def _fit(design: np.ndarray, target: np.ndarray, quantile: float) -> np.ndarray:
    penalty = np.diag([0.0, *[2 * _RIDGE_PENALTY] * (design.shape[1] - 1)])
    asymmetry_term = (2 * quantile - 1) * design.sum(axis=0)
    weights = np.ones(len(target))
    for _ in range(_NUM_ITERATIONS):
        weighted_design = design.T * weights
        coefficients = np.linalg.solve(
            weighted_design @ design + penalty,
            weighted_design @ target + asymmetry_term,
        )
        weights = 1 / np.maximum(np.abs(target - design @ coefficients), _MIN_RESIDUAL)
    return coefficients
