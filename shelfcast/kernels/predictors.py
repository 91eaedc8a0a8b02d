"""Batch inference with saved models: direct prediction from features, or recursive daily forecasting."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.kernels.segments import (
    to_padded_matrix,
    iter_block_slices,
    flatten_to_numpy,
)
from shelfcast.kernels.trees import PACKED_TREES, Ensembles
from shelfcast.schema import FEATURES, LAGS, PROMO_ROWS, ROLLING_ROWS

_ON_PROMO_INDEX = FEATURES.index("on_promo")
_PACKED_BYTES_PER_BLOCK = 4 << 20


def iter_model_blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into blocks for `Predictors`. Packed models use small blocks because they expand when unpacked."""
    if PACKED_TREES not in batch.schema.names:
        yield batch
        return
    if batch[PACKED_TREES].null_count:
        yield batch.drop_columns(PACKED_TREES).filter(batch[PACKED_TREES].is_null())
        batch = batch.filter(batch[PACKED_TREES].is_valid())
    if len(batch):
        for block in iter_block_slices(
            flatten_to_numpy(pc.binary_length(batch[PACKED_TREES])),
            _PACKED_BYTES_PER_BLOCK,
        ):
            yield batch[block]


class Predictors:
    """Models loaded from an Arrow batch, one per row.

    The `input_positions` column holds the 1-based index of each model input in the supplied features.
    An input that isn't supplied has position 0 and, like any missing value, is filled with 0.
    """

    COLUMNS = ("input_positions", "scale", "base_score", "trees")

    def __init__(self, batch: pa.RecordBatch) -> None:
        self._positions = to_padded_matrix(batch["input_positions"], padding=0)
        self._scale = to_padded_matrix(batch["scale"], padding=1.0)
        self._base_score = flatten_to_numpy(batch["base_score"])
        is_packed = PACKED_TREES in batch.schema.names
        self._trees = (
            Ensembles.from_packed(batch[PACKED_TREES])
            if is_packed
            else Ensembles.from_arrow(batch["trees"])
        )

    def predict(self, features: np.ndarray, model_idx: np.ndarray) -> np.ndarray:
        """Score each row of `features` with the model selected by `model_idx`."""
        return self._base_score[model_idx] + self._trees.leaf_sums(
            self._inputs(features, model_idx), model_idx
        )

    def explain(self, target: np.ndarray, baseline: np.ndarray) -> np.ndarray:
        """Compute Shapley values for each model's inputs, given one target and one baseline row per model."""
        model_idx = np.arange(len(target))
        return self._trees.shapley_values(
            self._inputs(target, model_idx), self._inputs(baseline, model_idx)
        )

    def forecast(
        self,
        sales: np.ndarray,
        promo: np.ndarray,
        exog: np.ndarray,
        model_idx: np.ndarray,
    ) -> np.ndarray:
        """Forecast recursively, returning one row per forecast path and one column per day.

        `sales` and `promo` hold each path's history, newest first, with NaN for missing values. `exog` holds the
        calendar fields and exogenous features by path and day. Negative forecasts are returned unchanged, but
        clipped to 0 when fed back into the sales history.
        """
        forecasts = np.empty(exog.shape[:2])
        for day in range(exog.shape[1]):
            features = np.column_stack(
                [exog[:, day], *_compute_lookback_features(sales, promo)]
            )
            forecasts[:, day] = self.predict(features, model_idx)
            sales = np.column_stack([forecasts[:, day].clip(min=0), sales[:, :-1]])
            promo = np.column_stack([exog[:, day, _ON_PROMO_INDEX], promo[:, :-1]])
        return forecasts

    def _inputs(self, features: np.ndarray, model_idx: np.ndarray) -> np.ndarray:
        padded_features = np.column_stack(
            [np.zeros(len(features)), np.nan_to_num(features)]
        )
        return (
            np.take_along_axis(padded_features, self._positions[model_idx], axis=1)
            / self._scale[model_idx]
        )


def _compute_lookback_features(
    sales: np.ndarray, promo: np.ndarray
) -> list[np.ndarray]:
    """Compute the lag and rolling features of `operators.features` for the day after the given history."""
    features = [sales[:, lag - 1] for lag in LAGS]
    for window in ROLLING_ROWS:
        # Sum sequentially, newest first, to match the mean from `functions.rolling` exactly.
        features.append(sales[:, :window].cumsum(axis=1)[:, -1] / window)
        features.append((sales[:, :window] - sales[:, :1]).std(axis=1, ddof=1))
    return [*features, promo[:, :PROMO_ROWS].mean(axis=1)]
