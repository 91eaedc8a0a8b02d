"""Train the same trees as MLlib's `GBTRegressor` from cached blocks of binned rows.

MLlib keeps several objects per row and visits all of them for every level of every tree. Here a row takes one byte per
feature plus two doubles, and each level is one aggregation of block histograms. Only the smaller child of each split is
aggregated; its sibling is derived by histogram subtraction. The driver collects only summed histograms, never rows.
"""

from __future__ import annotations

import json
import math
import threading
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.regression import GBTRegressor
from pyspark.ml.stat import Summarizer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from shelfcast.files import TemporaryFolder
from shelfcast.functions.java import call_java_udf
from shelfcast.kernels.segments import flatten_to_numpy
from shelfcast.settings import BoostingParams

NUM_BINS = 32
MIN_LEAF_ROWS = 20

# A tree is a 2D array with one row per node. A leaf is its own left child; a right child is at left child + 1.
_FEATURE, _CUT, _LEFT_CHILD, _VALUE, _SLOT = range(5)
_COUNT, _WEIGHT, _SUM = range(3)
_RESULT_TYPE = "residuals binary, squares array<double>, tallies array<double>"

_LAST_BIN = 255
_BATCHES_PER_BLOCK = 6
# Checkpoint the blocks at this interval to limit recomputation after an executor is lost.
_TREES_PER_CHECKPOINT = 10
# Small row groups spread the blocks evenly across partitions, and residuals don't compress.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 2 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
}

# Spark disables these configs when caching, cloning the session if any is enabled. The clone adds its own copy of the
# session's JARs, and once it is garbage collected, later jobs fail on the missing copy.
_CONFS_DISABLED_WHILE_CACHING = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.applyFinalStageShuffleOptimizations",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled",
)
_cache_lock = threading.Lock()


class TreeEnsembleModel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A pipeline stage that adds `departure`, the sum of all tree predictions for a row's `features`."""

    trees = Param(
        Params._dummy(),
        "trees",
        "as JSON, each node's feature, threshold, left child and value",
    )

    @classmethod
    def of(cls, trees: Sequence[np.ndarray]) -> TreeEnsembleModel:
        stage = cls()
        stage.set(stage.trees, json.dumps([tree.tolist() for tree in trees]))
        return stage

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = [np.array(tree) for tree in json.loads(self.getOrDefault(self.trees))]

        def predict_batch(features: pa.Array) -> pa.Array:
            inputs = flatten_to_numpy(features).reshape(len(features), -1)
            return pa.array(sum(_predict_tree(tree, inputs) for tree in trees))

        return dataset.withColumn(
            "departure",
            arrow_udf(predict_batch, "double")(vector_to_array(col("features"))),
        )


class Booster:
    """Fits trees one at a time on `features`, `label` and `weight`, holding out rows where `validates` is true."""

    def __init__(
        self, rows: DataFrame, validates: Column, boosting: BoostingParams, folder: str
    ) -> None:
        self.trees: list[np.ndarray] = []
        self._spark = rows.sparkSession
        self._boosting = boosting
        self._folder = folder
        self._draws = np.random.default_rng(boosting.seed)
        self._seed = 0
        self._saved: TemporaryFolder | None = None
        self._cached: list[DataFrame] = []
        self._thresholds = _thresholds(rows.filter(~validates), boosting.seed)
        self._keep(self._save(_pack_blocks(rows, validates, self._thresholds)))

    def add_tree(self) -> None:
        """Fit one tree: the first to the labels, later ones to the negative squared-error gradient (2 * residual)."""
        step = 2 * self._boosting.learning_rate if self.trees else 1.0
        self._seed = self._draws.integers(1 << 31)
        nodes, parents = [_make_leaf(0, 0.0)], {}
        for depth in range(self._boosting.max_depth):
            histograms = self._histograms(nodes, depth, parents)
            parents = {}
            for node, histogram in histograms.items():
                nodes[node][_VALUE] = step * _mean(histogram[0].sum(axis=0))
                if split := _find_best_split(histogram, self._usable_features()):
                    feature, split_bin, left, right = split
                    child = len(nodes)
                    nodes[node][:_VALUE] = feature, split_bin, child
                    nodes += [
                        _make_leaf(child, step * _mean(left)),
                        _make_leaf(child + 1, step * _mean(right)),
                    ]
                    parents[
                        (
                            (child, child + 1)
                            if left[_COUNT] <= right[_COUNT]
                            else (child + 1, child)
                        )
                    ] = histogram
            if not parents:
                break

        tree = np.array(nodes, float)
        self.trees.append(self._with_thresholds(tree))
        blocks = self._cached[-1].withColumn(
            "residuals", self._down(tree, self._boosting.max_depth, 0)["residuals"]
        )
        self._keep(
            blocks if len(self.trees) % _TREES_PER_CHECKPOINT else self._save(blocks)
        )

    def validation_error(self) -> float:
        """Return the current ensemble's weighted mean squared error on the validation set, or NaN if it is empty."""
        sums = self._down(np.array([_make_leaf(0, 0.0)]), 0, 0)["squares"]
        errors = self._cached[-1].filter("validates").select(sums.alias("sums"))
        ((error,),) = errors.selectExpr(
            "try_divide(sum(sums[0]), sum(sums[1]))"
        ).collect()
        return math.nan if error is None else error

    def close(self) -> None:
        self._release(0)

    def _histograms(
        self, nodes: list, depth: int, parents: dict[tuple[int, int], np.ndarray]
    ) -> dict[int, np.ndarray]:
        """Compute histograms for the root, or for each (smaller, larger) child pair given its parent's histogram."""
        nodes_to_aggregate = [smaller for smaller, _ in parents] or [0]
        tree = np.array(nodes, float)
        tree[nodes_to_aggregate, _SLOT] = range(len(nodes_to_aggregate))
        block_histograms = array_to_vector(
            self._down(tree, depth, len(nodes_to_aggregate))["tallies"]
        )
        ((sums,),) = (
            self._cached[-1]
            .filter("NOT validates")
            .select(Summarizer.sum(block_histograms))
            .collect()
        )
        self._release(1)
        sums = (
            sums.toArray()
            .reshape(len(nodes_to_aggregate), *self._thresholds.shape, 3)
            .copy()
        )
        sums[..., _COUNT] = sums[..., _COUNT].round()
        histograms = dict(zip(nodes_to_aggregate, sums))
        return histograms | {
            larger: parent - histograms[smaller]
            for (smaller, larger), parent in parents.items()
        }

    def _down(self, tree: np.ndarray, depth: int, n_slots: int) -> Column:
        # Binary literals aren't inlined in generated code, so every pass reuses the same compiled classes.
        settings = [
            depth,
            n_slots,
            self._thresholds.shape[1],
            self._boosting.subsample,
            self._seed,
        ]
        literals = f"X'{_pack_doubles(tree).hex()}' AS tree, X'{_pack_doubles(settings).hex()}' AS settings"
        udf_input = expr(f"struct(bins, residuals, weights, {literals})")
        return call_java_udf(self._spark, "PooledBlock", _RESULT_TYPE, udf_input)

    def _usable_features(self) -> np.ndarray:
        n_features = len(self._thresholds)
        return (
            self._draws.permutation(n_features)
            < self._boosting.colsample_bytree * n_features
        )

    def _with_thresholds(self, tree: np.ndarray) -> np.ndarray:
        result = tree[:, :_SLOT].copy()
        bins = tree[:, _CUT].clip(max=self._thresholds.shape[1] - 1)
        result[:, _CUT] = self._thresholds[
            tree[:, _FEATURE].astype(int), bins.astype(int)
        ]
        return result

    def _save(self, blocks: DataFrame) -> DataFrame:
        previous_checkpoint, self._saved = self._saved, TemporaryFolder(
            self._spark, self._folder, "blocks"
        )
        blocks.write.options(**_PARQUET_OPTIONS).parquet(self._saved / "rows")
        self._release(0)
        if previous_checkpoint:
            previous_checkpoint.remove()
        checkpoint_df = self._spark.read.schema(blocks.schema).parquet(
            self._saved / "rows"
        )
        return checkpoint_df.coalesce(self._spark.sparkContext.defaultParallelism)

    def _keep(self, blocks: DataFrame) -> None:
        conf = self._spark.conf
        with _cache_lock:
            original_conf = {
                name: conf.get(name, None) for name in _CONFS_DISABLED_WHILE_CACHING
            }
            try:
                for name in original_conf:
                    conf.set(name, "false")
                self._cached.append(blocks.persist())
            finally:
                for name, value in original_conf.items():
                    if value is None:
                        conf.unset(name)
                    else:
                        conf.set(name, value)

    def _release(self, n_to_keep: int) -> None:
        """Unpersist all but the latest `n_to_keep` DataFrames. Older ones must stay cached until those materialize."""
        while len(self._cached) > n_to_keep:
            self._cached.pop(-1 - n_to_keep).unpersist()


def _thresholds(rows: DataFrame, seed: int) -> np.ndarray:
    """Return each feature's upper bin edges, padded with infinity. Calls MLlib internals, which have no Python API."""
    jvm = rows.sparkSession._jvm
    regressor = GBTRegressor(weightCol="weight")

    def get_scala_object(name: str):
        return getattr(getattr(jvm, f"org.apache.spark.{name}$"), "MODULE$")

    instances = get_scala_object("ml.util.DatasetUtils").extractInstances(
        regressor._to_java(), rows._jdf, jvm.scala.Option.empty()
    )
    strategy = get_scala_object("mllib.tree.configuration.Strategy").defaultStrategy(
        "Regression"
    )
    strategy.setMaxBins(NUM_BINS)
    metadata = get_scala_object("ml.tree.impl.DecisionTreeMetadata").buildMetadata(
        instances, strategy
    )
    splits_by_feature = get_scala_object("ml.tree.impl.RandomForest").findSplits(
        instances, metadata, seed
    )
    bin_edges = [
        [split.threshold() for split in splits] for splits in splits_by_feature
    ]
    # With skewed weights, MLlib can return more bins than requested, even more than a one-byte index can address.
    bin_edges = [
        edges[:: math.ceil(len(edges) / _LAST_BIN) or 1] for edges in bin_edges
    ]
    n_bins = max(map(len, bin_edges)) + 1
    return np.array([edges + [np.inf] * (n_bins - len(edges)) for edges in bin_edges])


def _pack_blocks(
    rows: DataFrame, validates: Column, thresholds: np.ndarray
) -> DataFrame:
    """Bin the features and pack rows into binary blocks, keeping training and validation rows in separate blocks."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(pa.concat_batches, batched(batches, _BATCHES_PER_BLOCK)):
            inputs = flatten_to_numpy(batch["inputs"]).reshape(len(batch), -1)
            bins = np.column_stack(
                [
                    np.searchsorted(*pair).astype(np.uint8)
                    for pair in zip(thresholds, inputs.T)
                ]
            )
            labels, weights, is_validation = (
                flatten_to_numpy(batch[name])
                for name in ("label", "weight", "validates")
            )
            for flag in np.unique(is_validation):
                mask = is_validation == flag
                packed = {
                    "residuals": _pack_doubles(labels[mask]),
                    "weights": _pack_doubles(weights[mask]),
                }
                yield pa.RecordBatch.from_pylist(
                    [{"bins": bins[mask].tobytes(), **packed, "validates": bool(flag)}]
                )

    inputs = vector_to_array(col("features")).alias("inputs")
    rows = rows.select(inputs, "label", "weight", validates.alias("validates"))
    return rows.mapInArrow(
        pack_batches, "bins binary, residuals binary, weights binary, validates boolean"
    )


def _find_best_split(
    histogram: np.ndarray, feature_mask: np.ndarray
) -> tuple[int, int, np.ndarray, np.ndarray] | None:
    """Return the feature, last left bin and child statistics of the split that most reduces squared error, if any."""
    left = histogram.cumsum(axis=1)
    right = left[:, -1:] - left
    is_candidate = feature_mask[:, None] & (
        np.minimum(left[..., _COUNT], right[..., _COUNT]) >= MIN_LEAF_ROWS
    )
    # Skip empty bins, which produce the same split as the previous bin.
    is_candidate &= histogram[..., _COUNT] > 0
    left = left[is_candidate].T
    right = right[is_candidate].T
    mean_diff = left[_SUM] / left[_WEIGHT] - right[_SUM] / right[_WEIGHT]
    gain = np.nan_to_num(mean_diff**2 / (1 / left[_WEIGHT] + 1 / right[_WEIGHT]))
    if not (gain > 0).any():
        return None
    # Break floating-point near-ties in favor of the first feature, so the result doesn't depend on aggregation order.
    best = np.argmax(gain >= gain.max() * (1 - 1e-9))
    return *np.argwhere(is_candidate)[best], left[:, best], right[:, best]


def _predict_tree(tree: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    feature = tree[:, _FEATURE].astype(int)
    left = tree[:, _LEFT_CHILD].astype(int)
    offsets = np.arange(len(inputs)) * inputs.shape[1]
    node = np.zeros(len(inputs), int)
    prev_node = -1
    while (node != prev_node).any():
        prev_node = node
        node = left.take(node) + (
            inputs.take(offsets + feature.take(node)) > tree[:, _CUT].take(node)
        )
    return tree[:, _VALUE].take(node)


def _make_leaf(node_id: int, value: float) -> list[float]:
    return [0, _LAST_BIN, node_id, value, -1]


def _mean(stats: np.ndarray) -> float:
    return stats[_SUM] / stats[_WEIGHT] if stats[_WEIGHT] > 0 else 0.0


def _pack_doubles(values: Sequence[float] | np.ndarray) -> bytes:
    return np.asarray(values, "<f8").tobytes()
