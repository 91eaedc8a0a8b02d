"""Tree ensembles for many series, stored in flat arrays for vectorized traversal.

Spark converts, copies and encodes arrays element by element, and a model has about 100,000 elements. To avoid that
overhead, fitted trees can also be *packed* losslessly into one binary value. A *cut* is a (feature, threshold) pair
used by a split. The packed format has six arrays: the node count of each tree; the 1-based cut index of each node, or
0 for a leaf; the left child of each split (the right child is the next node); the value of each leaf; the feature of
each cut; and the threshold of each cut. Each array is a 32-bit count and a 32-bit element width in bytes, followed by
`count` unsigned integers. All values are little-endian, and doubles are stored as their raw bits.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from math import factorial

import numpy as np
import pyarrow as pa

from shelfcast.kernels.segments import (
    to_list_array,
    iter_block_slices,
    flatten_to_numpy,
    segment_ids,
    segment_positions,
    list_lengths,
    segment_starts,
)

LEAF = -1

NODE_FIELDS = ("feature", "threshold", "left_child", "right_child", "value")
# Column holding a model's packed trees. When it is set, the `trees` column is null.
PACKED_TREES = "packed_trees"
_TRAVERSALS_PER_BLOCK = 1 << 15


@dataclass(frozen=True)
class Ensembles:
    """Flat node arrays, ordered by model and then by tree. Child indices are relative to their tree's root."""

    trees_per_model: np.ndarray
    nodes_per_tree: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left_child: np.ndarray
    right_child: np.ndarray
    value: np.ndarray

    @classmethod
    def from_arrow(cls, models: pa.ListArray) -> Ensembles:
        trees = models.flatten()
        nodes = [flatten_to_numpy(trees.field(name)) for name in NODE_FIELDS]
        return cls(list_lengths(models), list_lengths(trees.field("feature")), *nodes)

    @classmethod
    def from_packed(cls, models: pa.BinaryArray) -> Ensembles:
        return cls(
            *map(np.concatenate, zip(*(_unpack(model.as_buffer()) for model in models)))
        )

    def to_arrow(self) -> pa.ListArray:
        nodes = [
            to_list_array(getattr(self, name), self.nodes_per_tree)
            for name in NODE_FIELDS
        ]
        return to_list_array(
            pa.StructArray.from_arrays(nodes, NODE_FIELDS), self.trees_per_model
        )

    def leaf_sums(
        self, inputs: np.ndarray, model_idx: np.ndarray, n_trees: int | None = None
    ) -> np.ndarray:
        """Sum the leaf values for each row of scaled inputs over its model's trees, or only the first `n_trees`."""
        tree_counts = np.minimum(
            self.trees_per_model[model_idx], n_trees or np.iinfo(np.intp).max
        )
        sums = np.empty(len(inputs))
        for block in iter_block_slices(tree_counts, _TRAVERSALS_PER_BLOCK):
            row, root = self._start_walks(model_idx[block], tree_counts[block])
            leaves = self._walk(inputs[block], row, root)
            sums[block] = np.bincount(row, self.value.take(leaves))
        return sums

    def shapley_values(self, target: np.ndarray, baseline: np.ndarray) -> np.ndarray:
        """Compute exact per-feature Shapley values for `target` relative to `baseline`, one row per model.

        When the two rows diverge at a split, both branches are traversed, tracking which row must supply that
        feature. A leaf that requires `a` target features and `b` baseline features adds (a-1)! b! / (a+b)! of
        its value to each of the former, and subtracts a! (b-1)! / (a+b)! of it from each of the latter
        (Lundberg et al., "From local explanations to global understanding", 2020).
        """
        factorials = np.array([float(factorial(n)) for n in range(target.shape[1] + 1)])
        values = np.zeros(target.shape)
        row, root = self._start_walks(np.arange(len(target)), self.trees_per_model)
        node = root
        source = np.zeros((len(node), target.shape[1]), np.int8)
        while len(node):
            is_leaf = self.feature[node] == LEAF
            from_target = source[is_leaf] > 0
            from_baseline = source[is_leaf] < 0
            a = from_target.sum(axis=1, keepdims=True)
            b = from_baseline.sum(axis=1, keepdims=True)
            weighted_value = (
                self.value[node[is_leaf], None]
                * factorials[a]
                * factorials[b]
                / factorials[a + b]
            )
            feature_weights = from_target / np.maximum(
                a, 1
            ) - from_baseline / np.maximum(b, 1)
            np.add.at(values, row[is_leaf], weighted_value * feature_weights)

            row = row[~is_leaf]
            root = root[~is_leaf]
            node = node[~is_leaf]
            source = source[~is_leaf]
            feature = self.feature[node]
            target_child = root + self._child(node, target[row, feature])
            baseline_child = root + self._child(node, baseline[row, feature])
            split_source = source[np.arange(len(node)), feature]
            diverged = np.flatnonzero(
                (target_child != baseline_child) & (split_source == 0)
            )
            source[diverged, feature[diverged]] = -1
            source = np.concatenate([source, source[diverged]])
            source[diverged, feature[diverged]] = 1
            node = np.concatenate(
                [
                    np.where(split_source < 0, baseline_child, target_child),
                    baseline_child[diverged],
                ]
            )
            row = np.concatenate([row, row[diverged]])
            root = np.concatenate([root, root[diverged]])
        return values

    def _start_walks(
        self, model_idx: np.ndarray, tree_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and root nodes, pairing each row with the first `tree_counts` trees of its model."""
        tree = np.repeat(
            segment_starts(self.trees_per_model)[model_idx], tree_counts
        ) + segment_positions(tree_counts)
        return segment_ids(tree_counts), segment_starts(self.nodes_per_tree).take(tree)

    def _walk(
        self, inputs: np.ndarray, row: np.ndarray, root: np.ndarray
    ) -> np.ndarray:
        leaves = root.copy()
        active, node, row_offset = np.arange(len(root)), root, row * inputs.shape[1]
        while len(active):
            feature = self.feature.take(node)
            non_leaf_idx = np.flatnonzero(feature != LEAF)
            if len(non_leaf_idx) < len(active):
                leaves[active] = node
                active, node, root, row_offset, feature = (
                    values.take(non_leaf_idx)
                    for values in (active, node, root, row_offset, feature)
                )
            node = root + self._child(node, inputs.take(row_offset + feature))
        return leaves

    def _child(self, node: np.ndarray, value: np.ndarray) -> np.ndarray:
        goes_left = value < self.threshold.take(node)
        return np.where(
            goes_left, self.left_child.take(node), self.right_child.take(node)
        )


def _unpack(packed: pa.Buffer) -> tuple[np.ndarray, ...]:
    """Deserialize one packed model into the fields of `Ensembles`."""
    sizes, cuts, left_children, values, features, thresholds = _iter_packed_arrays(
        packed
    )
    is_split = cuts > 0
    left = np.full(len(cuts), LEAF, np.int32)
    value = np.zeros(len(cuts))
    left[np.flatnonzero(is_split)] = left_children
    value[np.flatnonzero(~is_split)] = values.view(np.float64)
    feature = np.append(LEAF, features).astype(np.int32).take(cuts)
    threshold = np.append(0.0, thresholds.view(np.float64)).take(cuts)
    return (
        np.array([len(sizes)]),
        sizes,
        feature,
        threshold,
        left,
        left + is_split,
        value,
    )


def _iter_packed_arrays(packed: pa.Buffer) -> Iterator[np.ndarray]:
    offset = 0
    while offset < len(packed):
        count, width = struct.unpack_from("<II", packed, offset)
        yield np.frombuffer(packed, f"<u{width}", count, offset + 8).astype(np.int64)
        offset += 8 + count * width
