"""Saved model tables, where each row holds a series' feature names, scales, base score and trees.

A tree is stored as five parallel arrays with one entry per node. A node with feature -1 is a leaf; at a split node,
the scaled input goes left if it is below the threshold. A prediction is the base score plus one leaf value per tree.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_remove,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    flatten,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from shelfcast.kernels.trees import LEAF
from shelfcast.operators.relational import top_n_per_key
from shelfcast.schema import FEATURES, SERIES_KEYS

MODEL_COLUMNS = {
    "feature_cols": "array<string>",
    "scale": "array<double>",
    "base_score": "double",
    "trees": "array<struct<feature: array<int>, threshold: array<double>,"
    " left_child: array<int>, right_child: array<int>, value: array<double>>>",
}


def get_latest_models(models: DataFrame) -> DataFrame:
    """Return the model with the highest `model_id` per series. Each task drops older versions before the shuffle."""
    return top_n_per_key(models, SERIES_KEYS, [desc("model_id")]).drop("position")


def model_key() -> Column:
    """Return a human-readable identifier for a series' model."""
    return concat(lit("store="), "store_id", lit("__sku="), "sku_id")


def tree_count() -> Column:
    """Count a model's trees using a single nested field, so that Spark can prune the other four."""
    return size("trees.feature")


def tree_statistics() -> dict[str, Column]:
    """Return expressions for a model's tree count, leaf count and maximum depth."""
    return {
        "n_trees": tree_count(),
        "n_leaves": _count_occurrences(flatten("trees.feature"), LEAF).cast("long"),
        "max_depth": array_max(transform("trees", _tree_depth)),
    }


def supplied_split_count() -> Column:
    """Count a model's splits on user-supplied features."""
    supplied_indexes = array_compact(
        transform("feature_cols", lambda name, i: when(~name.isin(*FEATURES), i))
    )
    # Use an Arrow UDF: Spark interprets lambda bodies, so a lambda would box every tree node for each supplied feature.
    return arrow_udf(_count_matches, "bigint")(
        flatten("trees.feature"), supplied_indexes
    )


def _count_matches(values: pa.Array, wanted: pa.Array) -> pa.Array:
    """Count the elements of each row's `values` that appear in its `wanted` list."""

    def count_row(row: pa.ListScalar, targets: pa.ListScalar) -> int | None:
        if not targets.is_valid:
            return None
        return (
            sum(pc.equal(row.values, value).true_count for value in targets.values)
            if row.is_valid
            else 0
        )

    return pa.array(map(count_row, values, wanted), pa.int64())


def _tree_depth(tree: Column) -> Column:
    def filter_splits(nodes: Column) -> Column:
        return F.filter(nodes, lambda node: tree.feature[node] != LEAF)

    def descend(level: Column, _: Column) -> Column:
        children = transform(
            level.splits,
            lambda node: array(tree.left_child[node], tree.right_child[node]),
        )
        next_level = struct(
            filter_splits(flatten(children)).alias("splits"),
            (level.depth + 1).alias("depth"),
        )
        return when(size(level.splits) > 0, next_level).otherwise(level)

    root = struct(filter_splits(array(lit(0))).alias("splits"), lit(0).alias("depth"))
    return aggregate(array_remove(tree.feature, LEAF), root, descend).depth


def _count_occurrences(values: Column, value: Column | int) -> Column:
    return size(values) - size(array_remove(values, value))


def explode_tree_nodes(models: DataFrame) -> DataFrame:
    """Return one row per node, with the feature name and unscaled threshold for splits and the value for leaves."""
    trees = models.select(
        *SERIES_KEYS,
        "feature_cols",
        "scale",
        posexplode("trees").alias("tree", "lists"),
    )
    nodes = trees.select("*", posexplode("lists.feature").alias("node", "input"))
    is_split = col("input") != LEAF

    def get_node_field(name: str) -> Column:
        return col("lists")[name][col("node")]

    return nodes.select(
        *SERIES_KEYS,
        "tree",
        "node",
        get("feature_cols", "input").alias("feature"),
        (get_node_field("threshold") * get("scale", "input")).alias("threshold"),
        when(is_split, get_node_field("left_child")).alias("left_child"),
        when(is_split, get_node_field("right_child")).alias("right_child"),
        when(~is_split, get_node_field("value")).alias("value"),
    )


def compute_feature_usage(models: DataFrame) -> DataFrame:
    """For each feature, count the models that list it and split on it, and compute its mean share of their splits."""
    split_features = models.select(
        "feature_cols",
        array_remove(flatten("trees.feature"), LEAF).alias("splits"),
        transform("trees.feature", lambda features: features[0]).alias("roots"),
    )

    def build_usage_struct(name: Column, index: Column) -> Column:
        return struct(
            name.alias("feature"),
            _count_occurrences(col("splits"), index).alias("n_splits"),
            _count_occurrences(col("roots"), index).alias("n_root_splits"),
            size("splits").alias("model_splits"),
        )

    return (
        split_features.select(inline(transform("feature_cols", build_usage_struct)))
        .groupBy("feature")
        .agg(
            count("*").alias("n_models_listing"),
            count_if(col("n_splits") > 0).alias("n_models_using"),
            F.sum("n_splits").alias("n_splits"),
            F.sum("n_root_splits").alias("n_root_splits"),
            avg(col("n_splits") / greatest("model_splits", lit(1))).alias("mean_share"),
        )
    )


def compute_model_coverage(panel: DataFrame, models: DataFrame) -> DataFrame:
    """Report whether each series has history, a model or both, and how many of its rows are newer than the model."""
    history = panel.groupBy(*SERIES_KEYS).agg(collect_set("date").alias("dates"))
    series = history.join(
        models.select(*SERIES_KEYS, "model_id", "saved_at"), list(SERIES_KEYS), "full"
    )
    dates = coalesce("dates", array())
    dates_since_saved = F.filter(
        dates, lambda date: date > col("saved_at").cast("date")
    )
    has_model = col("model_id").isNotNull()
    status = (
        when(~has_model, "no_model")
        .when(col("dates").isNull(), "no_history")
        .otherwise("covered")
    )
    return series.select(
        *SERIES_KEYS,
        status.alias("status"),
        "model_id",
        size(dates).cast("long").alias("n_rows"),
        array_max(dates).alias("last_date"),
        when(has_model, size(dates_since_saved))
        .cast("long")
        .alias("n_rows_since_saved"),
    )
