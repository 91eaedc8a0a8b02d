"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from shelfcast.llm.frames import materialize


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with its `component`, the smallest connected id. Roots are omitted.

    Each step is a per-node min aggregation and a join, so a high-degree node's edges are never collected in one task.
    The number of steps is logarithmic in component size, and each step is materialized to shared storage.
    """
    id_cols = pairs_df.columns
    edges = pairs_df.select(
        greatest(*id_cols).alias("high"), least(*id_cols).alias("low")
    )
    while True:
        edges = materialize(edges.filter("high <> low").distinct(), "edges")
        min_by_high = materialize(
            edges.groupBy("high").agg(
                F.min("low").alias("least"), count("*").alias("n")
            ),
            "least",
        )
        min_by_low = min_by_high.select(col("high").alias("low"), "least")
        if (
            min_by_high.filter("n > 1").isEmpty()
            and edges.join(min_by_low, "low", "left_semi").isEmpty()
        ):
            return edges.toDF("node", "component")
        large_star = edges.join(min_by_low, "low", "left").select(
            "high", coalesce("least", "low").alias("low")
        )
        edges = _small_star(materialize(large_star, "edges"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_by_high = materialize(
        edges.groupBy("high").agg(F.min("low").alias("least")), "least"
    )
    return min_by_high.union(
        edges.join(min_by_high, "high").select("low", "least")
    ).toDF("high", "low")
