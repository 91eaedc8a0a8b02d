"""Weekly seasonality profiles per series, and k-means clustering of those profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit, when

from shelfcast.schema import SERIES_KEYS
from shelfcast.session import materialize

PROFILE_COLUMNS = tuple(f"dow_{weekday}" for weekday in range(7))
VALUES_PER_WEEKDAY = 4
DEFAULT_NUM_CLUSTERS = 4


def compute_weekday_profiles(panel: DataFrame) -> DataFrame:
    """Compute each series' mean sales per weekday, normalized by the average of the seven means.

    Series with no positive sales, or too few observations for any weekday, are excluded.
    """
    demand = greatest("sales", lit(0.0))
    weekday_demand = {
        name: when(F.weekday("date") == weekday, demand)
        for weekday, name in enumerate(PROFILE_COLUMNS)
    }
    weekday_means = (
        panel.filter(col("sales").isNotNull())
        .groupBy(*SERIES_KEYS)
        .agg(
            least(*map(count, weekday_demand.values())).alias("fewest_values"),
            *(avg(value).alias(name) for name, value in weekday_demand.items()),
        )
    )
    level = sum(map(col, PROFILE_COLUMNS)) / len(PROFILE_COLUMNS)
    eligible_series = weekday_means.filter(
        (col("fewest_values") >= VALUES_PER_WEEKDAY) & (level > 0)
    )
    return eligible_series.select(
        *SERIES_KEYS, *((col(name) / level).alias(name) for name in PROFILE_COLUMNS)
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = DEFAULT_NUM_CLUSTERS, seed: int = 42
) -> DataFrame:
    """Add a k-means `cluster_id` to the output of `compute_weekday_profiles`."""
    profiles = materialize(profiles, "profiles")
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", lit(0))
    features_df = VectorAssembler(
        inputCols=list(PROFILE_COLUMNS), outputCol="features"
    ).transform(profiles)
    # The default block solver fails if there are fewer distinct profiles than clusters.
    model = KMeans(
        k=n_clusters, seed=seed, maxIter=100, solver="row", predictionCol="cluster_id"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
