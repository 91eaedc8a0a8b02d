"""Tests that check approximate and clustering reports against exact computations."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from shelfcast.operators.profiles import (
    PROFILE_COLUMNS,
    cluster_profiles,
    compute_weekday_profiles,
)
from shelfcast.operators.sketches import estimate_assortment_counts
from shelfcast.queries import accuracy, demand
from shelfcast.queries.definitions import load_definition
from shelfcast.schema import DAY_KEYS, SERIES_KEYS
from tests.builders import day, index_by_key, make_panel, series
from tests.compare import assert_same_rows, connect_duckdb
from tests.demo import generate_sales


def fetch_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_quantiles_within_rank_error(
    estimates_df, groups: list[tuple], levels: list[float]
) -> None:
    values_by_key = {group[:-1]: sorted(group[-1]) for group in groups}
    rows = estimates_df.collect()
    assert {row[:-4]: row.n for row in rows} == {
        key: len(values) for key, values in values_by_key.items()
    }
    for row in rows:
        values = values_by_key[row[:-4]]
        for level, estimate in zip(levels, row[-3:]):
            assert estimate in values
            assert bisect_left(values, estimate) <= (level + 0.005) * row.n + 1
            assert bisect_right(values, estimate) >= (level - 0.005) * row.n - 1


def test_demand_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact_sql = f"SELECT sku_id, list(sales) FROM ({load_definition('panel')}) WHERE sales IS NOT NULL GROUP BY ALL"
    assert_quantiles_within_rank_error(
        demand.approx_demand_quantiles(spark, data_dir),
        fetch_rows(data_dir, exact_sql),
        [0.5, 10 / 11, 0.99],
    )


def test_error_quantiles_are_within_rank_tolerance(spark, odd_data_dir):
    pairs_sql = load_definition("forecast_pairs")
    exact_rows = fetch_rows(
        odd_data_dir,
        f"SELECT store_id, lead_days, list(error) FROM ({pairs_sql}) GROUP BY ALL",
    )
    assert_quantiles_within_rank_error(
        accuracy.approx_error_quantiles(spark, odd_data_dir),
        exact_rows,
        [0.05, 0.5, 0.95],
    )


def test_small_assortments_are_counted_exactly(spark, odd_data_dir):
    exact_sql = """
        SELECT date_trunc('month', date)::DATE AS month, coalesce(store_id, ''),
               count(*), count(DISTINCT sku_id), count(DISTINCT (store_id, sku_id))
        FROM daily_sales
        WHERE store_id <> '' AND sku_id <> '' AND date IS NOT NULL
        GROUP BY month, ROLLUP (store_id)
    """
    assert_same_rows(
        demand.approx_assortment_counts(spark, odd_data_dir),
        fetch_rows(odd_data_dir, exact_sql),
    )


def test_large_assortment_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    sales_df = spark.range(90_000, numPartitions=1).select(
        lit(day(1)).alias("date"),
        expr("string(id % 2) AS store_id"),
        expr("string(id div 2) AS sku_id"),
    )
    counts_df = estimate_assortment_counts(sales_df).drop("n_rows")
    chain_total = index_by_key(counts_df, "store_id")[""]
    assert (chain_total.n_skus, chain_total.n_series) == pytest.approx(
        (45_000, 90_000), rel=0.05
    )
    assert_same_rows(
        estimate_assortment_counts(sales_df.union(sales_df).repartition(3)).drop(
            "n_rows"
        ),
        counts_df,
    )


def test_profile_requires_four_rows_per_weekday_and_nonzero_sales(spark):
    week = [-7, 1, 2, 3, 4, 5, 6]
    panel_df = make_panel(
        spark,
        series(week * 4),
        series((week * 4)[:-1], sku_id="short"),
        series([0] * 28, sku_id="idle"),
    )
    profile = [sales / 3 for sales in (1, 2, 3, 4, 5, 6, 0)]
    assert_same_rows(
        cluster_profiles(compute_weekday_profiles(panel_df)), [("s", "k", *profile, 0)]
    )


def test_clusters_are_compact_and_assign_series_to_nearest_centroid(spark, data_dir):
    clustered_pdf = demand.cluster_weekday_profiles(spark, data_dir).toPandas()
    points = clustered_pdf[list(PROFILE_COLUMNS)].to_numpy()
    labels = clustered_pdf.cluster_id.to_numpy()
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (
        np.square(points - centroids[labels]).sum()
        <= 0.6 * np.square(points - points.mean(axis=0)).sum()
    )


def test_empty_input_returns_no_clusters(spark, empty_data_dir):
    assert (
        demand.cluster_weekday_profiles(spark, empty_data_dir)
        .select("cluster_id")
        .collect()
        == []
    )


def test_synthetic_sales_have_expected_shape_and_promo_effects(spark):
    sales_pdf = generate_sales(spark, n_days=540).toPandas()
    assert len(sales_pdf.drop_duplicates(list(DAY_KEYS))) == len(sales_pdf) == 8100
    assert (sales_pdf.date.min(), sales_pdf.date.max()) == (day(1), day(540))
    assert (sales_pdf.on_promo.mean(), sales_pdf.holiday.mean()) == pytest.approx(
        (0.12, 0.06), abs=0.015
    )
    assert (sales_pdf.sales == sales_pdf.sales.round().clip(lower=0)).all()
    means_pdf = (
        sales_pdf[sales_pdf.holiday == 0]
        .groupby(["on_promo", *SERIES_KEYS])[["sales", "price"]]
        .mean()
    )
    assert list((means_pdf.loc[1] / means_pdf.loc[0]).mean()) == pytest.approx(
        [1.25, 0.9], abs=0.02
    )


def test_synthetic_sales_depend_only_on_keys_and_seed(spark):
    small_df = generate_sales(spark, 20, 1, 2)
    large_df = generate_sales(spark, 30, 2, 3)
    assert small_df.exceptAll(large_df).isEmpty()
    assert not generate_sales(spark, 20, 1, 2, seed=8).exceptAll(large_df).isEmpty()
