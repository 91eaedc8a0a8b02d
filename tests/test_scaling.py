"""Tests for physical plan properties that let jobs scale to large or skewed tables."""

from __future__ import annotations

import re
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from shelfcast import session
from shelfcast.files import estimate_input_bytes
from shelfcast.operators import relational
from shelfcast.operators.dataset import scale_features, training_rows
from shelfcast.operators.forecasting import append_future_frame, forecast_histories
from shelfcast.operators.models import supplied_split_count
from shelfcast.operators.panel import (
    build_panel,
    deduplicate_with_counts,
    get_rejected_rows,
)
from shelfcast.operators.relational import (
    prepare_for_skew_join,
    as_of_join,
    prefilter_by_keys,
    with_prefix_sum,
)
from shelfcast.operators.training import train_models, train_with_histories
from shelfcast.operators.uploads import validate_lines, explode_lines
from shelfcast.operators.volatility import attach_sigma, latest_sigma
from shelfcast.plans.daily import model_plan, run_daily_plan
from shelfcast.plans.updates import store_features
from shelfcast.queries import accuracy, orders
from shelfcast.session import default_settings, materialize, repartition_for_compute
from shelfcast.sources.csv_files import CsvExport
from shelfcast.sources.tables import read_current_models, read_panel, read_table
from tests.builders import (
    MODELS_SCHEMA,
    FAST_SETTINGS,
    column,
    day,
    make_model,
    make_stump,
    table,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "job",
    [latest_sigma, train_models, lambda panel: scale_features(training_rows(panel))],
)
def test_deduplication_aggregates_map_side_and_series_jobs_add_one_shuffle(
    spark, data_dir, plan_of, job
):
    plan = plan_of(job(read_panel(spark, data_dir)))
    assert count_shuffles(plan) == 2 and plan.index("partial_max_by") < plan.index(
        "hashpartitioning"
    )


@pytest.mark.parametrize(
    "job", [model_plan, lambda panel, _: train_with_histories(panel, FAST_SETTINGS)]
)
def test_steps_sharing_histories_scan_sales_once(spark, small_data_dir, capsys, job):
    result = job(
        read_panel(spark, small_data_dir), read_current_models(spark, small_data_dir)
    )
    result.collect()
    result.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[record_id", final_plan)) == 1


@pytest.mark.parametrize(
    "query",
    [
        orders.orders_from_forecast_errors,
        orders.realized_order_costs,
        accuracy.forecast_interval_coverage,
    ],
)
def test_forecast_evaluation_scans_sales_and_forecasts_once(
    spark, small_data_dir, plan_of, query
):
    assert (
        len(
            re.findall(
                r"^\(\d+\) Scan parquet",
                plan_of(query(spark, small_data_dir)),
                re.MULTILINE,
            )
        )
        == 2
    )


def test_daily_run_reads_panel_once(spark, small_data_dir, out):
    rows_read = spark.sparkContext.accumulator(0)
    panel = read_panel(spark, small_data_dir)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    run_daily_plan(
        panel.mapInArrow(count_rows, panel.schema),
        read_current_models(spark, small_data_dir),
        out,
        "today",
    )
    assert rows_read.value == panel.count()


def test_compute_partition_count_depends_on_input_size_and_user_config(
    spark, data_dir, plan_of, monkeypatch
):
    def get_partition_count(panel) -> int:
        return int(
            re.search(
                r"(\d+)\), REPARTITION_BY_NUM", plan_of(repartition_for_compute(panel))
            )[1]
        )

    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.shuffle.partitions", 2000)
    assert get_partition_count(read_panel(isolated_spark, data_dir)) == 2000
    monkeypatch.setattr(session, "HEAVY_TASK_BYTES", 10_000)
    assert 50 < get_partition_count(read_panel(spark, data_dir)) < 200


def test_features_and_holdout_split_share_one_sort(spark, data_dir, plan_of):
    assert (
        len(
            re.findall(
                r"\) Sort\b", plan_of(training_rows(read_panel(spark, data_dir)))
            )
        )
        == 1
    )


def test_skewed_series_uses_skew_join_when_sigma_cannot_be_broadcast(
    spark, demo_panel, plan_of
):
    forecasts = spark.range(200_000).selectExpr(
        "'1' store_id", "string(if(id % 2 = 0, 1, id % 999)) sku_id", "id"
    )
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with default_settings(spark, large_table_conf):
        joined = attach_sigma(
            forecasts, prepare_for_skew_join(latest_sigma(demo_panel))
        )
        assert len(joined.toArrow()) == 200_000 and "skew=true" in plan_of(joined)


def test_sigma_prunes_demand_driver_columns(spark, data_dir, plan_of):
    (read_schema,) = re.findall(
        r"ReadSchema: (.*)", plan_of(latest_sigma(read_panel(spark, data_dir)))
    )
    assert "sales" in read_schema and "price" not in read_schema


def test_preview_pushes_down_series_filter(spark, data_dir, plan_of):
    plan = plan_of(orders.preview_recommendations(spark, data_dir))
    assert re.search(r"PushedFilters: .*(In|EqualTo)\(sku_id,\s*[^)\s]", plan)


def test_per_store_ranking_applies_partial_limit_before_shuffle(
    spark, data_dir, plan_of
):
    assert "row_number(), 5, Partial" in plan_of(
        accuracy.worst_series_per_store(spark, data_dir)
    )


def test_upload_validation_and_forecasting_from_new_models_do_not_shuffle(
    spark, data_dir, demo_panel, plan_of
):
    assert (
        count_shuffles(
            plan_of(
                validate_lines(
                    explode_lines(read_table(spark, data_dir, "sales_uploads"))
                )
            )
        )
        == 0
    )
    models = materialize(train_with_histories(demo_panel, FAST_SETTINGS), "models")
    assert count_shuffles(plan_of(forecast_histories(models))) == 0


def test_prefix_sum_accumulates_across_range_partitions(spark, plan_of):
    df = spark.range(300).withColumn("is_hot", col("id") >= 20)
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        overall = with_prefix_sum(df, "before", col("id"), ["id"])
        grouped = with_prefix_sum(df, "before", lit(1), ["id"], within=["is_hot"])
    assert column(overall, "before", "id") == list(accumulate(range(299), initial=0))
    assert column(grouped, "before", "id") == [*range(20), *range(280)]
    assert "SinglePartition" not in plan_of(overall)


def test_as_of_join_matches_latest_entry_on_or_before_date(spark):
    df = table(
        spark,
        "key string, date date",
        [("a", day(day_number)) for day_number in (1, 2, 4, 5, 5, 9)],
    )
    entries = [("a", day(2), 1), ("a", day(5), None), ("b", day(1), 3)]
    timeline = table(spark, "key string, since date, value int", entries)
    assert column(as_of_join(df, timeline, ["key"], "date", "since"), "value") == [
        None,
        1,
        1,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(("chosen", "expected"), [(None, str(16 << 20)), ("1g", "1g")])
def test_read_panel_caps_input_partition_size_unless_user_configured(
    spark, small_data_dir, chosen, expected
):
    isolated_spark = spark.newSession()
    conf_key = "spark.sql.files.maxPartitionBytes"
    if chosen:
        isolated_spark.conf.set(conf_key, chosen)
    read_panel(isolated_spark, small_data_dir)
    assert isolated_spark.conf.get(conf_key) == expected


def test_bitmap_prefilter_keeps_all_matches_with_few_false_positives(spark):
    candidate_ids = set(
        column(
            prefilter_by_keys(spark.range(50_000), spark.range(0, 50_000, 100), ["id"]),
            "id",
            "id",
        )
    )
    assert candidate_ids >= set(range(0, 50_000, 100)) and len(candidate_ids) < 510


@pytest.mark.parametrize("n_words", [1, 1000])
def test_delivery_counts_are_exact_even_when_bitmap_is_saturated(
    spark, monkeypatch, n_words
):
    monkeypatch.setattr(relational, "_BITMAP_WORDS", n_words)
    deliveries = [[0], [0, 0], [0, 1], [0, 0, 1, 2]] * 100
    rows = [
        (day(n), "s", "k", 3 * n + version)
        for n, versions in enumerate(deliveries)
        for version in versions
    ]
    null_key_rows = [(None, "s", None, 9998), (None, "s", None, 9999)]
    history = table(
        spark,
        "date date, store_id string, sku_id string, record_id long",
        rows + null_key_rows,
    )
    deduplicated = deduplicate_with_counts(history)
    assert column(deduplicated, "n_versions", "record_id") == [1, 1, 2, 3] * 100 + [2]
    assert column(deduplicated, "n_deliveries", "record_id") == [1, 2, 2, 4] * 100 + [2]
    assert (
        column(get_rejected_rows(history, deduplicated), "reason", "record_id")
        == ["superseded"] * 400 + ["missing_key"] * 2
    )


@pytest.mark.parametrize("train", [train_models, train_with_histories])
def test_training_uses_more_partitions_than_compute_default(
    spark, data_dir, plan_of, monkeypatch, train
):
    def get_partition_counts(df) -> set[int]:
        return set(map(int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan_of(df))))

    monkeypatch.setattr(session, "HEAVY_TASK_BYTES", 10_000)
    panel = read_panel(spark.newSession(), data_dir)
    (default_partitions,), (training_partitions,) = get_partition_counts(
        repartition_for_compute(panel)
    ), get_partition_counts(train(panel))
    assert training_partitions > 3 * default_partitions


def test_deduplication_parallelism_scales_with_history_under_fixed_cluster_config(
    spark, tmp_path, plan_of, monkeypatch
):
    monkeypatch.setattr(session, "HEAVY_TASK_BYTES", 10_000)
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    isolated_spark.conf.set("spark.sql.files.openCostInBytes", "1")
    for n_rows in (50_000, 200_000):
        columns = (
            "date'2023-01-01' date",
            "'s' store_id",
            "string(id) sku_id",
            "double(id) sales",
            "id record_id",
        )
        isolated_spark.range(n_rows, numPartitions=1).selectExpr(
            *columns
        ).write.parquet(str(tmp_path / str(n_rows)))
        history = isolated_spark.read.parquet(str(tmp_path / str(n_rows)))
        n_reducers = int(
            re.search(r"(\d+)\), ENSURE_REQUIREMENTS", plan_of(build_panel(history)))[1]
        )
        assert (
            min(n_reducers, history.rdd.getNumPartitions())
            >= estimate_input_bytes(history) / 10_000
        )


def test_user_configured_partition_counts_are_preserved(spark, data_dir, monkeypatch):
    monkeypatch.setattr(session, "HEAVY_TASK_BYTES", 10_000)
    user_conf = {
        "spark.sql.files.maxPartitionBytes": "128m",
        "spark.sql.files.minPartitionNum": "2",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "3",
    }
    isolated_spark = spark.newSession()
    with default_settings(isolated_spark, user_conf):
        read_panel(isolated_spark, data_dir)
        assert {
            conf_key: isolated_spark.conf.get(conf_key) for conf_key in user_conf
        } == user_conf


def test_supplied_splits_are_counted_in_one_pass_over_nodes(spark, plan_of):
    trees = [make_stump(feature, 0, 1, 2) for feature in (0, 1, 2, 2)]
    model_rows = [
        make_model(["dow", "sales_lag_364", "promo_last14"], *trees),
        make_model(["dow"], trees[0]),
        make_model(["promo_last14"]),
    ]
    counts = materialize(table(spark, MODELS_SCHEMA, model_rows), "models").select(
        supplied_split_count().alias("n")
    )
    assert column(counts, "n", "n") == [0, 0, 3] and not re.search(
        r"lambdafunction\(.*flatten", plan_of(counts)
    )


def test_export_file_listing_does_not_launch_one_task_per_subfolder(spark, out):
    sc = spark.sparkContext
    n_folders = 40 + 4 * sc.defaultParallelism
    tracker = sc.statusTracker()
    export = CsvExport(spark, out).write(
        spark.range(n_folders).withColumn("sales", lit(1)), partition_by=["id"]
    )
    sc.setLocalProperty("spark.jobGroup.id", out)
    try:
        df = export.read()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert column(df, "id", "id") == list(range(n_folders))
    (listing_stage_id,) = (
        stage_id
        for job_id in tracker.getJobIdsForGroup(out)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    assert tracker.getStageInfo(listing_stage_id).numTasks == 4 * sc.defaultParallelism


def write_synthetic_history(spark, path: str):
    """Write a synthetic history of 400 series with 100 days each to Parquet and read it back."""
    keys = (
        "date'2023-01-01' + int(id % 100) date",
        "'s' store_id",
        "string(id div 100) sku_id",
    )
    values = "rand(1) sales", "rand(2) price", "id record_id"
    spark.range(40_000, numPartitions=1).selectExpr(*keys, *values).write.parquet(path)
    return spark.read.parquet(path)


def test_partition_coalescing_keeps_rows_per_task_bounded(spark, out, monkeypatch):
    isolated_spark = spark.newSession()
    # Simulate a large table, where the core count does not limit partition coalescing.
    isolated_spark.conf.set(
        "spark.sql.adaptive.coalescePartitions.parallelismFirst", "false"
    )
    isolated_spark.conf.set(
        "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
    )
    history = write_synthetic_history(isolated_spark, out)
    monkeypatch.setattr(
        session, "HEAVY_TASK_BYTES", estimate_input_bytes(history) // 10
    )
    result = (
        append_future_frame(build_panel(history))
        .withColumn("task", spark_partition_id())
        .toArrow()
    )
    assert (
        len(result) == 400 * 114
        and max(Counter(result["task"].to_pylist()).values()) < 10_000
    )


def test_user_configured_advisory_partition_size_is_preserved(spark, out, monkeypatch):
    monkeypatch.setattr(session, "HEAVY_TASK_BYTES", 10_000)
    isolated_spark = spark.newSession()
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    isolated_spark.conf.set(conf_key, "1g")
    build_panel(write_synthetic_history(isolated_spark, out))
    assert isolated_spark.conf.get(conf_key) == "1g"


def test_feature_write_parallelism_scales_with_history(spark, out, monkeypatch):
    history = write_synthetic_history(spark, f"{out}/history")
    parallelism = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        session, "HEAVY_TASK_BYTES", estimate_input_bytes(history) // parallelism
    )
    features = store_features(history.drop("record_id"), f"{out}/features").read()
    # All series belong to the same store, so each task writes one file.
    assert features.count() == 40_000 and len(features.inputFiles()) > 1.5 * parallelism
