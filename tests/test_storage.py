"""Tests for partitioned table storage and scratch folders."""

from __future__ import annotations

import random
import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from shelfcast.schema import DAY_KEYS
from shelfcast.session import (
    CHECKPOINT_SETTING,
    default_settings,
    create_scratch_folder,
    scratch_scope,
)
from shelfcast.sources import stored
from shelfcast.sources.stored import PartitionedTable, month_layout
from tests.builders import column, day, make_panel, make_sale, series, table
from tests.compare import assert_same_rows

KEY_VALUE_SCHEMA = "key int, value string"


def test_upsert_replaces_and_deletes_all_rows_for_a_key(spark, out):
    target = PartitionedTable(spark, out, ["key"]).replace(
        table(spark, KEY_VALUE_SCHEMA, [(1, "a"), (1, "b"), (2, "c"), (3, "d")])
    )
    snapshot = target.read()
    target.upsert(
        table(spark, KEY_VALUE_SCHEMA, [(1, "x"), (4, "y")]),
        removed=table(spark, KEY_VALUE_SCHEMA, [(1, ""), (2, ""), (9, "")]),
    )
    assert_same_rows(target.read(), [(1, "x"), (3, "d"), (4, "y")])
    assert_same_rows(target.last_written(), [(1, "x"), (4, "y")])
    assert_same_rows(
        target.read_matching(
            table(spark, KEY_VALUE_SCHEMA, [(1, ""), (2, "")]), ["key"]
        ),
        [(1, "x")],
    )
    assert snapshot.count() == 4


@pytest.mark.parametrize("base_rows", [3, 20_000])
def test_table_matches_reference_dict_after_upserts_and_compactions(
    spark, out, monkeypatch, base_rows
):
    monkeypatch.setattr(stored, "MAX_CHANGE_FOLDERS", 2)
    rng = random.Random(1)
    expected = {key: str(rng.random()) for key in range(base_rows)}
    target = PartitionedTable(spark, out, ["key"]).replace(
        table(spark, KEY_VALUE_SCHEMA, expected.items())
    )
    for step in range(7):
        changes = {rng.randrange(6): rng.choice([str(step), None]) for _ in range(3)}
        target.upsert(
            table(spark, KEY_VALUE_SCHEMA, changes.items()),
            removed=col("value").isNull(),
        )
        expected |= changes
    assert dict(target.read().collect()) == {
        key: value for key, value in expected.items() if value
    }
    assert len(target.current().folders) <= 3
    active_folders = {Path(file).parent.name for file in target.read().inputFiles()}
    assert target.superseded_folders() and not active_folders & {
        Path(path).name for path in target.superseded_folders()
    }


def test_upsert_touches_only_affected_partitions(spark, out, capsys):
    def get_month_partitions(df) -> set[str]:
        return {re.search(r"_part=(\d+)", file)[1] for file in df.inputFiles()}

    target = PartitionedTable(spark, out, DAY_KEYS, month_layout()).replace(
        make_panel(spark, series(range(90)))
    )
    updates = make_panel(spark, [make_sale(40, -1)])
    assert (
        get_month_partitions(target.read_matching(updates, DAY_KEYS))
        == get_month_partitions(target.upsert(updates).last_written())
        == {"202302"}
    )
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "9999",
    }
    with default_settings(spark, large_table_conf):
        target.read().explain()
    unshuffled_plan, _, shuffled_plan = capsys.readouterr().out.partition(
        "SortMergeJoin"
    )
    assert "Exchange" not in unshuffled_plan and set(
        re.findall(r"_part=(\d+)", shuffled_plan)
    ) == {"202302"}

    base_folder = target.current().folders[0]
    assert get_month_partitions(target.compact().last_written()) == {"202302"}
    assert [
        folders == [base_folder]
        for _, folders in sorted(target.current().partitions.items())
    ] == [True, False, True]
    assert column(target.read(), "sales") == [*range(39), -1, *range(40, 90)]


def test_month_partitioned_table_matches_reference_dict_after_each_upsert(
    spark, out, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_CHANGE_FOLDERS", 2)
    rng, expected = random.Random(2), {}
    target = PartitionedTable(spark, out, ["date"], month_layout()).replace(
        table(spark, "date date, value int", [])
    )
    for step in range(1, 9):
        changes = {
            day(rng.choice([1, 2, 40, 41, 70])): rng.choice([step, None])
            for _ in range(3)
        }
        target.upsert(
            table(spark, "date date, value int", changes.items()),
            removed=col("value").isNull(),
        )
        expected |= changes
        assert_same_rows(
            target.read(), [(date, value) for date, value in expected.items() if value]
        )


def test_failed_write_leaves_table_unchanged(spark, out):
    target = PartitionedTable(spark, out, ["key"]).replace(
        table(spark, KEY_VALUE_SCHEMA, [(1, "a")])
    )
    failing_df = spark.range(8).selectExpr(
        "int(id) AS key", "if(id = 7, raise_error('stopped'), 'b') AS value"
    )
    for write in (target.replace, target.upsert):
        with pytest.raises(PySparkException, match="stopped"):
            write(failing_df)
        assert target.read().collect() == [(1, "a")]
    assert target.upsert(
        table(spark, KEY_VALUE_SCHEMA, [(1, "c")])
    ).read().collect() == [(1, "c")]


def test_reading_uncommitted_table_raises(spark, out):
    with pytest.raises(FileNotFoundError):
        PartitionedTable(spark, out).read()


def test_scratch_scope_deletes_only_folders_created_inside_it(spark):
    unscoped_folder = Path(urlparse(create_scratch_folder(spark, "outside")).path)
    with scratch_scope():
        scoped_folder = Path(urlparse(create_scratch_folder(spark, "inside")).path)
        assert scoped_folder.is_dir()
    assert unscoped_folder.is_dir() and not scoped_folder.exists()
    if checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None):
        assert unscoped_folder.parent == Path(urlparse(checkpoint_dir).path)


def test_create_scratch_folder_raises_on_cluster_without_checkpoint_dir(
    spark, monkeypatch
):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(spark, "anything")
