"""Tests for reading and writing CSV files. The malformed files are synthetic test data."""

from __future__ import annotations

import csv
import os
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from shelfcast.operators.panel import build_panel
from shelfcast.session import default_settings
from shelfcast.sources.csv_files import (
    CsvExport,
    Publication,
    read_csv_lines,
    read_sales_csv,
)
from shelfcast.sources.tables import read_table
from tests.builders import column, index_by_key, make_panel, make_sale, table
from tests.odd_tables import EDGE_CASE_KEYS

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "2000",
    "spark.sql.files.openCostInBytes": "0",
}


def write_files(parent: Path, files: dict[str, str]) -> str:
    csv_dir = parent / "files"
    csv_dir.mkdir()
    for mtime_offset, (name, text) in enumerate(files.items()):
        (csv_dir / name).write_bytes(text.encode())
        os.utime(csv_dir / name, (1e9 + mtime_offset, 1e9 + mtime_offset))
    return str(csv_dir)


def test_parses_each_file_with_its_own_header(spark, tmp_path):
    files = {
        "a b+[1].csv": "\ufeffdate,store_id,sku_id,sales,on_promo,price\r\n2023-01-01,1,007,5,1.0,2.5\r\n",
        "b.csv": 'price,note,sku_id,store_id,sales,date\n3,"x, y",7,1,NA,2023-01-01\n',
    }
    rows = index_by_key(read_sales_csv(spark, write_files(tmp_path, files)), "sku_id")
    assert [
        (row.sales, row.price, row.on_promo, row.extras)
        for row in (rows["007"], rows["7"])
    ] == [
        (5, 2.5, 1, {"note": None}),
        (None, 3, None, {"note": "x, y"}),
    ]


def test_deduplication_keeps_latest_record_across_files_and_splits(spark, tmp_path):
    lines = [f"2023-01-01,s,k,{sales}\n" for sales in range(1, 1001)]
    header = "date,store_id,sku_id,sales\n"
    csv_dir = write_files(
        tmp_path,
        {
            "b.csv": header + "".join(lines[700:]),
            "a.csv": header + "".join(lines[:700]),
        },
    )
    with default_settings(spark, SMALL_SPLITS_CONF):
        history_df = read_sales_csv(spark, csv_dir)
    assert (
        column(history_df, "sales", "record_id")
        == column(history_df, "record_id", "record_id")
        == list(range(1, 1001))
    )
    assert column(build_panel(history_df), "sales") == [1000]


def test_error_identifies_missing_column_or_unparseable_value(spark, tmp_path):
    files = {
        "short.csv": "date,store_id,sales\n",
        "word.csv": "date,store_id,sku_id,sales\n2023-01-01,s,k,twelve\n",
    }
    csv_dir = write_files(tmp_path, files)
    with pytest.raises(ValueError, match="short.csv lacks required column.*sku_id"):
        read_sales_csv(spark, csv_dir)
    with pytest.raises(PySparkException, match="unreadable sales: twelve"):
        read_sales_csv(spark, f"{csv_dir}/word.csv")


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("2024,s,k,1,0,1", "date: 2024"),
        ("2024-03-05 junk,s,k,1,0,1", "date: 2024-03-05 junk"),
        ("2024-03-05,s,k,1,0.9,1", "on_promo: 0.9"),
        ("2024-03-05,s,k,1,0,", "record_id"),
    ],
)
def test_rejects_malformed_values_instead_of_coercing(spark, tmp_path, line, complaint):
    csv_dir = write_files(
        tmp_path, {"a.csv": f"date,store_id,sku_id,sales,on_promo,record_id\n{line}\n"}
    )
    with pytest.raises(PySparkException, match=f"unreadable {complaint}"):
        read_sales_csv(spark, csv_dir)


def test_explicit_record_ids_set_precedence_and_must_be_in_every_file(spark, tmp_path):
    csv_with_ids = "date,store_id,sku_id,sales,on_promo,record_id\n2023-01-01,s,k,5,2,9\n2023-01-01,s,k,999,0,1\n"
    csv_dir = write_files(
        tmp_path,
        {
            "a.csv": csv_with_ids,
            "b.csv": "date,store_id,sku_id,sales\n2023-01-01,t,k,1\n",
        },
    )
    assert build_panel(read_sales_csv(spark, f"{csv_dir}/a.csv")).select(
        "sales", "on_promo"
    ).collect() == [(5, 2)]
    with pytest.raises(ValueError, match="b.csv lacks required column.*record_id"):
        read_sales_csv(spark, csv_dir)


@pytest.mark.parametrize("multiline", [False, True])
def test_validates_field_count_against_each_file_header(spark, tmp_path, multiline):
    header = "date,store_id,sku_id,sales"
    files = {"a1.csv": f'{header}\n2023-01-01,s,"k,l",1\n2023-01-02,s,k,\n'}
    files |= {
        "a2.csv": f"{header},price\n2023-01-03,s,k,3,\n",
        "b.csv": f"{header}\n2023-01-04,s,k,4,5\n",
    }
    csv_dir = write_files(tmp_path, files)
    assert column(read_sales_csv(spark, f"{csv_dir}/a*.csv", multiline), "sales") == [
        1,
        None,
        3,
    ]
    with pytest.raises(PySparkException, match="fields of its header.*b.csv"):
        read_sales_csv(spark, csv_dir, multiline)


def test_external_readers_see_only_latest_committed_publication(spark, out):
    def read_published_lines(name: str) -> list[str]:
        current_dir = Path(out, Path(out, "CURRENT").read_text(), name)
        return [
            line
            for file in current_dir.glob("*.csv")
            for line in file.read_text().splitlines()
        ]

    def make_df(value: int):
        return spark.range(value, value + 1, numPartitions=1)

    Publication(spark, out).publish({"a": make_df(0), "b": make_df(0)})
    first_version_dir = Path(out, Path(out, "CURRENT").read_text())
    publisher = Publication(spark, out)
    for version in range(1, 5):
        publisher.publish({"a": make_df(version), "b": make_df(-version)})
    with pytest.raises(PySparkException, match="stopped"):
        publisher.publish(
            {
                "a": make_df(9),
                "b": make_df(9).select(raise_error("stopped").cast("int")),
            }
        )
    assert (read_published_lines("a"), read_published_lines("b")) == (
        ["id", "4"],
        ["id", "-4"],
    )
    assert (
        len(publisher.leftovers()) == 2
        and str(first_version_dir) in publisher.leftovers()
    )


def test_export_round_trip_is_lossless(spark, out):
    values = [1 / 3, -1e-300, 1e300, None]
    keys = [*EDGE_CASE_KEYS, "", '"', '"\0,', None]
    rows = [
        make_sale(1, value, sku_id=key, holiday=None)
        for key in keys
        for value in values
    ]
    source_df = make_panel(spark, rows)
    assert Counter(CsvExport(spark, out).write(source_df).read().collect()) == Counter(
        source_df.collect()
    )


def test_export_replaces_previous_version_and_preserves_schema_when_empty(spark, out):
    df = table(spark, "number int, name string", [(1, "a"), (2, "b")])
    CsvExport(spark, out).write(df)
    assert CsvExport(spark, out).write(df.filter("number = 2")).read().collect() == [
        (2, "b")
    ]
    empty_export = CsvExport(spark, out).write(df.limit(0))
    assert (
        empty_export.read().collect() == [] and empty_export.read().dtypes == df.dtypes
    )
    current_dir = Path(out, Path(out, "CURRENT").read_text())
    assert [file.read_text() for file in current_dir.glob("*.csv")] == ["number,name\n"]


def test_file_listing_uses_fewer_tasks_than_directories(spark, tmp_path):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    n_dirs = 4 * sc.defaultParallelism + 40
    for batch_id in range(n_dirs):
        (tmp_path / f"batch={batch_id}").mkdir()
        (tmp_path / f"batch={batch_id}" / "sales.csv").write_text(
            "date,store_id,sku_id,sales\n2024-01-01,s,k,1\n"
        )
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        assert read_csv_lines(spark, str(tmp_path)).count() == 2 * n_dirs
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("listing"))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < n_dirs
