"""Tests for streaming jobs, restarting after each micro-batch and replaying it to check idempotency."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from shelfcast.operators.orders import ORDER_QTY_COLUMN
from shelfcast.session import default_settings
from shelfcast.streaming.feed import (
    start_feed_delays,
    start_next_day_features,
    start_weekly_totals,
)
from shelfcast.streaming.forecasts import (
    start_error_tracking,
    start_order_recommendations,
)
from shelfcast.streaming.runner import replay_as_stream, start_foreach_batch
from shelfcast.streaming.sales import (
    start_folder_ingest,
    start_panel_merge,
    start_upload_ingest,
)
from tests.builders import (
    FORECASTS_SCHEMA,
    HISTORY_SCHEMA,
    UPDATES_SCHEMA,
    column,
    day,
    make_panel,
    make_sale,
    series,
    table,
)
from tests.compare import assert_same_rows


class FileStreamSource:
    """A Parquet-backed streaming source that tests append batches to."""

    def __init__(self, spark, folder: Path, schema: str) -> None:
        folder.mkdir()
        self._folder, self._schema = str(folder), schema
        self.stream = spark.readStream.schema(schema).parquet(self._folder)

    def deliver(self, *rows) -> None:
        table(self.stream.sparkSession, self._schema, rows).write.mode(
            "append"
        ).parquet(self._folder)


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda schema, name="inbox": FileStreamSource(spark, tmp_path / name, schema)


def delete_last_checkpoint_commit(output_path: str) -> None:
    """Simulate a crash after the last batch was written but before it was committed to the checkpoint."""
    for commits_dir in Path(output_path).rglob("commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
        for file in (last_commit, commits_dir / f".{last_commit.name}.crc"):
            file.unlink(missing_ok=True)


def test_late_upload_does_not_overwrite_newer_rows_and_bad_input_is_quarantined_once(
    inbox, out
):
    uploads = inbox("upload_id bigint, content string")
    # The malformed line and file are synthetic.
    uploads.deliver(
        (2, "date,store_id,sku_id,sales\n2023-01-01,s,k,1\n2023-01-01,s,k,2\nnonsense")
    )
    for job in start_upload_ingest(uploads.stream, out):
        job.result()
    delete_last_checkpoint_commit(out)
    uploads.deliver(
        (1, "date,store_id,sku_id,sales,price\n2023-01-01,s,k,8,9\n2023-01-02,s,k,8,9"),
        (3, None),
    )
    sales, quarantine = (
        job.result() for job in start_upload_ingest(uploads.stream, out)
    )
    assert_same_rows(
        sales.select("date", "sales", "price"),
        [(day(1), 2.0, None), (day(2), 8.0, 9.0)],
    )
    assert_same_rows(
        quarantine, [(2, 4, "field_count", "nonsense"), (3, 1, "header", "")]
    )


def test_folder_ingest_keeps_record_from_latest_file(spark, tmp_path, out):
    folder = tmp_path / "files"
    folder.mkdir()
    for name, sales in (("b.csv", 1), ("a.csv", 2)):
        (folder / name).write_text(
            f"\ufeffsales,date,store_id,sku_id\r\n{sales},2023-01-01,s,k\r\n",
            encoding="utf-8",
        )
        ingested, quarantine = (
            job.result() for job in start_folder_ingest(spark, str(folder), out)
        )
        assert (
            ingested.select("sales", "line_no").collect() == [(sales, 2)]
            and quarantine.isEmpty()
        )


def test_folder_ingest_reads_in_splits_and_processes_each_file_exactly_once(
    spark, tmp_path, out
):
    folder = tmp_path / "new files"
    folder.mkdir()
    lines = [
        "date,store_id,sku_id,sales",
        *(f"2023-01-01,s,k,{line_no}" for line_no in range(2, 400)),
    ]
    # The malformed line and invalid files are synthetic.
    for name, text in {
        "large.csv": "\n".join([*lines, "nonsense"]),
        "empty.csv": "",
        "_north.csv": lines[0],
    }.items():
        (folder / name).write_text(text)
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        start_folder_ingest(spark, str(folder), out)[0].result()
    delete_last_checkpoint_commit(out)
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        sales, quarantine = start_folder_ingest(spark, str(folder), out)
        assert sales.result().select("sales", "line_no").collect() == [(399, 399)]
    assert sales.query.lastProgress.numInputRows == 400
    rejected = [
        (400, "field_count", "nonsense"),
        (1, "header", ""),
        (1, "file_name", None),
    ]
    assert_same_rows(quarantine.result().drop("upload_id"), rejected)


def test_stale_update_does_not_restore_withdrawn_row(spark, inbox, out):
    updates = inbox(UPDATES_SCHEMA)
    panel = make_panel(spark, series([1, 2]))
    updates.deliver(
        make_sale(1, None, update_id=5, withdrawn=True), make_sale(3, 30, update_id=6)
    )
    start_panel_merge(panel, updates.stream, out).result()
    delete_last_checkpoint_commit(out)
    updates.deliver(
        make_sale(1, 10, update_id=4), make_sale(3, None, update_id=3, withdrawn=True)
    )
    merged = start_panel_merge(panel, updates.stream, out).result()
    assert_same_rows(
        merged.select("date", "sales", "update_id"),
        [(day(2), 2.0, None), (day(3), 30.0, 6)],
    )


def test_weekly_totals_exclude_superseded_values(inbox, out):
    records = inbox(HISTORY_SCHEMA)
    records.deliver(
        make_sale(2, 1e30, record_id=1),
        make_sale(3, 0.5, record_id=5),
        make_sale(4, 1, sku_id="other", record_id=6),
    )
    start_weekly_totals(records.stream, out).result()
    delete_last_checkpoint_commit(out)
    records.deliver(
        make_sale(2, None, record_id=7),
        make_sale(3, 99, record_id=4),
        make_sale(1, None, record_id=8),
    )
    totals = start_weekly_totals(records.stream, out).result()
    assert sorted(totals.collect()) == [
        ("s", day(-5), 1, 0, 0),
        ("s", day(2), 3, 1.5, 3),
    ]


def test_late_records_and_corrections_update_next_day_features(inbox, out):
    records = inbox(HISTORY_SCHEMA)
    records.deliver(
        *(
            make_sale(day_number, day_number, record_id=100 + day_number)
            for day_number in range(1, 41)
            if day_number != 39
        )
    )
    start_next_day_features(records.stream, out).result()
    delete_last_checkpoint_commit(out)
    records.deliver(
        make_sale(39, 39, record_id=1),
        make_sale(40, 7, price=None, record_id=200),
        make_sale(38, 0, record_id=2),
    )
    features = start_next_day_features(records.stream, out).result()
    lag_columns = [f"sales_lag_{lag}" for lag in (1, 2, 3, 28)]
    assert features.select("date", "price", *lag_columns).collect() == [
        (day(41), None, 7, 39, 38, 13)
    ]


def test_feed_delays_deduplicate_redelivered_records(inbox, out):
    records = inbox(f"{HISTORY_SCHEMA}, received_at timestamp_ntz")
    on_time, late = (
        make_sale(
            day_number, 1, record_id=day_number, received_at=datetime(2023, 1, 10, 23)
        )
        for day_number in (9, 2)
    )
    records.deliver(on_time, on_time)
    start_feed_delays(records.stream, out).result()
    delete_last_checkpoint_commit(out)
    records.deliver(on_time, late)
    assert start_feed_delays(records.stream, out).result().collect() == [
        ("s", day(10), 2, 1, 8)
    ]


def test_stale_forecast_does_not_change_orders(spark, inbox, out):
    forecasts = inbox(FORECASTS_SCHEMA)
    panel = make_panel(spark, series([1]))
    forecasts.deliver(
        (1, day(9), "s", "k", 10.0, day(8)), (2, day(10), "s", "k", 10.0, day(8))
    )
    start_order_recommendations(forecasts.stream, panel, out).result()
    delete_last_checkpoint_commit(out)
    forecasts.deliver(
        (3, day(9), "s", "k", 99.0, day(1)), (4, day(10), "s", "k", 20.0, day(8))
    )
    orders = start_order_recommendations(forecasts.stream, panel, out).result()
    assert_same_rows(
        orders.select("forecast_id", ORDER_QTY_COLUMN), [(1, 14.0), (4, 24.0)]
    )


def test_error_tracking_joins_in_any_arrival_order_and_applies_revisions_and_withdrawals(
    inbox, out
):
    forecasts = inbox(FORECASTS_SCHEMA, "forecasts")
    updates = inbox(UPDATES_SCHEMA, "updates")

    def run_error_tracking():
        pairs = start_error_tracking(forecasts.stream, updates.stream, out).result()
        delete_last_checkpoint_commit(out)
        return sorted(pairs.select("date", "error").collect())

    forecasts.deliver((1, day(5), "s", "k", 10.0, day(1)))
    updates.deliver(make_sale(6, 25, update_id=1))
    assert run_error_tracking() == []
    forecasts.deliver((2, day(6), "s", "k", 20.0, day(1)))
    updates.deliver(make_sale(5, 11, update_id=2))
    assert run_error_tracking() == [(day(5), 1), (day(6), 5)]
    forecasts.deliver(
        (3, day(6), "s", "k", 22.0, day(1)), (4, day(6), "s", "k", 21.0, day(2))
    )
    updates.deliver(make_sale(5, 11, update_id=3, withdrawn=True))
    assert run_error_tracking() == [(day(6), 3), (day(6), 4)]


@pytest.mark.parametrize(
    ("n_files", "limit", "n_batches"),
    [(1, {}, 3), (6, {}, 3), (6, {"batch_bytes": 100}, 6)],
)
def test_replay_emits_each_row_exactly_once_across_batches(
    spark, out, n_files, limit, n_batches
):
    spark.range(240, numPartitions=n_files).write.parquet(f"{out}/table")
    batches = []
    stream = replay_as_stream(spark, f"{out}/table", **limit)
    start_foreach_batch(
        stream,
        lambda batch, _: batches.append(batch.collect()),
        f"{out}/checkpoint",
        None,
    ).awaitTermination()
    assert len(batches) == n_batches and sorted(
        row.id for batch in batches for row in batch
    ) == list(range(240))
