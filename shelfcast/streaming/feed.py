"""Streaming views of the raw sales feed, which contains duplicate, corrected and late-arriving records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    col,
    count,
    count_if,
    datediff,
    expr,
    inline,
    max_by,
    struct,
    when,
)

from shelfcast.functions.dates import week_start
from shelfcast.functions.numbers import total
from shelfcast.operators.features import add_features_from_past
from shelfcast.operators.forecasting import (
    build_next_day_rows,
    collect_recent_histories,
)
from shelfcast.operators.panel import (
    build_panel,
    conform_sales,
    has_keys,
    sales_columns,
)
from shelfcast.schema import SERIES_KEYS
from shelfcast.session import materialize
from shelfcast.sources.stored import PartitionedTable, month_layout, store_bucket_layout
from shelfcast.streaming.runner import (
    StreamJob,
    create_empty_batch,
    start_foreach_batch,
)

# A record is late if it arrives more than this many days after its date.
EXPECTED_DELAY_DAYS = 1

_STORE_WEEK_KEY = ["store_id", "week_start"]
_STORE_ARRIVAL_KEY = ["store_id", "received_on"]


def start_weekly_totals(
    records: DataFrame, output_path: str, interval: str | None = None
) -> StreamJob:
    """Maintain row counts, units and revenue per store and week, with corrections replacing earlier records.

    Each state row covers one series and week, and holds the latest record for each of its seven days. Totals for
    the affected store weeks are recomputed from those records, so superseded values leave no rounding error.
    """
    daily_metrics = struct("sales", (col("sales") * col("price")).alias("revenue"))
    latest_by_weekday = [
        max_by(daily_metrics, when(F.weekday("date") == weekday, col("record_id")))
        for weekday in range(7)
    ]
    series_weeks = (
        conform_sales(records)
        .filter(has_keys())
        .groupBy(*SERIES_KEYS, week_start("date").alias("week_start"))
        .agg(array_compact(array(*latest_by_weekday)).alias("days"))
    )

    def aggregate_totals(weeks_df: DataFrame) -> DataFrame:
        grouped = weeks_df.select(*_STORE_WEEK_KEY, inline("days")).groupBy(
            *_STORE_WEEK_KEY
        )
        units = total(col("sales"))
        revenue = total(col("revenue"))
        return grouped.agg(
            count("*").alias("n_rows"), units.alias("units"), revenue.alias("revenue")
        )

    spark = records.sparkSession
    weeks_table = PartitionedTable(
        spark,
        f"{output_path}/series_weeks",
        [*SERIES_KEYS, "week_start"],
        month_layout("week_start"),
    )
    weeks_table.start_with(create_empty_batch(series_weeks))
    totals_table = PartitionedTable(
        spark, f"{output_path}/totals", _STORE_WEEK_KEY
    ).start_with(aggregate_totals(create_empty_batch(series_weeks)))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        weeks_table.upsert(batch_df)
        totals_table.upsert(
            aggregate_totals(
                weeks_table.read_matching(weeks_table.last_written(), _STORE_WEEK_KEY)
            )
        )

    return StreamJob(
        start_foreach_batch(
            series_weeks, process_batch, f"{output_path}/checkpoint", interval
        ),
        totals_table,
    )


def start_next_day_features(
    records: DataFrame, output_path: str, interval: str | None = None
) -> StreamJob:
    """Maintain each series' features for the day after its latest date.

    Each row also stores the series' latest 28 days in `past`. The feed never deletes a day, so that history plus
    the incoming batch is enough to recompute the row, and the table doesn't grow over time.
    """
    records = (
        conform_sales(records)
        .filter(has_keys())
        .select(*sales_columns(records), "record_id")
    )

    def build_next_day_features(sales_df: DataFrame) -> DataFrame:
        return add_features_from_past(
            build_next_day_rows(
                collect_recent_histories(build_panel(sales_df), also=["record_id"])
            )
        )

    table = PartitionedTable(
        records.sparkSession,
        f"{output_path}/features",
        SERIES_KEYS,
        store_bucket_layout(),
    )
    table.start_with(build_next_day_features(create_empty_batch(records)))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        affected_series = materialize(
            batch_df.select(*SERIES_KEYS).distinct(), "touched"
        )
        history = table.read_matching(affected_series, SERIES_KEYS).select(
            *SERIES_KEYS, inline("past")
        )
        table.upsert(build_next_day_features(batch_df.unionByName(history)))

    return StreamJob(
        start_foreach_batch(
            records, process_batch, f"{output_path}/checkpoint", interval
        ),
        table,
    )


def start_feed_delays(
    records: DataFrame, output_path: str, interval: str | None = None
) -> StreamJob:
    """Maintain distinct record counts and delay metrics per store and arrival date.

    Duplicates can arrive at any time, so every record ID must be retained indefinitely. IDs are stored as a bitmap,
    64 per row, which is far smaller than `dropDuplicates` state and lets duplicates collapse before any shuffle.
    The bitmap is written in sorted order, so a batch reads only its own ID range.
    """
    received_on = col("received_at").cast("date")
    records = records.filter(has_keys()).select(
        "store_id",
        received_on.alias("received_on"),
        datediff(received_on, "date").alias("delay"),
        expr("shiftright(record_id, 6) AS word"),
        expr("shiftleft(1L, int(record_id & 63)) AS bit"),
    )
    merge_funcs = {"n_records": F.sum, "n_late": F.sum, "max_delay_days": F.max}

    def aggregate_delays(new_records: DataFrame) -> DataFrame:
        return new_records.groupBy(*_STORE_ARRIVAL_KEY).agg(
            count("*").alias("n_records"),
            count_if(col("delay") > EXPECTED_DELAY_DAYS).alias("n_late"),
            F.max("delay").alias("max_delay_days"),
        )

    spark = records.sparkSession
    empty_df = create_empty_batch(records)
    seen_table = PartitionedTable(spark, f"{output_path}/seen", ["word"]).start_with(
        empty_df.selectExpr("word", "bit AS bits")
    )
    delays_table = PartitionedTable(
        spark, f"{output_path}/delays", _STORE_ARRIVAL_KEY
    ).start_with(aggregate_delays(empty_df))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        bitmaps = batch_df.groupBy("word").agg(bit_or("bit").alias("arrived"))
        bitmaps = materialize(
            bitmaps.join(
                seen_table.read_matching(bitmaps, ["word"]), "word", "left"
            ).fillna(0, "bits"),
            "words",
        )
        # Count records before marking them as seen. The batch label prevents double counting on a retry.
        if not delays_table.is_labelled(f"batch {batch_id}"):
            new_counts = materialize(
                aggregate_delays(
                    batch_df.distinct().join(bitmaps, "word").filter("bits & bit = 0")
                ),
                "counts",
            )
            grouped = new_counts.unionByName(
                delays_table.read_matching(new_counts, _STORE_ARRIVAL_KEY)
            ).groupBy(*_STORE_ARRIVAL_KEY)
            totals = grouped.agg(
                *(
                    merge_func(name).alias(name)
                    for name, merge_func in merge_funcs.items()
                )
            )
            delays_table.upsert(totals, label=f"batch {batch_id}")
        seen_table.upsert(
            bitmaps.selectExpr("word", "bits | arrived AS bits").sortWithinPartitions(
                "word"
            )
        )

    return StreamJob(
        start_foreach_batch(
            records, process_batch, f"{output_path}/checkpoint", interval
        ),
        delays_table,
    )
