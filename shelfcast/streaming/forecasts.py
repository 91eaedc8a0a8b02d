"""Streaming jobs that recommend orders from planners' forecasts and track forecast error against actual sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shelfcast.operators.issues import (
    ISSUE_KEYS,
    get_latest_forecasts,
    filter_valid_forecasts,
)
from shelfcast.operators.orders import recommend_orders_with_sigmas
from shelfcast.operators.relational import latest_per_key, union_all
from shelfcast.operators.scoring import prediction_error
from shelfcast.operators.updates import clean_updates
from shelfcast.operators.volatility import latest_sigma
from shelfcast.schema import DAY_KEYS, SERIES_KEYS
from shelfcast.session import materialize
from shelfcast.settings import DEFAULTS, Economics
from shelfcast.sources.stored import PartitionedTable, month_layout
from shelfcast.streaming.runner import (
    StreamJob,
    create_empty_batch,
    start_foreach_batch,
)


def start_order_recommendations(
    forecasts: DataFrame,
    panel: DataFrame,
    output_path: str,
    economics: Economics = DEFAULTS.economics,
    interval: str | None = None,
) -> StreamJob:
    """Maintain one recommendation per store, SKU and day from its latest forecast. Sigmas are computed at startup."""
    sigmas = materialize(latest_sigma(panel).select(*SERIES_KEYS, "sigma"), "sigmas")
    latest_forecasts = get_latest_forecasts(forecasts).select(
        "date", *SERIES_KEYS, "forecast_id", "issued_on", "forecast"
    )

    def build_recommendations(batch_df: DataFrame) -> DataFrame:
        return recommend_orders_with_sigmas(batch_df, sigmas, economics)

    table = PartitionedTable(
        panel.sparkSession, f"{output_path}/recommendations", DAY_KEYS, month_layout()
    )
    table.start_with(build_recommendations(create_empty_batch(latest_forecasts)))
    checkpoint_path = f"{output_path}/checkpoint"
    query = start_foreach_batch(
        latest_forecasts,
        lambda batch_df, _: table.upsert(build_recommendations(batch_df)),
        checkpoint_path,
        interval,
    )
    return StreamJob(query, table)


def start_error_tracking(
    forecasts: DataFrame,
    updates: DataFrame,
    output_path: str,
    interval: str | None = None,
) -> StreamJob:
    """Match every issued forecast to the latest sales for its day, regardless of arrival order.

    A stream-stream join can't retract a match after a revision or withdrawal. Instead, both streams are merged into
    one ledger of latest entries, from which the matches for each affected day are recomputed.
    """
    issued_forecasts = filter_valid_forecasts(forecasts).select(
        *ISSUE_KEYS, col("forecast_id").alias("number"), "forecast"
    )
    actuals = clean_updates(updates).select(
        *DAY_KEYS,
        col("update_id").alias("number"),
        when(~col("withdrawn"), col("sales")).alias("sales"),
    )
    entries = union_all([issued_forecasts, actuals])

    spark = entries.sparkSession
    ledger_table = PartitionedTable(
        spark, f"{output_path}/ledger", DAY_KEYS, month_layout()
    ).start_with(create_empty_batch(entries))
    errors_table = PartitionedTable(
        spark, f"{output_path}/errors", DAY_KEYS, month_layout()
    ).start_with(_match_forecasts_to_sales(create_empty_batch(entries)))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = materialize(batch_df, "entries")
        ledger_table.upsert(
            latest_per_key(
                batch_df.unionByName(ledger_table.read_matching(batch_df, DAY_KEYS)),
                ISSUE_KEYS,
                ["number"],
            )
        )
        affected_entries = ledger_table.last_written()
        days_without_sales = affected_entries.filter(
            col("issued_on").isNull() & col("sales").isNull()
        )
        errors_table.upsert(
            _match_forecasts_to_sales(affected_entries), removed=days_without_sales
        )

    return StreamJob(
        start_foreach_batch(
            entries, process_batch, f"{output_path}/checkpoint", interval
        ),
        errors_table,
    )


def _match_forecasts_to_sales(entries: DataFrame) -> DataFrame:
    with_sales_df = entries.withColumn(
        "sales", F.max("sales").over(Window.partitionBy(*DAY_KEYS))
    )
    matched_df = with_sales_df.filter(
        col("forecast").isNotNull() & col("sales").isNotNull()
    )
    return matched_df.select(
        "date",
        *SERIES_KEYS,
        "issued_on",
        "forecast",
        "sales",
        prediction_error("forecast").alias("error"),
    )
