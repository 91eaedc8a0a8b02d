"""Merge late-arriving inserts, corrections and deletes (withdrawals) into a finalized sales history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.operators.panel import (
    conform_sales,
    has_keys,
    semi_join_series,
    sales_columns,
)
from shelfcast.operators.relational import latest_per_key, union_all
from shelfcast.schema import DAY_KEYS


def clean_updates(updates: DataFrame) -> DataFrame:
    """Clean numeric values, drop updates with missing keys, and default a null `withdrawn` flag to false."""
    withdrawn = col("withdrawn").eqNullSafe(True).alias("withdrawn")
    return (
        conform_sales(updates)
        .filter(has_keys())
        .select(*sales_columns(updates), "update_id", withdrawn)
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the update with the highest `update_id` for each series and date, regardless of arrival order."""
    return latest_per_key(clean_updates(updates), DAY_KEYS, ["update_id"])


def apply_updates(panel: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Upsert the output of `get_latest_updates` into the panel and delete withdrawn rows.

    Columns missing from the updates are null in upserted rows.
    """
    unchanged = panel.join(latest_updates, list(DAY_KEYS), "left_anti")
    return union_all([unchanged, latest_updates.filter(~col("withdrawn"))]).select(
        *sales_columns(panel)
    )


def get_updated_series(panel: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Return the full merged history of only the series affected by `latest_updates`."""
    return apply_updates(semi_join_series(panel, latest_updates), latest_updates)
