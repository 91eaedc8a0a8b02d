"""Data quality checks and gap filling for sales history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    first,
    lag,
    last,
    lead,
    lit,
    sequence,
    when,
)

from shelfcast.operators.panel import (
    series_window,
    conform_sales,
    deduplicate_with_counts,
    has_keys,
    cumulative_window,
)
from shelfcast.schema import SERIES_KEYS


def audit_history(history: DataFrame) -> DataFrame:
    """Compute data quality metrics per store: counts of input, dropped and retained rows, and of suspect values.

    Rows with a null `store_id` are reported under the empty string.
    """
    deduplicated = deduplicate_with_counts(
        conform_sales(history).fillna("", ["store_id"])
    )
    in_panel = has_keys()
    has_invalid_flag = ~col("on_promo").isin(0, 1) | ~col("holiday").isin(0, 1)
    series_metrics = {
        "n_rows": F.sum("n_deliveries"),
        "n_repeats": F.sum(col("n_deliveries") - col("n_versions")),
        "n_unkeyed": F.sum(when(in_panel, 0).otherwise(col("n_versions"))),
        "n_superseded": F.sum(when(in_panel, col("n_versions") - 1).otherwise(0)),
        "n_panel": count_if(in_panel),
        "n_series": F.max(in_panel.cast("int")),
        "n_missing_sales": count_if(in_panel & col("sales").isNull()),
        "n_negative_sales": count_if(in_panel & (col("sales") < 0)),
        "n_bad_flags": count_if(in_panel & has_invalid_flag),
    }
    return (
        deduplicated.groupBy(*SERIES_KEYS)
        .agg(*(metric.alias(name) for name, metric in series_metrics.items()))
        .groupBy("store_id")
        .agg(*(F.sum(name).alias(name) for name in series_metrics))
    )


def find_sales_gaps(panel: DataFrame) -> DataFrame:
    """Find the maximal date ranges with missing or null sales between each series' first and last date.

    Each gap is derived from the row that ends it, which avoids generating rows for missing dates.
    """
    has_sales = col("sales").isNotNull()
    boundary_rows = panel.withColumns(
        {
            "first_date": first("date").over(cumulative_window()),
            "nulls_so_far": count_if(~has_sales).over(cumulative_window()),
            "is_last": lead("date").over(series_window()).isNull(),
        }
    ).filter(has_sales | col("is_last"))
    gap_start = coalesce(date_add(lag("date").over(series_window()), 1), "first_date")
    gap_end = date_sub("date", has_sales.cast("int"))
    return boundary_rows.select(
        *SERIES_KEYS,
        gap_start.alias("start_date"),
        gap_end.alias("end_date"),
        (datediff(gap_end, gap_start) + 1).alias("n_days"),
        (col("nulls_so_far") - lag("nulls_so_far", 1, 0).over(series_window()))
        .cast("int")
        .alias("n_null_rows"),
    ).filter(col("n_days") > 0)


def fill_calendar(panel: DataFrame) -> DataFrame:
    """Add rows for each series' missing dates, with zero sales, no promotion or holiday, and a forward-filled price."""
    price = col("price") if "price" in panel.columns else lit(None)
    exploded = panel.withColumns(
        {
            "days_covered": coalesce(
                datediff(lead("date").over(series_window()), "date"), lit(1)
            ),
            "known_price": last(price, ignorenulls=True).over(cumulative_window()),
        }
    ).withColumn("offset", explode(sequence(lit(0), col("days_covered") - 1)))
    is_filled = col("offset") > 0
    fill_values = {
        "sales": lit(0.0),
        "price": col("known_price"),
        "on_promo": lit(0),
        "holiday": lit(0),
    }
    fill_columns = [name for name in fill_values if name in panel.columns]
    return exploded.select(
        date_add("date", "offset").alias("date"),
        *SERIES_KEYS,
        *(
            when(is_filled, fill_values[name]).otherwise(col(name)).alias(name)
            for name in fill_columns
        ),
        is_filled.alias("is_filled"),
    )
