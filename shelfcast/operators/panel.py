"""Build a panel with one row per store, SKU and day from raw sales records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    transform,
    when,
)

from shelfcast.functions.numbers import finite_or_null
from shelfcast.operators.relational import (
    top_n_per_key,
    latest_per_key,
    prefilter_by_keys,
)
from shelfcast.schema import (
    DAY_KEYS,
    DRIVERS,
    EXTRAS_COLUMN,
    REQUIRED_COLUMNS,
    SALES_TYPES,
    SERIES_KEYS,
    Keys,
    require_columns,
    supplied_features,
)
from shelfcast.session import configure_shuffle_parallelism, materialize


def series_window(keys: Keys = SERIES_KEYS) -> WindowSpec:
    """Return a window partitioned by series and ordered by date."""
    return Window.partitionBy(*keys).orderBy("date")


def cumulative_window(keys: Keys = SERIES_KEYS) -> WindowSpec:
    """Return a window from the first row of a series through the current row."""
    return series_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def has_keys() -> Column:
    """Check that a row has a date and a non-empty store and SKU. The result is never null."""
    return expr(
        "date IS NOT NULL AND "
        + " AND ".join(f"{key} IS NOT NULL AND {key} <> ''" for key in SERIES_KEYS)
    )


def normalize_keys(df: DataFrame) -> DataFrame:
    """Cast the store and SKU keys to strings, so that tables with numeric and string IDs can be joined."""
    return df.withColumns({name: col(name).cast("string") for name in SERIES_KEYS})


def conform_sales(records: DataFrame) -> DataFrame:
    """Cast columns to the sales schema and replace non-finite numbers with nulls. Other columns pass through."""
    require_columns(records.columns, REQUIRED_COLUMNS, "the sales table")
    casts = {}
    for name, dtype in records.dtypes:
        if name in SALES_TYPES and dtype in ("double", "float"):
            casts[name] = finite_or_null(col(name)).cast(SALES_TYPES[name])
        elif dtype != SALES_TYPES.get(name, dtype):
            casts[name] = col(name).cast(SALES_TYPES[name])
    return records.withColumns(casts)


def sales_columns(df: DataFrame) -> list[str]:
    """List the sales columns of `df`, excluding ingestion metadata and computed features."""
    return [
        name
        for name in (*SALES_TYPES, *supplied_features(df.columns), EXTRAS_COLUMN)
        if name in df.columns
    ]


def build_panel(history: DataFrame) -> DataFrame:
    """Drop records with missing keys and keep the full record with the highest `record_id` per store, SKU and date."""
    configure_shuffle_parallelism(history)
    latest_df = latest_per_key(
        conform_sales(history).filter(has_keys()), DAY_KEYS, ["record_id"]
    )
    return latest_df.select(
        *dict.fromkeys([*sales_columns(latest_df), *latest_df.columns])
    )


def deduplicate_with_counts(history: DataFrame) -> DataFrame:
    """Return the latest record per store, SKU and date, with counts of distinct records and of input rows.

    The full input is shuffled once and materialized to shared storage. Versions are counted only for duplicate keys.
    """
    configure_shuffle_parallelism(history)
    latest_df = materialize(
        latest_per_key(
            history, DAY_KEYS, ["record_id"], count("*").alias("n_deliveries")
        ),
        "days",
    )
    unique_df = latest_df.filter("n_deliveries = 1")
    duplicated_df = latest_df.filter("n_deliveries > 1")
    record_ids = (
        prefilter_by_keys(history, duplicated_df, DAY_KEYS)
        .select(*DAY_KEYS, "record_id")
        .distinct()
    )
    # Wrap the keys in a struct to make the join null-safe.
    join_key = struct(*DAY_KEYS).alias("_day")
    version_counts = (
        record_ids.groupBy(*DAY_KEYS)
        .agg(count("*").alias("n_versions"))
        .select(join_key, "n_versions")
    )
    counted_df = (
        duplicated_df.select("*", join_key).join(version_counts, "_day").drop("_day")
    )
    return counted_df.unionByName(
        unique_df.withColumn("n_versions", col("n_deliveries"))
    )


def get_rejected_rows(history: DataFrame, counted_panel: DataFrame) -> DataFrame:
    """Return the input rows excluded from the panel, with `reason` set to 'missing_key' or 'superseded'."""
    corrected_keys = counted_panel.filter(col("n_versions") > 1).select(
        *DAY_KEYS, col("record_id").alias("kept_id")
    )
    versions_df = prefilter_by_keys(history, corrected_keys, DAY_KEYS).join(
        corrected_keys, list(DAY_KEYS)
    )
    superseded_df = versions_df.filter(col("record_id") != col("kept_id")).drop(
        "kept_id"
    )
    missing_key_df = history.filter(~has_keys()).withColumn(
        "reason", lit("missing_key")
    )
    return missing_key_df.unionByName(
        superseded_df.withColumn("reason", lit("superseded"))
    )


def get_latest_rows(
    panel: DataFrame, n_rows: int, keys: Keys = SERIES_KEYS
) -> DataFrame:
    """Return the latest `n_rows` rows of each series."""
    return top_n_per_key(panel, keys, [desc("date")], n_rows).drop("position")


def collect_histories(
    panel: DataFrame, keys: Keys = SERIES_KEYS, also: Keys = ()
) -> DataFrame:
    """Return one *history* row per series, with a `days` array of date, sales, drivers and `also`, newest first.

    Steps that start from the same histories share one scan of the panel, because Spark reuses their shuffle.
    """
    fields = [
        name for name in ("date", "sales", *DRIVERS, *also) if name in panel.columns
    ]
    return panel.groupBy(*keys).agg(
        sort_array(collect_list(struct(*fields)), asc=False).alias("days")
    )


def day_fields(histories: DataFrame) -> list[str]:
    """Return the field names of the `days` structs, which vary because drivers are optional."""
    return histories.schema["days"].dataType.elementType.names


def attach_sales_from_history(entries: Column) -> Column:
    """Add `sales` to each entry by looking up its date in the same row's history, dropping entries without sales."""
    sales_lookup = array(map_from_arrays("days.date", "days.sales"))
    enriched = transform(
        sales_lookup,
        lambda lookup: transform(
            entries, lambda x: x.withField("sales", lookup[x.date])
        ),
    )
    return F.filter(enriched[0], lambda entry: entry.sales.isNotNull())


def semi_join_series(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the rows whose series appears in `other_df`."""
    return df.join(
        other_df.select(*SERIES_KEYS), list(SERIES_KEYS), "left_semi"
    ).select(*df.columns)


def anti_join_series(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the rows whose series doesn't appear in `other_df`."""
    return df.join(
        other_df.select(*SERIES_KEYS), list(SERIES_KEYS), "left_anti"
    ).select(*df.columns)


def aggregate_order_lines(order_lines: DataFrame) -> DataFrame:
    """Build a panel from order lines with `date`, `store_id`, `sku_id`, `quantity`, `amount` and `discount`.

    The daily price is the quantity-weighted average over lines with a positive quantity. Any discount flags a promotion.
    """
    quantity = finite_or_null(col("quantity"))
    amount = finite_or_null(col("amount"))
    has_price = amount.isNotNull() & (quantity > 0)
    daily_sales = (
        order_lines.dropna(subset=list(DAY_KEYS))
        .filter(quantity.isNotNull())
        .groupBy("date", *SERIES_KEYS)
        .agg(
            F.sum(quantity).alias("sales"),
            (F.sum(when(has_price, amount)) / F.sum(when(has_price, quantity))).alias(
                "price"
            ),
            F.max(when(finite_or_null(col("discount")) > 0, 1).otherwise(0)).alias(
                "on_promo"
            ),
            count("*").alias("n_lines"),
        )
    )
    return normalize_keys(daily_sales)
