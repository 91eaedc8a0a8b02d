"""General-purpose relational operators that handle data skew."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    from_json,
    inline,
    last,
    lit,
    max_by,
    pmod,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from shelfcast.schema import Keys
from shelfcast.session import materialize

# Maximum number of 64-bit words in a broadcast key bitmap.
_BITMAP_WORDS = 1 << 19


def with_expensive_columns(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new columns that are evaluated once per row, even if downstream filters reference them.

    Predicate pushdown inlines a regular column's expression into every filter on it, but not a generator's output.
    """
    return rows.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda rows, df: rows.unionByName(df, allowMissingColumns=True), dfs)


def latest_per_key(
    rows: DataFrame, keys: Keys, order: Keys, *aggregates: Column
) -> DataFrame:
    """Return the row with the highest `order` for each key, plus any `aggregates` over all of the key's rows.

    Rows that tie on `order` must be exact duplicates. Using an aggregation instead of a window lets each task reduce
    a hot key to one row before the shuffle, and also supports streaming DataFrames.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    grouped = rows.groupBy(*keys)
    if len(order) == 1:
        # Separate fixed-width buffers let Spark use hash aggregation.
        return grouped.agg(
            *(max_by(name, order[0]).alias(name) for name in value_columns), *aggregates
        )
    latest = grouped.agg(
        max_by(struct(*value_columns), struct(*order)).alias("_latest"), *aggregates
    )
    return latest.select(
        *("_latest.*" if name == "_latest" else name for name in latest.columns)
    )


def top_n_per_key(
    rows: DataFrame, keys: Keys, order: Sequence[Column], n: int = 1
) -> DataFrame:
    """Return the top `n` rows per key with their `position`. Spark applies the limit per task before the shuffle."""
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).filter(col("position") <= n)


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Materialize an aggregate before joining it to raw rows that may be skewed.

    A direct join reuses the aggregate's partitioning, which prevents Spark from splitting skewed partitions. Once
    materialized, the aggregate is broadcast if small enough, and is otherwise eligible for skew join optimization.
    """
    return materialize(aggregated, "lookup")


def prefilter_by_range(
    rows: DataFrame, other: DataFrame, column_name: str
) -> DataFrame:
    """Filter to rows where `column_name` is between that column's minimum and maximum in `other`.

    Before a join on a date or sequence number, this preserves all matches and lets the scan skip most of a long history.
    """
    min_value, max_value = (
        other.agg(agg_func(column_name)).scalar() for agg_func in (F.min, F.max)
    )
    return rows.filter(
        (col(column_name) >= min_value) & (col(column_name) <= max_value)
    )


def prefilter_by_keys(rows: DataFrame, other: DataFrame, keys: Keys) -> DataFrame:
    """Filter to rows whose `keys` occur in `other`, allowing false positives. Key types must match on both sides.

    Before a selective join, this preserves all matches and keeps most rows out of the shuffle. It is a single-hash
    Bloom filter: each key sets one bit of a broadcast bitmap whose size is bounded regardless of key cardinality.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, lit(64)).cast("int")
    )
    bitmap = other.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    return rows.join(
        broadcast(bitmap),
        [word_index == col("_word"), col("_bits").bitwiseAND(bit_mask) != 0],
        "left_semi",
    )


def as_of_join(
    rows: DataFrame, timeline: DataFrame, keys: Keys, at: str, since: str
) -> DataFrame:
    """Join each row to the latest `timeline` entry with matching keys and a `since` date on or before its `at` date.

    Both sides are unioned and sorted, so each row matches at most one entry. The rows per key must be bounded by the
    number of dates; otherwise, run this on the distinct keys and dates and join the result back.
    """
    value_columns = [name for name in timeline.columns if name not in (*keys, since)]
    entries = timeline.select(
        *keys, col(since).alias(at), struct(*value_columns).alias("_entry")
    )
    window = Window.partitionBy(*keys).orderBy(at, col("_asks").asc_nulls_first())
    latest_entry = last("_entry", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    combined = union_all([rows.withColumn("_asks", lit(True)), entries])
    return (
        combined.withColumn("_entry", latest_entry)
        .filter("_asks")
        .select(*rows.columns, "_entry.*")
    )


def exclusive_running_sum(value: Column, window: WindowSpec) -> Column:
    """Return the sum of `value` over the preceding rows in the window, or 0 for the first row."""
    return coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def with_prefix_sum(
    rows: DataFrame,
    output_column: str,
    value: Column,
    order: Sequence[Column | str],
    within: Keys = (),
) -> DataFrame:
    """Add the exclusive prefix sum of `value`, either globally or per `within` group.

    A plain window would shuffle an entire group to one task. Instead, the rows are range-partitioned, each partition
    is summed independently, and only the partition totals are accumulated.
    """
    partitioned = rows.repartitionByRange(*within, *order).withColumn(
        "_range", spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to keep them stable across both reads.
    return with_prefix_sum_over_ranges(
        materialize(partitioned, "ranges"),
        "_range",
        output_column,
        value,
        order,
        within,
    ).drop("_range")


def with_prefix_sum_over_ranges(
    rows: DataFrame,
    range_column: str,
    output_column: str,
    value: Column,
    order: Sequence[Column | str],
    within: Keys = (),
) -> DataFrame:
    """Like `with_prefix_sum`, for rows already partitioned into one range per task, numbered from 0 in sort order."""
    totals = rows.groupBy(*within, range_column).agg(F.sum(value).alias("_total"))
    if within:
        offset = exclusive_running_sum(
            col("_total"), Window.partitionBy(*within).orderBy(range_column)
        )
        rows = rows.join(
            totals.select(*within, range_column, offset.alias("_offset")),
            [*within, range_column],
        )
    else:
        rows = rows.withColumn("_offset", _range_offsets(totals)[col(range_column)])
    local_sum = exclusive_running_sum(
        value, Window.partitionBy(*within, range_column).orderBy(*order)
    )
    return rows.withColumn(output_column, col("_offset") + local_sum).drop("_offset")


def _range_offsets(totals: DataFrame) -> Column:
    """Return the exclusive prefix sums of the range totals as an array literal, with only one element per task."""
    totals_by_range = dict(totals.collect())
    offsets = accumulate(
        (
            totals_by_range.get(range_id) or 0
            for range_id in range(max(totals_by_range, default=0))
        ),
        initial=0,
    )
    return from_json(
        lit(json.dumps(list(offsets))), f"array<{dict(totals.dtypes)['_total']}>"
    )
