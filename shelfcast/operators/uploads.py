"""Validate user-uploaded CSV files, each against its own header.

The operators work on *lines*: rows with `upload_id`, `line_no`, `raw_line` and the file's `layout`. Lines come from
a table of whole files via `explode_lines`, or from a directory via `sources.csv_files.read_csv_lines`.
Validation requires no shuffle and also supports streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    get,
    lit,
    map_from_arrays,
    posexplode,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
)

from shelfcast.functions.csv_fields import (
    as_date,
    as_flag,
    as_key,
    as_number,
    split_fields,
    split_header,
    split_lines,
    unless_missing,
)
from shelfcast.operators.relational import (
    prepare_for_skew_join,
    latest_per_key,
    with_expensive_columns,
)
from shelfcast.schema import (
    DRIVERS,
    EXTRAS_COLUMN,
    FEATURE_SOURCE_COLUMNS,
    FEATURES,
    REQUIRED_COLUMNS,
    SALES_COLUMNS,
    UPLOAD_SERIES_KEYS,
)

LINE_KEYS = ("upload_id", "line_no")

# Parser for each column, in validation order.
_COLUMN_PARSERS = {
    "date": as_date,
    "store_id": as_key,
    "sku_id": as_key,
    "sales": as_number,
    "price": as_number,
    "on_promo": as_flag,
    "holiday": as_flag,
}
_NULLABLE_COLUMNS = ("sales", *DRIVERS)


def header_layout(header: Column) -> Column:
    """Build the header metadata needed to parse a file's lines. Positions are 0-based, or -1 for a missing column."""

    def get_position(name: Column | str) -> Column:
        return array_position(header, name).cast("int") - 1

    extra_names = array_except(header, lit(list(SALES_COLUMNS)))
    return struct(
        (size(_missing_columns(header)) == 0).alias("usable"),
        size(header).alias("n_fields"),
        *(get_position(name).alias(name) for name in SALES_COLUMNS),
        extra_names.alias("extra_names"),
        transform(extra_names, get_position).alias("extra_positions"),
    )


def explode_lines(uploads: DataFrame) -> DataFrame:
    """Explode the file `content` of each `upload_id` into one row per line."""
    files = with_expensive_columns(
        _split_files(uploads), {"layout": header_layout(col("header"))}
    )
    lines = files.select(
        "upload_id", "layout", posexplode("lines").alias("index", "raw_line")
    )
    return lines.select(
        "upload_id", (col("index") + 1).alias("line_no"), "raw_line", "layout"
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate the sales columns of each data line. Invalid lines keep their `raw_line` and get a `reason`.

    For a file that is missing required columns, only the first line is returned, with the reason 'header'.
    """
    layout = col("layout")
    is_header = col("line_no") == 1
    lines = lines.filter(
        when(layout.usable, ~is_header & (col("raw_line") != "")).otherwise(is_header)
    )
    lines = with_expensive_columns(lines, {"fields": split_fields(col("raw_line"))})
    raw_values = {name: get("fields", layout[name]) for name in _COLUMN_PARSERS}
    lines = with_expensive_columns(
        lines,
        {name: parse(raw_values[name]) for name, parse in _COLUMN_PARSERS.items()},
    )

    reason = when(is_header, "header").when(
        ~array_size("fields").eqNullSafe(layout.n_fields), "field_count"
    )
    for name, raw_value in raw_values.items():
        expects_value = (
            unless_missing(raw_value).isNotNull()
            if name in _NULLABLE_COLUMNS
            else lit(True)
        )
        reason = reason.when(col(name).isNull() & expects_value, name)
    extra_values = transform(
        layout.extra_positions, lambda position: unless_missing(get("fields", position))
    )
    return with_expensive_columns(lines, {"reason": reason}).select(
        *LINE_KEYS,
        *SALES_COLUMNS,
        map_from_arrays(layout.extra_names, extra_values).alias(EXTRAS_COLUMN),
        struct(*((layout[name] >= 0).alias(name) for name in DRIVERS)).alias(
            "file_has"
        ),
        "reason",
        when(col("reason").isNotNull(), col("raw_line")).alias("raw_line"),
    )


def get_accepted_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the valid lines as typed rows, with values of unrecognized columns in `extras`."""
    return validated_lines.filter(col("reason").isNull()).select(
        *LINE_KEYS, *SALES_COLUMNS, EXTRAS_COLUMN
    )


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the raw lines rejected by `validate_lines`. A null `raw_line` marks a file skipped because of its name."""
    reason = when(col("raw_line").isNull(), "file_name").otherwise(col("reason"))
    return validated_lines.filter(col("reason").isNotNull()).select(
        *LINE_KEYS, reason.alias("reason"), "raw_line"
    )


def build_upload_panels(validated_lines: DataFrame) -> DataFrame:
    """Build a panel per upload, keeping the last valid line per series and date and adding the file's `absent_features`.

    Driver columns missing from the file are filled with 0 so that rows aren't treated as incomplete; no model uses them.
    """
    has_driver = {name: col("file_has")[name] for name in DRIVERS}
    drivers = [
        when(is_present, col(name)).otherwise(0).alias(name)
        for name, is_present in has_driver.items()
    ]
    accepted_lines = validated_lines.filter(col("reason").isNull()).select(
        *LINE_KEYS, *REQUIRED_COLUMNS, *drivers, EXTRAS_COLUMN, "file_has"
    )
    deduplicated = latest_per_key(
        accepted_lines, [*UPLOAD_SERIES_KEYS, "date"], ["line_no"]
    )
    return deduplicated.withColumn(
        "absent_features", _absent_features(has_driver)
    ).drop("line_no", "file_has")


def describe_uploads(uploads: DataFrame) -> DataFrame:
    """Compare each file's header with the sales schema and identify the first upload with identical content."""
    missing_columns = _missing_columns(col("header"))
    absent_features = _absent_features(
        {name: array_contains("header", name) for name in DRIVERS}
    )
    features = array_except(lit(list(FEATURES)), absent_features)
    digest = unhex(sha2("content", 256)).alias("digest")
    summaries = _split_files(uploads).select(
        "upload_id",
        (size(missing_columns) == 0).alias("usable"),
        missing_columns.alias("missing_columns"),
        F.filter("header", lambda name: ~name.isin(*SALES_COLUMNS)).alias(
            "extra_columns"
        ),
        when(size(missing_columns) == 0, features)
        .otherwise(array())
        .alias("feature_cols"),
        size(F.filter("lines", lambda line, index: (index > 0) & (line != "")))
        .cast("long")
        .alias("n_lines"),
        digest,
    )
    first_uploads = uploads.groupBy(digest).agg(
        F.min("upload_id").alias("first_upload_id")
    )
    joined = summaries.join(
        prepare_for_skew_join(first_uploads), "digest", "left"
    ).drop("digest")
    return joined.withColumn(
        "first_upload_id", coalesce("first_upload_id", "upload_id")
    )


def _split_files(uploads: DataFrame) -> DataFrame:
    files = with_expensive_columns(uploads, {"lines": split_lines(col("content"))})
    return with_expensive_columns(files, {"header": split_header(col("lines")[0])})


def _missing_columns(header: Column) -> Column:
    return array_except(lit(list(REQUIRED_COLUMNS)), header)


def _absent_features(has_driver: dict[str, Column]) -> Column:
    feature_names = [
        when(has_driver[driver], "").otherwise(feature)
        for feature, driver in FEATURE_SOURCE_COLUMNS.items()
    ]
    return array_remove(array(*feature_names), "")
