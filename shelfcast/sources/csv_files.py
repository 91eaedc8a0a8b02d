"""Read sales data from, and export results to, CSV files with headers."""

from __future__ import annotations

import csv
import re
import uuid
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    count,
    crc32,
    explode,
    format_string,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    regexp_replace,
    substring_index,
    trim,
    unix_millis,
    when,
)
from pyspark.sql.types import StructType

from shelfcast.files import Folder, TemporaryFolder, list_input_files
from shelfcast.functions.csv_fields import (
    as_date,
    split_fields,
    split_header,
    unless_missing,
)
from shelfcast.functions.numbers import finite_or_null
from shelfcast.operators.relational import with_prefix_sum_over_ranges, with_prefix_sum
from shelfcast.operators.uploads import header_layout
from shelfcast.schema import (
    EXTRAS_COLUMN,
    FEATURES,
    REQUIRED_COLUMNS,
    SALES_TYPES,
    Keys,
    require_columns,
    supplied_features,
)
from shelfcast.session import default_settings, materialize
from shelfcast.sources.versions import Version, VersionedOutput

# Pointer file in an output folder, containing the subfolder name of the latest completed write.
CURRENT = "CURRENT"
STREAM_BATCH_BYTES = 1 << 30

_HISTORY_TYPES = {**SALES_TYPES, "record_id": "bigint"}

# RFC 4180 quoting. Leading and trailing whitespace is preserved because it is significant in keys.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_SPLIT_KEYS = ["_file", "_split_start"]
# Force one task per file, regardless of file size.
_TASK_PER_FILE_CONF = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
# Metadata files written alongside job output: commit markers, summaries and checksums.
_JOB_MARKER_PATTERN = r"_SUCCESS|_(common_)?metadata|_(started|committed)_\d+|\..*\.crc"


class CsvExport(VersionedOutput):
    """A versioned CSV export with headers, ISO dates and nulls as empty fields. Each write replaces the previous one.

    External tools locate the latest subfolder through the `CURRENT` pointer file.
    """

    def write(
        self, df: DataFrame, label: str | None = None, partition_by: Keys = ()
    ) -> CsvExport:
        """Write `df` as a new version, optionally partitioned into subfolders by the `partition_by` columns."""
        version_number, folder = self._begin()
        _write_csv(df, self.root / folder, partition_by)
        self.root.update_text(CURRENT, folder)
        self._commit(Version(version_number, [folder], df.schema, label))
        return self

    def folder(self) -> str:
        """Return the path of the current version's folder."""
        return self.root / self.current().folders[0]

    def read(self) -> DataFrame:
        """Read the current version with its stored schema. Each file's header must match that schema."""
        return _read_csv(self.spark, self.folder(), self.current().schema)

    def read_in_order(self) -> DataFrame:
        """Read the current version with a global, 1-based `position` column, ordered by part file number and row."""
        df = self.read()
        part_number = regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast(
            "int"
        )
        with_position = df.select("*", part_number.alias("_part"), *_source_position())
        numbered = with_prefix_sum_over_ranges(
            with_position, "_part", "_rows_before", lit(1), ["_file", "_row"]
        )
        return numbered.select((col("_rows_before") + 1).alias("position"), *df.columns)


class Publication:
    """A set of results published atomically under a fixed path, as CSV files with headers.

    The `CURRENT` file points to a run folder with one subfolder per result. A publisher deletes its own runs when
    they fail or have been superseded twice, so readers of the previous run can still finish. It never deletes
    runs written by another process; `leftovers` lists those for a retention job.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.root = spark, Folder(spark, path)
        self._published: list[TemporaryFolder] = []

    def publish(self, results: Mapping[str, DataFrame]) -> None:
        folder = TemporaryFolder(self.spark, self.root.path, "run")
        try:
            for name, df in results.items():
                _write_csv(df, folder / name)
        except BaseException:
            folder.remove()
            raise
        folder.keep()
        self.root.update_text(CURRENT, folder.path.rpartition("/")[2])
        self._published.append(folder)
        if len(self._published) > 2:
            self._published.pop(0).remove()

    def folder(self) -> str:
        """Return the latest completed run's folder, resolved from the pointer file alone."""
        return self.root / self.root.read_text(CURRENT)

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        return _read_csv(self.spark, f"{self.folder()}/{name}", schema)

    def leftovers(self) -> list[str]:
        """List all run folders except the current one. Only call this when no run is in progress."""
        return sorted(
            {self.root / name for name in self.root.names("run-*")} - {self.folder()}
        )


def read_sales_csv(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read sales history from a CSV file, folder, glob or `CsvExport`, mapping each file's columns by its header.

    Keys are preserved verbatim. User-supplied lookback features are cast to double, columns named after a computed
    feature are dropped, and other unknown columns go into `extras`. Missing required columns, unparseable values and
    hidden files that Spark would skip all raise an error; use `plans.ingest` for files that may be malformed.

    `record_id` must be set on every row or absent from all files. If absent, it is generated in file name and line
    order, so later rows supersede earlier ones. Set `multiline` if quoted fields contain line breaks; this makes
    files non-splittable. Parsing runs once, eagerly, and the result is materialized in shared scratch storage.
    """
    path = _resolve_data_path(spark, path)
    if hidden_files := _list_hidden_files(spark, path):
        raise ValueError(
            f"{hidden_files[0]} can't be read because its name starts with '_' or '.'"
        )
    headers = _read_headers(spark, path)
    file_by_header = dict(
        sorted(headers.groupBy("header").agg(F.min("_file")).collect())
    )
    if not file_by_header:
        raise ValueError(f"{path} holds no CSV header")
    layouts = {header: next(csv.reader([header])) for header in file_by_header}
    has_record_id = any("record_id" in names for names in layouts.values())
    for header, names in layouts.items():
        require_columns(
            names,
            [*REQUIRED_COLUMNS, *["record_id"] * has_record_id],
            file_by_header[header],
        )
    history = _bind_columns(
        _split_lines(spark, path, headers, layouts, multiline), list(layouts.values())
    )
    return (
        materialize(history.drop(*_SPLIT_KEYS, "_row"), "history")
        if has_record_id
        else _number_rows(history, "record_id")
    )


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of CSV files as raw lines, in the schema expected by `operators.uploads`.

    Large files are split across tasks. An empty file yields one empty line, so it is rejected with reason `header`.
    A hidden file, which Spark skips because its name starts with '_' or '.', is rejected with reason `file_name`.
    """
    path = _resolve_data_path(spark, path)
    with _limit_listing_parallelism(spark):
        text_df = spark.read.text(path, lineSep="\n")
        skipped_files = list_skipped_files(spark, path)
    return number_lines(_select_raw_lines(text_df)).unionByName(skipped_files)


def watch_csv_folder(
    spark: SparkSession, path: str, batch_bytes: int = STREAM_BATCH_BYTES
) -> DataFrame:
    """Stream raw lines from new files in a folder. Each micro-batch contains whole files, as `number_lines` requires."""
    return _select_raw_lines(
        spark.readStream.option("maxBytesPerTrigger", batch_bytes).text(
            path, lineSep="\n"
        )
    )


def number_lines(raw_lines: DataFrame) -> DataFrame:
    """Add a per-file `line_no` and the file's header `layout`. `raw_lines` must still be in scan order."""
    lines = _number_rows(
        raw_lines.withColumn("_row", monotonically_increasing_id()),
        "line_no",
        within=["_file"],
    )
    headers = lines.filter(col("line_no") == 1).withColumn(
        "header", split_header(col("raw_line"))
    )
    layouts = materialize(
        headers.select("upload_id", header_layout(col("header")).alias("layout")),
        "layouts",
    )
    return lines.join(layouts, "upload_id")


def list_skipped_files(spark: SparkSession, path: str) -> DataFrame:
    """Return a placeholder first line for each file Spark skips: empty for an empty file, null for a hidden one.

    Only lists files; their contents are never read.
    """
    files = spark.read.format("binaryFile").load(path)
    normalized_path = regexp_replace("path", "^([^:]+):///", "$1:/").alias("path")
    non_empty = files.select(col("_metadata.file_path").alias("path"))
    empty = (
        list_input_files(files)
        .select(normalized_path)
        .join(non_empty.select(normalized_path), "path", "left_anti")
    )
    hidden = spark.range(1).select(
        explode(lit(_list_hidden_files(spark, path)).cast("array<string>")).alias(
            "path"
        )
    )
    return _build_placeholder_lines(empty, "").union(
        _build_placeholder_lines(hidden, None)
    )


def _select_raw_lines(text_df: DataFrame) -> DataFrame:
    """Select each line of a text source with its `upload_id`, file path and split offset."""
    file_path, split_start, _ = _source_position()
    return text_df.select(
        _upload_id(),
        regexp_replace("value", r"\r\z", "").alias("raw_line"),
        file_path,
        split_start,
    )


def _upload_id() -> Column:
    """Build an ID from the file's modification time, name and path checksum, so newer files get higher IDs."""
    metadata = col("_metadata")
    parts = (
        unix_millis(metadata.file_modification_time),
        metadata.file_name,
        crc32(metadata.file_path),
    )
    return format_string("%013d_%s_%08x", *parts).alias("upload_id")


def _write_csv(df: DataFrame, path: str, partition_by: Keys = ()) -> None:
    df.write.options(**_CSV_OPTIONS, lineSep="\n").partitionBy(*partition_by).csv(path)


def _read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    # Use a nullValue that matches no field, so only unquoted empty fields are null and "" stays an empty string.
    options = {
        "lineSep": "\n",
        "multiLine": True,
        "enforceSchema": False,
        "nullValue": uuid.uuid4().hex,
    }
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    with _limit_listing_parallelism(spark):
        return (
            spark.read.options(**_CSV_OPTIONS, **options)
            .schema(schema)
            .csv(path)
            .select(*schema.names)
        )


def _limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap the number of file listing tasks. Spark's default of one per subfolder costs far more than the listing."""
    return default_settings(
        spark,
        {_LISTING_PARALLELISM_SETTING: str(4 * spark.sparkContext.defaultParallelism)},
    )


def _resolve_data_path(spark: SparkSession, path: str) -> str:
    """Return the current version's folder if `path` is an export root, otherwise `path` itself."""
    root = Folder(spark, path)
    return root / root.read_text(CURRENT) if root.has(CURRENT) else path


def _list_hidden_files(spark: SparkSession, path: str) -> list[str]:
    """List the hidden files in a folder or glob that Spark's readers skip, excluding job metadata files."""
    parent, _, basename = path.rstrip("/").rpartition("/")
    glob_matches = (
        Folder(spark, parent or ".").paths(f"[_.]{basename}")
        if basename.startswith("*")
        else []
    )
    candidates = Folder(spark, path).paths("[_.]*") + glob_matches
    return [
        file
        for file in candidates
        if not re.fullmatch(_JOB_MARKER_PATTERN, file.rpartition("/")[2])
    ]


def _build_placeholder_lines(files: DataFrame, raw_line: str | None) -> DataFrame:
    """Build one line per `path`, with an empty header layout and an `upload_id` that sorts before all files read."""
    upload_id = format_string(
        "%013d_%s_%08x", lit(0), substring_index("path", "/", -1), crc32("path")
    )
    layout = header_layout(array().cast("array<string>"))
    columns = {
        "upload_id": upload_id,
        "raw_line": lit(raw_line).cast("string"),
        "line_no": lit(1),
        "layout": layout,
    }
    return files.withColumns(columns).drop("path")


def _read_headers(spark: SparkSession, path: str) -> DataFrame:
    """Read the `header` of each `_file` that has one. Each task reads one file, stopping at its first non-blank line."""
    session = spark.newSession()
    for name, value in _TASK_PER_FILE_CONF.items():
        session.conf.set(name, value)
    lines = (
        session.read.text(path)
        .filter(trim("value") != "")
        .select("_metadata.file_path", "value")
    )
    first_lines = lines.rdd.mapPartitions(lambda rows: islice(rows, 1)).coalesce(
        spark.sparkContext.defaultParallelism
    )
    return materialize(
        spark.createDataFrame(first_lines, "_file string, header string"), "headers"
    )


def _split_lines(
    spark: SparkSession,
    path: str,
    headers: DataFrame,
    layouts: Mapping[str, Sequence[str]],
    multiline: bool,
) -> DataFrame:
    """Parse data lines into columns `_0`, `_1`, etc., with their source position and their file's `_layout` index."""
    field_counts = [len(names) for names in layouts.values()]
    raw_schema = ", ".join(
        f"_{position} string" for position in range(max(field_counts))
    )
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=multiline)
    if len(layouts) == 1:
        return (
            reader.schema(raw_schema)
            .csv(path, mode="FAILFAST")
            .select("*", *_source_position(), lit(0).alias("_layout"))
        )

    # The corrupt record column captures any line whose field count differs from the widest layout.
    df = reader.schema(f"{raw_schema}, _text string").csv(
        path, columnNameOfCorruptRecord="_text"
    )
    layout_index = array_position(lit(list(layouts)), col("header")).cast("int") - 1
    df = materialize(df.select("*", *_source_position()), "fields").join(
        headers.withColumn("_layout", layout_index), "_file"
    )
    line = regexp_replace("_text", r"\A[\r\n]+|[\r\n]+\z", "")
    n_fields = when(line.isNull(), max(field_counts)).otherwise(
        array_size(split_fields(line))
    )
    is_malformed = ~n_fields.eqNullSafe(lit(field_counts)[col("_layout")])
    parse_error = raise_error(
        concat(lit("a line doesn't have the fields of its header in "), "_file")
    )
    return df.withColumn(
        "_layout", when(is_malformed, parse_error).otherwise(col("_layout"))
    )


def _bind_columns(lines: DataFrame, layouts: Sequence[Sequence[str]]) -> DataFrame:
    def resolve_field(name: str) -> Column:
        positions = {
            index: names.index(name)
            for index, names in enumerate(layouts)
            if name in names
        }
        return coalesce(
            *(
                when(col("_layout") == index, col(f"_{pos}"))
                for index, pos in positions.items()
            )
        )

    fields = {
        name: resolve_field(name)
        for name in dict.fromkeys(name for names in layouts for name in names)
    }
    types = _HISTORY_TYPES | dict.fromkeys(supplied_features(fields), "double")
    typed_fields = {
        name: _cast_field(fields[name], name, dtype)
        for name, dtype in types.items()
        if name in fields
    }
    # Sanitize column names, since Spark parses dots and backticks as identifier syntax.
    columns = [
        column.alias(re.sub("[.`]", "_", name)) for name, column in typed_fields.items()
    ]
    if extras := [
        name for name in fields if name not in types and name not in FEATURES
    ]:
        values = array(*(unless_missing(fields[name]) for name in extras))
        columns.append(map_from_arrays(lit(extras), values).alias(EXTRAS_COLUMN))
    return lines.select(*columns, *_SPLIT_KEYS, "_row")


def _cast_field(field: Column, name: str, dtype: str) -> Column:
    if dtype == "string":
        return field
    parse_error = raise_error(
        concat(lit(f"unreadable {name}: "), coalesce(field, lit("(empty)")))
    )
    if dtype == "bigint":
        return coalesce(field.try_cast(dtype), parse_error)
    error_if_present = when(unless_missing(field).isNotNull(), parse_error)
    if dtype == "date":
        return coalesce(as_date(field), error_if_present)
    number = field.try_cast("double")
    if dtype == "int":
        return coalesce(
            when(number == number.try_cast(dtype), number.cast(dtype)), error_if_present
        )
    return finite_or_null(coalesce(number, error_if_present))


def _source_position() -> list[Column]:
    """Return file, split offset and row ID columns, which sort in file and line order however Spark splits the files."""
    return [
        col("_metadata.file_path").alias("_file"),
        col("_metadata.file_block_start").alias("_split_start"),
        monotonically_increasing_id().alias("_row"),
    ]


def _number_rows(df: DataFrame, output_col: str, within: Keys = ()) -> DataFrame:
    """Replace the `_source_position` columns with a 1-based row number. Sorts only per-split counts, never the rows."""
    # Materialize first to keep positions stable, since a second scan may split the files differently.
    df = materialize(df, "lines")
    splits = df.groupBy(*_SPLIT_KEYS).agg(
        count("*").alias("size"), F.min("_row").alias("first_row")
    )
    splits = with_prefix_sum(splits, "rows_before", col("size"), _SPLIT_KEYS, within)
    offsets = splits.select(
        *_SPLIT_KEYS, (col("rows_before") + 1 - col("first_row")).alias("_shift")
    )
    numbered = df.join(materialize(offsets, "splits"), _SPLIT_KEYS).withColumn(
        output_col, col("_row") + col("_shift")
    )
    return numbered.drop(*_SPLIT_KEYS, "_row", "_shift")
