"""Shared Spark helpers for the text operators: mapping over size-bounded text slices and materializing results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm import ragged
from shelfcast.session import default_settings, create_scratch_folder

ID_COLUMNS = ("doc_id",)

# Approximate bytes of text a task processes at a time. A single text larger than this is processed whole.
SLICE_BYTES = 4 << 20

_MAX_BROADCAST_ROWS = 500_000
_MATERIALIZE_CONF = {
    # Upstream shuffle files are never read again once the output is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, dropping rows with a null id and replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text")).where(
        "doc_id IS NOT NULL"
    )


def passthrough_columns(keep: Sequence[str], added: Iterable[str]) -> list[Column]:
    """Return the `keep` columns whose names don't collide (case-insensitively) with a name in `added`."""
    added_names = {name.lower() for name in added}
    return [
        col("`" + name.replace("`", "``") + "`")
        for name in keep
        if name.lower() not in added_names
    ]


def iter_text_slices(
    batches: Iterable[pa.RecordBatch],
    column: str | int = "text",
    limit: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in ragged.slice_by_weight(
            pc.binary_length(batch.column(column)).to_numpy(), limit
        ):
            yield batch[row_slice]


def map_texts(
    df: DataFrame,
    func: Callable[..., Mapping[str, Sequence]],
    schema: str,
    keep: Sequence[str],
    inputs: Sequence[Column] | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to slices of `df`, returning the `keep` columns followed by the `schema` columns for each row.

    `func` receives a slice of each of `inputs` as an Arrow array and returns the new columns by name. The first
    input is the text, which is the only input by default. New columns replace `keep` columns of the same name.
    """
    added_schema = StructType.fromDDL(schema)
    added_arrow_schema = to_arrow_schema(added_schema)
    passthrough = passthrough_columns(keep, added_schema.names)
    output_schema = StructType([*df.select(*passthrough).schema, *added_schema])
    n_passthrough = len(passthrough)
    output_names = output_schema.names

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, n_passthrough, slice_bytes):
            texts, *extra_inputs = batch.columns[n_passthrough:]
            added_batch = pa.RecordBatch.from_pydict(
                func(texts.cast(pa.string()), *extra_inputs), added_arrow_schema
            )
            yield pa.RecordBatch.from_arrays(
                batch.columns[:n_passthrough] + added_batch.columns, output_names
            )

    selected_columns = [*passthrough, *(inputs or [text_or_empty()])]
    return df.select(
        *(column.alias(f"_{i}") for i, column in enumerate(selected_columns))
    ).mapInArrow(map_batches, output_schema)


def broadcast_with_worker_cache[Data, Built](
    spark: SparkSession, build: Callable[[Data], Built], data: Data
) -> Callable[[], Built]:
    """Broadcast size-bounded `data` and return a getter that tasks call for `build(data)`, cached per worker."""
    broadcast_var = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Built:
        if "built" not in broadcast_var.value:
            broadcast_var.value["built"] = build(broadcast_var.value["data"])
        return broadcast_var.value["built"]

    return get_or_build


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` in shared scratch storage so that it survives executor loss, and free its shuffle files."""
    return materialize_in(df, create_scratch_folder(df.sparkSession, label))


def materialize_in(df: DataFrame, folder: str) -> DataFrame:
    """Like `materialize`, but write to an existing scratch folder so the result outlives a nested `scratch_scope`."""
    spark, path = df.sparkSession, f"{folder}/rows"
    with default_settings(spark, _MATERIALIZE_CONF):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` has few enough rows, to avoid shuffling the other side of a join.

    Expects a materialized DataFrame with only a few numeric columns.
    """
    return broadcast(df) if df.count() <= _MAX_BROADCAST_ROWS else df


def count_partitions_needed(total_size: int | None, partition_size: int) -> int:
    """Return `ceil(total_size / partition_size)`, with a minimum of 1. `total_size` is None for an empty table."""
    return max(1, -(-(total_size or 0) // partition_size))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
