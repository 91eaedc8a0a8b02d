"""Spark session setup, partition tuning and scratch storage for intermediate results."""

from __future__ import annotations

import math
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfcast.files import TemporaryFolder, estimate_input_bytes
from shelfcast.schema import SERIES_KEYS, Keys

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_MIN_FILE_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"

# Parquet size of about a million sales rows. Fitting models on that many takes minutes.
HEAVY_TASK_BYTES = 16 << 20

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One run overflows the default codegen cache, so each job or batch would recompile the generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scoped_folders")


def get_session(app_name: str = "shelfcast") -> SparkSession:
    """Get or create the Spark session. Master, memory and directories come from spark-submit."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    _set_conf_defaults(spark, single_machine_defaults(spark))
    return spark


def single_machine_defaults(spark: SparkSession) -> dict[str, str]:
    """Return local-mode defaults: one shuffle partition per core, which is faster than Spark's cluster-sized 200."""
    return (
        {_PARTITIONS_SETTING: str(spark.sparkContext.defaultParallelism)}
        if _is_local(spark)
        else {}
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder shared by all executors. It is deleted when the application or its `scratch_scope` exits."""
    shared_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.gettempdir()
    folder = TemporaryFolder(spark, shared_dir, f"shelfcast-{purpose}")
    _scoped_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so they don't accumulate in a long-running job."""
    created_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to shared scratch storage and read them back, so they are computed once and survive executor loss."""
    path = f"{create_scratch_folder(rows.sparkSession, purpose)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` to any Spark settings the user hasn't set."""
    applied_names = _set_conf_defaults(spark, defaults)
    try:
        yield
    finally:
        for name in applied_names:
            spark.conf.unset(name)


def repartition_for_compute(
    rows: DataFrame, keys: Keys = SERIES_KEYS, finer: int = 1
) -> DataFrame:
    """Repartition by `keys` across all cores before a compute-intensive stage.

    Adaptive query execution (AQE) sizes tasks by bytes and would coalesce hours of model fitting into a few tasks.
    This targets a small input size per task, and never uses fewer than the user's configured shuffle partitions.
    Downstream windows and aggregations on the same keys reuse the shuffle.

    `finer` multiplies the size-based partition count, for stages whose output is much larger than their input.
    """
    spark = rows.sparkSession
    partitions_by_size = math.ceil(
        finer * estimate_input_bytes(rows) / HEAVY_TASK_BYTES
    )
    configured_partitions = int(spark.conf.get(_PARTITIONS_SETTING, None) or 0)
    return rows.repartition(
        max(
            partitions_by_size,
            configured_partitions,
            spark.sparkContext.defaultParallelism,
        ),
        *keys,
    )


def repartition_if_large(
    rows: DataFrame, keys: Keys = SERIES_KEYS, finer: int = 1
) -> DataFrame:
    """Apply `repartition_for_compute` if the input needs more partitions than there are cores; otherwise rely on AQE."""
    is_large = (
        finer * estimate_input_bytes(rows)
        > HEAVY_TASK_BYTES * rows.sparkSession.sparkContext.defaultParallelism
    )
    return repartition_for_compute(rows, keys, finer) if is_large else rows


def configure_split_size(spark: SparkSession) -> None:
    """Limit the session's input splits to about a million sales rows, unless the user has set a split size.

    Map-side deduplication holds an entry for every day a task has read, which takes gigabytes with Spark's default
    128 MB Parquet splits. Splits are planned at execution time, so the setting must stay in effect.
    """
    if _set_conf_defaults(
        spark, {"spark.sql.files.maxPartitionBytes": str(HEAVY_TASK_BYTES)}
    ):
        # Preserve the default of up to 32 small files per task.
        _set_conf_defaults(
            spark, {"spark.sql.files.openCostInBytes": str(HEAVY_TASK_BYTES // 32)}
        )


def configure_shuffle_parallelism(rows: DataFrame) -> None:
    """Configure the session with enough map and reduce tasks to deduplicate `rows` in bounded memory.

    A cluster's maximum split size and shuffle partition count aren't tuned for this table, so the data per task
    would grow with it. Minimum task counts are scaled to the table size instead, unless the user has set them.
    AQE still coalesces small shuffle partitions. It measures compressed bytes, and its default 64 MB target holds
    millions of narrow rows, so the advisory partition size is also lowered when the table needs more than one task.
    """
    spark = rows.sparkSession
    configure_split_size(spark)
    n_tasks = math.ceil(estimate_input_bytes(rows) / HEAVY_TASK_BYTES)
    if spark._jconf.filesMaxPartitionBytes() > HEAVY_TASK_BYTES:
        _increase_conf_unless_user_set(
            spark,
            _MIN_FILE_PARTITIONS_SETTING,
            n_tasks,
            spark.sparkContext.defaultParallelism,
        )
    _increase_conf_unless_user_set(
        spark,
        _INITIAL_PARTITIONS_SETTING,
        n_tasks,
        int(spark.conf.get(_PARTITIONS_SETTING)),
    )
    if n_tasks > 1:
        _set_conf_defaults(
            spark, {_ADVISORY_PARTITION_SIZE_SETTING: str(HEAVY_TASK_BYTES)}
        )


def _increase_conf_unless_user_set(
    spark: SparkSession, name: str, least: int, default: int
) -> None:
    """Increase an integer setting unless the user set it. A tracking key in the session identifies values set here."""
    current = spark.conf.get(name, None)
    tracking_key = f"shelfcast.raised.{name}"
    target = max(least, default)
    if current in (None, spark.conf.get(tracking_key, None)) and target > int(
        current or default
    ):
        for setting in (name, tracking_key):
            spark.conf.set(setting, str(target))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _set_conf_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    unset_names = [name for name in defaults if spark.conf.get(name, None) is None]
    for name in unset_names:
        spark.conf.set(name, defaults[name])
    return unset_names
