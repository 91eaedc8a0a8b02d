"""Parquet tables with atomic overwrites and upserts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc_nulls_last, expr, lit, rank, when
from pyspark.sql.types import StructType

from shelfcast.operators.relational import prefilter_by_range
from shelfcast.schema import Keys
from shelfcast.sources.versions import PartitionSpec, Version, VersionedOutput

MAX_CHANGE_FOLDERS = 16
STORE_BUCKETS = 16

_PART = "_part"

Partitions = Mapping[str, Sequence[str]]


def month_layout(date: str = "date") -> PartitionSpec:
    """Partition by month, for tables whose updates mostly affect recent dates."""
    return PartitionSpec(date, f"year({date}) * 100 + month({date})")


def store_bucket_layout(
    n_buckets: int = STORE_BUCKETS, gather: bool = True
) -> PartitionSpec:
    """Partition by hash bucket of `store_id`, for tables that are read or updated one series at a time."""
    return PartitionSpec("store_id", f"pmod(xxhash64(store_id), {n_buckets})", gather)


class PartitionedTable(VersionedOutput):
    """A merge-on-read table. Each partition has a base folder plus one change folder per upsert that touched it.

    An upsert writes only the changed rows, so its cost scales with the change rather than the table. Reads filter out
    superseded rows. `key` may identify a group of rows, such as a series, which is then replaced as a whole.

    `layout` must be based on a key column. It takes effect on `replace`; other writes use the stored partition spec.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Keys = (),
        layout: PartitionSpec | None = None,
        options: dict | None = None,
    ) -> None:
        super().__init__(spark, path)
        if layout and layout.column not in key:
            raise ValueError(
                f"a table can't be laid out by {layout.column}, which is not part of its key"
            )
        self.key = list(key)
        self._layout = layout
        self._options = options or {}

    def read(self, **derived: Column) -> DataFrame:
        """Read the current snapshot. Only partitions with changes need a merge join; the rest are scanned directly.

        `derived` columns are computed before the join, so a large column used only to derive them is never shuffled.
        """
        version = self.current()
        changed = {
            name: folders
            for name, folders in version.partitions.items()
            if len(folders) > 1
        }
        unchanged = {
            name: folders
            for name, folders in version.partitions.items()
            if name not in changed
        }
        rows = self._scan(unchanged, version).withColumns(derived)
        return _drop_tombstones(
            rows.union(self._merged(changed, version, **derived)) if changed else rows,
            version,
            *derived,
        )

    def read_matching(self, lookup_df: DataFrame, join_keys: Keys) -> DataFrame:
        """Semi-join the table with `lookup_df` on the key columns `join_keys`. Evaluates `lookup_df` multiple times.

        Prunes partitions that `lookup_df` doesn't touch, and skips files outside its range of any bigint join key.
        """
        version = self.current()
        partitions = version.partitions
        if version.layout and version.layout.column in join_keys:
            required = {
                f"{_PART}={value}"
                for (value,) in lookup_df.selectExpr(version.layout.part)
                .distinct()
                .collect()
            }
            partitions = {
                name: folders
                for name, folders in partitions.items()
                if name in required
            }
        rows = self._scan(partitions, version)
        for name, dtype in rows.dtypes:
            if name in join_keys and dtype == "bigint":
                rows = prefilter_by_range(rows, lookup_df, name)
        matching = rows.join(
            lookup_df.select(*join_keys).distinct(), list(join_keys), "left_semi"
        )
        has_changes = any(len(folders) > 1 for folders in partitions.values())
        return _drop_tombstones(
            self._last_writes(matching) if has_changes else matching, version
        )

    def last_written(self) -> DataFrame:
        """Return the rows written by the latest upsert or overwrite."""
        version = self.current()
        latest_folder = version.folders[-1]
        partitions = {
            name: [latest_folder]
            for name, folders in version.partitions.items()
            if latest_folder in folders
        }
        return _drop_tombstones(self._scan(partitions, version), version)

    def start_with(self, rows: DataFrame) -> PartitionedTable:
        """Create the table from `rows` if it doesn't exist."""
        return self if self.exists() else self.replace(rows)

    def replace(self, rows: DataFrame, label: str | None = None) -> PartitionedTable:
        return self._write(rows, {}, rows.schema, label, self._layout)

    def upsert(
        self,
        rows: DataFrame,
        removed: DataFrame | Column | None = None,
        label: str | None = None,
        merge_schema: bool = False,
    ) -> PartitionedTable:
        """Atomically upsert `rows`, replacing all stored rows with the same keys, and delete the keys in `removed`.

        `removed` is a DataFrame of keys, or a condition that marks some of `rows` as deletes. Rows are cast to the
        table schema, and missing columns are null. With `merge_schema`, new columns in `rows` are added to the table.
        """
        if not self.key:
            raise ValueError("a table without a key can only be replaced")
        version = self.compact(MAX_CHANGE_FOLDERS).current()
        new_fields = [
            field
            for field in rows.schema
            if merge_schema and field.name not in version.schema.names
        ]
        schema = StructType([*version.schema, *new_fields])
        if isinstance(removed, DataFrame):
            tombstones = removed.select(*self.key, lit(True).alias("_removed"))
            rows = rows.unionByName(tombstones, allowMissingColumns=True)
        elif removed is not None:
            rows = rows.withColumn("_removed", when(removed, True))
        rows = rows.withColumn("_version", lit(version.number + 1))
        output_fields = [
            field for field in _with_markers(schema) if field.name in rows.columns
        ]
        changes = rows.select(
            *(
                col(field.name).cast(field.dataType.simpleString())
                for field in output_fields
            )
        )
        return self._write(changes, version.partitions, schema, label, version.layout)

    def compact(self, min_change_folders: int = 1) -> PartitionedTable:
        """Compact only the partitions that have at least `min_change_folders` change folders.

        A partition's changes are merged into one folder, or into its base once they reach half the base's size.
        """
        version = self.current()
        eligible = {
            name: folders
            for name, folders in version.partitions.items()
            if len(folders) > min_change_folders
        }
        sizes = {
            name: [self.root.size_of(f"{folder}/{name}") for folder in eligible[name]]
            for name in eligible
        }
        full_rewrites = {
            name: eligible[name]
            for name, (base, *changes) in sizes.items()
            if 2 * sum(changes) >= base
        }
        if full_rewrites:
            merged = self._merged(full_rewrites, version).filter(
                col("_removed").isNull()
            )
            version = self._rewrite(merged, full_rewrites, version)
        if changes := {
            name: folders[1:]
            for name, folders in eligible.items()
            if name not in full_rewrites
        }:
            self._rewrite(
                self._last_writes(self._scan(changes, version)), changes, version
            )
        return self

    def _merged(
        self, partitions: Partitions, version: Version, /, **derived: Column
    ) -> DataFrame:
        """Read `partitions` without superseded rows. The anti-join needs no shuffle if the changed keys can be broadcast."""
        changes = self._scan(
            {name: folders[1:] for name, folders in partitions.items()}, version
        )
        latest = changes.groupBy(*self.key).agg(F.max("_version").alias("version"))
        latest = latest.toDF(*(f"_latest_{name}" for name in latest.columns))
        keys_match = [col(name) == col(f"_latest_{name}") for name in self.key]
        is_superseded = coalesce("_version", lit(0)) < col("_latest_version")
        return (
            self._scan(partitions, version)
            .withColumns(derived)
            .join(latest, [*keys_match, is_superseded], "left_anti")
        )

    def _last_writes(self, rows: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(*self.key).orderBy(desc_nulls_last("_version"))
        )
        return (
            rows.withColumn("_age", version_rank).filter(col("_age") == 1).drop("_age")
        )

    def _scan(self, partitions: Partitions, version: Version) -> DataFrame:
        paths = [
            self.root / f"{folder}/{name}"
            for name, folders in partitions.items()
            for folder in folders
        ]
        schema = _with_markers(version.schema)
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else _empty_dataframe(self.spark, schema)
        )

    def _rewrite(
        self, rows: DataFrame, replaced: Partitions, version: Version
    ) -> Version:
        retained = {
            name: [folder for folder in folders if folder not in replaced.get(name, ())]
            for name, folders in version.partitions.items()
        }
        sorted_rows = rows.sortWithinPartitions(*self.key)
        return self._write(
            sorted_rows, retained, version.schema, version.label, version.layout
        ).current()

    def _write(
        self,
        rows: DataFrame,
        retained: Partitions,
        schema: StructType,
        label: str | None,
        layout: PartitionSpec | None,
    ) -> PartitionedTable:
        version_number, folder = self._begin()
        if layout:
            rows = rows.withColumn(_PART, expr(layout.part))
            sorted_rows = (
                rows.hint("rebalance", _PART) if layout.gather else rows
            ).sortWithinPartitions(_PART, *self.key)
            sorted_rows.write.options(**self._options).partitionBy(_PART).parquet(
                self.root / folder
            )
        else:
            rows.write.options(**self._options).parquet(self.root / folder)
        partitions = {
            name: list(folders) for name, folders in retained.items() if folders
        }
        existing_folders = sorted(
            {existing for folders in partitions.values() for existing in folders}
        )
        for name in self.root.names(f"{folder}/{_PART}=*") if layout else [""]:
            partitions.setdefault(name, []).append(folder)
        self._commit(
            Version(
                version_number,
                [*existing_folders, folder],
                schema,
                label,
                partitions,
                layout,
            )
        )
        return self


def _with_markers(schema: StructType) -> StructType:
    """Add the change folders' version and tombstone columns to `schema`. Base files lack them, so they read as null."""
    return StructType(list(schema)).add("_version", "long").add("_removed", "boolean")


def _empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def _drop_tombstones(rows: DataFrame, version: Version, *also: str) -> DataFrame:
    return rows.filter(col("_removed").isNull()).select(
        *dict.fromkeys([*version.schema.names, *also])
    )
