"""Versioned outputs with atomic commits.

Spark's overwrite mode clears a folder before writing, so a job that fails midway loses the data. Here each write
goes to a new subfolder and is committed by a small, numbered manifest that references it. Readers use the latest
manifest, so they never see partial writes. Each output supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from shelfcast.files import Folder


class PartitionSpec(NamedTuple):
    """A table's partitioning: the SQL expression `part` derives each row's partition value from `column`.

    With `gather`, rows are rebalanced by partition before writing, which produces fewer, larger files.
    """

    column: str
    part: str
    gather: bool = True


@dataclass(frozen=True)
class Version:
    """Metadata of a committed write, including its data subfolders (oldest first) and a writer-supplied label.

    For tables, `partitions` maps each partition to the subfolders that contain its rows.
    """

    number: int
    folders: list[str]
    schema: StructType
    label: str | None
    partitions: dict[str, list[str]] = field(default_factory=dict)
    layout: PartitionSpec | None = None


class VersionedOutput:
    """An output folder whose contents are defined by its latest committed version."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.root = Folder(spark, path)
        self._records = Folder(spark, self.root / "_versions")
        self._number_seen = 0

    def exists(self) -> bool:
        return self._last_number() > 0

    def is_labelled(self, label: str) -> bool:
        """Return whether the latest committed version has the given label."""
        return self.exists() and self.current().label == label

    def current(self) -> Version:
        version_number = self._last_number()
        if not version_number:
            raise FileNotFoundError(f"no finished output in {self.root.path}")
        manifest = json.loads(
            self._records.read_text(_version_file_name(version_number))
        )
        folders = manifest["folders"]
        schema = StructType.fromJson(manifest["schema"])
        layout = manifest.get("layout")
        partitions = manifest.get("partitions", {"": folders})
        return Version(
            version_number,
            folders,
            schema,
            manifest["label"],
            partitions,
            layout and PartitionSpec(*layout),
        )

    def superseded_folders(self) -> list[str]:
        """List the folders of superseded versions and aborted writes, for a retention job to expire."""
        version = self.current()
        return [
            self.root / name
            for name in self.root.names("v[0-9]*-*")
            if name not in version.folders
            and int(name[1:].partition("-")[0]) <= version.number
        ]

    def _begin(self) -> tuple[int, str]:
        """Return the next version's number and folder name."""
        version_number = self._last_number() + 1
        return version_number, f"v{version_number:06d}-{uuid.uuid4().hex[:8]}"

    def _commit(self, version: Version) -> None:
        manifest = vars(version) | {"schema": version.schema.jsonValue()}
        self._records.create_text(
            _version_file_name(version.number), json.dumps(manifest)
        )

    def _last_number(self) -> int:
        """Return the latest committed version number, or 0 if there is none.

        Streaming jobs write a manifest per micro-batch, so list them once and then only probe for newer versions.
        """
        if not self._number_seen:
            self._number_seen = int(
                (self._records.last_name("*.json") or "0").removesuffix(".json")
            )
        while self._records.has(_version_file_name(self._number_seen + 1)):
            self._number_seen += 1
        return self._number_seen


def _version_file_name(version_number: int) -> str:
    return f"{version_number:010d}.json"
