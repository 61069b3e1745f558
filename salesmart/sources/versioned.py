"""Atomic commits for tables stored as plain files.

Spark's ``overwrite`` deletes before it writes, so a failed job loses the table and readers can
see partial data. This module always writes new rows to a new folder, then commits a small numbered
manifest listing the folders that make up the table::

    <location>/_versions/0000000007.json
    <location>/data_<unique>/...

Earlier versions are never deleted, so concurrent readers are safe. A table should have one writer
at a time: if two conflict, the later commit fails with ``FileExistsError`` and changes nothing.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesmart.frames import create_small_df
from salesmart.sources.files import HadoopPath, ManagedFolder

# Paths relative to the table's location.
Folders = list[str]

_DATA_DIR = "data"
_APPENDED_DATA_DIR = "data_appended"
_MAX_APPENDED_FOLDERS = 200
_PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot, with writer-supplied metadata in ``notes``."""

    number: int
    schema: StructType
    folders: Folders
    notes: dict

    def folders_in(self, partitions: Collection[str] | None) -> Folders:
        """Return the folders of the given partitions, or all folders if ``partitions`` is None."""
        if partitions is None:
            return self.folders
        return [
            name for name in self.folders if _parse_partition_value(name) in partitions
        ]

    def folders_outside(self, partitions: Collection[str]) -> Folders:
        return [
            name
            for name in self.folders
            if _parse_partition_value(name) not in partitions
        ]


@dataclass(frozen=True)
class StagedWrite:
    """Data that is written but not yet committed, with its target version number."""

    location: ManagedFolder
    number: int
    schema: StructType
    folders: Folders

    def discard(self) -> None:
        self.location.remove()


class VersionedTable:
    """A Parquet table with atomic, versioned commits.

    ``partition_by`` maps each row to a short, non-null, path-safe string, such as a month.
    Partitions can then be read and overwritten independently.
    """

    def __init__(
        self, spark: SparkSession, location: str, partition_by: Column | None = None
    ):
        self.spark = spark
        self.location = HadoopPath(spark, location)
        self.partition_by = partition_by
        self._manifests = self.location / "_versions"
        self._last_seen: TableVersion | None = None

    def current(self) -> TableVersion | None:
        """Return the latest version, or None if the table doesn't exist."""
        cached_version = self._last_seen
        if cached_version is None or self._manifest(cached_version.number + 1).exists():
            name = self._manifests.last_name("*.json")
            if name:
                manifest = json.loads((self._manifests / name).read_text())
                manifest["schema"] = StructType.fromJson(manifest["schema"])
                manifest["folders"] = self._whole_folders(manifest["folders"])
                self._last_seen = TableVersion(**manifest)
        return self._last_seen

    def exists(self) -> bool:
        return self.current() is not None

    def note(self, name: str):
        """Return the metadata value for ``name``, or None if not set since the last full overwrite."""
        version = self.current()
        return version.notes.get(name) if version else None

    def create(self, schema: StructType) -> None:
        """Create an empty table if it doesn't already exist."""
        if not self.exists():
            self._record(TableVersion(1, schema, [], {}))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the latest snapshot or some of its partitions. Later writes don't affect the result."""
        return self.read_version(self._existing(), partitions)

    def read_version(
        self, version: TableVersion, partitions: Collection[str] | None
    ) -> DataFrame:
        return self._read(version.folders_in(partitions), version.schema)

    def data_paths(self) -> list[str]:
        """Return the paths of the latest version's data folders."""
        return [f"{self.location.path}/{folder}" for folder in self._existing().folders]

    def obsolete_paths(self) -> list[str]:
        """Return the folders not referenced by the latest version, for use by a retention policy.

        This includes uncommitted staged writes, so act on the list only when no writer is running.
        """
        folders = set(self._existing().folders)
        referenced_roots = {folder.partition("/")[0] for folder in folders}
        unreferenced = set(self.location.names(f"{_DATA_DIR}_*")) - referenced_roots
        for name in referenced_roots - folders:
            partition_folders = {
                f"{name}/{partition}"
                for partition in (self.location / name).names(f"{_PARTITION_COLUMN}=*")
            }
            unreferenced |= partition_folders - folders
        return [f"{self.location.path}/{name}" for name in sorted(unreferenced)]

    def partitions(self) -> set[str]:
        """Return the values of all non-empty partitions."""
        return {_parse_partition_value(folder) for folder in self._existing().folders}

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in ``df``."""
        return {row[0] for row in df.select(self.partition_by).distinct().collect()}

    def draft(self, df: DataFrame, kind: str = _DATA_DIR) -> StagedWrite:
        """Stage ``df`` in a new folder without making it visible to readers."""
        base_version = self.current()
        target = ManagedFolder(self.location, kind)
        try:
            folders = self._write(df, target)
        except Exception:
            target.remove()
            raise
        return StagedWrite(
            target,
            base_version.number + 1 if base_version else 1,
            df.schema.toNullable(),
            folders,
        )

    def read_draft(self, staged: StagedWrite) -> DataFrame:
        return self._read(staged.folders, staged.schema)

    def publish(self, staged: StagedWrite, notes: Mapping | None = None) -> None:
        """Commit a staged write, replacing the entire table."""
        self._record(
            TableVersion(
                staged.number, staged.schema, staged.folders, dict(notes or {})
            )
        )

    def replace(self, df: DataFrame, notes: Mapping | None = None) -> None:
        """Overwrite the table. ``df`` may be derived from the table itself."""
        self.publish(self.draft(df), notes)

    def replace_partitions(
        self, partitions: Collection[str], df: DataFrame, notes: Mapping | None = None
    ) -> None:
        """Drop the given partitions and add ``df`` in a single commit."""
        base_version = self._existing()
        self._amend(
            base_version,
            base_version.folders_outside(partitions),
            self.draft(df),
            notes,
        )

    def append(self, df: DataFrame, notes: Mapping | None = None) -> None:
        """Append ``df``, compacting the small folders from earlier appends once they reach the limit."""
        base_version = self._existing()
        retained_folders, kind = base_version.folders, _APPENDED_DATA_DIR
        appended_folders = [
            name for name in retained_folders if name.startswith(_APPENDED_DATA_DIR)
        ]
        if len(appended_folders) >= _MAX_APPENDED_FOLDERS:
            df = self._read(appended_folders, base_version.schema).unionByName(df)
            retained_folders, kind = [
                name
                for name in retained_folders
                if not name.startswith(_APPENDED_DATA_DIR)
            ], _DATA_DIR
        self._amend(
            base_version,
            retained_folders,
            self.draft(self.evenly_sized(df), kind),
            notes,
        )

    def annotate(self, notes: Mapping) -> None:
        """Add ``notes`` in a metadata-only commit."""
        base_version = self._existing()
        self._record(
            replace(
                base_version,
                number=base_version.number + 1,
                notes=base_version.notes | dict(notes),
            )
        )

    def evenly_sized(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` so that it is written as a few evenly sized files."""
        if self.partition_by is None:
            return df.hint("rebalance")
        with_partition_df = df.withColumn(_PARTITION_COLUMN, self.partition_by)
        return with_partition_df.hint("rebalance", _PARTITION_COLUMN).drop(
            _PARTITION_COLUMN
        )

    def _amend(
        self,
        base_version: TableVersion,
        retained_folders: Folders,
        staged: StagedWrite,
        notes: Mapping | None,
    ) -> None:
        """Commit a staged write alongside retained folders, where any new columns read as null."""
        new_fields = [
            field
            for field in staged.schema
            if field.name not in base_version.schema.names
        ]
        schema = StructType([*base_version.schema, *new_fields])
        notes = base_version.notes | dict(notes or {})
        self._record(
            TableVersion(
                base_version.number + 1,
                schema,
                retained_folders + staged.folders,
                notes,
            )
        )

    def _whole_folders(self, manifest_folders: Folders | dict) -> Folders:
        """Return the folder list. Release 0.1 maps folders to obsolete files; raise if there are any."""
        if isinstance(manifest_folders, dict) and any(manifest_folders.values()):
            raise RuntimeError(
                f"Export {self.location.path} with release 0.1 and load it anew"
            )
        return list(manifest_folders)

    def _existing(self) -> TableVersion:
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"There is no table at {self.location.path}")
        return version

    def _manifest(self, number: int) -> HadoopPath:
        return self._manifests / f"{number:010d}.json"

    def _record(self, version: TableVersion) -> None:
        manifest = {**vars(version), "schema": version.schema.jsonValue()}
        self._manifest(version.number).publish_text(json.dumps(manifest))
        self._last_seen = version

    def _read(self, folders: Folders, schema: StructType) -> DataFrame:
        if not folders:
            return create_small_df(self.spark, [], schema)
        paths = (f"{self.location.path}/{folder}" for folder in folders)
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(self, df: DataFrame, target: ManagedFolder) -> list[str]:
        if self.partition_by is None:
            df.write.parquet(target.path)
            return [target.name]
        with_partition_df = df.withColumn(_PARTITION_COLUMN, self.partition_by)
        with_partition_df.write.partitionBy(_PARTITION_COLUMN).parquet(target.path)
        return [
            f"{target.name}/{name}" for name in target.names(f"{_PARTITION_COLUMN}=*")
        ]


def _parse_partition_value(folder: str) -> str:
    return folder.partition("=")[2]
