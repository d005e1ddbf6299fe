"""Versioned Parquet tables with atomic commits.

Plain Parquet has no transactions, so every write goes to a new folder and becomes visible through a
small version file that lists the table's folders:

    table/version-0000000007.json
    table/data/<random name>/part-*.parquet

A job that fails before creating the version file leaves the table unchanged, and readers of earlier
versions are unaffected by writes. Superseded folders remain until `VersionedTable.vacuum` is called.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit
from pyspark.sql.types import StructType

from tremorline.errors import ConcurrentWriteError
from tremorline.filesystem import Folder, OwnedFolder, copy_files
from tremorline.scratch import write_measured


@dataclass(frozen=True)
class Version:
    """A table snapshot. Version 0 represents a table that does not exist yet.

    `notes` holds commit metadata such as job progress. It is committed atomically with the data.
    """

    number: int = 0
    folders: tuple[str, ...] = ()
    notes: dict[str, Any] = field(default_factory=dict)

    def next(self) -> Self:
        """Return the next version, uncommitted, with the same folders and metadata."""
        return type(self)(self.number + 1, self.folders, self.notes)

    def holding(self, folders: Iterable[str]) -> Self:
        """Return a copy with its data folders replaced."""
        return type(self)(self.number, tuple(folders), self.notes)

    def noting(self, **notes: Any) -> Self:
        """Return a copy with `notes` merged into the existing metadata."""
        return type(self)(self.number, self.folders, {**self.notes, **notes})


@dataclass(frozen=True)
class StorageUsage:
    """File count and total size of a set of data files."""

    file_count: int
    byte_count: int


def get_partition_value(folder: str, column: str) -> str:
    """Return the value from a `.../column=value` path, or "" if it is not partitioned by that column."""
    return folder.partition(f"/{column}=")[2]


def _version_file_name(number: int) -> str:
    return f"version-{number:010d}.json"


class VersionedTable:
    """A fixed-schema table that supports a single writer and concurrent readers."""

    _FILE_ORDER: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self.folder = Folder(spark, path)
        self._written: dict[str, OwnedFolder] = {}
        self._newest_seen = 0

    def version(self, number: int) -> Version:
        """Load a committed version by number."""
        metadata = json.loads(self.folder.read_text(_version_file_name(number)))
        return Version(
            metadata["number"], tuple(metadata["folders"]), metadata["notes"]
        )

    def current(self) -> Version:
        """Return the latest committed version. Numbers are contiguous, so exponential search avoids a listing."""
        number, step = self._newest_seen, 1
        while step:
            if self.folder.exists(_version_file_name(number + step)):
                number, step = number + step, 2 * step
            else:
                step //= 2
        self._newest_seen = number
        return self.version(number) if number else Version()

    def exists(self) -> bool:
        return self.current().number > 0

    def is_empty(self) -> bool:
        return not self.current().folders

    def scan(self, folders: Sequence[str]) -> DataFrame:
        """Read the given data folders."""
        if not folders:
            # Catalyst optimises this away, which it cannot do with `createDataFrame([])`.
            nulls = (
                f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
                for column in self.schema
            )
            return self.spark.range(0).limit(0).selectExpr(*nulls)
        return self.spark.read.schema(self.schema).parquet(
            *(self.folder / name for name in folders)
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        return self.scan(self.current().folders)

    def stage(
        self, rows: DataFrame, split_by: str | None = None, **metrics: Column
    ) -> tuple[list[str], dict[str, Any]]:
        """Write rows without committing them, optionally partitioned by `split_by`.

        Returns the non-empty folders written and the observed metrics, including `row_count`.
        """
        name = self._new_data_folder()
        partition_cols = [split_by] if split_by else []
        typed_df = rows.selectExpr(
            *(f"CAST({c.name} AS {c.dataType.simpleString()})" for c in self.schema),
            *partition_cols,
        )
        write_metrics = write_measured(
            typed_df, self.folder / name, partition_cols, self._FILE_ORDER, **metrics
        )
        if not write_metrics["row_count"]:
            return [], write_metrics
        return (
            self.folder.glob(f"{name}/{split_by}=*") if split_by else [name]
        ), write_metrics

    def stage_files(self, files: Sequence[str]) -> list[str]:
        """Stage Parquet files that already match the table schema by copying them without parsing."""
        if not files:
            return []
        name = self._new_data_folder()
        copy_files(self.spark, files, self.folder / name)
        return [name]

    def commit(self, version: Version) -> None:
        """Commit a version, raising `ConcurrentWriteError` if another writer has already used its number."""
        metadata = {
            "number": version.number,
            "folders": version.folders,
            "notes": version.notes,
            "schema": self.schema.simpleString(),
        }
        if not self.folder.create_text(
            _version_file_name(version.number), json.dumps(metadata, indent=1)
        ):
            raise ConcurrentWriteError(
                f"version {version.number} of {self.folder.uri} already exists"
            )

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.commit(Version().next())

    def clear(self) -> None:
        """Truncate the table and reset its commit metadata."""
        self.commit(Version(self.current().number + 1))

    def replace(
        self, rows: DataFrame, *, unless_empty: bool = False, **notes: Any
    ) -> int:
        """Overwrite the table and return the number of rows committed."""
        next_version = self.current().next()
        folders, write_metrics = self.stage(rows)
        if folders or not unless_empty:
            self.commit(next_version.holding(folders).noting(**notes))
        return write_metrics["row_count"]

    def append(self, rows: DataFrame, **notes: Any) -> int:
        """Append rows and return the number written."""
        next_version = self.current().next()
        folders, write_metrics = self.stage(rows)
        self.commit(
            next_version.holding([*next_version.folders, *folders]).noting(**notes)
        )
        return write_metrics["row_count"]

    def compact(self) -> None:
        """Compact the small files left by repeated appends into evenly sized files."""
        next_version = self.current().next()
        folders, _ = self.stage(self.scan(next_version.folders).hint("rebalance"))
        self.commit(next_version.holding(folders))

    def footprint(self, version: Version | None = None) -> StorageUsage:
        """Return the storage usage of a version or, by default, of all data files including superseded ones."""
        names = version.folders if version else self.folder.glob("data")
        if not names:
            return StorageUsage(0, 0)
        paths = [self.folder / name for name in names]
        files_df = self.spark.read.format("binaryFile").load(
            paths, recursiveFileLookup=True
        )
        return StorageUsage(
            *files_df.agg(count("*"), coalesce(F.sum("length"), lit(0))).first()
        )

    def rows_in_storage(self) -> int:
        """Count the rows in all data files, including superseded ones."""
        if not self.folder.exists("data"):
            return 0
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.folder / "data", recursiveFileLookup=True)
            .count()
        )

    def vacuum(self) -> None:
        """Delete superseded folders written by this instance. Must not run while a job is using the table.

        Current folders are never deleted, so it is safe to interrupt and retry. Folders written by other
        runs must be cleaned up externally: see `obsolete_folders`.
        """
        for name, partition in self._obsolete_parts(list(self._written)):
            self._written[name].remove(partition)
            if not partition:
                del self._written[name]

    def obsolete_folders(self) -> list[str]:
        """List the folders left by superseded versions and failed writes across all runs.

        They are safe to delete while no job is reading or writing the table.
        """
        obsolete = self._obsolete_parts(self.folder.glob("data/*"))
        return [
            self.folder / f"{name}/{partition}".rstrip("/")
            for name, partition in obsolete
        ]

    def _obsolete_parts(self, names: Iterable[str]) -> Iterator[tuple[str, str]]:
        """Yield (folder, partition) for each obsolete partition, or (folder, "") if the whole folder is obsolete."""
        active_folders = set(self.current().folders)
        active_parents = {name.rpartition("/")[0] for name in active_folders}
        for name in names:
            for path in (
                self.folder.glob(f"{name}/*=*") if name in active_parents else [name]
            ):
                if path not in active_folders:
                    yield name, path.removeprefix(name).lstrip("/")

    def _new_data_folder(self) -> str:
        data_folder = OwnedFolder(self.spark, self.folder / "data")
        name = data_folder.uri.removeprefix(self.folder / "")
        self._written[name] = data_folder
        return name
