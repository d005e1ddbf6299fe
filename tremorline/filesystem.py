"""Shared storage I/O: small metadata files on the driver, data files on the executors."""

import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder on any file system that Spark is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or its entry `name` if given, exists."""
        return self._fs.exists(self._path_class(self / name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        matches = self._fs.globStatus(self._path_class(self / pattern)) or []
        return [
            status.getPath().toString().removeprefix(self / "") for status in matches
        ]

    def rename(self, name: str, new_name: str) -> None:
        if not self._fs.rename(
            self._path_class(self / name), self._path_class(self / new_name)
        ):
            raise OSError(f"could not rename {self / name} to {new_name}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path_class(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        temp_path = self._path_class(self / f"_draft-{uuid.uuid4().hex}")
        target_path = self._path_class(self / name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._fs.exists(target_path) and self._fs.rename(temp_path, target_path):
            return True
        self._fs.delete(temp_path, False)
        return False


class OwnedFolder(Folder):
    """A folder with a unique random name. It contains only its creator's files, so it is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/tremorline-{uuid.uuid4().hex}")

    def remove(self, name: str = "") -> None:
        """Recursively delete the folder, or only its entry `name` if given."""
        self._fs.delete(self._path_class(self / name), True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self._fs.mkdirs(self._path_class(self.uri))
        self._fs.deleteOnExit(self._path_class(self.uri))


def resolve_arrow_path(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a `Folder.uri` to an Arrow file system and path. Python tasks cannot use the Hadoop FileSystem API."""
    if uri.startswith("file:"):
        return arrow_fs.LocalFileSystem(), uri.removeprefix("file:")
    return arrow_fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def arrow_can_open(uri: str) -> bool:
    """Return whether Arrow can resolve a file system for the URI. It supports fewer schemes than Hadoop."""
    try:
        resolve_arrow_path(uri)
    except (OSError, pa.ArrowException):
        return False
    return True


def list_file_names(uri: str) -> Iterator[str]:
    """Yield the file names in a `Folder.uri`, non-recursively. Intended for use on executors."""
    filesystem, root = resolve_arrow_path(uri)
    if isinstance(filesystem, arrow_fs.LocalFileSystem):
        # Use scandir because Arrow would stat every file and materialise the full listing before returning.
        with os.scandir(root) as entries:
            yield from (entry.name for entry in entries if entry.is_file())
    else:
        yield from (
            file.base_name
            for file in filesystem.get_file_info(arrow_fs.FileSelector(root))
            if file.is_file
        )


def write_files(files_df: DataFrame, folder: str) -> None:
    """Write one file per (file name, bytes) row on the executors. Existing files are not overwritten."""

    def write_bytes(content: bytes, filesystem: arrow_fs.FileSystem, path: str) -> None:
        with filesystem.open_output_stream(path, compression=None) as stream:
            stream.write(content)

    _create_files(files_df, folder, write_bytes)


def copy_files(spark: SparkSession, source_uris: Sequence[str], folder: str) -> None:
    """Copy files byte for byte into a new folder, using the executors."""

    def copy_file(
        source_uri: str, target_fs: arrow_fs.FileSystem, target_path: str
    ) -> None:
        source_fs, source_path = resolve_arrow_path(source_uri)
        arrow_fs.copy_files(source_path, target_path, source_fs, target_fs)

    # Prefix an index to avoid name collisions between files from different folders.
    target_names = [
        f"{index:06d}-{source_uri.rpartition('/')[2]}"
        for index, source_uri in enumerate(source_uris)
    ]
    files_df = spark.createDataFrame(
        pa.table({"name": target_names, "source": source_uris})
    )
    _create_files(
        files_df.repartition(
            min(len(source_uris), spark.sparkContext.defaultParallelism), "name"
        ),
        folder,
        copy_file,
    )


def _create_files(
    files_df: DataFrame,
    folder: str,
    write_fn: Callable[[Any, arrow_fs.FileSystem, str], None],
) -> None:
    """Create one file per (name, value) row, calling `write_fn` with the value to write its content.

    Each file is written to a temporary path and renamed once complete, so partial files are never
    visible after a task failure or to a stream reading the folder. Retried tasks skip existing files.
    """
    uri = Folder(files_df.sparkSession, folder).uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_arrow_path(uri)
        filesystem.create_dir(root)
        temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
        for batch in batches:
            for name, value in zip(batch["name"].to_pylist(), batch["value"]):
                if "/" in name:
                    raise ValueError(f"not a plain file name: {name!r}")
                if not filesystem.get_file_info(f"{root}/{name}").is_file:
                    write_fn(value.as_py(), filesystem, temp_path)
                    filesystem.move(temp_path, f"{root}/{name}")
            yield batch.select(["name"])

    files_df.toDF("name", "value").mapInArrow(
        write_partition, "name string"
    ).write.format("noop").mode("append").save()
