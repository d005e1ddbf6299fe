"""Versioned tables with data skipping on event id, so lookup cost scales with the ids requested.

Every file is sorted by id, and every version records min/max id statistics for each of its folders. A lookup
scans only the folders whose range contains a requested id, and Parquet's own statistics then skip most of
their row groups and pages.
"""

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import element_at, expr, lit, split
from pyspark.sql.types import StructType

from tremorline.operators.joins import KeyFilter
from tremorline.storage.versioned import Version, VersionedTable

# When the number of appended folders exceeds this, the smaller half are compacted into one.
MAX_APPENDED_FOLDERS = 32


class FolderStats(NamedTuple):
    """A folder's row count and min/max id. The defaults mean that no statistics were collected."""

    rows: int = 2**63 - 1
    lowest: int = -(2**63)
    highest: int = 2**63 - 1


def _build_stats_expr(ids: str) -> str:
    return f"array(count({ids}), min({ids}), max({ids}))"


class KeyedTable(VersionedTable):
    """A table keyed by a non-null `event_id` column. Ids need not be unique."""

    _FILE_ORDER = ("event_id",)

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path, schema)
        self._staged: dict[str, FolderStats] = {}

    def folders_with(self, ids: KeyFilter, version: Version) -> list[str]:
        """Return the folders of a version that may contain any of the ids."""
        return [
            folder
            for folder, stats in self._extents(version).items()
            if ids.overlaps(stats.lowest, stats.highest)
        ]

    def look_up(self, ids: KeyFilter, version: Version | None = None) -> DataFrame:
        """Read the rows that may match the ids from the current or a given version."""
        return ids.narrow(self.scan(self.folders_with(ids, version or self.current())))

    def stage(
        self,
        rows: DataFrame,
        split_by: str | None = None,
        split_values: Sequence[str] = (),
        **metrics: Column,
    ) -> tuple[list[str], dict[str, Any]]:
        """Write sorted rows and collect per-folder statistics. Passing all `split_values` avoids rescanning the ids."""
        id_exprs = {
            f"{split_by}={value}": f"if({split_by} = '{value}', event_id, NULL)"
            for value in split_values
        }
        stats_expr = expr(
            f"array({', '.join(map(_build_stats_expr, ['event_id', *id_exprs.values()]))})"
        )
        folders, write_metrics = super().stage(
            rows, split_by, extents=stats_expr, **metrics
        )
        overall_stats, *partition_stats = (
            FolderStats(*stats) for stats in write_metrics["extents"]
        )
        if len(folders) <= 1:
            self._staged |= dict.fromkeys(folders, overall_stats)
        else:
            stats_by_partition = dict(
                zip(id_exprs, partition_stats)
            ) or self._measure_parts(folders)
            self._staged |= {
                folder: stats_by_partition[folder.rpartition("/")[2]]
                for folder in folders
            }
        return folders, write_metrics

    def commit(self, pending_version: Version) -> None:
        super().commit(pending_version.noting(extents=self._extents(pending_version)))
        self._staged.clear()

    def append(self, rows: DataFrame, **notes: Any) -> int:
        """Append rows and return the row count. The new folders are recorded as `added` in the version metadata."""
        pending_version = self.current().next()
        existing_folders = self.consolidated(pending_version)
        added_folders, write_metrics = self.stage(rows)
        self.commit(
            pending_version.holding([*existing_folders, *added_folders]).noting(
                added=added_folders, **notes
            )
        )
        return write_metrics["row_count"]

    def consolidated(self, version: Version, **partition_spec: str) -> list[str]:
        """Return a version's folders, compacting the smaller half into one staged folder if there are too many.

        Large folders are skipped to limit write amplification: a row is rewritten only a few times, however many
        appends follow it.

        Args:
            partition_spec: The partition column and value of the folders, if any.
        """
        if len(version.folders) <= MAX_APPENDED_FOLDERS:
            return list(version.folders)
        folders_by_size = sorted(
            version.folders, key=self._extents(version).get, reverse=True
        )
        large_folders = folders_by_size[: MAX_APPENDED_FOLDERS // 2]
        small_folders = folders_by_size[MAX_APPENDED_FOLDERS // 2 :]
        partition_columns = {
            column: lit(value) for column, value in partition_spec.items()
        }
        return (
            large_folders
            + self.stage(
                self.scan(small_folders)
                .hint("rebalance")
                .withColumns(partition_columns),
                *partition_spec,
            )[0]
        )

    def _extents(self, version: Version) -> dict[str, FolderStats]:
        known_stats = version.notes.get("extents", {}) | self._staged
        return {
            folder: FolderStats(*known_stats.get(folder, ()))
            for folder in version.folders
        }

    def _measure_parts(self, folders: Sequence[str]) -> dict[str, FolderStats]:
        partition_dir = element_at(split("_metadata.file_path", "/"), -2)
        stats_df = (
            self.scan(folders)
            .groupBy(partition_dir)
            .agg(expr(_build_stats_expr("event_id")))
        )
        return {
            partition: FolderStats(*stats) for partition, stats in stats_df.collect()
        }
