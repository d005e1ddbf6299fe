"""A result cache that persists across runs and is invalidated only when its inputs change."""

from pyspark.sql import Column, DataFrame

from tremorline.scratch import Checkpoint
from tremorline.storage.versioned import VersionedTable


class Cache:
    """Caches one result under `path`, like a `ScratchSpace` that persists across runs.

    `fingerprint` must change whenever the result's inputs or parameters do.
    """

    def __init__(self, path: str, fingerprint: str):
        self._path, self._fingerprint = path, fingerprint

    def keep(self, rows: DataFrame, **metrics: Column) -> Checkpoint:
        """Return the cached result if the fingerprint matches. Otherwise materialize `rows`, caching it if non-empty."""
        table = VersionedTable(rows.sparkSession, self._path, rows.schema)
        version = table.current()
        if version.notes.get("fingerprint") != self._fingerprint:
            folders, write_metrics = table.stage(rows, **metrics)
            version = (
                version.next()
                .holding(folders)
                .noting(fingerprint=self._fingerprint, metrics=write_metrics)
            )
            if folders:
                table.commit(version)
        write_metrics = version.notes["metrics"]
        return Checkpoint(
            table.scan(version.folders),
            write_metrics["row_count"],
            write_metrics,
            self._path,
        )
