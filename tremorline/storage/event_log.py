"""The event log: a merge-on-read table with one row per event id.

Stored events are immutable except for their two coverage counts, which only increase. Merges are
therefore append-only: new events go to one folder and updated counts (revisions) to another, and
reads apply the revisions to the events. Late-arriving rows affect almost every stored day, so rewriting
the affected partitions would mean rewriting the whole log on each run.

`compact` applies the revisions and partitions all events by period, one folder per month or day. Time
filters and the id lookup at the start of a merge can then skip whole folders, and retention can drop them.

Each version's metadata records the latest event time (`newest`), the revision count (`revisions`), and
the changes that produced it (`step`).
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from functools import reduce
from typing import Literal
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    lit,
    struct,
    substring,
    unix_seconds,
)

from tremorline.filesystem import arrow_can_open
from tremorline.functions.aggregates import strict_max
from tremorline.functions.times import as_utc, to_calendar_date, timestamp_literal
from tremorline.operators.joins import KeyFilter
from tremorline.operators.merging import (
    COUNT_COLUMNS,
    classify_changes,
    merge_event_versions,
)
from tremorline.schemas import EVENT_LOG_SCHEMA
from tremorline.settings import RETENTION_DAYS
from tremorline.storage.keyed import KeyedTable
from tremorline.storage.versioned import StorageUsage, Version, get_partition_value

logger = logging.getLogger(__name__)

Grain = Literal["month", "day"]

# Above this threshold revisions are not broadcast, so reading the counts shuffles the log until it is compacted.
MAX_BROADCAST_REVISIONS = 2_000_000

# A period's partition value is the ISO date prefix shared by all of its days.
_PERIOD_LENGTH = {"month": len("yyyy-MM"), "day": len("yyyy-MM-dd")}
_CHANGE_KINDS = ("inserted", "updated", "unchanged")


def _filter_by_change_kind(folders: Sequence[str], change_kind: str) -> list[str]:
    return [
        folder
        for folder in folders
        if get_partition_value(folder, "change_kind") == change_kind
    ]


def _get_event_folders(version: Version) -> list[str]:
    return [
        folder
        for folder in version.folders
        if get_partition_value(folder, "change_kind") != "updated"
    ]


def _get_update_folders(version: Version) -> list[str]:
    return _filter_by_change_kind(version.folders, "updated")


def _ends_before(folder: str, timestamp: datetime) -> bool:
    period = get_partition_value(folder, "period")
    return period < as_utc(timestamp).date().isoformat()[: len(period)]


def _starts_after(folder: str, timestamp: datetime) -> bool:
    return get_partition_value(folder, "period") > as_utc(timestamp).date().isoformat()


def get_latest_event_time(version: Version) -> datetime | None:
    """Return the latest event time in a version of the log, or None if it is empty."""
    epoch_seconds = version.notes.get("newest")
    return None if epoch_seconds is None else datetime.fromtimestamp(epoch_seconds, UTC)


@dataclass(frozen=True)
class MergeResult:
    """The result of merging a batch into the log. See `EventLog.changes` for row-level changes."""

    before: Version
    after: Version
    folders: tuple[str, ...]
    inserted: int
    updated: int


@dataclass(frozen=True)
class ChangeSet:
    """The events `inserted` in a version range, with their original values, and the latest retention `cutoff`, if any."""

    inserted: DataFrame
    cutoff: datetime | None


class EventLog:
    """A versioned table of conflict events.

    `grain` is the partition granularity for this instance's writes. Choose "day" once a day's data fills
    several files. A log can contain a mix of granularities.
    """

    def __init__(self, spark: SparkSession, path: str, grain: Grain = "month"):
        self.table = KeyedTable(spark, path, EVENT_LOG_SCHEMA)
        self._period = substring(
            to_calendar_date("event_ts").cast("string"), 1, _PERIOD_LENGTH[grain]
        )

    def read(
        self,
        version: Version | None = None,
        since: datetime | None = None,
        ids: KeyFilter | None = None,
    ) -> DataFrame:
        """Read events from the current or a given version, optionally filtered by start time and ids.

        Catalyst eliminates the revisions join from queries that do not use the counts.
        """
        version = version or self.table.current()

        def scan_folders(folders: list[str]) -> DataFrame:
            folders = [
                folder
                for folder in folders
                if not (since and _ends_before(folder, since))
            ]
            df = (
                self.table.look_up(ids, version.holding(folders))
                if ids
                else self.table.scan(folders)
            )
            return (
                df.filter(col("event_ts") >= timestamp_literal(since)) if since else df
            )

        events = scan_folders(_get_event_folders(version))
        if not _get_update_folders(version):
            return events
        revised_counts = struct(*map(strict_max, COUNT_COLUMNS)).alias("revised")
        revisions = (
            scan_folders(_get_update_folders(version))
            .groupBy("event_id")
            .agg(revised_counts)
        )
        if version.notes["revisions"] <= MAX_BROADCAST_REVISIONS:
            revisions = broadcast(revisions)
        count_exprs = {
            name: expr(f"if(revised IS NULL, {name}, revised.{name})")
            for name in COUNT_COLUMNS
        }
        return (
            events.join(revisions, "event_id", "left")
            .withColumns(count_exprs)
            .drop("revised")
        )

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Look up each distinct `event_id` in `keys_df`, returning `is_logged` and the log's columns (null if unmatched).

        Only the parts of the log that may contain those ids are scanned. `keys_df` is evaluated more than once.
        """
        logged_events = self.read(ids=KeyFilter(keys_df)).select(
            lit(True).alias("is_logged"), "*"
        )
        return (
            keys_df.select("event_id")
            .distinct()
            .join(logged_events, "event_id", "left")
            .fillna({"is_logged": False})
        )

    def turnover(self, from_version: int, to_version: int) -> ChangeSet | None:
        """Return the inserts and retention cutoff between `from_version` (exclusive) and `to_version` (inclusive).

        Returns None if the log was overwritten in that range, or if the required folders have since been deleted.
        """
        steps = [
            self.table.version(number).notes.get("step")
            for number in range(from_version + 1, to_version + 1)
        ]
        if None in steps:
            return None
        folders = [folder for step in steps for folder in step.get("inserted", ())]
        if not all(map(self.table.folder.exists, folders)):
            return None
        cutoffs = [
            datetime.fromtimestamp(step["cutoff"], UTC)
            for step in steps
            if "cutoff" in step
        ]
        return ChangeSet(self.table.scan(folders), max(cutoffs, default=None))

    def replace(self, events: DataFrame, rebalance: bool = False) -> None:
        """Overwrite the log with `events`, which must have one row per id.

        Set `rebalance` if the events are not already clustered by time. Otherwise every task writes a small
        file to every partition.
        """
        version_number = self.table.current().number + 1
        folders, max_event_seconds = self._stage_by_period(events, rebalance)
        self.table.commit(
            Version(version_number).holding(folders).noting(newest=max_event_seconds)
        )

    def import_table(self, path: str) -> None:
        """Overwrite the log with a copy of a Parquet table of events, which must have one row per id.

        Files are copied as is and partitioned by period on the first `compact`. Falls back to rewriting the
        table if tasks cannot copy its files, or if it is partitioned, as its files then lack the partition columns.
        """
        events = self.table.spark.read.schema(EVENT_LOG_SCHEMA).parquet(path)
        files = [unquote(uri) for uri in events.inputFiles()]
        if any("=" in file for file in files) or not all(
            map(arrow_can_open, [self.table.folder.uri, *files[:1]])
        ):
            self.replace(events)
            return
        version_number = self.table.current().number + 1
        folders = self.table.stage_files(files)
        (max_event_seconds,) = (
            self.table.scan(folders).agg(unix_seconds(F.max("event_ts"))).first()
        )
        self.table.commit(
            Version(version_number).holding(folders).noting(newest=max_event_seconds)
        )

    def prepare_merge(
        self, incoming: DataFrame, row_count: int | None = None
    ) -> MergeResult:
        """Stage an upsert without committing it. The caller is responsible for committing `MergeResult.after`."""
        before = self.table.current()
        existing = self.read(before, ids=KeyFilter(incoming, batch_rows=row_count))
        folders, write_metrics = self.table.stage(
            classify_changes(existing, merge_event_versions(incoming)),
            split_by="change_kind",
            split_values=_CHANGE_KINDS,
            inserted=expr("count_if(change_kind = 'inserted')"),
            updated=expr("count_if(change_kind = 'updated')"),
            newest=greatest(
                F.max(unix_seconds("event_ts")), lit(before.notes.get("newest"))
            ),
        )
        change_folders = [
            *_filter_by_change_kind(folders, "inserted"),
            *_filter_by_change_kind(folders, "updated"),
        ]
        after = before.next().holding([*self._consolidated(before), *change_folders])
        after = after.noting(
            newest=write_metrics["newest"],
            revisions=before.notes.get("revisions", 0) + write_metrics["updated"],
            step={"inserted": _filter_by_change_kind(folders, "inserted")},
        )
        return MergeResult(
            before,
            after,
            tuple(folders),
            write_metrics["inserted"],
            write_metrics["updated"],
        )

    def upsert(
        self,
        incoming: DataFrame,
        row_count: int | None = None,
        retention_days: int | None = None,
    ) -> MergeResult:
        """Insert new events and update existing ones whose counts have increased. The operation is idempotent.

        Args:
            incoming: Rows with the log's columns plus `file_name` and `line_no`. Evaluated more than once.
            row_count: An upper bound on the number of incoming rows, to avoid counting them.
            retention_days: Apply retention in the same commit, so readers never see an expired event reappear.
        """
        result = self.prepare_merge(incoming, row_count)
        if retention_days:
            result = replace(
                result, after=self._without_expired(result.after, retention_days)
            )
        self.table.commit(result.after)
        logger.info(
            "event log: %d events inserted, %d updated", result.inserted, result.updated
        )
        return result

    def changes(self, merge_result: MergeResult) -> DataFrame:
        """Return one row per id in a merged batch, with its post-merge timestamp, country and counts.

        `change_kind` is 'inserted', 'updated' or 'unchanged'.
        """
        change_dfs = (
            self.table.scan(
                _filter_by_change_kind(merge_result.folders, kind)
            ).withColumn("change_kind", lit(kind))
            for kind in _CHANGE_KINDS
        )
        return reduce(DataFrame.union, change_dfs).select(
            "event_id", "change_kind", "event_ts", "country_code", *COUNT_COLUMNS
        )

    def insertions(self, merge_result: MergeResult) -> DataFrame:
        """Return the events inserted by a merge."""
        return self.table.scan(_filter_by_change_kind(merge_result.folders, "inserted"))

    def prune(self, days: int = RETENTION_DAYS) -> None:
        """Delete events that are at least `days` days older than the latest event.

        The cutoff is based on event time rather than wall-clock time, so a stalled feed cannot empty the log.
        """
        self.table.commit(
            self._without_expired(self.table.current().next().noting(step={}), days)
        )

    def compact(self, vacuum: bool = False) -> tuple[StorageUsage, StorageUsage]:
        """Rewrite the log into a few evenly sized files. Returns the storage usage of active files before and after.

        Args:
            vacuum: Delete superseded files afterwards, as `VersionedTable.vacuum` does. Otherwise total storage grows.
        """
        before = self.table.current()
        total_usage_before = self.table.footprint()
        active_usage_before = self.table.footprint(before)
        folders, _ = self._stage_by_period(self.read(before), rebalance=True)
        after = before.next().holding(folders).noting(revisions=0, step={})
        self.table.commit(after)
        if vacuum:
            self.table.vacuum()
        active_usage = (active_usage_before, self.table.footprint(after))
        total_usage = (total_usage_before, self.table.footprint())
        logger.info(
            "event log compacted from %s to %s; all its storage went from %s to %s",
            *active_usage,
            *total_usage,
        )
        return active_usage

    def fold_revisions(self) -> None:
        """Apply the revisions to the stored events, rewriting only the folders that may contain a revised event."""
        before = self.table.current()
        if update_folders := _get_update_folders(before):
            ids = KeyFilter(
                self.table.scan(update_folders), batch_rows=before.notes["revisions"]
            )
            affected_folders = self.table.folders_with(
                ids, before.holding(_get_event_folders(before))
            )
            rewritten_folders, _ = self._stage_by_period(
                self.read(before.holding([*affected_folders, *update_folders])),
                rebalance=True,
            )
            unaffected_folders = [
                folder
                for folder in _get_event_folders(before)
                if folder not in affected_folders
            ]
            self.table.commit(
                before.next()
                .holding([*unaffected_folders, *rewritten_folders])
                .noting(revisions=0, step={})
            )

    def _consolidated(self, version: Version) -> list[str]:
        """Return a version's folders, compacting those added by merges if there are too many."""
        folders = [
            folder
            for folder in version.folders
            if not get_partition_value(folder, "change_kind")
        ]
        for kind in ("inserted", "updated"):
            folders += self.table.consolidated(
                version.holding(_filter_by_change_kind(version.folders, kind)),
                change_kind=kind,
            )
        return folders

    def _stage_by_period(
        self, events: DataFrame, rebalance: bool = False
    ) -> tuple[list[str], int | None]:
        events = events.withColumn("period", self._period)
        if rebalance:
            # Unlike repartitioning by period, this splits a skewed partition across multiple tasks.
            events = events.hint("rebalance", "period")
        folders, write_metrics = self.table.stage(
            events, split_by="period", newest=F.max(unix_seconds("event_ts"))
        )
        return folders, write_metrics["newest"]

    def _without_expired(self, pending_version: Version, days: int) -> Version:
        """Drop the folders before the retention cutoff, and rewrite only those that may span it."""
        if days < 1:
            raise ValueError(f"the log must keep at least one day, got {days}")
        latest_event_time = get_latest_event_time(pending_version)
        if latest_event_time is None:
            return pending_version
        cutoff = latest_event_time - timedelta(days=days)
        pending_version = pending_version.noting(
            step=pending_version.notes["step"] | {"cutoff": cutoff.timestamp()}
        )
        is_retained = col("event_ts") > timestamp_literal(cutoff)
        candidate_folders = [
            folder
            for folder in _get_event_folders(pending_version)
            if not _ends_before(folder, cutoff)
        ]
        folders = [
            folder for folder in candidate_folders if _starts_after(folder, cutoff)
        ]
        if boundary_folders := [
            folder for folder in candidate_folders if not _starts_after(folder, cutoff)
        ]:
            folders += self._stage_by_period(
                self.table.scan(boundary_folders).filter(is_retained), rebalance=True
            )[0]
        if _get_update_folders(pending_version):
            revisions = (
                self.table.scan(_get_update_folders(pending_version))
                .filter(is_retained)
                .hint("rebalance")
            )
            rewritten_folders, write_metrics = self.table.stage(
                revisions.withColumn("change_kind", lit("updated")), "change_kind"
            )
            return pending_version.holding(folders + rewritten_folders).noting(
                revisions=write_metrics["row_count"]
            )
        return pending_version.holding(folders)
