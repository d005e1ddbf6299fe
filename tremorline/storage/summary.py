"""The daily summary table, which can be refreshed incrementally without a full scan of the event log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add

from tremorline.functions.times import to_calendar_date, timestamp_literal, start_of_day
from tremorline.operators.summaries import (
    merge_daily_totals,
    compute_daily_totals,
    with_daily_means,
)
from tremorline.schemas import BIGINT, DAILY_SUMMARY_SCHEMA, DOUBLE, schema
from tremorline.storage.event_log import EventLog
from tremorline.storage.versioned import Version, VersionedTable

# Store the sum and count alongside each mean so that it can be updated incrementally.
_STORED_SUMMARY_SCHEMA = schema(
    DAILY_SUMMARY_SCHEMA,
    tone_sum=DOUBLE,
    tone_count=BIGINT,
    goldstein_sum=DOUBLE,
    goldstein_count=BIGINT,
)


class SummaryTable:
    """Tone, impact and event count per country and day."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, _STORED_SUMMARY_SCHEMA)

    def read(self) -> DataFrame:
        """Read the summary's published columns."""
        return self.table.read().select(*DAILY_SUMMARY_SCHEMA.names)

    def recompute(self, events: DataFrame) -> int:
        """Fully recompute the summary from `events`, unless it is empty. Returns the number of rows committed."""
        return self.table.replace(
            with_daily_means(compute_daily_totals(events)),
            unless_empty=True,
            follows=None,
        )

    def follow(self, event_log: EventLog, version: Version | None = None) -> int:
        """Refresh the summary to a version of the log, by default the current one.

        The summary records the last processed version and aggregates only the events inserted since, including
        late-arriving ones. After pruning, the days up to and including the cutoff are recomputed. If a job fails
        between the log commit and the summary commit, the next call catches up.

        Returns the number of rows committed, or 0 if there was nothing to do.
        """
        version = version or event_log.table.current()
        target = {"log": event_log.table.folder.uri, "version": version.number}
        last_processed = self.table.current().notes.get("follows")
        if last_processed == target:
            return 0
        is_behind = (
            last_processed
            and last_processed["log"] == target["log"]
            and last_processed["version"] < version.number
        )
        change_set = (
            event_log.turnover(last_processed["version"], version.number)
            if is_behind
            else None
        )
        if change_set is None:
            totals = compute_daily_totals(event_log.read(version))
        else:
            totals = merge_daily_totals(
                self.table.read(), compute_daily_totals(change_set.inserted)
            )
            if change_set.cutoff:
                totals = _recompute_totals_through_cutoff(
                    totals, event_log.read(version), change_set.cutoff
                )
        return self.table.replace(
            with_daily_means(totals), unless_empty=True, follows=target
        )


def _recompute_totals_through_cutoff(
    totals: DataFrame, events: DataFrame, cutoff: datetime
) -> DataFrame:
    """Recompute the totals for the cutoff date and all earlier dates from the retained events."""
    cutoff_date = to_calendar_date(timestamp_literal(cutoff))
    retained_events = events.filter(
        col("event_ts") < start_of_day(date_add(cutoff_date, 1))
    )
    return totals.filter(col("summary_date") > cutoff_date).unionByName(
        compute_daily_totals(retained_events)
    )
