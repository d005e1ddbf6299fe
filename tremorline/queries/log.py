"""Upsert, retention and audit queries for the stored event log."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from tremorline.functions.times import extract_slot
from tremorline.operators.coverage import (
    compute_arrival_lags,
    find_gaps,
    compute_freshness,
)
from tremorline.operators.merging import find_version_conflicts
from tremorline.operators.timeline import day_before, with_published_times
from tremorline.plans.reports import (
    find_days_with_new_events,
    reconcile_monthly_counts,
    build_pruning_report,
    build_storage_report,
)
from tremorline.queries import definitions as sql
from tremorline.queries.workspace import (
    SNAPSHOT_CLOCK,
    read_log,
    create_working_store,
    create_partitioned_working_store,
)
from tremorline.scratch import ScratchSpace
from tremorline.settings import RETENTION_DAYS, RUN_MODES
from tremorline.sources.manifest import parse_manifest
from tremorline.sources.tables import read_table


def store_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the store for a run and return the label table, flagging newly added labels."""
    store = create_working_store(spark, data_dir, "root_codes")
    existing_labels = store.labels.read().select(
        "root_code", lit(False).alias("was_added")
    )
    store.set_up()
    return (
        store.labels.read()
        .join(existing_labels, "root_code", "left")
        .fillna({"was_added": True})
    )


STORE_SETUP_SQL = f"WITH {sql.LABELS_CTE} SELECT * FROM labels"


def event_log_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending events and return the log. Existing IDs only have their source and article counts updated."""
    log = create_working_store(spark, data_dir, "event_log").log
    log.upsert(read_table(spark, data_dir, "pending_events"))
    return log.read()


EVENT_LOG_UPSERT_SQL = (
    f"WITH {sql.build_upsert_cte('pending_events')} SELECT * FROM merged"
)


def event_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each pending ID's log row, if any, in two batches: the last hour's files and the backlog."""
    log = create_partitioned_working_store(spark, data_dir).log
    pending = read_table(spark, data_dir, "pending_events")
    slots = (
        pending.select(extract_slot("file_name").alias("slot"))
        .distinct()
        .orderBy(desc("slot"))
    )
    is_last_hour = extract_slot("file_name").isin(
        [slot for (slot,) in slots.take(RUN_MODES["hourly"])]
    )
    last_hour, backlog = (
        log.look_up(pending.filter(predicate)).select(
            lit(name).alias("request_name"), "*"
        )
        for name, predicate in (("last_hour", is_last_hour), ("backlog", ~is_last_hour))
    )
    return last_hour.union(backlog)


EVENT_LOOKUP_SQL = """
WITH requests AS (
    SELECT DISTINCT event_id,
           if(dense_rank() OVER (ORDER BY left(file_name, 14) DESC) <= 4, 'last_hour', 'backlog') AS request_name
    FROM pending_events
)
SELECT request_name, event_id, event_ts IS NOT NULL AS is_logged, event_log.* EXCLUDE (event_id)
FROM requests LEFT JOIN event_log USING (event_id)
"""


def event_log_extract(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = SNAPSHOT_CLOCK,
    start: datetime | None = None,
    columns: Sequence[str] = (
        "country_code",
        "source_url",
        "num_articles",
        "num_sources",
        "root_code",
    ),
) -> DataFrame:
    """Extract log `columns` since `start` (default: the last day), with event times in the published formats."""
    events = with_published_times(read_log(spark, data_dir, start or day_before(clock)))
    return events.select("event_id", "event_time", "event_date", "day_millis", *columns)


EVENT_LOG_EXTRACT_SQL = f"""
SELECT event_id, strftime(timezone('UTC', event_ts), '%Y-%m-%d %H:%M:%S') AS event_time,
       {sql.EVENT_DAY} AS event_date, epoch_ms(event_date) AS day_millis,
       country_code, source_url, num_articles, num_sources, root_code
FROM {sql.filter_last_day_sql()}
"""


def prune_retention(
    spark: SparkSession, data_dir: str, days: int = RETENTION_DAYS
) -> DataFrame:
    """Delete expired events, vacuum the log, and report pruned and retained row counts per country."""
    log = create_partitioned_working_store(spark, data_dir).log
    log.prune(days)
    log.table.vacuum()
    return build_pruning_report(read_log(spark, data_dir), log.read())


PRUNE_RETENTION_SQL = f"""
WITH {sql.build_event_age_cte()}
SELECT country_code, count(*) AS rows_before, count(*) FILTER (WHERE age < 365) AS rows_kept,
       count(*) FILTER (WHERE age >= 365) AS rows_pruned, min(event_ts) FILTER (WHERE age < 365) AS oldest_kept
FROM aged GROUP BY ALL
"""


def rolling_window_merge(
    spark: SparkSession, data_dir: str, days: int = RETENTION_DAYS
) -> DataFrame:
    """Upsert and prune the log, and return a monthly reconciliation of event counts.

    Both happen in one commit, so replayed files cannot reinsert expired events.
    """
    log = create_partitioned_working_store(spark, data_dir).log
    merge_result = log.upsert(
        read_table(spark, data_dir, "pending_events"), retention_days=days
    )
    monthly_counts = ScratchSpace.until_exit(spark).keep(
        reconcile_monthly_counts(log, merge_result)
    )
    log.table.vacuum()
    return monthly_counts.rows


ROLLING_WINDOW_MERGE_SQL = f"""
WITH {sql.build_upsert_cte("pending_events")}, {sql.build_event_age_cte("merged")}
SELECT {sql.EVENT_MONTH} AS month_start,
       count(*) FILTER (WHERE is_stored) AS events_stored, count(*) FILTER (WHERE NOT is_stored) AS events_added,
       count(*) FILTER (WHERE age >= 365) AS events_pruned, count(*) FILTER (WHERE age < 365) AS events_kept,
       CAST(coalesce(sum(num_sources) FILTER (WHERE age < 365), 0) AS BIGINT) AS sources_kept
FROM (SELECT *, event_id IN (SELECT event_id FROM event_log) AS is_stored FROM aged) GROUP BY ALL
"""


def store_vacuum(
    spark: SparkSession, data_dir: str, days: int = RETENTION_DAYS
) -> DataFrame:
    """Upsert, prune, refresh the summary and vacuum superseded files. Return one row each for the log and summary."""
    store = create_partitioned_working_store(spark, data_dir)
    store.summary.follow(store.log)
    store.log.upsert(read_table(spark, data_dir, "pending_events"), retention_days=days)
    store.summary.follow(store.log)
    return build_storage_report(store, store.vacuum())


STORE_VACUUM_CONTENT_SQL = f"""
WITH {sql.build_upsert_cte("pending_events")}, {sql.build_event_age_cte("merged")}, {sql.build_daily_summary_cte("(SELECT * FROM aged WHERE age < 365)")}
SELECT unnest(['event_log', 'daily_summary']) AS table_name, unnest([events, days]) AS row_count,
       events AS event_count, first_date, last_date, unnest([events, days]) AS rows_in_storage
FROM (SELECT CAST(coalesce(sum(event_count), 0) AS BIGINT) AS events, count(*) AS days,
             min(summary_date) AS first_date, max(summary_date) AS last_date FROM daily)
"""


def summary_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending events, incrementally refresh the stored summary, and return the days with new events."""
    store = create_working_store(spark, data_dir, "event_log")
    store.summary.follow(store.log)
    previous_summary = store.summary.read()
    store.log.upsert(read_table(spark, data_dir, "pending_events"))
    store.summary.follow(store.log)
    return find_days_with_new_events(previous_summary, store.summary.read())


SUMMARY_INCREMENTAL_REFRESH_SQL = f"""
WITH {sql.build_upsert_cte("pending_events")}
SELECT country_code, {sql.EVENT_DAY} AS summary_date, count(*) FILTER (WHERE is_stored) AS events_before,
       count(*) AS event_count, avg(avg_tone) AS avg_tone, avg(goldstein) AS avg_goldstein
FROM (SELECT *, event_id IN (SELECT event_id FROM event_log) AS is_stored FROM merged)
GROUP BY ALL HAVING event_count > events_before
"""


def resent_event_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the conflicting values that the first-row-wins merge would discard or null out for each resent event."""
    return find_version_conflicts(
        read_log(spark, data_dir), read_table(spark, data_dir, "pending_events")
    )


RESENT_EVENT_CONFLICTS_SQL = f"""
WITH versions AS (
    SELECT {sql.EVENT_LOG_COLUMNS}, true AS is_stored FROM event_log
    UNION ALL SELECT {sql.EVENT_LOG_COLUMNS}, false FROM (SELECT DISTINCT * FROM pending_events)
)
SELECT event_id, count(*) AS version_count, bool_or(is_stored) AS is_stored,
       count(DISTINCT event_ts) > 1 AS time_differs, count(DISTINCT country_code) > 1 AS country_differs,
       count(DISTINCT [avg_tone]) > 1 AS tone_differs, count(DISTINCT [source_url]) > 1 AS url_differs,
       max(num_sources) AS best_sources, max(num_articles) AS best_articles,
       count(DISTINCT [num_sources IS NULL, num_articles IS NULL]) > 1 AS count_erased
FROM versions GROUP BY event_id HAVING version_count > 1
"""


def coverage_gaps(
    spark: SparkSession, data_dir: str, clock: datetime = SNAPSHOT_CLOCK
) -> DataFrame:
    """Find time gaps in the log, with each gap's manifest file count and the run mode needed to backfill it."""
    return find_gaps(
        read_log(spark, data_dir),
        parse_manifest(read_table(spark, data_dir, "feed_manifest")),
        clock,
    )


COVERAGE_GAPS_SQL = f"""
WITH {sql.MANIFEST_CTE},
files AS (SELECT DISTINCT file_name, {sql.parse_feed_time_sql("slot")} AS slot_time FROM listed),
gaps AS (
    SELECT to_timestamp((quarter + 1) * 900) AS gap_start, to_timestamp(lead(quarter) OVER in_time * 900) AS gap_end,
           CAST(lead(quarter) OVER in_time - quarter - 1 AS BIGINT) AS slot_count,
           epoch(TIMESTAMP '2024-01-31') / 900 - quarter - 1 AS reach
    FROM (SELECT DISTINCT floor(epoch(event_ts) / 900) AS quarter FROM event_log)
    WINDOW in_time AS (ORDER BY quarter) QUALIFY slot_count > 0
)
SELECT gap_start, gap_end, slot_count, count(file_name) AS listed_files,
       CASE WHEN reach <= 4 THEN 'hourly' WHEN reach <= 96 THEN 'daily' WHEN reach <= 669 THEN 'weekly'
            WHEN reach <= 35040 THEN 'baseline' ELSE 'none' END AS repair_mode
FROM gaps LEFT JOIN files ON slot_time >= gap_start AND slot_time < gap_end GROUP BY ALL
"""


def arrival_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival lag of pending events, which determines how far back a run restates published days."""
    return compute_arrival_lags(read_table(spark, data_dir, "pending_events"))


ARRIVAL_LAG_REPORT_SQL = f"""
WITH {sql.PENDING_DEDUP_CTE},
lags AS (
    SELECT {sql.FEED_DATE} AS feed_date, {sql.EVENT_DAY} AS event_date,
           CAST(greatest(epoch({sql.parse_feed_time_sql("left(file_name, 14)")}) - epoch(event_ts), 0) AS BIGINT) AS lag
    FROM firsts
)
SELECT feed_date, count(*) AS event_count, count(*) FILTER (WHERE lag > 0) AS late_count,
       min(lag) FILTER (WHERE 100 * not_above >= 99 * total) AS lag_p99, max(lag) AS lag_max,
       count(DISTINCT event_date) FILTER (WHERE event_date < feed_date) AS earlier_days_touched
FROM (SELECT *, count(*) OVER (PARTITION BY feed_date ORDER BY lag) AS not_above,
             count(*) OVER (PARTITION BY feed_date) AS total FROM lags)
GROUP BY feed_date
"""


def country_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time from each country's latest event to the end of the log. Stale data explains tones of 0."""
    return compute_freshness(read_log(spark, data_dir))


COUNTRY_FRESHNESS_SQL = """
SELECT country_code, max(event_ts) AS newest_event, max(max(event_ts)) OVER () AS log_end,
       CAST(epoch(log_end) - epoch(newest_event) AS BIGINT) AS silent_seconds
FROM event_log GROUP BY country_code
"""
