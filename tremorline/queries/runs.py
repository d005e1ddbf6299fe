"""Pipeline run modes that ingest feed files into a working copy of the store."""

from dataclasses import asdict
from datetime import datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tremorline.functions.times import to_calendar_date
from tremorline.operators.coverage import find_updated_intervals
from tremorline.plans.ingest import catch_up, ingest, rebuild
from tremorline.plans.reports import build_country_overview
from tremorline.plans.run import run, run_alerting
from tremorline.queries import definitions as sql
from tremorline.queries.workspace import (
    SNAPSHOT_CLOCK,
    read_trusted,
    create_working_store_and_feed,
)
from tremorline.settings import DEFAULT_SLOTS, RUN_MODES, RunSettings


def scheduled_run(
    spark: SparkSession, data_dir: str, clock: datetime = SNAPSHOT_CLOCK, **options: Any
) -> DataFrame:
    """Set up the store, ingest the latest files, publish, and return the per-country overview.

    `options` are passed to `RunSettings`. To control the output location, call `tremorline.plans.run.run`
    with your own `Store`.
    """
    settings = RunSettings(clock=clock, **options)
    store, feed = create_working_store_and_feed(
        spark, data_dir, settings.run_size, "event_log", "root_codes", "map_layer"
    )
    run(store, feed, settings, read_trusted(spark, data_dir))
    return build_country_overview(store).select(
        "country_code",
        "summary_days",
        "event_count",
        "avg_tone_7d",
        "article_count",
        "lead_url",
    )


SCHEDULED_RUN_SQL = f"""
WITH {sql.build_ingest_cte(1164)}, {sql.build_published_cte("merged")}
SELECT country_code, summary_days, event_count, avg_tone_7d, article_count, lead_url FROM published
"""


def escalation_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed, apply one-year log retention, and publish each country's z-score and alert state."""
    store, feed = create_working_store_and_feed(
        spark, data_dir, DEFAULT_SLOTS, "event_log"
    )
    run_alerting(store, feed, RunSettings())
    return store.alerts.read()


ESCALATION_WATCH_SQL = f"""
WITH {sql.build_ingest_cte(1164)},
logs AS (
    SELECT *, floor((max(epoch(event_ts)) OVER (PARTITION BY is_final) - epoch(event_ts)) / 86400) AS age
    FROM (SELECT *, false AS is_final FROM event_log UNION ALL SELECT *, true FROM merged)
),
scores AS (
    SELECT is_final, country_code, coalesce(sum(events) FILTER (WHERE age < 365), 0) AS events,
           stddev_samp(tone) FILTER (WHERE age BETWEEN 1 AND 364) AS deviation,
           CASE WHEN deviation >= 1e-9 THEN
               (max(tone) FILTER (WHERE age = 0) - avg(tone) FILTER (WHERE age BETWEEN 1 AND 364)) / deviation END AS z
    FROM (SELECT is_final, country_code, age, count(*) AS events, avg(avg_tone) AS tone FROM logs GROUP BY ALL)
    GROUP BY is_final, country_code
)
SELECT country_code, CAST(max(events) FILTER (WHERE is_final) AS BIGINT) AS event_count,
       max(z) FILTER (WHERE NOT is_final) AS z_before, max(z) FILTER (WHERE is_final) AS z_score,
       CASE WHEN z_before <= -2 AND z_score <= -2 THEN 'ongoing' WHEN z_score <= -2 THEN 'raised'
            WHEN z_before <= -2 THEN 'cleared' ELSE 'none' END AS alert_state
FROM scores GROUP BY country_code
"""


def ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, clean, geolocate and upsert events from the latest archives, and return the event log."""
    store, feed = create_working_store_and_feed(
        spark, data_dir, DEFAULT_SLOTS, "event_log"
    )
    ingest(store, feed, RunSettings())
    return store.log.read()


INGEST_FEED_SQL = f"WITH {sql.build_ingest_cte(1164)} SELECT * FROM merged"


def baseline_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the store from a year of files and return the daily summary with source totals."""
    store, feed = create_working_store_and_feed(
        spark, data_dir, RUN_MODES["baseline"], "event_log", "root_codes"
    )
    rebuild(store, feed, RunSettings(rebuild=True))
    source_totals = (
        store.log.read()
        .groupBy("country_code", to_calendar_date("event_ts").alias("summary_date"))
        .agg(F.sum("num_sources").alias("total_sources"))
    )
    return (
        store.summary.read()
        .join(source_totals, ["country_code", "summary_date"])
        .select(
            "country_code",
            "summary_date",
            "event_count",
            "avg_tone",
            "avg_goldstein",
            "total_sources",
        )
    )


BASELINE_REBUILD_SQL = f"""
WITH {sql.build_ingest_cte(35040, stored="(SELECT * FROM event_log WHERE false)")}
SELECT country_code, {sql.EVENT_DAY} AS summary_date, count(*) AS event_count, avg(avg_tone) AS avg_tone,
       avg(goldstein) AS avg_goldstein, CAST(sum(num_sources) AS BIGINT) AS total_sources
FROM merged GROUP BY ALL
"""


def hourly_heartbeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the last hour of files and label each event as inserted, updated or unchanged."""
    store, feed = create_working_store_and_feed(
        spark, data_dir, RUN_MODES["hourly"], "event_log"
    )
    return store.log.changes(
        ingest(store, feed, RunSettings(slots=RUN_MODES["hourly"]))
    )


HOURLY_HEARTBEAT_SQL = f"""
WITH {sql.build_ingest_cte(4)}
SELECT merged.event_id, CASE
    WHEN stored.event_id IS NULL THEN 'inserted'
    WHEN merged.num_sources IS DISTINCT FROM stored.num_sources
      OR merged.num_articles IS DISTINCT FROM stored.num_articles THEN 'updated'
    ELSE 'unchanged' END AS change_kind,
    merged.event_ts, merged.country_code, merged.num_sources, merged.num_articles
FROM merged LEFT JOIN event_log AS stored ON merged.event_id = stored.event_id
WHERE merged.event_id IN (SELECT event_id FROM located)
"""


def daily_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the last 24 hours of files and return the 15-minute intervals that gained events."""
    store, feed = create_working_store_and_feed(
        spark, data_dir, RUN_MODES["daily"], "event_log"
    )
    merge_result = ingest(store, feed, RunSettings(slots=RUN_MODES["daily"]))
    return find_updated_intervals(
        store.log.read(merge_result.before), store.log.insertions(merge_result)
    )


DAILY_REPAIR_SQL = f"""
WITH {sql.build_ingest_cte(96)}
SELECT to_timestamp(floor(epoch(event_ts) / 900) * 900) AS interval_start,
       count(*) FILTER (WHERE NOT is_new) AS events_before, count(*) FILTER (WHERE is_new) AS events_added,
       count(DISTINCT country_code) FILTER (WHERE is_new) AS countries_added
FROM (SELECT *, event_id NOT IN (SELECT event_id FROM event_log) AS is_new FROM merged)
GROUP BY ALL HAVING events_added > 0
"""


def weekly_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a week in committed batches, stopping and resuming after the first. Return one row per batch."""
    store, feed = create_working_store_and_feed(
        spark, data_dir, RUN_MODES["weekly"], "event_log"
    )
    catch_up(store, feed, run_id="weekly", max_batches=1)
    reports = catch_up(store, feed, run_id="weekly")
    reports_df = spark.createDataFrame(
        pa.Table.from_pylist([asdict(report) for report in reports])
    )
    return reports_df.withColumn("batch_no", col("batch_no").cast("int"))


WEEKLY_CATCH_UP_SQL = f"""
WITH {sql.build_ingest_cte(669)},
batches AS (SELECT slot, CAST((row_number() OVER (ORDER BY slot) + 199) // 200 AS INTEGER) AS batch_no FROM newest),
files AS (SELECT DISTINCT batch_no, slot, file_name FROM listed JOIN batches USING (slot)),
kept AS (SELECT batch_no, event_id FROM located JOIN files USING (file_name)),
added AS (SELECT min(batch_no) AS batch_no FROM kept ANTI JOIN event_log USING (event_id) GROUP BY event_id)
SELECT batch_no, min(slot) AS first_slot, max(slot) AS last_slot, count(*) AS files_listed,
       count(*) FILTER (WHERE status IN ('ok', 'empty')) AS files_read,
       (SELECT count(*) FROM kept WHERE kept.batch_no = files.batch_no) AS records_kept,
       (SELECT count(*) FROM added WHERE added.batch_no = files.batch_no) AS events_added
FROM files LEFT JOIN archive_states USING (file_name) GROUP BY batch_no
"""
