"""Streaming jobs that replay a directory's tables in batches, restarting the query after each batch."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tremorline.operators.cleaning import RECORD_KEY, PARSED_SOURCE_FIELDS
from tremorline.plans.reports import build_country_overview
from tremorline.queries import definitions as sql
from tremorline.queries.workspace import (
    SNAPSHOT_CLOCK,
    read_countries,
    read_log,
    read_trusted,
    create_working_store,
)
from tremorline.scratch import ScratchSpace
from tremorline.session import run_concurrently, tuned_for_small_files
from tremorline.settings import RunSettings
from tremorline.sources.feed import write_archives
from tremorline.sources.tables import read_table
from tremorline.streaming.alerts import EscalationAlerts
from tremorline.streaming.changes import ChangeFeed
from tremorline.streaming.health import FeedHealth
from tremorline.streaming.ingest import (
    make_dashboard_refresher,
    ingest_landed_files,
    ingest_located_events,
)
from tremorline.streaming.replay import (
    replay,
    split_by_file_name,
    split_by_landing_time,
)
from tremorline.streaming.sliding_tone import SlidingTone


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each ZIP archive to a landing directory, ingest it as a stream, and return the event log."""
    scratch = ScratchSpace.until_exit(spark)
    landing_dir = scratch.new_path("landing")
    checkpoint_dir = scratch.new_path("checkpoint")
    store, countries = run_concurrently(
        spark,
        lambda: create_working_store(spark, data_dir, "event_log"),
        lambda: read_countries(spark, data_dir),
    )
    with tuned_for_small_files(spark):
        for batch in split_by_file_name(read_table(spark, data_dir, "feed_archives")):
            write_archives(batch, landing_dir)
            ingest_landed_files(
                store, landing_dir, countries, RunSettings(), checkpoint_dir
            ).awaitTermination()
    return store.log.read()


STREAM_INGEST_SQL = f"WITH {sql.build_located_cte('archive_rows')}, {sql.build_upsert_cte('located')} SELECT * FROM merged"


def stream_refresh(
    spark: SparkSession, data_dir: str, clock: datetime = SNAPSHOT_CLOCK
) -> DataFrame:
    """Update the log and the three dashboard tables as events stream in. Return one row per country."""
    scratch = ScratchSpace.until_exit(spark)
    store = create_working_store(spark, data_dir, "event_log", "map_layer")
    settings = RunSettings()
    refresh = make_dashboard_refresher(
        store, read_trusted(spark, data_dir), settings, lambda: clock
    )
    checkpoint_dir = scratch.new_path("checkpoint")
    replay(
        split_by_file_name(read_table(spark, data_dir, "pending_events")),
        scratch.new_path("inbox"),
        lambda located_events: ingest_located_events(
            store, located_events, settings, checkpoint_dir, refresh
        ),
    )
    return build_country_overview(store).select(
        "country_code",
        "summary_days",
        "event_count",
        "avg_tone_yesterday",
        "article_count",
        "lead_url",
    )


STREAM_REFRESH_SQL = f"""
WITH {sql.build_upsert_cte("pending_events")}, {sql.build_published_cte("merged")}
SELECT country_code, summary_days, event_count, avg_tone_yesterday, article_count, lead_url FROM published
"""


def stream_sliding_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's tone from the raw record stream, over 24-hour windows that slide hourly."""
    scratch = ScratchSpace.until_exit(spark)
    sliding_tone = SlidingTone(spark, scratch.new_path("sliding_tone"))
    countries = read_countries(spark, data_dir)
    batches = split_by_file_name(
        read_table(spark, data_dir, "feed_rows").select(
            *RECORD_KEY, *PARSED_SOURCE_FIELDS
        )
    )
    replay(
        batches,
        scratch.new_path("inbox"),
        lambda records: sliding_tone.start(records, countries),
    )
    return sliding_tone.read()


STREAM_SLIDING_TONE_SQL = f"""
WITH {sql.build_located_cte()}, {sql.build_dedup_cte("located")}
SELECT country_code, to_timestamp((floor(epoch(event_ts) / 3600) - hours_back) * 3600) AS window_start,
       count(*) AS event_count, avg(avg_tone) AS avg_tone
FROM (SELECT *, unnest(range(24)) AS hours_back FROM firsts) GROUP BY ALL
"""


def stream_escalation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream of pending events against each country's baseline and return the active alerts."""
    scratch = ScratchSpace.until_exit(spark)
    alerts = EscalationAlerts(
        spark, scratch.new_path("alerts"), read_log(spark, data_dir)
    )
    replay(
        split_by_file_name(read_table(spark, data_dir, "pending_events")),
        scratch.new_path("inbox"),
        alerts.start,
    )
    return alerts.read()


STREAM_ESCALATION_ALERTS_SQL = f"""
WITH {sql.DAILY_SCORES_CTE}, {sql.PENDING_DEDUP_CTE},
norms AS (
    SELECT country_code, avg(day_tone) AS mean, stddev_samp(day_tone) AS deviation FROM day_tones
    WHERE {sql.LAST_LOGGED_DAY} - event_date BETWEEN 1 AND 364 GROUP BY ALL HAVING deviation >= 1e-9
)
SELECT country_code, {sql.EVENT_DAY} AS event_date, count(*) AS event_count, avg(avg_tone) AS new_tone,
       (avg(avg_tone) - mean) / deviation AS z_score
FROM firsts ANTI JOIN event_log USING (event_id) JOIN norms USING (country_code)
GROUP BY country_code, event_date, mean, deviation HAVING z_score <= -2
"""


def stream_log_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed for the pending events, containing only inserts and count updates."""
    scratch = ScratchSpace.until_exit(spark)
    feed = ChangeFeed(spark, scratch.new_path("change_feed"), read_log(spark, data_dir))
    replay(
        split_by_file_name(read_table(spark, data_dir, "pending_events")),
        scratch.new_path("inbox"),
        feed.start,
    )
    return feed.read()


STREAM_LOG_CHANGES_SQL = """
WITH steps AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY file_name NULLS FIRST, line_no, country_code) AS step
    FROM (SELECT * FROM pending_events UNION ALL BY NAME SELECT * FROM event_log)
),
states AS (
    SELECT event_id, step, file_name, line_no,
           CASE WHEN count(num_sources) OVER so_far = step THEN max(num_sources) OVER so_far END AS sources,
           CASE WHEN count(num_articles) OVER so_far = step THEN max(num_articles) OVER so_far END AS articles
    FROM steps WINDOW so_far AS (PARTITION BY event_id ORDER BY step)
),
changes AS (SELECT * FROM states QUALIFY step = min(step) OVER (PARTITION BY event_id, sources, articles))
SELECT event_id, CAST(row_number() OVER (PARTITION BY event_id ORDER BY step) AS INTEGER) AS change_no,
       CASE WHEN step = 1 THEN 'insert' ELSE 'update' END AS change_kind, file_name, line_no,
       sources AS num_sources, articles AS num_articles
FROM changes WHERE file_name IS NOT NULL
"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream archives by landing time and count the files per feed day that are late, corrupt or have extra fields."""
    scratch = ScratchSpace.until_exit(spark)
    health = FeedHealth(spark, scratch.new_path("feed_health"))
    replay(
        split_by_landing_time(read_table(spark, data_dir, "feed_archives")),
        scratch.new_path("inbox"),
        health.start,
    )
    return health.read()


STREAM_FEED_HEALTH_SQL = f"""
SELECT {sql.FEED_DATE} AS feed_date, count(*) AS file_count, count(DISTINCT left(file_name, 14)) AS slot_count,
       count(*) FILTER (WHERE epoch(landed_at) - epoch({sql.parse_feed_time_sql("left(file_name, 14)")}) > 3600) AS late_files,
       count(*) FILTER (WHERE status = 'damaged') AS damaged_files,
       count(*) FILTER (WHERE status = 'too_wide') AS too_wide_files,
       CAST(coalesce(sum(records), 0) AS BIGINT) AS record_count
FROM feed_archives JOIN archive_states USING (file_name)
LEFT JOIN (SELECT file_name, count(*) AS records FROM archive_rows GROUP BY ALL) USING (file_name)
GROUP BY ALL
"""
