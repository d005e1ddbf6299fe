"""Queries that publish the dashboard tables. Each result is read back from storage."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tremorline.operators.receipts import reconcile_receipts
from tremorline.operators.summaries import compute_daily_totals, with_daily_means
from tremorline.operators.timeline import day_before, filter_since
from tremorline.operators.tone import compute_totals_by_age, find_unmatched_features
from tremorline.plans import publish
from tremorline.plans.reports import build_feature_overview
from tremorline.queries import definitions as sql
from tremorline.queries.workspace import (
    SNAPSHOT_CLOCK,
    read_log,
    read_map_features,
    read_trusted,
    create_working_store,
)
from tremorline.schemas import (
    BIGINT,
    DAILY_SUMMARY_SCHEMA,
    INT,
    STRING,
    TIMESTAMP,
    TOP_ARTICLES_SCHEMA,
    schema,
)
from tremorline.scratch import ScratchSpace
from tremorline.settings import RunSettings
from tremorline.sources.tables import read_table
from tremorline.storage.exports import read_export
from tremorline.storage.versioned import VersionedTable

_RECENT_ACTIVITY = schema(
    country_code=STRING, event_count=BIGINT, newest_ts=TIMESTAMP, written_by=INT
)


def daily_summary_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each country's daily tone, Goldstein score and event count from the full event log."""
    summary = create_working_store(spark, data_dir).summary
    summary.recompute(read_log(spark, data_dir))
    return summary.read()


DAILY_SUMMARY_PUBLISH_SQL = f"WITH {sql.build_daily_summary_cte()} SELECT * FROM daily"


def map_layer_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the map features with each country's tone over the last day, week, month and full history."""
    store = create_working_store(spark, data_dir, "map_layer")
    publish.publish_map(store, compute_totals_by_age(read_log(spark, data_dir)))
    return store.map_layer.read()


_UPDATED_LAYER = """
layer AS (
    SELECT objectid, iso, country_name, tones.* EXCLUDE (country_code), true AS was_updated
    FROM map_layer JOIN tones ON iso = country_code
    UNION ALL SELECT *, false FROM map_layer ANTI JOIN tones ON iso = country_code
)"""
MAP_LAYER_REFRESH_SQL = (
    f"WITH {sql.build_tones_cte()}, {_UPDATED_LAYER} SELECT * FROM layer"
)


def map_layer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find map features with no matching events, and countries in the event log with no map feature."""
    return find_unmatched_features(
        read_map_features(spark, data_dir), read_log(spark, data_dir)
    )


MAP_LAYER_AUDIT_SQL = """
SELECT iso, objectid, CASE WHEN regexp_full_match(iso, '[A-Z]{2}') THEN 'no_events' ELSE 'bad_code' END AS finding,
       0 AS event_count
FROM map_layer ANTI JOIN event_log ON iso = country_code
UNION ALL
SELECT country_code, NULL, 'no_feature', count(*) FROM event_log ANTI JOIN map_layer ON iso = country_code
GROUP BY country_code
"""


def top_articles_publish(
    spark: SparkSession, data_dir: str, clock: datetime = SNAPSHOT_CLOCK
) -> DataFrame:
    """Publish each country's top five articles of the last day, ranking reputable sources ahead of others."""
    store = create_working_store(spark, data_dir)
    events = read_log(spark, data_dir, day_before(clock))
    trusted_domains = read_trusted(spark, data_dir)
    publish.publish_articles(store, events, trusted_domains, RunSettings(clock=clock))
    return store.top_articles.read()


TOP_ARTICLES_PUBLISH_SQL = f"""
WITH {sql.build_ranked_articles_cte(sql.filter_last_day_sql())}
SELECT country_code, article_rank, source_url AS sourceurl, num_articles AS numarticles,
       num_sources AS numsources, root_code AS eventrootcode, is_reputable
FROM ranked
"""


def dashboard_refresh(
    spark: SparkSession, data_dir: str, clock: datetime = SNAPSHOT_CLOCK
) -> DataFrame:
    """Publish and export all three tables from one event log snapshot, and return the metrics per map feature."""
    store = create_working_store(spark, data_dir, "map_layer")
    events = read_log(spark, data_dir)
    trusted_domains = read_trusted(spark, data_dir)
    publish.publish_dashboard(
        store, events, trusted_domains, RunSettings(clock=clock, export_json=True)
    )
    return build_feature_overview(store).select(
        "objectid",
        "iso",
        "summary_days",
        "event_count",
        "avg_tone_yesterday",
        "avg_tone_30d",
        "article_count",
        "reputable_count",
        "lead_url",
    )


DASHBOARD_REFRESH_SQL = f"""
WITH {sql.build_published_cte("event_log")}, {_UPDATED_LAYER}
SELECT objectid, iso, coalesce(summary_days, 0) AS summary_days, coalesce(event_count, 0) AS event_count,
       layer.avg_tone_yesterday, layer.avg_tone_30d, coalesce(article_count, 0) AS article_count,
       coalesce(reputable_count, 0) AS reputable_count, lead_url
FROM layer LEFT JOIN published ON iso = country_code
"""


def snapshot_replace(
    spark: SparkSession, data_dir: str, clock: datetime = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return a snapshot of recent activity per country after each of three weekly runs centered on `clock`.

    A run with nothing to publish leaves the table unchanged. `written_by` identifies the run that wrote each row.
    """
    events = read_log(spark, data_dir)
    table = VersionedTable(
        spark,
        ScratchSpace.until_exit(spark).new_path("recent_activity"),
        _RECENT_ACTIVITY,
    )
    snapshots = []
    for run_no, week_offset in enumerate((-1, 0, 1), start=1):
        activity = (
            filter_since(events, day_before(clock + timedelta(weeks=week_offset)))
            .groupBy("country_code")
            .agg(count("*").alias("event_count"), F.max("event_ts").alias("newest_ts"))
        )
        table.replace(activity.withColumn("written_by", lit(run_no)), unless_empty=True)
        snapshots.append(table.read().select(lit(run_no).alias("run_no"), "*"))
    return reduce(DataFrame.unionByName, snapshots)


SNAPSHOT_REPLACE_SQL = """
WITH runs(run_no, clock) AS (VALUES (1, DATE '2024-01-24'), (2, DATE '2024-01-31'), (3, DATE '2024-02-07')),
content AS (
    SELECT country_code, count(*) AS event_count, max(event_ts) AS newest_ts, run_no AS written_by
    FROM runs JOIN event_log ON timezone('UTC', event_ts) >= clock - 1 GROUP BY ALL
)
SELECT run_no, content.* FROM runs JOIN content ON written_by <= run_no
QUALIFY written_by = max(written_by) OVER (PARTITION BY run_no)
"""


def feature_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the daily summary to JSON files of 200 attribute records each and read them back."""
    folder = folder or ScratchSpace.until_exit(spark).new_path("export")
    summary = with_daily_means(compute_daily_totals(read_log(spark, data_dir))).select(
        *DAILY_SUMMARY_SCHEMA.names
    )
    publish.export_summary(summary, folder)
    return read_export(spark, folder, publish.format_summary_records(summary).schema)


FEATURE_EXPORT_SQL = f"""
WITH {sql.build_daily_summary_cte()}
SELECT * REPLACE (epoch_ms(summary_date) AS summary_date),
       (row_number() OVER (ORDER BY summary_date, country_code) + 199) // 200 AS chunk_no
FROM daily
"""


def article_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the published top articles to a single JSON file of attribute records and read it back."""
    folder = folder or ScratchSpace.until_exit(spark).new_path("export")
    publish.export_articles(top_articles_publish(spark, data_dir), folder)
    return read_export(spark, folder, TOP_ARTICLES_SCHEMA).drop("chunk_no")


ARTICLE_EXPORT_SQL = TOP_ARTICLES_PUBLISH_SQL


def publish_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile rows sent against rows committed, using the dashboard's publish receipts."""
    return reconcile_receipts(read_table(spark, data_dir, "publish_receipts"))


PUBLISH_RECONCILE_SQL = """
SELECT DISTINCT receipt_id, target_table, rows_sent,
       CAST(coalesce(json_array_length(response, '$.addResults'), 0) AS BIGINT) AS results_returned,
       coalesce(len(list_filter(json_extract(response, '$.addResults[*].success'),
                                lambda success: CAST(success AS VARCHAR) = 'true')), 0) AS rows_committed,
       rows_sent - rows_committed AS rows_lost, rows_lost = 0 AS is_complete
FROM (SELECT *, TRY_CAST(response_json AS JSON) AS response FROM publish_receipts)
"""
