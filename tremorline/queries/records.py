"""Queries that parse, clean, audit and aggregate raw feed records."""

from pyspark.sql import DataFrame, SparkSession

from tremorline.operators.cleaning import (
    RECORD_KEY,
    PARSED_SOURCE_FIELDS,
    extract_conflict_events,
    deduplicate_events,
    parse_records,
)
from tremorline.operators.joins import KeyFilter
from tremorline.operators.locating import CountryIndex
from tremorline.operators.merging import COUNT_COLUMNS, reconcile_with_log
from tremorline.operators.record_audits import (
    QUARANTINE_SCHEMA,
    get_quarantine_records,
    profile_field_quality,
    compute_ingest_funnel,
    validate_records,
)
from tremorline.operators.summaries import compute_daily_totals, with_daily_means
from tremorline.queries import definitions as sql
from tremorline.queries.workspace import read_countries, read_log
from tremorline.scratch import ScratchSpace
from tremorline.settings import CONFLICT_CODES, SEVERE_VIOLENCE_CODES, RootCodeRange
from tremorline.sources.archives import select_data_records, unpack
from tremorline.sources.tables import read_table
from tremorline.storage.versioned import VersionedTable


def typed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every raw record into ten typed columns, regardless of action type. Malformed values become null."""
    return parse_records(read_table(spark, data_dir, "feed_rows"))


_TYPED_COLUMNS = """file_name, line_no, event_id, event_ts, root_code, goldstein, avg_tone,
       num_sources, num_articles, lat, lon, source_url"""
TYPED_FEED_SQL = f"WITH {sql.build_typed_cte()} SELECT {_TYPED_COLUMNS} FROM typed"


def clean_events(
    spark: SparkSession, data_dir: str, root_codes: RootCodeRange = CONFLICT_CODES
) -> DataFrame:
    """Extract typed conflict events from raw records, dropping those without an ID, timestamp or coordinates."""
    return extract_conflict_events(read_table(spark, data_dir, "feed_rows"), root_codes)


CLEAN_EVENTS_SQL = (
    f"WITH {sql.build_cleaned_cte()} SELECT {_TYPED_COLUMNS} FROM cleaned"
)


def field_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of missing, malformed and valid values for each numeric and timestamp feed field."""
    return profile_field_quality(read_table(spark, data_dir, "feed_rows"))


FIELD_QUALITY_REPORT_SQL = f"""
WITH {sql.build_typed_cte("(SELECT DISTINCT * FROM feed_rows)")},
fields AS (
    SELECT {sql.FEED_DATE} AS feed_date,
           unnest(['global_event_id', 'event_root_code', 'goldstein_scale', 'num_sources', 'num_articles',
                   'avg_tone', 'action_geo_lat', 'action_geo_long', 'date_added']) AS field_name,
           unnest([global_event_id, event_root_code, goldstein_scale, raw_sources, raw_articles,
                   raw_tone, action_geo_lat, action_geo_long, date_added]) AS raw,
           unnest([event_id, root_code, goldstein, num_sources, num_articles,
                   avg_tone, lat, lon, epoch(event_ts)]) AS parsed
    FROM typed
)
SELECT feed_date, field_name, count(*) - count(raw) AS missing_count,
       count(raw) - count(parsed) AS malformed_count, count(parsed) AS valid_count
FROM fields GROUP BY ALL
"""


def ingest_funnel(
    spark: SparkSession, data_dir: str, quarantine_path: str | None = None
) -> DataFrame:
    """Count each day's records by ingestion outcome and write invalid records to a quarantine table."""
    scratch = ScratchSpace.until_exit(spark)
    records = read_table(spark, data_dir, "feed_rows")
    validated = scratch.keep(validate_records(records, read_countries(spark, data_dir)))
    quarantine = VersionedTable(
        spark, quarantine_path or scratch.new_path("quarantine"), QUARANTINE_SCHEMA
    )
    quarantine.replace(get_quarantine_records(validated.rows))
    log = KeyFilter(validated.rows, batch_rows=validated.row_count).narrow(
        read_log(spark, data_dir)
    )
    return compute_ingest_funnel(validated.rows, log)


INGEST_FUNNEL_SQL = f"""
WITH {sql.build_located_cte("(SELECT DISTINCT * FROM feed_rows)")},
screened AS (
    SELECT file_name, line_no, event_id, CASE
        WHEN root_code IS NULL THEN 'bad_root_code'
        WHEN root_code NOT BETWEEN 10 AND 20 THEN 'not_conflict'
        WHEN event_id IS NULL THEN 'no_id'
        WHEN event_ts IS NULL THEN 'no_time'
        WHEN lat IS NULL OR lon IS NULL THEN 'no_point'
        WHEN country_code IS NULL THEN 'no_country'
        WHEN event_id IN (SELECT event_id FROM event_log) THEN 'known_id' END AS reason
    FROM typed LEFT JOIN placed USING (lon, lat)
),
outcomes AS (
    SELECT {sql.FEED_DATE} AS feed_date, coalesce(reason, CASE
        WHEN row_number() OVER (PARTITION BY event_id, reason ORDER BY file_name, line_no) = 1 THEN 'new_event'
        ELSE 'repeated_id' END) AS outcome
    FROM screened
)
SELECT feed_date, outcome, count(*) AS record_count FROM outcomes GROUP BY ALL
"""


def log_feed_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw records against the log to find missing or mismatched events."""
    events = extract_conflict_events(
        read_table(spark, data_dir, "feed_rows"), optional=COUNT_COLUMNS
    )
    located_events = read_countries(spark, data_dir).locate(events)
    return reconcile_with_log(
        located_events, read_log(spark, data_dir), ScratchSpace.until_exit(spark)
    )


LOG_FEED_RECONCILE_SQL = f"""
WITH {sql.build_located_cte()}, {sql.build_dedup_cte("located")}
SELECT sent.country_code, CASE
    WHEN logged.event_id IS NULL THEN 'not_logged'
    WHEN sent.country_code <> logged.country_code THEN 'other_country'
    WHEN sent.event_ts <> logged.event_ts THEN 'other_time'
    WHEN sent.num_sources > logged.num_sources OR sent.num_articles > logged.num_articles THEN 'counts_behind'
    ELSE 'agrees' END AS finding,
    count(*) AS event_count, min(sent.event_id) AS example_id
FROM firsts AS sent LEFT JOIN event_log AS logged ON sent.event_id = logged.event_id
GROUP BY ALL
"""


def _summarise_records(
    records: DataFrame, country_index: CountryIndex, root_codes: RootCodeRange
) -> DataFrame:
    measures = ("avg_tone", "goldstein")
    located_events = country_index.locate(
        extract_conflict_events(records, root_codes, optional=measures)
    )
    summary = with_daily_means(
        compute_daily_totals(deduplicate_events(located_events, "event_ts", *measures))
    )
    return summary.select(
        "country_code", "summary_date", "event_count", "avg_tone", "avg_goldstein"
    )


def severe_violence_summary(
    spark: SparkSession,
    data_dir: str,
    root_codes: RootCodeRange = SEVERE_VIOLENCE_CODES,
) -> DataFrame:
    """Compute daily country metrics directly from raw records, for a narrower root code range than the log's."""
    return _summarise_records(
        read_table(spark, data_dir, "feed_rows"),
        read_countries(spark, data_dir),
        root_codes,
    )


SEVERE_VIOLENCE_SUMMARY_SQL = f"""
WITH {sql.build_located_cte(lowest_code=18)}, {sql.build_dedup_cte("located")}, {sql.build_daily_summary_cte("firsts")}
SELECT country_code, summary_date, event_count, avg_tone, avg_goldstein FROM daily
"""


def combined_feed_summary(
    spark: SparkSession, data_dir: str, root_codes: RootCodeRange = CONFLICT_CODES
) -> DataFrame:
    """Compute daily country metrics over the union of zipped and unpacked feed records, deduplicated by event ID."""
    archive_records = select_data_records(
        unpack(read_table(spark, data_dir, "feed_archives"), PARSED_SOURCE_FIELDS)
    )
    records = (
        read_table(spark, data_dir, "feed_rows")
        .select(*RECORD_KEY, *PARSED_SOURCE_FIELDS)
        .unionByName(archive_records)
    )
    return _summarise_records(records, read_countries(spark, data_dir), root_codes)


COMBINED_FEED_SUMMARY_SQL = f"""
WITH {sql.build_located_cte("(SELECT * FROM feed_rows UNION ALL BY NAME SELECT * FROM archive_rows)")},
{sql.build_dedup_cte("located")}, {sql.build_daily_summary_cte("firsts")}
SELECT country_code, summary_date, event_count, avg_tone, avg_goldstein FROM daily
"""
