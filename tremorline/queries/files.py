"""Queries over the feed manifest, archives and country boundary file."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tremorline.operators.file_audits import (
    audit_archives,
    audit_record_widths,
    verify_archives,
)
from tremorline.plans.run import preflight
from tremorline.queries import definitions as sql
from tremorline.queries.workspace import SNAPSHOT_CLOCK, read_boundaries, read_log
from tremorline.scratch import ScratchSpace
from tremorline.settings import DEFAULT_SLOTS
from tremorline.sources.archives import select_data_records, unpack
from tremorline.sources.boundaries import (
    describe_boundaries,
    read_geojson,
    require_boundaries,
    parse_valid_boundaries,
)
from tremorline.sources.feed import write_geojson, write_manifest
from tremorline.sources.manifest import build_file_queue, parse_manifest, read_manifest
from tremorline.sources.tables import read_table


def manifest_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest entries for event files, with their expected sizes and checksums."""
    return parse_manifest(read_table(spark, data_dir, "feed_manifest"))


MANIFEST_SCAN_SQL = f"""
WITH {sql.MANIFEST_CTE}
SELECT url, CASE WHEN len(tokens) = 3 THEN tokens[1] END AS claimed_size,
       CASE WHEN len(tokens) = 3 THEN tokens[2] END AS claimed_checksum, file_name, slot
FROM listed
"""


def latest_files(
    spark: SparkSession, data_dir: str, slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Build a run's file queue from the manifest text file, oldest file first."""
    scratch = ScratchSpace.until_exit(spark)
    manifest_path = scratch.new_path("manifest")
    write_manifest(read_table(spark, data_dir, "feed_manifest"), manifest_path)
    return build_file_queue(
        parse_manifest(read_manifest(spark, manifest_path)), slots, scratch
    )


LATEST_FILES_SQL = f"""
WITH {sql.MANIFEST_CTE}
SELECT row_number() OVER (ORDER BY file_name, url) AS queue_position, url, file_name, slot
FROM listed WHERE slot IN (SELECT DISTINCT slot FROM listed ORDER BY slot DESC LIMIT 1164)
"""


def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from all readable archives, with the 61 feed fields as strings."""
    return select_data_records(unpack(read_table(spark, data_dir, "feed_archives")))


ARCHIVE_SCAN_SQL = "SELECT * FROM archive_rows"


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status of every listed or downloaded file, so skipped files can be fetched again."""
    return audit_archives(
        manifest_scan(spark, data_dir), read_table(spark, data_dir, "feed_archives")
    )


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record field counts per archive to detect drift from the feed's 61-field schema."""
    return audit_record_widths(read_table(spark, data_dir, "feed_archives"))


SCHEMA_CHECK_SQL = """
SELECT file_name, len(widths) AS record_count,
       len([width FOR width IN widths IF width < 61]) AS short_records,
       len([width FOR width IN widths IF width > 61]) AS wide_records,
       list_min(widths) AS min_width, list_max(widths) AS max_width,
       len(list_distinct(widths)) = 1 AND widths[1] <> 61 AS layout_changed
FROM archive_states WHERE status <> 'damaged'
"""


def archive_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each downloaded archive's size and checksum against the manifest."""
    return verify_archives(
        read_table(spark, data_dir, "feed_archives"), manifest_scan(spark, data_dir)
    )


ARCHIVE_VERIFY_SQL = f"""
WITH {sql.MANIFEST_CTE},
measured AS (SELECT file_name, octet_length(zip_bytes) AS byte_count, md5(zip_bytes) AS checksum FROM feed_archives),
claims AS (
    SELECT file_name, tokens[1] = CAST(byte_count AS VARCHAR) AS size_matches,
           {sql.ascii_lower_sql("tokens[2]")} = checksum AS checksum_matches
    FROM listed JOIN measured USING (file_name) WHERE len(tokens) = 3
)
SELECT *, CASE
    WHEN file_name NOT IN (SELECT file_name FROM listed) THEN 'unlisted'
    WHEN file_name NOT IN (SELECT file_name FROM claims) THEN 'no_claim'
    WHEN file_name IN (SELECT file_name FROM claims WHERE size_matches AND checksum_matches) THEN 'match'
    WHEN file_name NOT IN (SELECT file_name FROM claims WHERE size_matches) THEN 'wrong_size'
    ELSE 'wrong_checksum' END AS verdict
FROM measured
"""


def boundary_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid country boundaries from GeoJSON and return their geometry counts and bounding boxes."""
    geojson_path = ScratchSpace.until_exit(spark).new_path("boundaries")
    write_geojson(read_table(spark, data_dir, "country_shapes"), geojson_path)
    return describe_boundaries(
        require_boundaries(parse_valid_boundaries(read_geojson(spark, geojson_path)))
    )


BOUNDARY_LOAD_SQL = f"""
WITH {sql.RINGS_CTE},
positions AS (SELECT feature_id, unnest(ring) AS position FROM rings)
SELECT feature_id, iso AS country_code, country_name, CAST(len(polygons) AS INTEGER) AS polygon_count,
       CAST(len(flatten(polygons)) - len(polygons) AS INTEGER) AS hole_count, extent.* EXCLUDE (feature_id)
FROM shapes JOIN (
    SELECT feature_id, CAST(count(*) AS INTEGER) AS vertex_count, min(position[1]) AS min_lon,
           min(position[2]) AS min_lat, max(position[1]) AS max_lon, max(position[2]) AS max_lat
    FROM positions GROUP BY ALL
) AS extent USING (feature_id)
"""


def check_inputs(
    spark: SparkSession, data_dir: str, clock: datetime = SNAPSHOT_CLOCK
) -> DataFrame:
    """Check that a run's inputs are present and report which steps would run, be skipped or abort."""
    boundaries = read_boundaries(spark, data_dir)
    events = read_log(spark, data_dir)
    return preflight(boundaries, manifest_scan(spark, data_dir), events, clock)


CHECK_INPUTS_SQL = f"""
WITH {sql.RINGS_CTE}, {sql.MANIFEST_CTE}
SELECT check_name, row_count, CASE WHEN row_count > 0 THEN 'run' ELSE if_empty END AS outcome
FROM (SELECT 'boundaries' AS check_name, count(*) AS row_count, 'abort' AS if_empty FROM shapes
      UNION ALL SELECT 'manifest', count(*), 'abort' FROM listed
      UNION ALL SELECT 'event_log', count(*), 'skip' FROM event_log
      UNION ALL SELECT 'recent_events', count(*), 'skip' FROM {sql.filter_last_day_sql()})
"""
