"""Geospatial queries: country assignment, grid aggregation and hotspot detection."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tremorline.operators.cleaning import (
    RECORD_KEY,
    extract_conflict_events,
    extract_geocoded_records,
)
from tremorline.operators.grids import (
    compute_cell_surge_scores,
    assign_events_to_grid,
    build_heat_map,
    find_hotspots,
)
from tremorline.operators.locating import (
    BorderIndex,
    CountryIndex,
    ApproximateCountryIndex,
)
from tremorline.operators.place_audits import (
    build_country_code_crosswalk,
    count_overlap_losses,
    find_swapped_coordinates,
)
from tremorline.queries import definitions as sql
from tremorline.queries.workspace import SNAPSHOT_CLOCK, read_boundaries, read_countries
from tremorline.scratch import ScratchSpace
from tremorline.session import run_concurrently
from tremorline.sources.tables import read_table

_GRIDDED = f"""{sql.build_cleaned_cte()},
{sql.build_dedup_cte("(SELECT * FROM cleaned WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90)")}"""


def locate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each geocoded record to every country geometry that strictly contains its point."""
    points = extract_geocoded_records(
        read_table(spark, data_dir, "feed_rows"), ["event_id"]
    )
    located_points = read_countries(spark, data_dir).containing_shapes(points)
    return located_points.select(
        *RECORD_KEY, "feature_id", "country_code", "event_id", "lon", "lat"
    )


LOCATE_EVENTS_SQL = f"""
WITH {sql.build_located_cte()}
SELECT DISTINCT file_name, line_no, feature_id, iso AS country_code, event_id, lon, lat
FROM typed JOIN inside USING (lon, lat)
"""


def locate_events_approx(
    spark: SparkSession, data_dir: str, tolerance: float = 0.1
) -> DataFrame:
    """Assign countries to geocoded records with a fast lookup, exact except within `tolerance` degrees of a border."""
    country_index = ApproximateCountryIndex(
        read_boundaries(spark, data_dir), ScratchSpace.until_exit(spark), tolerance
    )
    points = extract_geocoded_records(read_table(spark, data_dir, "feed_rows"))
    return country_index.assign(points).select(
        *RECORD_KEY, "lon", "lat", "country_code"
    )


def nearest_country(
    spark: SparkSession, data_dir: str, reach: float = 1.0
) -> DataFrame:
    """Find the nearest country within `reach` degrees for coastal and border events that no country contains."""
    boundaries = read_boundaries(spark, data_dir)
    scratch = ScratchSpace.until_exit(spark)
    country_index, border_index = run_concurrently(
        spark,
        lambda: CountryIndex(boundaries, scratch),
        lambda: BorderIndex(boundaries, scratch, reach),
    )
    events = country_index.assign(
        extract_conflict_events(read_table(spark, data_dir, "feed_rows"), optional=())
    )
    return border_index.nearest(
        events.filter(col("country_code").isNull()), [*RECORD_KEY, "event_id"]
    )


NEAREST_COUNTRY_SQL = f"""
WITH {sql.build_located_cte()},
strays AS (SELECT DISTINCT file_name, line_no, event_id, lon, lat FROM cleaned ANTI JOIN placed USING (lon, lat)),
distances AS (
    SELECT lon, lat, iso, x2 - x1 AS dx, y2 - y1 AS dy,
           least(1, greatest(0, ((lon - x1) * dx + (lat - y1) * dy) / nullif(dx * dx + dy * dy, 0))) AS along,
           sqrt((lon - x1 - along * dx) ^ 2 + (lat - y1 - along * dy) ^ 2) AS distance
    FROM (SELECT DISTINCT lon, lat FROM strays) JOIN edges
      ON lat BETWEEN least(y1, y2) - 2 AND greatest(y1, y2) + 2
     AND lon BETWEEN least(x1, x2) - 2 AND greatest(x1, x2) + 2
),
nearest AS (
    SELECT lon, lat, min(iso) AS country_code, CASE WHEN shortest < 1e-9 THEN 0 ELSE shortest END AS distance_deg
    FROM (SELECT *, min(distance) OVER (PARTITION BY lon, lat) AS shortest FROM distances)
    WHERE shortest <= 1 AND distance <= shortest + 1e-9 GROUP BY lon, lat, shortest
)
SELECT file_name, line_no, event_id, country_code, distance_deg FROM strays LEFT JOIN nearest USING (lon, lat)
"""


def country_code_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a crosswalk from feed country codes to spatially assigned countries to reveal geocoding errors."""
    return build_country_code_crosswalk(
        read_table(spark, data_dir, "feed_rows"), read_countries(spark, data_dir)
    )


COUNTRY_CODE_CROSSWALK_SQL = f"""
WITH {sql.build_located_cte("(SELECT DISTINCT * FROM feed_rows)")}
SELECT action_geo_country_code AS feed_code, country_code, count(*) AS record_count,
       count(*) / sum(count(*)) OVER per_code AS code_share,
       row_number() OVER (per_code ORDER BY count(*) DESC, country_code) = 1 AS is_best
FROM typed JOIN placed USING (lon, lat) WHERE action_geo_country_code IS NOT NULL
GROUP BY 1, 2 WINDOW per_code AS (PARTITION BY action_geo_country_code)
"""


def swapped_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that match no country or the wrong one because latitude and longitude are swapped."""
    records = read_table(spark, data_dir, "feed_rows")
    return find_swapped_coordinates(
        records, read_countries(spark, data_dir), ScratchSpace.until_exit(spark)
    )


SWAPPED_COORDINATES_SQL = f"""
WITH coded AS (SELECT DISTINCT * FROM feed_rows WHERE action_geo_country_code IS NOT NULL),
both_ways AS (
    SELECT *, false AS is_swapped FROM coded
    UNION ALL SELECT * REPLACE (action_geo_long AS action_geo_lat, action_geo_lat AS action_geo_long), true FROM coded
),
{sql.build_located_cte("both_ways")},
points AS (SELECT *, action_geo_country_code AS feed_code FROM typed LEFT JOIN placed USING (lon, lat)),
usual AS (
    SELECT feed_code, country_code FROM points WHERE NOT is_swapped AND country_code IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY feed_code ORDER BY count(*) DESC, country_code) = 1
)
SELECT file_name, line_no, sent.event_id, sent.feed_code, sent.country_code AS found_code,
       swapped.country_code, swapped.lon, swapped.lat
FROM (SELECT * FROM points SEMI JOIN usual USING (feed_code, country_code) WHERE is_swapped) AS swapped
JOIN (SELECT * FROM points WHERE NOT is_swapped) AS sent USING (file_name, line_no)
WHERE sent.country_code IS DISTINCT FROM swapped.country_code
"""


def boundary_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conflict records in overlapping geometries, by assigned country and other containing country."""
    return count_overlap_losses(
        read_table(spark, data_dir, "feed_rows"), read_countries(spark, data_dir)
    )


BOUNDARY_OVERLAPS_SQL = f"""
WITH {sql.build_located_cte()}
SELECT country_code AS assigned_code, iso AS other_code, count(DISTINCT (file_name, line_no)) AS record_count,
       count(DISTINCT (lon, lat)) AS point_count
FROM located JOIN inside USING (lon, lat) WHERE iso <> country_code GROUP BY 1, 2
"""


def tone_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate conflict events and their tone into heat map cells at three zoom levels."""
    return build_heat_map(
        assign_events_to_grid(
            read_table(spark, data_dir, "feed_rows"), "root_code", "avg_tone"
        )
    )


TONE_GRID_SQL = f"""
WITH {_GRIDDED},
cells AS (
    SELECT zoom_level, CAST(floor(lon / size) AS INTEGER) AS cell_x, CAST(floor(lat / size) AS INTEGER) AS cell_y,
           root_code, avg_tone
    FROM (SELECT *, unnest([1, 2, 3]) AS zoom_level, unnest([8, 2, 0.5]) AS size FROM firsts)
)
SELECT zoom_level, cell_x, cell_y, count(*) AS event_count, avg(avg_tone) AS avg_tone,
       first(root_code ORDER BY frequency DESC, root_code) AS top_root_code
FROM (SELECT *, count(*) OVER (PARTITION BY zoom_level, cell_x, cell_y, root_code) AS frequency FROM cells)
GROUP BY ALL
"""


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent grid cells with high conflict density into hotspots, regardless of shape or borders."""
    return find_hotspots(
        assign_events_to_grid(read_table(spark, data_dir, "feed_rows")),
        ScratchSpace.until_exit(spark),
    )


HOTSPOT_CLUSTERS_SQL = f"""
WITH RECURSIVE {_GRIDDED},
dense AS MATERIALIZED (
    SELECT CAST(floor(lon / 0.5) AS INTEGER) AS x, CAST(floor(lat / 0.5) AS INTEGER) AS y, count(*) AS events
    FROM firsts GROUP BY 1, 2 QUALIFY count(*) >= avg(count(*)) OVER ()
),
reach AS (
    SELECT x AS cell_x, y AS cell_y, events AS event_count, x, y, events FROM dense
    UNION
    SELECT cell_x, cell_y, event_count, dense.* FROM reach
    JOIN dense ON dense.x BETWEEN reach.x - 1 AND reach.x + 1 AND dense.y BETWEEN reach.y - 1 AND reach.y + 1
)
SELECT cell_x, cell_y, event_count, min(x) AS cluster_x, first(y ORDER BY x, y) AS cluster_y,
       count(*) AS cluster_cells, CAST(sum(events) AS BIGINT) AS cluster_events
FROM reach GROUP BY ALL
"""


def emerging_hotspots(
    spark: SparkSession, data_dir: str, clock: datetime = SNAPSHOT_CLOCK
) -> DataFrame:
    """Score 2-degree cells with conflict events in the last week by how far they exceed their baseline share."""
    return compute_cell_surge_scores(
        assign_events_to_grid(read_table(spark, data_dir, "feed_rows"), "event_ts"),
        clock,
    )


EMERGING_HOTSPOTS_SQL = f"""
WITH {_GRIDDED},
events AS (
    SELECT CAST(floor(lon / 2) AS INTEGER) AS cell_x, CAST(floor(lat / 2) AS INTEGER) AS cell_y,
           floor((epoch(TIMESTAMP '2024-01-31') - epoch(event_ts)) / 86400) AS age
    FROM firsts WHERE age BETWEEN 0 AND 96
)
SELECT cell_x, cell_y, count(*) FILTER (WHERE age < 7) AS recent_events,
       count(*) FILTER (WHERE age >= 7) AS baseline_events, count(*) * share AS expected_events,
       (recent_events - expected_events) / nullif(sqrt(expected_events * (1 - share)), 0) AS surge_score,
       coalesce(surge_score >= 3, false) AS is_emerging
FROM (SELECT *, avg(CAST(age < 7 AS INTEGER)) OVER () AS share FROM events)
GROUP BY cell_x, cell_y, share HAVING recent_events > 0
"""
