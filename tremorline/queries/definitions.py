"""Common table expressions (CTEs) shared by the reference SQL of several queries.

They prioritize readability over speed: for example, every point is compared with every polygon edge. DuckDB
cannot read ZIP files, so queries over archives use two extra views: `archive_states(file_name, status, widths)`
and `archive_rows`, which holds the records of the readable archives with the schema of `feed_rows`.
"""

from tremorline.operators.labels import STANDARD_LABELS

LAST_DAY_START = "TIMESTAMPTZ '2024-01-30 00:00:00+00'"
EVENT_DAY = "CAST(timezone('UTC', event_ts) AS DATE)"
EVENT_MONTH = f"CAST(date_trunc('month', {EVENT_DAY}) AS DATE)"
LAST_LOGGED_DAY = f"(SELECT max({EVENT_DAY}) FROM event_log)"
FEED_DATE = "CAST(strptime(left(file_name, 8), '%Y%m%d') AS DATE)"
EVENT_LOG_COLUMNS = "event_id, event_ts, country_code, root_code, avg_tone, goldstein, num_sources, num_articles, source_url"


def ascii_lower_sql(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def parse_feed_time_sql(expr: str) -> str:
    """Return SQL that parses a 14-digit `yyyyMMddHHmmss` string as a UTC timestamp, or null if it is invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{14}}') AND left({expr}, 4) <> '0000'
        THEN timezone('UTC', try_strptime({expr}, '%Y%m%d%H%M%S')) END"""


def _extract_number_sql(field: str) -> str:
    return rf"regexp_extract({field}, '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1)"


def _parse_number_sql(field: str) -> str:
    value = f"TRY_CAST({_extract_number_sql(field)} AS DOUBLE)"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def _parse_whole_number_sql(field: str) -> str:
    return f"CASE WHEN ({_parse_number_sql(field)}) % 1 = 0 THEN TRY_CAST({_extract_number_sql(field)} AS BIGINT) END"


_HOST = ascii_lower_sql("regexp_extract(source_url, '://([^/?#:]*)', 1)")
OUTLET = rf"nullif(regexp_replace({_HOST}, '^www\.', ''), '')"

IS_REPUTABLE = f"""CAST(EXISTS (
    SELECT 1 FROM reputable_domains
    WHERE domain_name <> '' AND contains({ascii_lower_sql("source_url")}, {ascii_lower_sql("domain_name")})
) AS INTEGER)"""

LABELS_CTE = f"""
labels AS (
    SELECT root_code, code_label, false AS was_added FROM root_codes
    UNION ALL
    SELECT *, true FROM (VALUES {", ".join(map(str, STANDARD_LABELS.items()))}) AS standard(code, label)
    WHERE code NOT IN (SELECT root_code FROM root_codes)
)"""

MANIFEST_CTE = """
listed AS (
    SELECT regexp_extract_all(manifest_line, '[^[:space:]]+') AS tokens, tokens[-1] AS url,
           string_split(url, '/')[-1] AS file_name, left(file_name, 14) AS slot
    FROM feed_manifest WHERE contains(manifest_line, '.translation.export.CSV.zip')
)"""

RINGS_CTE = """
shapes AS (
    SELECT feature_id, iso, country_name,
           TRY_CAST(CASE geometry ->> 'type'
               WHEN 'Polygon' THEN json_array(geometry -> 'coordinates') ELSE geometry -> 'coordinates'
           END AS DOUBLE[][][][]) AS polygons
    FROM (SELECT *, TRY_CAST(geometry_json AS JSON) AS geometry FROM country_shapes)
    WHERE regexp_full_match(iso, '[A-Z]{2}') AND (geometry ->> 'type') IN ('Polygon', 'MultiPolygon')
),
rings AS (
    SELECT feature_id, iso, polygon_no, generate_subscripts(polygon, 1) AS ring_no, unnest(polygon) AS ring
    FROM (SELECT feature_id, iso, generate_subscripts(polygons, 1) AS polygon_no, unnest(polygons) AS polygon
          FROM shapes)
),
edges AS MATERIALIZED (
    SELECT feature_id, iso, polygon_no, ring_no, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
    FROM (SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings)
)"""

DAILY_SCORES_CTE = f"""
day_tones AS (
    SELECT country_code, {EVENT_DAY} AS event_date, avg(avg_tone) AS day_tone, count(*) AS event_count
    FROM event_log GROUP BY ALL HAVING day_tone IS NOT NULL
),
day_scores AS (
    SELECT *, count(*) OVER year_before AS baseline_days, avg(day_tone) OVER year_before AS baseline_mean,
           stddev_samp(day_tone) OVER year_before AS deviation,
           CASE WHEN deviation >= 1e-9 THEN (day_tone - baseline_mean) / deviation END AS z_score
    FROM day_tones
    WINDOW year_before AS (PARTITION BY country_code ORDER BY event_date
                           RANGE BETWEEN INTERVAL 364 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)"""


def build_typed_cte(source: str = "feed_rows") -> str:
    """Build the `typed` CTE, which parses raw fields into typed columns. The raw tone is renamed to `raw_tone`."""
    return f"""
typed AS MATERIALIZED (
    SELECT *, {_parse_whole_number_sql("global_event_id")} AS event_id, {parse_feed_time_sql("date_added")} AS event_ts,
           {_parse_whole_number_sql("event_root_code")} AS root_code, {_parse_number_sql("goldstein_scale")} AS goldstein,
           {_parse_number_sql("raw_tone")} AS avg_tone, {_parse_whole_number_sql("raw_sources")} AS num_sources,
           {_parse_whole_number_sql("raw_articles")} AS num_articles,
           {_parse_number_sql("action_geo_lat")} AS lat, {_parse_number_sql("action_geo_long")} AS lon
    FROM (SELECT * RENAME (avg_tone AS raw_tone, num_sources AS raw_sources, num_articles AS raw_articles)
          FROM {source})
)"""


def build_cleaned_cte(source: str = "feed_rows", lowest_code: int = 10) -> str:
    """Build the `cleaned` CTE, which filters the typed rows to valid conflict events."""
    return f"""{build_typed_cte(source)},
cleaned AS (
    SELECT * REPLACE (CAST(root_code AS INTEGER) AS root_code) FROM typed
    WHERE root_code BETWEEN {lowest_code} AND 20
      AND event_id IS NOT NULL AND event_ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
)"""


def build_located_cte(source: str = "feed_rows", lowest_code: int = 10) -> str:
    """Build the CTEs `inside` (point-in-polygon matches), `placed` (country per point) and `located` (geocoded events)."""
    return f"""{build_cleaned_cte(source, lowest_code)}, {RINGS_CTE},
inside AS MATERIALIZED (
    SELECT DISTINCT lon, lat, feature_id, iso
    FROM (SELECT *, (x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1) AS side
          FROM (SELECT DISTINCT lon, lat FROM typed WHERE lon IS NOT NULL)
          JOIN edges ON lat BETWEEN least(y1, y2) AND greatest(y1, y2))
    GROUP BY lon, lat, feature_id, iso, polygon_no
    HAVING count_if((y1 > lat) <> (y2 > lat) AND (side > 0) = (y2 > y1)) % 2 = 1
       AND NOT bool_or(side = 0 AND lon BETWEEN least(x1, x2) AND greatest(x1, x2))
),
placed AS (SELECT lon, lat, min(iso) AS country_code FROM inside GROUP BY ALL),
located AS (SELECT * FROM cleaned JOIN placed USING (lon, lat))"""


def build_dedup_cte(source: str, order_by: str = "file_name, line_no") -> str:
    """Build the `firsts` CTE, which deduplicates on `event_id`, keeping the first row by `order_by`."""
    return f"""
firsts AS (SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {order_by}) = 1)"""


PENDING_DEDUP_CTE = build_dedup_cte(
    "pending_events", "file_name, line_no, country_code"
)


def build_upsert_cte(incoming: str, stored: str = "event_log") -> str:
    """Build the `merged` CTE, the result of upserting `incoming` into `stored`."""
    return f"""
merged AS (
    SELECT * EXCLUDE (file_name, line_no) REPLACE (
        CASE WHEN count(num_sources) OVER id = count(*) OVER id THEN max(num_sources) OVER id END AS num_sources,
        CASE WHEN count(num_articles) OVER id = count(*) OVER id THEN max(num_articles) OVER id END AS num_articles)
    FROM (SELECT {EVENT_LOG_COLUMNS}, file_name, line_no FROM {incoming}
          UNION ALL SELECT {EVENT_LOG_COLUMNS}, NULL, NULL FROM {stored})
    WINDOW id AS (PARTITION BY event_id)
    QUALIFY row_number() OVER (id ORDER BY file_name NULLS FIRST, line_no, country_code) = 1
)"""


def build_ingest_cte(slot_count: int, stored: str = "event_log") -> str:
    """Build the CTEs that ingest the archives of the latest `slot_count` slots (`newest`) to produce `merged`."""
    return f"""{MANIFEST_CTE},
newest AS (SELECT DISTINCT slot FROM listed ORDER BY slot DESC LIMIT {slot_count}),
fetched AS (SELECT * FROM archive_rows WHERE file_name IN (SELECT file_name FROM listed JOIN newest USING (slot))),
{build_located_cte("fetched")}, {build_upsert_cte("located", stored)}"""


def build_daily_summary_cte(events: str = "event_log") -> str:
    """Build the `daily` CTE, which aggregates events by country and date."""
    return f"""
daily AS (
    SELECT country_code, 'daily' AS summary_type, {EVENT_DAY} AS summary_date, avg(avg_tone) AS avg_tone,
           count(*) AS event_count, avg(goldstein) AS avg_goldstein
    FROM {events} GROUP BY ALL
)"""


def build_event_age_cte(events: str = "event_log") -> str:
    """Build the `aged` CTE, which adds each event's `age` in whole days relative to the latest event."""
    return f"""
aged AS (SELECT *, floor((max(epoch(event_ts)) OVER () - epoch(event_ts)) / 86400) AS age FROM {events})"""


def window_tone_sql(condition: str) -> str:
    """Return SQL for the mean tone of the events matching `condition`, defaulting to 0 if none match."""
    return f"CASE WHEN bool_or({condition}) THEN avg(avg_tone) FILTER (WHERE {condition}) ELSE 0 END"


def build_tones_cte(events: str = "event_log") -> str:
    """Build the `tones` CTE, which computes each country's trailing mean tones for the map layer."""
    return f"""{build_event_age_cte(events)},
tones AS (
    SELECT country_code, {window_tone_sql("age < 1")} AS avg_tone_yesterday, {window_tone_sql("age < 7")} AS avg_tone_7d,
           {window_tone_sql("age < 30")} AS avg_tone_30d, avg(avg_tone) AS avg_tone_365d
    FROM aged GROUP BY country_code
)"""


def build_ranked_articles_cte(events: str, within: str = "country_code") -> str:
    """Build the CTEs `articles` (deduplicated by URL within each group) and `ranked` (top five per group)."""
    return f"""
articles AS (
    SELECT *, {IS_REPUTABLE} AS is_reputable FROM {events}
    QUALIFY row_number() OVER (PARTITION BY {within}, source_url ORDER BY event_id) = 1
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY {within}
        ORDER BY is_reputable DESC, num_sources DESC NULLS LAST, event_id) AS INTEGER) AS article_rank
    FROM articles QUALIFY article_rank <= 5
)"""


def filter_last_day_sql(events: str = "event_log") -> str:
    """Return a subquery that selects events from one day before the snapshot time onward."""
    return f"(SELECT * FROM {events} WHERE event_ts >= {LAST_DAY_START})"


def build_published_cte(events: str) -> str:
    """Build the `published` CTE, which summarizes the three dashboard tables per country."""
    return f"""{build_daily_summary_cte(events)}, {build_tones_cte(events)}, {build_ranked_articles_cte(filter_last_day_sql(events))},
published AS (
    SELECT * REPLACE (coalesce(article_count, 0) AS article_count, coalesce(reputable_count, 0) AS reputable_count)
    FROM (SELECT country_code, count(*) AS summary_days, CAST(sum(event_count) AS BIGINT) AS event_count
          FROM daily GROUP BY ALL)
    LEFT JOIN (SELECT * FROM tones WHERE country_code IN (SELECT iso FROM map_layer)) USING (country_code)
    LEFT JOIN (SELECT country_code, count(*) AS article_count, CAST(sum(is_reputable) AS BIGINT) AS reputable_count,
                      max(source_url) FILTER (WHERE article_rank = 1) AS lead_url
               FROM ranked GROUP BY ALL) USING (country_code)
)"""
