"""Tone and activity per country, over windows and calendar periods."""

from pyspark.sql import DataFrame, SparkSession

from tremorline.operators.correlation import compute_tone_correlations
from tremorline.operators.labels import compute_action_breakdown
from tremorline.operators.sketches import compute_monthly_tone_quantiles
from tremorline.operators.summaries import summarise_periods
from tremorline.operators.tone import (
    MAP_TONE_COLUMNS,
    compute_rolling_tones,
    compute_totals_by_age,
    compute_trailing_tones,
    compute_weighted_tones,
)
from tremorline.queries import definitions as sql
from tremorline.queries.workspace import read_labels, read_log, read_trusted


def tone_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map's four tone averages for each country in the log. The longest window covers all history."""
    return compute_trailing_tones(
        compute_totals_by_age(read_log(spark, data_dir))
    ).select("country_code", *MAP_TONE_COLUMNS)


TONE_WINDOWS_SQL = f"WITH {sql.build_tones_cte()} SELECT * FROM tones"


def tone_windows_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean tone per country over the last 1, 7, 30 and 365 days (not all history), with event counts."""
    return compute_trailing_tones(
        compute_totals_by_age(read_log(spark, data_dir)), longest_days=365
    )


TONE_WINDOWS_BOUNDED_SQL = f"""
WITH {sql.build_tones_cte()}
SELECT tones.* EXCLUDE (avg_tone_365d), bounded.* EXCLUDE (country_code)
FROM tones JOIN (
    SELECT country_code, {sql.window_tone_sql("age < 365")} AS avg_tone_365d,
           count(*) FILTER (WHERE age < 1) AS events_yesterday, count(*) FILTER (WHERE age < 365) AS events_365d
    FROM aged GROUP BY country_code
) AS bounded USING (country_code)
"""


def rolling_tone_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 7, 30 and 365-day rolling tone per country and day, for trend charts."""
    return compute_rolling_tones(read_log(spark, data_dir))


ROLLING_TONE_HISTORY_SQL = f"""
WITH dated AS (SELECT country_code, {sql.EVENT_DAY} AS day, avg_tone FROM event_log),
calendar AS (
    SELECT country_code, first_day + CAST(unnest(range({sql.LAST_LOGGED_DAY} - first_day + 1)) AS INTEGER) AS as_of_date
    FROM (SELECT country_code, min(day) AS first_day FROM dated GROUP BY ALL)
)
SELECT country_code, as_of_date, count(*) FILTER (WHERE day = as_of_date) AS day_events,
       {sql.window_tone_sql("as_of_date - day < 7")} AS avg_tone_7d,
       {sql.window_tone_sql("as_of_date - day < 30")} AS avg_tone_30d,
       {sql.window_tone_sql("as_of_date - day < 365")} AS avg_tone_365d
FROM calendar JOIN dated USING (country_code) WHERE day <= as_of_date GROUP BY country_code, as_of_date
"""


def period_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly, monthly and yearly summaries per country and worldwide, with the change in event count."""
    return summarise_periods(read_log(spark, data_dir))


PERIOD_SUMMARIES_SQL = f"""
WITH periods AS (
    SELECT unit, CAST(date_trunc(unit, {sql.EVENT_DAY}) AS DATE) AS summary_date, code AS country_code,
           count(*) AS event_count, avg(avg_tone) AS avg_tone, avg(goldstein) AS avg_goldstein
    FROM (SELECT *, unnest(['week', 'month', 'year']) AS unit
          FROM (SELECT *, unnest([country_code, 'ALL']) AS code FROM event_log))
    GROUP BY 1, 2, 3
)
SELECT this.unit || 'ly' AS summary_type, this.* EXCLUDE (unit),
       this.event_count - coalesce(previous.event_count, 0) AS count_change
FROM periods AS this LEFT JOIN periods AS previous
  ON this.unit = previous.unit AND this.country_code = previous.country_code
 AND this.summary_date = previous.summary_date + CAST('1 ' || previous.unit AS INTERVAL)
"""


def event_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's event counts and shares by labelled action type."""
    return compute_action_breakdown(
        read_log(spark, data_dir), read_labels(spark, data_dir)
    )


EVENT_BREAKDOWN_SQL = f"""
WITH {sql.LABELS_CTE}
SELECT country_code, event_log.root_code, code_label, count(*) AS event_count,
       count(*) / sum(count(*)) OVER (PARTITION BY country_code) AS country_share
FROM event_log LEFT JOIN labels ON event_log.root_code = labels.root_code GROUP BY 1, 2, 3
"""


def tone_by_weighting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly tone when weighted by article count, deduplicated by URL or limited to trusted sources."""
    return compute_weighted_tones(
        read_log(spark, data_dir), read_trusted(spark, data_dir)
    )


TONE_BY_WEIGHTING_SQL = f"""
WITH toned AS (
    SELECT *, {sql.EVENT_MONTH} AS month_start, {sql.IS_REPUTABLE} AS is_reputable,
           event_id = min(event_id) OVER (PARTITION BY country_code, {sql.EVENT_MONTH}, source_url) AS is_first
    FROM event_log WHERE avg_tone IS NOT NULL
)
SELECT country_code, month_start, count(*) AS event_count, avg(avg_tone) AS plain_tone,
       sum(avg_tone * num_articles) FILTER (WHERE num_articles > 0)
           / sum(num_articles) FILTER (WHERE num_articles > 0) AS weighted_tone,
       avg(avg_tone) FILTER (WHERE is_first AND source_url IS NOT NULL) AS article_tone,
       avg(avg_tone) FILTER (WHERE is_reputable = 1) AS reputable_tone
FROM toned GROUP BY ALL
"""


def tone_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate tone quantiles per country and month, since a mean hides extreme coverage."""
    return compute_monthly_tone_quantiles(read_log(spark, data_dir))


def country_tone_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation of daily tone between pairs of countries at lags of 0, 1 and 7 days."""
    return compute_tone_correlations(read_log(spark, data_dir))


COUNTRY_TONE_CORRELATION_SQL = f"""
WITH {sql.DAILY_SCORES_CTE}
SELECT leader.country_code AS leader_code, follower.country_code AS follower_code, lag_days, count(*) AS day_count,
       CASE WHEN least(stddev_samp(leader.day_tone), stddev_samp(follower.day_tone)) >= 1e-9
            THEN corr(leader.day_tone, follower.day_tone) END AS correlation
FROM (SELECT *, unnest([0, 1, 7]) AS lag_days FROM day_tones) AS leader
JOIN day_tones AS follower
  ON follower.event_date = leader.event_date + lag_days AND follower.country_code <> leader.country_code
GROUP BY 1, 2, 3 HAVING day_count >= 10
"""
