"""Queries for current and historical anomaly scores and escalations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from tremorline.operators import anomalies
from tremorline.operators.alert_audits import (
    compute_outlet_sensitivity,
    backtest_thresholds,
)
from tremorline.operators.regions import find_escalated_regions
from tremorline.queries import definitions as sql
from tremorline.queries.workspace import read_boundaries, read_log, read_trusted
from tremorline.scratch import ScratchSpace

_SCORES = f"""{sql.build_event_age_cte()},
buckets AS (SELECT country_code, age, avg(avg_tone) AS tone FROM aged GROUP BY ALL),
scores AS (
    SELECT * EXCLUDE (deviation), CASE WHEN deviation < 1e-9 THEN 0 ELSE deviation END AS baseline_stddev,
           CASE WHEN deviation >= 1e-9 THEN (current_tone - baseline_mean) / deviation END AS z_score
    FROM (SELECT country_code, max(tone) FILTER (WHERE age = 0) AS current_tone,
                 count(tone) FILTER (WHERE age BETWEEN 1 AND 364) AS baseline_days,
                 avg(tone) FILTER (WHERE age BETWEEN 1 AND 364) AS baseline_mean,
                 stddev_samp(tone) FILTER (WHERE age BETWEEN 1 AND 364) AS deviation
          FROM buckets GROUP BY ALL)
),
escalated AS (SELECT * FROM scores WHERE z_score <= -2)"""


def tone_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each country's tone over the last 24 hours against its one-year baseline."""
    return anomalies.compute_tone_scores(read_log(spark, data_dir))


TONE_ZSCORE_SQL = f"WITH {_SCORES} SELECT * FROM scores"


def escalations(
    spark: SparkSession, data_dir: str, threshold: float = anomalies.Z_SCORE_THRESHOLD
) -> DataFrame:
    """Rank the countries with an abnormally negative tone over the last 24 hours, most severe first."""
    return anomalies.rank_escalations(tone_zscore(spark, data_dir), threshold)


ESCALATIONS_SQL = f"""
WITH {_SCORES}
SELECT *, CAST(row_number() OVER (ORDER BY z_score, country_code) AS INTEGER) AS severity_rank FROM escalated
"""


def escalation_briefing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each escalated country's top-ranked articles for analyst review."""
    return anomalies.get_escalation_articles(
        read_log(spark, data_dir), read_trusted(spark, data_dir)
    )


ESCALATION_BRIEFING_SQL = f"""
WITH {_SCORES}, {sql.build_ranked_articles_cte("(SELECT * FROM aged WHERE age = 0)")}
SELECT country_code, article_rank, z_score, event_id, source_url, num_sources, is_reputable
FROM ranked JOIN escalated USING (country_code)
"""


def escalation_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each escalated country's root code distribution over the last 24 hours with its one-year baseline."""
    return anomalies.compute_action_shifts(read_log(spark, data_dir))


ESCALATION_DRIVERS_SQL = f"""
WITH {_SCORES}
SELECT country_code, root_code,
       count(*) FILTER (WHERE age = 0) AS current_events, count(*) FILTER (WHERE age > 0) AS baseline_events,
       current_events / sum(current_events) OVER (PARTITION BY country_code) AS current_share,
       baseline_events / sum(baseline_events) OVER (PARTITION BY country_code) AS baseline_share,
       avg(avg_tone) FILTER (WHERE age = 0) AS current_tone, avg(avg_tone) FILTER (WHERE age > 0) AS baseline_tone
FROM aged SEMI JOIN escalated USING (country_code) WHERE age <= 364 GROUP BY country_code, root_code
"""


def escalation_outlet_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each escalation still holds after excluding the outlet that contributes most to it."""
    return compute_outlet_sensitivity(read_log(spark, data_dir))


ESCALATION_OUTLET_CHECK_SQL = f"""
WITH {_SCORES},
last_day AS (
    SELECT *, {sql.OUTLET} AS source FROM aged JOIN escalated USING (country_code)
    WHERE age = 0 AND avg_tone IS NOT NULL
),
removals AS (
    SELECT country_code, z_score, count(*) AS event_count, outlet,
           count(*) FILTER (WHERE source = outlet) AS outlet_events,
           (avg(avg_tone) FILTER (WHERE source IS DISTINCT FROM outlet) - baseline_mean) / baseline_stddev AS z_without
    FROM last_day
    JOIN (SELECT DISTINCT country_code, source AS outlet FROM last_day WHERE source IS NOT NULL) USING (country_code)
    GROUP BY country_code, z_score, outlet, baseline_mean, baseline_stddev
)
SELECT *, coalesce(z_without <= -2, false) AS holds FROM removals
QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY round(z_without, 9) DESC NULLS FIRST, outlet) = 1
"""


def zscore_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the anomaly score by comparing each country's daily tone with its preceding year."""
    is_escalation = coalesce(anomalies.is_escalated(), lit(False)).alias(
        "is_escalation"
    )
    return anomalies.compute_score_history(read_log(spark, data_dir)).select(
        "country_code",
        "event_date",
        "day_tone",
        "baseline_days",
        "baseline_mean",
        "z_score",
        is_escalation,
    )


ZSCORE_HISTORY_SQL = f"""
WITH {sql.DAILY_SCORES_CTE}
SELECT country_code, event_date, day_tone, baseline_days, baseline_mean, z_score,
       coalesce(z_score <= -2, false) AS is_escalation
FROM day_scores
"""


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts each of five thresholds would have raised, and how many were confirmed in the following days."""
    return backtest_thresholds(read_log(spark, data_dir))


THRESHOLD_BACKTEST_SQL = f"""
WITH {sql.DAILY_SCORES_CTE},
days AS (
    SELECT threshold,
           NOT EXISTS (SELECT 1 FROM day_scores WHERE country_code = today.country_code
                       AND event_date = today.event_date - 1 AND z_score <= -threshold) AS is_alert,
           ((SELECT avg(day_tone) FROM day_tones WHERE country_code = today.country_code
             AND event_date - today.event_date BETWEEN 1 AND 3) - baseline_mean) / deviation <= -1 AS is_confirmed
    FROM (SELECT *, CAST(unnest([1.5, 2, 2.5, 3, 4]) AS DOUBLE) AS threshold FROM day_scores) AS today
    WHERE z_score <= -threshold
)
SELECT threshold, count(*) AS escalated_days, count(*) FILTER (WHERE is_alert) AS alert_count,
       count(*) FILTER (WHERE is_alert AND is_confirmed) AS confirmed_count,
       confirmed_count / nullif(count(is_confirmed) FILTER (WHERE is_alert), 0) AS confirmed_share
FROM days GROUP BY threshold
"""


def escalation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive escalated days into episodes so that each crisis raises a single alert."""
    return anomalies.find_escalation_episodes(read_log(spark, data_dir))


ESCALATION_EPISODES_SQL = f"""
WITH {sql.DAILY_SCORES_CTE},
days AS (
    SELECT *, lag(event_date) OVER (PARTITION BY country_code ORDER BY event_date)
              IS DISTINCT FROM event_date - 1 AS is_start
    FROM day_scores WHERE z_score <= -2
),
runs AS (
    SELECT *, max(event_date) FILTER (WHERE is_start) OVER (PARTITION BY country_code ORDER BY event_date) AS start_date
    FROM days
)
SELECT country_code, start_date, max(event_date) AS end_date, CAST(count(*) AS INTEGER) AS day_count,
       min(z_score) AS lowest_z, first(event_date ORDER BY z_score, event_date) AS worst_date,
       CAST(sum(event_count) AS BIGINT) AS event_count, max(event_date) = {sql.LAST_LOGGED_DAY} AS is_ongoing
FROM runs GROUP BY country_code, start_date
"""


def escalation_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find regional crises: connected components of neighbouring countries escalated on the same day."""
    return find_escalated_regions(
        read_log(spark, data_dir),
        read_boundaries(spark, data_dir),
        ScratchSpace.until_exit(spark),
    )


ESCALATION_REGIONS_SQL = f"""
WITH RECURSIVE {sql.DAILY_SCORES_CTE}, {sql.RINGS_CTE},
escalated AS MATERIALIZED (SELECT event_date, country_code, z_score FROM day_scores WHERE z_score <= -2),
neighbours AS MATERIALIZED (
    SELECT DISTINCT one.iso AS reached, other.iso AS neighbour FROM edges AS one JOIN edges AS other USING (x1, y1)
),
reach AS (
    SELECT *, country_code AS reached FROM escalated
    UNION
    SELECT reach.* REPLACE (neighbour AS reached) FROM reach JOIN neighbours USING (reached)
    JOIN escalated ON escalated.event_date = reach.event_date AND escalated.country_code = neighbour
)
SELECT event_date, country_code, z_score, min(reached) AS region_code, CAST(count(*) AS INTEGER) AS region_size
FROM reach GROUP BY ALL
"""


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each country's daily event count against its preceding 30 days to detect spikes and drops."""
    return anomalies.compute_volume_scores(read_log(spark, data_dir))


VOLUME_ANOMALIES_SQL = f"""
WITH {sql.build_daily_summary_cte()},
calendar AS (
    SELECT country_code, first_day + CAST(unnest(range(last_day - first_day + 1)) AS INTEGER) AS summary_date
    FROM (SELECT DISTINCT country_code, min(summary_date) OVER () AS first_day, max(summary_date) OVER () AS last_day
          FROM daily)
),
counts AS (
    SELECT country_code, summary_date AS event_date, coalesce(event_count, 0) AS event_count
    FROM calendar LEFT JOIN daily USING (country_code, summary_date)
),
baselines AS (
    SELECT *, list(CAST(event_count AS DOUBLE)) OVER (PARTITION BY country_code ORDER BY event_date
                                                      ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS baseline
    FROM counts QUALIFY len(baseline) = 30
)
SELECT * EXCLUDE (baseline), list_median([abs(n - baseline_median) FOR n IN baseline]) AS baseline_mad,
       (event_count - baseline_median) / nullif(baseline_mad, 0) AS surge_score
FROM (SELECT *, list_median(baseline) AS baseline_median FROM baselines)
"""
