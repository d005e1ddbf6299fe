"""Queries over articles, outlets, stories and actors."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tremorline.operators.actors import (
    ACTOR_NAME_FIELDS,
    compute_actor_centrality,
    aggregate_cross_border_actions,
)
from tremorline.operators.articles import (
    rank_daily_articles,
    deduplicate_articles,
    top_articles,
)
from tremorline.operators.cleaning import extract_conflict_events
from tremorline.operators.incidents import cluster_incidents
from tremorline.operators.outlets import (
    classify_domain_matches,
    find_dominant_outlets,
    build_outlet_profiles,
)
from tremorline.operators.precursors import compute_warning_outcomes
from tremorline.operators.sketches import (
    ARTICLE_SKETCHES_SCHEMA,
    build_article_sketches,
    estimate_trailing_article_counts,
)
from tremorline.operators.stories import cluster_stories
from tremorline.operators.timeline import day_before
from tremorline.queries import definitions as sql
from tremorline.queries.workspace import (
    SNAPSHOT_CLOCK,
    read_countries,
    read_log,
    read_trusted,
)
from tremorline.scratch import ScratchSpace
from tremorline.sources.tables import read_table
from tremorline.storage.versioned import VersionedTable

_ARTICLE_COLUMNS = (
    "event_id",
    "source_url",
    "num_sources",
    "num_articles",
    "root_code",
)


def recent_articles(
    spark: SparkSession, data_dir: str, clock: datetime = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return each country's top-five candidates: the last day's deduplicated articles, flagged as reputable or not."""
    articles = deduplicate_articles(read_log(spark, data_dir, day_before(clock)))
    return (
        read_trusted(spark, data_dir)
        .flag(articles)
        .select("country_code", *_ARTICLE_COLUMNS, "is_reputable")
    )


RECENT_ARTICLES_SQL = f"""
WITH {sql.build_ranked_articles_cte(sql.filter_last_day_sql())}
SELECT country_code, event_id, source_url, num_sources, num_articles, root_code, is_reputable FROM articles
"""


def top_reputable_only(
    spark: SparkSession, data_dir: str, clock: datetime = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return each country's top five articles of the last day, from trusted domains only."""
    recent_events = read_log(spark, data_dir, day_before(clock))
    articles = top_articles(
        recent_events, read_trusted(spark, data_dir), reputable_only=True
    )
    return articles.select("country_code", "article_rank", *_ARTICLE_COLUMNS)


TOP_REPUTABLE_ONLY_SQL = f"""
WITH {sql.build_ranked_articles_cte(sql.filter_last_day_sql())}
SELECT country_code, article_rank, event_id, source_url, num_sources, num_articles, root_code
FROM ranked WHERE is_reputable = 1
"""


def top_articles_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five articles per country and day, with their rank on the previous day."""
    return rank_daily_articles(read_log(spark, data_dir), read_trusted(spark, data_dir))


TOP_ARTICLES_HISTORY_SQL = f"""
WITH dated AS (SELECT *, {sql.EVENT_DAY} AS event_date FROM event_log),
{sql.build_ranked_articles_cte("dated", within="country_code, event_date")}
SELECT today.country_code, today.event_date, today.article_rank, today.event_id, today.source_url,
       today.num_sources, today.is_reputable, yesterday.article_rank AS previous_rank
FROM ranked AS today LEFT JOIN ranked AS yesterday
  ON today.country_code = yesterday.country_code AND today.source_url = yesterday.source_url
 AND today.event_date = yesterday.event_date + 1
"""


def distinct_articles_approx(
    spark: SparkSession, data_dir: str, sketches_path: str | None = None
) -> DataFrame:
    """Store daily sketches and use them to estimate the distinct article count for each trailing window."""
    path = sketches_path or ScratchSpace.until_exit(spark).new_path("article_sketches")
    sketches = VersionedTable(spark, path, ARTICLE_SKETCHES_SCHEMA)
    sketches.replace(build_article_sketches(read_log(spark, data_dir)))
    return estimate_trailing_article_counts(sketches.read())


def outlet_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each outlet's coverage and tone to help maintain the trusted-domain list."""
    return build_outlet_profiles(
        read_log(spark, data_dir), read_trusted(spark, data_dir)
    )


OUTLET_PROFILE_SQL = f"""
WITH events AS (
    SELECT *, count(*) OVER (PARTITION BY outlet, country_code) AS in_country
    FROM (SELECT *, {sql.OUTLET} AS outlet, {sql.IS_REPUTABLE} AS is_reputable FROM event_log)
    WHERE outlet IS NOT NULL
)
SELECT outlet, count(*) AS event_count, count(DISTINCT source_url) AS article_count,
       count(DISTINCT country_code) AS country_count, CAST(sum(is_reputable) AS BIGINT) AS reputable_events,
       avg(avg_tone) AS avg_tone, first(country_code ORDER BY in_country DESC, country_code) AS top_country,
       min(event_ts) AS first_seen, max(event_ts) AS last_seen
FROM events GROUP BY outlet
"""


def reputable_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the outlets that match a trusted domain, distinguishing true matches from false positives."""
    return classify_domain_matches(
        read_log(spark, data_dir), read_trusted(spark, data_dir)
    )


REPUTABLE_LOOKALIKES_SQL = f"""
WITH domains AS (
    SELECT DISTINCT {sql.ascii_lower_sql("domain_name")} AS domain_name FROM reputable_domains WHERE domain_name <> ''
),
events AS (SELECT *, {sql.OUTLET} AS outlet, {sql.ascii_lower_sql("source_url")} AS folded_url FROM event_log)
SELECT domain_name, outlet, CASE
    WHEN ends_with('.' || outlet, '.' || domain_name) THEN 'own_host'
    WHEN contains(outlet, domain_name) THEN 'lookalike_host' ELSE 'elsewhere' END AS match_kind,
    count(*) AS event_count, arg_min(source_url, event_id) AS example_url
FROM events JOIN domains ON contains(folded_url, domain_name) WHERE outlet IS NOT NULL GROUP BY ALL
"""


def dominant_outlets_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlets with at least 2% of a country's events. The returned `event_estimate` is an exact count."""
    return find_dominant_outlets(read_log(spark, data_dir)).withColumnRenamed(
        "event_count", "event_estimate"
    )


DOMINANT_OUTLETS_APPROX_SQL = f"""
SELECT country_code, outlet, count(*) AS event_estimate,
       CAST(sum(count(*)) OVER (PARTITION BY country_code) AS BIGINT) AS country_events
FROM (SELECT country_code, {sql.OUTLET} AS outlet FROM event_log) WHERE outlet IS NOT NULL
GROUP BY country_code, outlet QUALIFY 100 * event_estimate >= 2 * country_events
"""


def story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster events into stories, linked by shared articles and by events resent with a different article."""
    pending = read_table(spark, data_dir, "pending_events")
    return cluster_stories(
        read_log(spark, data_dir).unionByName(pending, allowMissingColumns=True),
        ScratchSpace.until_exit(spark),
    )


def incident_linking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each conflict event to its real-world incident, so heavily covered incidents are counted once."""
    return cluster_incidents(
        read_table(spark, data_dir, "feed_rows"), ScratchSpace.until_exit(spark)
    )


def reported_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link heavily covered reports as in `incident_linking`, allowing outlets to differ on action and actor roles."""
    return cluster_incidents(
        read_table(spark, data_dir, "report_rows"),
        ScratchSpace.until_exit(spark),
        same_action=False,
    )


def violence_precursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how soon violence follows a milder action within a week for the same actor pair."""
    records = read_table(spark, data_dir, "feed_rows").union(
        read_table(spark, data_dir, "report_rows")
    )
    located_events = read_countries(spark, data_dir).locate(
        extract_conflict_events(records, optional=(), carry=ACTOR_NAME_FIELDS)
    )
    return compute_warning_outcomes(located_events, ScratchSpace.until_exit(spark))


VIOLENCE_PRECURSORS_SQL = f"""
WITH {sql.build_located_cte("(FROM feed_rows UNION ALL FROM report_rows)")}, {sql.build_dedup_cte("located")},
taken AS (
    SELECT event_id, country_code, root_code, CAST(epoch(event_ts) AS BIGINT) AS moment,
           list_sort([actor1_name, actor2_name]) AS actors
    FROM firsts WHERE actor1_name <> actor2_name
),
warnings AS (
    SELECT warning.event_id, warning.country_code, warning.root_code, min(violence.moment - warning.moment) AS delay
    FROM taken AS warning LEFT JOIN (SELECT * FROM taken WHERE root_code >= 18) AS violence
      ON violence.actors = warning.actors AND violence.moment BETWEEN warning.moment + 1 AND warning.moment + 604800
    WHERE warning.root_code < 18 AND warning.moment <= (SELECT max(moment) FROM taken) - 604800 GROUP BY ALL
)
SELECT country_code, root_code, count(*) AS warning_count, count(delay) AS followed_count,
       count(delay) / count(*) AS followed_share, quantile_disc(delay, 0.5) AS median_delay
FROM warnings GROUP BY ALL
"""


def actor_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the main targets of conflict actions using PageRank on the directed actor graph."""
    return compute_actor_centrality(
        read_table(spark, data_dir, "feed_rows"), ScratchSpace.until_exit(spark)
    )


def cross_border_tensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cross-border actions by month, source country and target country, with reciprocal event counts."""
    return aggregate_cross_border_actions(read_table(spark, data_dir, "feed_rows"))


CROSS_BORDER_TENSIONS_SQL = f"""
WITH {sql.build_typed_cte()}, {sql.build_dedup_cte("(SELECT * FROM typed WHERE root_code BETWEEN 10 AND 20 AND event_id IS NOT NULL)")},
pairs AS (
    SELECT {sql.EVENT_MONTH} AS month_start, actor1_country_code AS source_country,
           actor2_country_code AS target_country, count(*) AS event_count,
           count(*) FILTER (WHERE root_code >= 18) AS severe_events, avg(goldstein) AS avg_goldstein
    FROM firsts WHERE actor1_country_code <> actor2_country_code AND event_ts IS NOT NULL GROUP BY ALL
)
SELECT forth.*, coalesce(back.event_count, 0) AS returned_events
FROM pairs AS forth LEFT JOIN pairs AS back ON back.month_start = forth.month_start
 AND back.source_country = forth.target_country AND back.target_country = forth.source_country
"""
