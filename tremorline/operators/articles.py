"""Top articles per country, ranking reputable sources ahead of the rest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    date_sub,
    desc,
    desc_nulls_last,
    lag,
    min_by,
    when,
)

from tremorline.functions.times import to_calendar_date
from tremorline.operators.ordering import top_n_per_key
from tremorline.operators.reputation import TrustedDomains
from tremorline.settings import ARTICLES_PER_COUNTRY

# Maps article columns to the names the dashboard expects.
DASHBOARD_COLUMN_NAMES = {
    "source_url": "sourceurl",
    "num_articles": "numarticles",
    "num_sources": "numsources",
    "root_code": "eventrootcode",
}


def deduplicate_articles(
    events: DataFrame, within: Sequence[str] = ("country_code",)
) -> DataFrame:
    """Deduplicate by group and exact URL, keeping the lowest event id's values. Null URLs are treated as equal."""
    return events.groupBy(*within, "source_url").agg(
        F.min("event_id").alias("event_id"),
        *(
            min_by(name, "event_id").alias(name)
            for name in ("num_sources", "num_articles", "root_code")
        ),
    )


def top_articles(
    events: DataFrame,
    trusted_domains: TrustedDomains,
    limit: int = ARTICLES_PER_COUNTRY,
    within: Sequence[str] = ("country_code",),
    reputable_only: bool = False,
) -> DataFrame:
    """Return the top `limit` distinct articles per group, numbered by `article_rank`.

    Reputable articles come first, then those with more sources, then lower event ids.
    """
    articles = trusted_domains.flag(deduplicate_articles(events, within))
    if reputable_only:
        articles = articles.filter(col("is_reputable") == 1)
    sort_order = [desc("is_reputable"), desc_nulls_last("num_sources"), asc("event_id")]
    return top_n_per_key(articles, within, sort_order, limit, "article_rank")


def rank_daily_articles(
    events: DataFrame,
    trusted_domains: TrustedDomains,
    limit: int = ARTICLES_PER_COUNTRY,
) -> DataFrame:
    """Rank the top articles per country and day, with the previous day's rank, if any, as `previous_rank`."""
    dated_events = events.withColumn("event_date", to_calendar_date("event_ts"))
    article_window = Window.partitionBy("country_code", "source_url").orderBy(
        "event_date"
    )
    was_ranked_previous_day = col("source_url").isNotNull() & (
        lag("event_date").over(article_window) == date_sub("event_date", 1)
    )
    return top_articles(
        dated_events, trusted_domains, limit, within=("country_code", "event_date")
    ).select(
        "country_code",
        "event_date",
        "article_rank",
        "event_id",
        "source_url",
        "num_sources",
        "is_reputable",
        when(was_ranked_previous_day, lag("article_rank").over(article_window)).alias(
            "previous_rank"
        ),
    )
