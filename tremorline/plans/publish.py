"""Publish the dashboard tables (daily summary, map layer and top articles) from the event log.

Each table is overwritten in a single commit, or left unchanged if there is nothing to publish.
"""

import logging
import uuid
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tremorline.functions.times import to_calendar_date, epoch_millis, timestamp_literal
from tremorline.operators.articles import DASHBOARD_COLUMN_NAMES, top_articles
from tremorline.operators.reputation import TrustedDomains
from tremorline.operators.timeline import day_before, filter_since
from tremorline.operators.tone import (
    SHORT_WINDOWS,
    compute_totals_by_age,
    compute_trailing_tones,
    update_feature_tones,
)
from tremorline.session import run_concurrently
from tremorline.settings import RunSettings
from tremorline.storage.event_log import get_latest_event_time
from tremorline.storage.exports import export_records
from tremorline.storage.store import Store
from tremorline.storage.versioned import Version

logger = logging.getLogger(__name__)

# Large enough for five articles per possible two-letter country code.
_ARTICLES_PER_CHUNK = 5 * 26 * 26


def publish_map(store: Store, totals: DataFrame) -> None:
    """Update the tones of the stored map features from the output of `compute_totals_by_age`."""
    store.map_layer.replace(
        update_feature_tones(store.map_layer.read(), compute_trailing_tones(totals)),
        unless_empty=True,
    )


def publish_articles(
    store: Store,
    events: DataFrame,
    trusted_domains: TrustedDomains,
    settings: RunSettings,
) -> int:
    """Overwrite the article table with the last day's top articles and return the committed row count."""
    articles = top_articles(
        filter_since(events, day_before(settings.clock)),
        trusted_domains,
        settings.articles_per_country,
    )
    committed_count = store.top_articles.replace(
        articles.withColumnsRenamed(DASHBOARD_COLUMN_NAMES), unless_empty=True
    )
    if committed_count:
        logger.info("top articles: %d rows committed", committed_count)
    else:
        logger.warning(
            "top articles: no event in the last day, so the earlier articles stay"
        )
    return committed_count


def publish_dashboard(
    store: Store,
    events: DataFrame,
    trusted_domains: TrustedDomains,
    settings: RunSettings,
) -> None:
    """Fully recompute all three tables from `events`, which need not come from the store's event log."""
    run_concurrently(
        store.spark,
        lambda: store.summary.recompute(events),
        lambda: publish_map(store, compute_totals_by_age(events)),
        lambda: publish_articles(store, events, trusted_domains, settings),
    )
    if settings.export_json:
        export_dashboard(store)


def refresh_dashboard(
    store: Store, trusted_domains: TrustedDomains, settings: RunSettings
) -> None:
    """Incrementally refresh all three tables to the current version of the store's event log.

    Produces the same result as `publish_dashboard`, but reads only the new events and the last month.
    Inserted events are merged into the summary, which then supplies the map's totals for older events.
    """
    version = store.log.table.current()
    if get_latest_event_time(version) is None:
        logger.warning("the event log is empty, so the dashboard stays as it is")
        return

    def refresh_summary_and_map() -> None:
        store.summary.follow(store.log, version)
        publish_map(store, _compute_totals_from_summary(store, version))

    last_day_events = store.log.read(version, since=day_before(settings.clock))
    run_concurrently(
        store.spark,
        refresh_summary_and_map,
        lambda: publish_articles(store, last_day_events, trusted_domains, settings),
    )
    if settings.export_json:
        export_dashboard(store)


def format_summary_records(summary: DataFrame) -> DataFrame:
    """Convert `summary_date` to epoch milliseconds, the format the dashboard expects."""
    return summary.withColumn("summary_date", epoch_millis("summary_date"))


def export_summary(summary: DataFrame, folder: str) -> None:
    """Export a daily summary as JSON records, sorted by date and country."""
    export_records(
        format_summary_records(summary), ["summary_date", "country_code"], folder
    )


def export_articles(articles: DataFrame, folder: str) -> None:
    """Export an article table as JSON records, sorted by country and rank, normally in a single chunk."""
    export_records(
        articles, ["country_code", "article_rank"], folder, _ARTICLES_PER_CHUNK
    )


def export_dashboard(store: Store) -> str:
    """Export the published summary and articles to a new folder and return its path. Empty tables are skipped."""
    folder = (
        f"{store.exports}/{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
    )
    export_tasks = []
    if not store.summary.table.is_empty():
        export_tasks.append(
            lambda: export_summary(store.summary.read(), f"{folder}/daily_summary")
        )
    if not store.top_articles.is_empty():
        export_tasks.append(
            lambda: export_articles(store.top_articles.read(), f"{folder}/top_articles")
        )
    run_concurrently(store.spark, *export_tasks)
    logger.info("%d tables exported to %s", len(export_tasks), folder)
    return folder


def _compute_totals_from_summary(store: Store, version: Version) -> DataFrame:
    """Compute the event log's totals by age, using the daily summary for days before the short windows."""
    latest_ts = get_latest_event_time(version)
    recent_days = max(SHORT_WINDOWS.values())
    window_start = (latest_ts - timedelta(days=recent_days)).replace(
        hour=0, minute=0, second=0
    )
    recent_totals = compute_totals_by_age(
        store.log.read(version, since=window_start), anchor=timestamp_literal(latest_ts)
    )
    older_totals = store.summary.table.read().filter(
        col("summary_date") < to_calendar_date(timestamp_literal(window_start))
    )
    return recent_totals.unionByName(
        older_totals.withColumn("age_days", lit(recent_days)).select(
            *recent_totals.columns
        )
    )
