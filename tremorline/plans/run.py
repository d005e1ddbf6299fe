"""Scheduled pipeline runs and an optional preflight check."""

from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, when

from tremorline.operators.anomalies import (
    Z_SCORE_THRESHOLD,
    compute_alert_states,
    compute_tone_scores,
)
from tremorline.operators.reputation import TrustedDomains
from tremorline.operators.timeline import day_before, filter_since
from tremorline.plans.ingest import ingest, rebuild
from tremorline.plans.publish import refresh_dashboard
from tremorline.settings import RETENTION_DAYS, RunSettings
from tremorline.sources.feed import Feed
from tremorline.storage.store import Store


def run(
    store: Store,
    feed: Feed,
    settings: RunSettings,
    trusted_domains: TrustedDomains | None = None,
) -> None:
    """Set up the store, ingest the latest feed files and publish the summary, map and article tables.

    Each step commits independently and is idempotent, so a failed run can safely be retried.

    Raises:
        EmptyInputError: If there are no valid shapes or no files in the manifest. Nothing is ingested or published.
    """
    store.set_up()
    if settings.rebuild:
        rebuild(store, feed, settings)
    else:
        ingest(store, feed, settings)
    refresh_dashboard(
        store, trusted_domains or TrustedDomains.of(store.spark), settings
    )


def run_alerting(
    store: Store,
    feed: Feed,
    settings: RunSettings,
    threshold: float = Z_SCORE_THRESHOLD,
) -> None:
    """Ingest the latest feed files into a rolling event log and publish each country's z-score and alert state.

    Retention defaults to one year unless set in `settings`. Alert states compare the log before and after
    this run. A country whose last events have just expired is published one final time.

    Raises:
        EmptyInputError: If there are no valid shapes or no files in the manifest. Nothing is ingested or published.
    """
    merge_result = ingest(
        store,
        feed,
        replace(settings, retention_days=settings.retention_days or RETENTION_DAYS),
    )
    countries_with_inserts = (
        store.log.insertions(merge_result).select("country_code").distinct()
    )
    previous_scores = compute_tone_scores(store.log.read(merge_result.before)).join(
        countries_with_inserts, "country_code", "full"
    )
    store.alerts.replace(
        compute_alert_states(
            previous_scores, store.log.read(merge_result.after), threshold
        )
    )


def preflight(
    boundaries: DataFrame, manifest: DataFrame, events: DataFrame, clock: datetime
) -> DataFrame:
    """Return each input's row count and the expected outcome of its step: 'run', 'skip' or 'abort'."""
    checks = [
        ("boundaries", boundaries, "abort"),
        ("manifest", manifest, "abort"),
        ("event_log", events, "skip"),
        ("recent_events", filter_since(events, day_before(clock)), "skip"),
    ]
    check_results = [
        df.agg(
            lit(name).alias("check_name"),
            count("*").alias("row_count"),
            when(count("*") > 0, "run").otherwise(outcome_if_empty).alias("outcome"),
        )
        for name, df, outcome_if_empty in checks
    ]
    return reduce(DataFrame.unionByName, check_results)
