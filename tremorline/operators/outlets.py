"""Reports on the outlets that publish the event log's source articles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count,
    explode,
    lit,
    min_by,
    when,
)

from tremorline.functions.aggregates import most_frequent, sum_columns
from tremorline.functions.urls import ascii_lower, extract_host
from tremorline.operators.reputation import TrustedDomains
from tremorline.operators.summaries import mean_tone, tone_aggregates

DOMINANT_PERCENT = 2


def with_outlet(events: DataFrame) -> DataFrame:
    """Add the lowercased host of `source_url` as `outlet`, dropping rows without a host."""
    # The explode stops Catalyst from re-evaluating the host extraction for the filter.
    events_with_host = events.withColumn(
        "outlet", explode(array(extract_host("source_url")))
    ).filter("outlet != ''")
    return events_with_host.withColumn("outlet", ascii_lower("outlet"))


def build_outlet_profiles(
    events: DataFrame, trusted_domains: TrustedDomains
) -> DataFrame:
    """Summarise each outlet's coverage, tone and period of activity."""
    coverage_stats = (
        with_outlet(events)
        .groupBy("outlet", "country_code")
        .agg(
            *tone_aggregates(),
            F.min("event_ts").alias("first_seen"),
            F.max("event_ts").alias("last_seen"),
        )
        .groupBy("outlet")
        .agg(
            count("*").alias("country_count"),
            mean_tone().alias("avg_tone"),
            most_frequent("country_code", "event_count").alias("top_country"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    url_counts = (
        events.filter(col("source_url").isNotNull())
        .groupBy("source_url")
        .agg(count("*").alias("event_count"))
    )
    volume_stats = (
        with_outlet(trusted_domains.flag(url_counts))
        .groupBy("outlet")
        .agg(
            *sum_columns("event_count"),
            count("*").alias("article_count"),
            F.sum(col("event_count") * col("is_reputable")).alias("reputable_events"),
        )
    )
    return volume_stats.join(coverage_stats, "outlet").select(
        "outlet",
        "event_count",
        "article_count",
        "country_count",
        "reputable_events",
        "avg_tone",
        "top_country",
        "first_seen",
        "last_seen",
    )


def classify_domain_matches(
    events: DataFrame, trusted_domains: TrustedDomains
) -> DataFrame:
    """Find the outlets whose URLs match each trusted domain, and classify the match.

    `match_kind` is 'own_host' for the domain and its subdomains, 'lookalike_host' for another host
    that contains it, and 'elsewhere' if it only appears in the rest of the URL.
    """
    outlet = col("outlet")
    domain = col("domain_name")
    match_kind = (
        when((outlet == domain) | outlet.endswith(concat(lit("."), domain)), "own_host")
        .when(outlet.contains(domain), "lookalike_host")
        .otherwise("elsewhere")
    )
    return (
        with_outlet(trusted_domains.matches(events.select("event_id", "source_url")))
        .groupBy("domain_name", "outlet")
        .agg(
            count("*").alias("event_count"),
            min_by("source_url", "event_id").alias("example_url"),
        )
        .select(
            "domain_name",
            "outlet",
            match_kind.alias("match_kind"),
            "event_count",
            "example_url",
        )
    )


def find_dominant_outlets(
    events: DataFrame, min_percent: float = DOMINANT_PERCENT
) -> DataFrame:
    """Return outlets with at least `min_percent` percent of a country's events, ignoring events without an outlet.

    Counts are partially aggregated by country and outlet before the shuffle, so exact counts cost no more than a sketch.
    """
    counts = (
        with_outlet(events)
        .groupBy("country_code", "outlet")
        .agg(count("*").alias("event_count"))
    )
    totals = counts.groupBy("country_code").agg(
        F.sum("event_count").alias("country_events")
    )
    # Safe to broadcast: the totals have one row per two-letter country code.
    return counts.join(broadcast(totals), "country_code").filter(
        f"event_count * 100 >= country_events * {min_percent!r}"
    )
