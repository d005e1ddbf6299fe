"""Mean tone over trailing windows, and the map layer that displays it.

Events are weighted equally. A window without events has a tone of 0, as the map expects; a window whose events
all lack a tone has a null tone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from tremorline.functions.aggregates import sum_where
from tremorline.functions.times import to_calendar_date, truncate_to_month
from tremorline.operators.reputation import TrustedDomains
from tremorline.operators.summaries import mean_tone, tone_aggregates
from tremorline.operators.timeline import (
    country_date_window,
    fill_missing_dates,
    latest_event_ts,
    with_age_days,
)
from tremorline.schemas import COUNTRY_CODE_PATTERN

SHORT_WINDOWS = {"avg_tone_yesterday": 1, "avg_tone_7d": 7, "avg_tone_30d": 30}
LONG_WINDOW_COLUMN = "avg_tone_365d"
MAP_TONE_COLUMNS = (*SHORT_WINDOWS, LONG_WINDOW_COLUMN)


def compute_totals_by_age(
    events: DataFrame, *group_columns: str, anchor: Column | None = None
) -> DataFrame:
    """Aggregate tone totals by country, `age_days` and any additional `group_columns`."""
    return (
        with_age_days(events, anchor)
        .groupBy("country_code", "age_days", *group_columns)
        .agg(*tone_aggregates())
    )


def compute_trailing_tones(
    totals: DataFrame, longest_days: int | None = None, empty: float | None = 0.0
) -> DataFrame:
    """Compute each country's `MAP_TONE_COLUMNS`, with event counts for the shortest and longest windows.

    Args:
        totals: The result of `compute_totals_by_age`.
        longest_days: The length of the longest window. None means all history, which is what the map shows.
        empty: The default tone for a window without events.
    """

    def window_predicate(days: int | None) -> str:
        return "true" if days is None else f"age_days < {days}"

    def trailing_tone(days: int | None) -> Column:
        return when(
            expr(f"bool_or({window_predicate(days)})"),
            mean_tone(window_predicate(days)),
        ).otherwise(empty)

    return totals.groupBy("country_code").agg(
        *(
            trailing_tone(days).alias(name)
            for name, days in {
                **SHORT_WINDOWS,
                LONG_WINDOW_COLUMN: longest_days,
            }.items()
        ),
        sum_where(window_predicate(1), "event_count").alias("events_yesterday"),
        sum_where(window_predicate(longest_days), "event_count").alias("events_365d"),
    )


def update_feature_tones(features: DataFrame, tones: DataFrame) -> DataFrame:
    """Overwrite the tones of the map features whose `iso` matches a country in `tones`.

    No feature is added or removed. `was_updated` flags the features that matched.
    """
    new_tones = col("fresh")
    tones_by_iso = tones.select(
        col("country_code").alias("iso"), struct(*MAP_TONE_COLUMNS).alias("fresh")
    )
    return features.join(tones_by_iso, "iso", "left").select(
        *(
            name
            for name in features.columns
            if name not in (*MAP_TONE_COLUMNS, "was_updated")
        ),
        *(
            when(new_tones.isNotNull(), new_tones[name])
            .otherwise(col(name))
            .alias(name)
            for name in MAP_TONE_COLUMNS
        ),
        new_tones.isNotNull().alias("was_updated"),
    )


def find_unmatched_features(features: DataFrame, events: DataFrame) -> DataFrame:
    """Find mismatches between the map features and the event log that leave a tone stale or not displayed.

    `finding` is 'bad_code' for a feature with an invalid `iso`, 'no_events' for a feature whose country
    has no events, and 'no_feature' for a country that is in the log but not on the map.
    """
    event_counts = events.groupBy(col("country_code").alias("iso")).agg(
        count("*").alias("event_count")
    )
    finding = (
        when(col("objectid").isNull(), "no_feature")
        .when(col("iso").rlike(COUNTRY_CODE_PATTERN), "no_events")
        .otherwise("bad_code")
    )
    return (
        features.join(event_counts, "iso", "full")
        .filter(col("objectid").isNull() | col("event_count").isNull())
        .select(
            "iso",
            "objectid",
            finding.alias("finding"),
            coalesce("event_count", lit(0)).alias("event_count"),
        )
    )


def compute_rolling_tones(
    events: DataFrame, window_days: tuple[int, ...] = (7, 30, 365)
) -> DataFrame:
    """Compute each country's rolling mean tones for every day from its first event to the end of the log."""

    def rolling_tone(days: int) -> Column:
        frame = country_date_window().rowsBetween(1 - days, 0)
        event_count, tone_sum, tone_count = (
            F.sum(name).over(frame)
            for name in ("event_count", "tone_sum", "tone_count")
        )
        return when(event_count > 0, try_divide(tone_sum, tone_count)).otherwise(0.0)

    daily_totals = events.groupBy(
        "country_code", to_calendar_date("event_ts").alias("event_date")
    ).agg(*tone_aggregates())
    return fill_missing_dates(
        daily_totals, None, to_calendar_date(latest_event_ts(events))
    ).select(
        "country_code",
        col("event_date").alias("as_of_date"),
        coalesce("event_count", lit(0)).alias("day_events"),
        *(rolling_tone(length).alias(f"avg_tone_{length}d") for length in window_days),
    )


def compute_weighted_tones(
    events: DataFrame, trusted_domains: TrustedDomains
) -> DataFrame:
    """Compute four monthly mean tones per country: unweighted, coverage-weighted, deduplicated by article and reputable only."""
    weight = when(col("num_articles") > 0, col("num_articles").cast("double"))
    article_totals = (
        events.filter(col("avg_tone").isNotNull())
        .groupBy(
            "country_code",
            truncate_to_month("event_ts").alias("month_start"),
            "source_url",
        )
        .agg(
            *tone_aggregates(),
            F.sum(weight * col("avg_tone")).alias("weighted_sum"),
            F.sum(weight).alias("weight"),
            min_by("avg_tone", "event_id").alias("first_tone"),
        )
    )
    return (
        trusted_domains.flag(article_totals)
        .groupBy("country_code", "month_start")
        .agg(
            F.sum("event_count").alias("event_count"),
            mean_tone().alias("plain_tone"),
            (F.sum("weighted_sum") / F.sum("weight")).alias("weighted_tone"),
            avg(when(col("source_url").isNotNull(), col("first_tone"))).alias(
                "article_tone"
            ),
            mean_tone("is_reputable = 1").alias("reputable_tone"),
        )
    )
