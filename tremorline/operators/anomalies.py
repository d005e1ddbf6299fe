"""Escalation detection: find tone that is abnormally negative for a country.

Each country is scored against its own history, so scores measure change rather than absolute unrest.
Live scores use 24-hour periods counted back from the latest event; historical scores use calendar days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    datediff,
    expr,
    get,
    lit,
    min_by,
    row_number,
    size,
    sort_array,
    stddev_samp,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
)

from tremorline.functions.aggregates import (
    MIN_DEVIATION,
    sum_where,
    sum_columns,
    z_score,
)
from tremorline.functions.times import to_calendar_date
from tremorline.operators.articles import top_articles
from tremorline.operators.ordering import spread
from tremorline.operators.reputation import TrustedDomains
from tremorline.operators.summaries import mean_tone
from tremorline.operators.timeline import (
    country_date_window,
    fill_missing_dates,
    latest_event_ts,
    earliest_event_ts,
    filter_trailing_days,
)
from tremorline.operators.tone import compute_totals_by_age

# Length of the baseline window. Together with the scored day, it spans one year.
BASELINE_DAYS = 364
# A tone at least this many standard deviations below the baseline mean is an escalation.
Z_SCORE_THRESHOLD = 2.0
VOLUME_BASELINE_DAYS = 30

SCORE_COLUMNS = (
    "country_code",
    "current_tone",
    "baseline_days",
    "baseline_mean",
    "baseline_stddev",
    "z_score",
)

_CURRENT_PREDICATE = "age_days = 0"
_BASELINE_PREDICATE = f"age_days >= 1 AND age_days <= {BASELINE_DAYS}"


def is_escalated(threshold: float = Z_SCORE_THRESHOLD) -> Column:
    """Return whether `z_score` is at or below `-threshold`, or null if the score is null."""
    return col("z_score") <= -threshold


def _compute_z_scores(totals: DataFrame) -> DataFrame:
    stddev_sql = f"stddev_samp(tone) FILTER (WHERE {_BASELINE_PREDICATE})"
    return (
        totals.withColumn("tone", try_divide("tone_sum", "tone_count"))
        .groupBy("country_code")
        .agg(
            expr(f"max(tone) FILTER (WHERE {_CURRENT_PREDICATE}) AS current_tone"),
            expr(f"count(tone) FILTER (WHERE {_BASELINE_PREDICATE}) AS baseline_days"),
            expr(f"avg(tone) FILTER (WHERE {_BASELINE_PREDICATE}) AS baseline_mean"),
            expr(
                f"if({stddev_sql} < {MIN_DEVIATION}, 0, {stddev_sql}) AS baseline_stddev"
            ),
            sum_where(_CURRENT_PREDICATE, "event_count").alias("all_current"),
            sum_where(_BASELINE_PREDICATE, "event_count").alias("all_baseline"),
            *sum_columns("event_count"),
        )
        .withColumn(
            "z_score", z_score("current_tone", "baseline_mean", "baseline_stddev")
        )
    )


def compute_tone_scores(events: DataFrame) -> DataFrame:
    """Compute each country's tone z-score for the last 24 hours against the preceding year's daily tones."""
    return _compute_z_scores(compute_totals_by_age(events)).select(*SCORE_COLUMNS)


def rank_escalations(
    scores: DataFrame, threshold: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Rank the escalated countries in `compute_tone_scores` output. `severity_rank` 1 is the most severe."""
    # The unpartitioned window is safe: at most one row per two-letter country code.
    rank = row_number().over(Window.orderBy("z_score", "country_code"))
    return scores.filter(is_escalated(threshold)).withColumn("severity_rank", rank)


def compute_alert_states(
    previous_scores: DataFrame, events: DataFrame, threshold: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Derive each country's alert state from earlier `compute_tone_scores` output and the scores of `events`.

    `alert_state` is 'raised', 'cleared', 'ongoing' or 'none'. Countries present in only one input are included.
    """
    was_escalated, is_now_escalated = (
        coalesce(col(score_column) <= -threshold, lit(False))
        for score_column in ("z_before", "z_score")
    )
    state = (
        when(was_escalated & is_now_escalated, "ongoing")
        .when(is_now_escalated, "raised")
        .when(was_escalated, "cleared")
        .otherwise("none")
    )
    return (
        previous_scores.select("country_code", col("z_score").alias("z_before"))
        .join(_compute_z_scores(compute_totals_by_age(events)), "country_code", "full")
        .select(
            "country_code",
            "event_count",
            "z_before",
            "z_score",
            state.alias("alert_state"),
        )
        .fillna({"event_count": 0})
    )


def get_escalation_articles(
    events: DataFrame,
    trusted_domains: TrustedDomains,
    threshold: float = Z_SCORE_THRESHOLD,
) -> DataFrame:
    """Return the top articles from the last 24 hours for each escalated country."""
    # Safe to broadcast: at most one row per two-letter country code.
    escalated = broadcast(compute_tone_scores(events).filter(is_escalated(threshold)))
    return (
        top_articles(
            filter_trailing_days(events, days=1).join(
                escalated, "country_code", "left_semi"
            ),
            trusted_domains,
        )
        .join(escalated, "country_code")
        .select(
            "country_code",
            "article_rank",
            "z_score",
            "event_id",
            "source_url",
            "num_sources",
            "is_reputable",
        )
    )


def compute_action_shifts(
    events: DataFrame, threshold: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Compare each escalated country's last 24 hours with the preceding year, by root code."""
    totals = compute_totals_by_age(events, "root_code").filter(
        col("age_days") <= BASELINE_DAYS
    )
    country_totals = totals.groupBy("country_code", "age_days").agg(
        *sum_columns("event_count", "tone_sum", "tone_count")
    )
    escalated = _compute_z_scores(country_totals).filter(is_escalated(threshold))
    return (
        totals.groupBy("country_code", "root_code")
        .agg(
            sum_where(_CURRENT_PREDICATE, "event_count").alias("current_events"),
            sum_where(_BASELINE_PREDICATE, "event_count").alias("baseline_events"),
            mean_tone(_CURRENT_PREDICATE).alias("current_tone"),
            mean_tone(_BASELINE_PREDICATE).alias("baseline_tone"),
        )
        .join(
            escalated.select("country_code", "all_current", "all_baseline"),
            "country_code",
        )
        .select(
            "country_code",
            "root_code",
            "current_events",
            "baseline_events",
            try_divide("current_events", "all_current").alias("current_share"),
            try_divide("baseline_events", "all_baseline").alias("baseline_share"),
            "current_tone",
            "baseline_tone",
        )
    )


def compute_daily_tones(events: DataFrame) -> DataFrame:
    """Compute mean tone, event count and tone count per country and date, dropping dates with no tone."""
    return (
        events.groupBy("country_code", to_calendar_date("event_ts").alias("event_date"))
        .agg(
            avg("avg_tone").alias("day_tone"),
            F.count("*").alias("event_count"),
            F.count("avg_tone").alias("tone_count"),
        )
        .filter(col("day_tone").isNotNull())
    )


def compute_score_history(events: DataFrame) -> DataFrame:
    """Score each daily tone against a rolling one-year baseline that excludes the scored day."""
    baseline_window = country_date_window().rangeBetween(-BASELINE_DAYS, -1)
    baseline_columns = {
        "baseline_days": F.count("*").over(baseline_window),
        "baseline_mean": avg("day_tone").over(baseline_window),
        "baseline_stddev": stddev_samp("day_tone").over(baseline_window),
    }
    tones_with_baseline = spread(
        compute_daily_tones(events), "country_code"
    ).withColumns(baseline_columns)
    return tones_with_baseline.withColumn(
        "z_score", z_score("day_tone", "baseline_mean", "baseline_stddev")
    )


def compute_country_baselines(events: DataFrame) -> DataFrame:
    """Compute each country's daily tone mean and standard deviation for the year before the latest event date."""
    age_days = datediff(
        to_calendar_date(latest_event_ts(events)), to_calendar_date("event_ts")
    )
    return (
        compute_daily_tones(events.filter(age_days.between(1, BASELINE_DAYS)))
        .groupBy("country_code")
        .agg(
            avg("day_tone").alias("norm_mean"),
            stddev_samp("day_tone").alias("norm_stddev"),
        )
        .filter(col("norm_stddev") >= MIN_DEVIATION)
    )


def find_escalation_episodes(
    events: DataFrame, threshold: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Group each country's consecutive escalated days into episodes."""
    # Gaps and islands: date minus row number is constant across consecutive days, so it identifies the episode.
    episode_id = unix_date("event_date") - row_number().over(country_date_window())
    return (
        compute_score_history(events)
        .filter(is_escalated(threshold))
        .withColumn("run", episode_id)
        .groupBy("country_code", "run")
        .agg(
            F.min("event_date").alias("start_date"),
            F.max("event_date").alias("end_date"),
            F.count("*").cast("int").alias("day_count"),
            F.min("z_score").alias("lowest_z"),
            min_by("event_date", struct("z_score", "event_date")).alias("worst_date"),
            F.sum("event_count").alias("event_count"),
        )
        .withColumn(
            "is_ongoing", col("end_date") == to_calendar_date(latest_event_ts(events))
        )
        .drop("run")
    )


def compute_volume_scores(
    events: DataFrame, baseline_days: int = VOLUME_BASELINE_DAYS
) -> DataFrame:
    """Score each country's daily event count against the median of the preceding days, including zero-event days.

    Scores are scaled by the median absolute deviation, which is robust to a single earlier spike.
    """

    def array_median(values: Column) -> Column:
        sorted_values = sort_array(values)
        return (
            get(sorted_values, (baseline_days - 1) // 2)
            + get(sorted_values, baseline_days // 2)
        ) / 2

    daily_counts = events.groupBy(
        "country_code", to_calendar_date("event_ts").alias("event_date")
    ).agg(F.count("*").alias("event_count"))
    baseline_median = col("baseline_median")
    return (
        fill_missing_dates(
            daily_counts,
            to_calendar_date(earliest_event_ts(events)),
            to_calendar_date(latest_event_ts(events)),
        )
        .fillna({"event_count": 0})
        .withColumn(
            "baseline",
            collect_list("event_count").over(
                country_date_window().rowsBetween(-baseline_days, -1)
            ),
        )
        .filter(size("baseline") == baseline_days)
        .withColumn("baseline_median", array_median(col("baseline")))
        .withColumn(
            "baseline_mad",
            array_median(
                transform("baseline", lambda count: F.abs(count - baseline_median))
            ),
        )
        .withColumn(
            "surge_score",
            try_divide(col("event_count") - baseline_median, "baseline_mad"),
        )
        .drop("baseline")
    )
