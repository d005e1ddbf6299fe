"""Tone, impact and event counts per country and calendar period.

Means are kept as sums and counts until the final step, so that totals can be merged across
batches and periods without rescanning the events.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    explode,
    expr,
    inline,
    lag,
    lit,
    struct,
    trunc,
    try_divide,
    when,
)

from tremorline.functions.aggregates import sum_columns
from tremorline.functions.times import to_calendar_date

WORLDWIDE = "ALL"
PERIOD_UNITS = {"weekly": "week", "monthly": "month", "yearly": "year"}

_DAILY_KEY = ("country_code", "summary_date")
_TOTAL_COLUMNS = (
    "event_count",
    "tone_sum",
    "tone_count",
    "goldstein_sum",
    "goldstein_count",
)


def tone_aggregates() -> list[Column]:
    """Return the aggregate expressions for `event_count`, `tone_sum` and `tone_count`."""
    return [
        expr("count(*) AS event_count"),
        expr("sum(avg_tone) AS tone_sum"),
        expr("count(avg_tone) AS tone_count"),
    ]


def mean_tone(condition: str = "true") -> Column:
    """Return the mean event tone over the `tone_aggregates` rows matching an SQL condition, or null if there are no tones."""
    return expr(
        f"try_divide(sum(tone_sum) FILTER (WHERE {condition}), sum(tone_count) FILTER (WHERE {condition}))"
    )


def explode_country_and_worldwide() -> Column:
    """Explode each row into one for its own `country_code` and one for `WORLDWIDE`."""
    return explode(array("country_code", lit(WORLDWIDE)))


def compute_daily_totals(events: DataFrame) -> DataFrame:
    """Compute sums and counts for each country and day that has events."""
    return events.groupBy(
        "country_code", to_calendar_date("event_ts").alias("summary_date")
    ).agg(
        *tone_aggregates(),
        F.sum("goldstein").alias("goldstein_sum"),
        count("goldstein").alias("goldstein_count"),
    )


def merge_daily_totals(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Merge the daily totals of two disjoint sets of events."""
    return (
        existing_df.select(*_DAILY_KEY, *_TOTAL_COLUMNS)
        .unionByName(new_df)
        .groupBy(*_DAILY_KEY)
        .agg(*sum_columns(*_TOTAL_COLUMNS))
    )


def _mean_columns() -> dict[str, Column]:
    return {
        "avg_tone": try_divide("tone_sum", "tone_count"),
        "avg_goldstein": try_divide("goldstein_sum", "goldstein_count"),
    }


def with_daily_means(totals: DataFrame) -> DataFrame:
    """Add `summary_type` and the mean columns to turn daily totals into a daily summary."""
    return totals.withColumns({"summary_type": lit("daily"), **_mean_columns()})


def summarise_periods(events: DataFrame) -> DataFrame:
    """Compute weekly, monthly and yearly summaries per country and worldwide.

    `count_change` is relative to the previous calendar period, which counts as 0 if it has no events.
    """

    def build_period_struct(summary_type: str, unit: str) -> Column:
        period_start = trunc("summary_date", unit)
        return struct(
            lit(summary_type).alias("summary_type"),
            period_start.alias("summary_date"),
            trunc(date_sub(period_start, 1), unit).alias("previous_date"),
        )

    periods = inline(
        array(*(build_period_struct(*period) for period in PERIOD_UNITS.items()))
    )
    period_window = Window.partitionBy("summary_type", "country_code").orderBy(
        "summary_date"
    )
    is_adjacent = lag("summary_date").over(period_window) == col("previous_date")
    previous_count = when(
        is_adjacent, lag("event_count").over(period_window)
    ).otherwise(0)
    return (
        compute_daily_totals(events)
        .withColumn("country_code", explode_country_and_worldwide())
        .select("country_code", periods, *_TOTAL_COLUMNS)
        .groupBy("summary_type", "summary_date", "previous_date", "country_code")
        .agg(*sum_columns(*_TOTAL_COLUMNS))
        .withColumns(
            {**_mean_columns(), "count_change": col("event_count") - previous_count}
        )
        .select(
            "summary_type",
            "summary_date",
            "country_code",
            "event_count",
            *_mean_columns(),
            "count_change",
        )
    )
