"""Time series helpers for the event log.

Time series in this library are aggregated to one row per country and day before being partitioned
by country, so the size of a window partition depends on the date range rather than on event volume.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    date_sub,
    explode,
    lag,
    lead,
    sequence,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
)

from tremorline.functions.times import (
    DAY_SECONDS,
    age_in_days,
    as_utc,
    to_calendar_date,
    epoch_millis,
    format_time,
    timestamp_literal,
)
from tremorline.operators.ordering import spread


def latest_event_ts(events: DataFrame) -> Column:
    """Return the latest event timestamp across all countries, as a scalar subquery. Trailing windows end at this time."""
    return events.agg(F.max("event_ts")).scalar()


def earliest_event_ts(events: DataFrame) -> Column:
    """Return the earliest event timestamp across all countries, as a scalar subquery."""
    return events.agg(F.min("event_ts")).scalar()


def with_age_days(events: DataFrame, anchor: Column | None = None) -> DataFrame:
    """Add `age_days`: whole days from each event to `anchor`, which defaults to the latest event timestamp."""
    return events.withColumn(
        "age_days",
        age_in_days("event_ts", latest_event_ts(events) if anchor is None else anchor),
    )


def filter_trailing_days(events: DataFrame, days: int) -> DataFrame:
    """Return the events strictly after the latest event timestamp minus `days`."""
    cutoff_ts = events.agg(
        timestamp_seconds(unix_seconds(F.max("event_ts")) - days * DAY_SECONDS)
    ).scalar()
    return events.filter(col("event_ts") > cutoff_ts)


def day_before(clock: datetime) -> datetime:
    """Return `clock` minus one day, in UTC: the start of the last day in wall-clock time rather than event time."""
    return as_utc(clock) - timedelta(days=1)


def filter_since(events: DataFrame, start: datetime) -> DataFrame:
    """Return the events at or after `start`, with no upper bound."""
    return events.filter(col("event_ts") >= timestamp_literal(start))


def with_published_times(events: DataFrame) -> DataFrame:
    """Add the event time as a string (`event_time`), a date (`event_date`) and that date's epoch milliseconds (`day_millis`)."""
    event_date = to_calendar_date("event_ts")
    return events.withColumns(
        {
            "event_time": format_time("event_ts"),
            "event_date": event_date,
            "day_millis": epoch_millis(event_date),
        }
    )


def country_date_window() -> WindowSpec:
    """Return a per-country window ordered by `event_date`. Range frames count calendar days, including those with no row."""
    return Window.partitionBy("country_code").orderBy(unix_date("event_date"))


def fill_missing_dates(
    days: DataFrame, start_date: Column | None, end_date: Column
) -> DataFrame:
    """Return a row per country for every `event_date` through `end_date`, with null totals for missing dates.

    Each series starts at `start_date`, or at the country's earliest date if that is None. All input dates
    must fall within these bounds.
    """
    date = col("event_date")
    observed_date = col("known_day")
    start = (
        date
        if start_date is None
        else when(lag(date).over(country_date_window()).isNull(), start_date).otherwise(
            date
        )
    )
    end = coalesce(date_sub(lead(date).over(country_date_window()), 1), end_date)
    value_columns = [
        name for name in days.columns if name not in ("country_code", "event_date")
    ]
    return (
        spread(days, "country_code")
        .withColumns({"known_day": date, "start": start, "end": end})
        .withColumn(
            "event_date", explode(sequence(unix_date("start"), unix_date("end")))
        )
        .withColumn("event_date", date_from_unix_date(date))
        .select(
            "country_code",
            date,
            *(
                when(date == observed_date, col(name)).alias(name)
                for name in value_columns
            )
        )
    )
