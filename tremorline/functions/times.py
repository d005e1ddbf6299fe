"""Date and time functions in UTC. Results are independent of the session and system time zones."""

import math
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    rlike,
    substring,
    timestamp_add,
    timestamp_seconds,
    trunc,
    try_to_timestamp,
    unix_date,
    unix_millis,
    unix_seconds,
    when,
)

SLOT_SECONDS = 15 * 60
HOUR_SECONDS = 60 * 60
DAY_SECONDS = 24 * HOUR_SECONDS
SLOT_NAME_LENGTH = len("yyyyMMddHHmmss")


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal, truncated to seconds to match the feed's precision."""
    return timestamp_seconds(lit(math.floor(as_utc(dt).timestamp())))


def parse_feed_time(text: Column | str) -> Column:
    """Parse a timestamp from exactly 14 digits, `yyyyMMddHHmmss`, returning null if invalid."""
    parsed = try_to_timestamp(concat(text, lit("Z")), lit("yyyyMMddHHmmssX"))
    return when(rlike(text, lit(r"^(?!0000)\d{14}\z")), parsed)


def format_time(timestamp: Column | str) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")


def periods_since_epoch(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the period containing a timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / period_seconds)


def floor_timestamp(timestamp: Column | str, period_seconds: int) -> Column:
    """Round a timestamp down to a multiple of `period_seconds`."""
    return timestamp_seconds(
        periods_since_epoch(timestamp, period_seconds) * period_seconds
    )


def to_calendar_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(periods_since_epoch(timestamp, DAY_SECONDS).cast("int"))


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_calendar_date(timestamp), "month")


def start_of_day(day: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(day).cast("bigint") * DAY_SECONDS)


def epoch_millis(day: Column | str) -> Column:
    """Convert a date to epoch milliseconds at midnight UTC, the dashboard's date format."""
    return unix_millis(start_of_day(day))


def age_in_days(timestamp: Column | str, as_of: Column) -> Column:
    """Count whole 24-hour periods from a timestamp to `as_of`. An age below N means strictly after `as_of` - N days."""
    return floor((unix_seconds(as_of) - unix_seconds(timestamp)) / DAY_SECONDS)


def extract_slot(file_name: Column | str) -> Column:
    """Extract the file name prefix that identifies a feed file's 15-minute slot."""
    return substring(file_name, 1, SLOT_NAME_LENGTH)


def parse_slot_time(file_name: Column | str) -> Column:
    """Parse the slot start timestamp from a feed file name."""
    return parse_feed_time(extract_slot(file_name))


def feed_date(file_name: Column | str) -> Column:
    """Parse the slot date from a feed file name."""
    return to_calendar_date(parse_slot_time(file_name))
