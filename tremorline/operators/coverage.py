"""Completeness, freshness and arrival lag metrics for the event log."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    floor,
    greatest,
    lead,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tremorline.functions.aggregates import sum_where, sum_columns
from tremorline.functions.times import (
    HOUR_SECONDS,
    SLOT_SECONDS,
    to_calendar_date,
    timestamp_literal,
    periods_since_epoch,
    floor_timestamp,
    parse_slot_time,
)
from tremorline.operators.cleaning import deduplicate_events
from tremorline.settings import RUN_MODES


def _backfill_mode(gap_start: Column, clock: datetime) -> Column:
    """Return the run mode with the shortest lookback that covers the gap."""
    lookback_slots = (
        unix_seconds(timestamp_literal(clock)) - unix_seconds(gap_start)
    ) / SLOT_SECONDS
    return coalesce(
        *(when(lookback_slots <= slots, mode) for mode, slots in RUN_MODES.items()),
        lit("none"),
    )


def find_gaps(events: DataFrame, manifest: DataFrame, clock: datetime) -> DataFrame:
    """Find runs of consecutive 15-minute slots with no events, and count the manifest files in each gap."""
    file_slots = (
        manifest.select("file_name")
        .distinct()
        .select(parse_slot_time("file_name"), lit(False))
    )
    slots = (
        events.selectExpr("event_ts AS moment", "true AS is_event")
        .union(file_slots)
        .groupBy(periods_since_epoch("moment", SLOT_SECONDS).alias("quarter"))
        .agg(
            expr("bool_or(is_event) AS is_logged"),
            expr("if(bool_or(is_event), 0, count(*)) AS unused_files"),
        )
    )
    # The unpartitioned window is safe: one row per 15-minute slot (35,040 a year), regardless of event volume.
    slot_window = Window.orderBy("quarter")
    gap_start = timestamp_seconds((col("quarter") + 1) * SLOT_SECONDS)
    return (
        slots.withColumn("files_so_far", F.sum("unused_files").over(slot_window))
        .filter("is_logged")
        .withColumn("next", lead(struct("quarter", "files_so_far")).over(slot_window))
        .select(
            gap_start.alias("gap_start"),
            expr(f"timestamp_seconds(next.quarter * {SLOT_SECONDS}) AS gap_end"),
            expr("next.quarter - quarter - 1 AS slot_count"),
            expr("next.files_so_far - files_so_far AS listed_files"),
            _backfill_mode(gap_start, clock).alias("repair_mode"),
        )
        .filter("slot_count > 0")
    )


def compute_freshness(events: DataFrame) -> DataFrame:
    """Return each country's latest event timestamp and its lag in seconds behind the latest event overall."""
    # The unpartitioned window is safe: one row per country.
    return (
        events.groupBy("country_code")
        .agg(F.max("event_ts").alias("newest_event"))
        .withColumn("log_end", F.max("newest_event").over(Window.partitionBy()))
        .withColumn(
            "silent_seconds", unix_seconds("log_end") - unix_seconds("newest_event")
        )
    )


def find_updated_intervals(
    existing_events: DataFrame, inserted_events: DataFrame
) -> DataFrame:
    """Return the 15-minute intervals that a run inserted events into, with their previous event counts."""
    interval_start = floor_timestamp("event_ts", SLOT_SECONDS).alias("interval_start")
    inserted_counts = inserted_events.groupBy(interval_start).agg(
        count("*").alias("events_added"),
        count_distinct("country_code").alias("countries_added"),
    )
    return inserted_counts.join(
        existing_events.groupBy(interval_start).count(), "interval_start", "left"
    ).select(
        "interval_start",
        coalesce("count", lit(0)).alias("events_before"),
        "events_added",
        "countries_added",
    )


def compute_arrival_lags(located_events: DataFrame) -> DataFrame:
    """Summarise the lag in seconds between event time and first arrival, per feed date.

    The 99th percentile is exact. An hourly histogram of lags identifies the bucket that contains it, and
    only that bucket's values are sorted, so no task holds a full day of data.
    """
    lag_seconds = greatest(unix_seconds("arrived") - unix_seconds("event_ts"), lit(0))
    earlier_event_date = when(
        to_calendar_date("event_ts") < to_calendar_date("arrived"),
        to_calendar_date("event_ts"),
    )
    lag_counts = (
        deduplicate_events(located_events, "event_ts")
        .withColumn("arrived", parse_slot_time("file_name"))
        .groupBy(
            to_calendar_date("arrived").alias("feed_date"),
            lag_seconds.alias("lag"),
            earlier_event_date.alias("earlier_day"),
        )
        .agg(count("*").alias("events"))
        .withColumn("lag_hour", floor(col("lag") / HOUR_SECONDS))
    )
    feed_date_window = Window.partitionBy("feed_date")
    rank_in_bucket = col("still_needed")
    # Scale counts by 100 so that the 99th percentile rank is an integer.
    target_rank = 99 * F.sum("events").over(feed_date_window)
    preceding_count = 100 * (
        F.sum("events").over(feed_date_window.orderBy("lag_hour")) - col("events")
    )
    p99_buckets = (
        lag_counts.groupBy("feed_date", "lag_hour")
        .agg(*sum_columns("events"))
        .withColumn("still_needed", target_rank - preceding_count)
        .filter((rank_in_bucket > 0) & (rank_in_bucket <= 100 * col("events")))
        .drop("events")
    )
    percentiles = (
        lag_counts.join(p99_buckets, ["feed_date", "lag_hour"])
        .withColumn(
            "reached",
            100 * F.sum("events").over(feed_date_window.orderBy("lag"))
            >= rank_in_bucket,
        )
        .filter("reached")
        .groupBy("feed_date")
        .agg(F.min("lag").alias("lag_p99"))
    )
    daily_stats = lag_counts.groupBy("feed_date").agg(
        F.sum("events").alias("event_count"),
        sum_where("lag > 0", "events").alias("late_count"),
        F.max("lag").alias("lag_max"),
        count_distinct("earlier_day").alias("earlier_days_touched"),
    )
    return daily_stats.join(percentiles, "feed_date").select(
        "feed_date",
        "event_count",
        "late_count",
        "lag_p99",
        "lag_max",
        "earlier_days_touched",
    )
