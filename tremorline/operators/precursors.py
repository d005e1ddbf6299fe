"""How often, and how soon, milder conflict actions are followed by violence between the same two actors.

This is a forward as-of join implemented with a window rather than a self-join. Most actor pairs have few events,
so their timelines are shuffled once, unsplit. A skewed pair's events are pre-aggregated per second and partitioned
by day. Each daily partition also gets the first violent event of each following day within the horizon, so even
for a pair with a third of all events, a window partition covers only one day of per-second rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    unix_seconds,
    when,
)

from tremorline.functions.times import DAY_SECONDS
from tremorline.operators.actors import ACTOR_NAME_FIELDS
from tremorline.operators.cleaning import deduplicate_events
from tremorline.operators.joins import CROWDED_KEYS
from tremorline.scratch import Checkpoint, ScratchSpace
from tremorline.settings import SEVERE_VIOLENCE_CODES

HORIZON_DAYS = 7
# Pairs with more events are treated as skewed. Spark buffers this many rows per window partition before using a spill buffer.
MAX_UNCUT_EVENTS = 4096

_PAIR = ("one_actor", "other_actor")
_PAIR_AND_DAY = (*_PAIR, "day")
_KIND = ("country_code", "root_code")


def compute_warning_outcomes(
    located_df: DataFrame, scratch: ScratchSpace, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compute the warning count, followed count and median delay per country and root code below severe violence.

    A warning is followed if its two actors, in either role and any country, have a violent event strictly later
    and within the horizon. Only the first record per event id counts, and only if it names two different actors.
    Warnings whose horizon extends past the latest event are excluded. `median_delay` is the lower median in
    seconds, or null if no warning is followed.

    Args:
        located_df: Located conflict records with `ACTOR_NAME_FIELDS`.
    """
    horizon_seconds = horizon_days * DAY_SECONDS
    events = scratch.keep(
        _extract_actor_pair_events(located_df), newest=coalesce(F.max("second"), lit(0))
    )
    eligible_events = events.rows.filter(
        _is_violent() | (col("second") <= events.metrics["newest"] - horizon_seconds)
    )
    future_window = (
        Window.partitionBy(*_PAIR_AND_DAY)
        .orderBy(desc("second"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    delay_histogram = (
        _build_timelines(eligible_events, _compute_skew_threshold(events), horizon_days)
        .withColumn(
            "delay",
            F.min(when(_is_violent(), col("second"))).over(future_window)
            - col("second"),
        )
        .filter(~_is_violent())
        .groupBy(
            *_KIND, when(col("delay") <= horizon_seconds, col("delay")).alias("delay")
        )
        .agg(F.sum("events").alias("warnings"))
    )
    return _summarise_delays(delay_histogram)


def _is_violent() -> Column:
    return col("root_code") >= SEVERE_VIOLENCE_CODES.lowest


def _extract_actor_pair_events(located_df: DataFrame) -> DataFrame:
    """Return the actor pair, `second`, country and root code of each event between two different actors."""
    return (
        deduplicate_events(located_df, "event_ts", "root_code", *ACTOR_NAME_FIELDS)
        .filter("actor1_name != actor2_name")
        .select(
            least(*ACTOR_NAME_FIELDS).alias("one_actor"),
            greatest(*ACTOR_NAME_FIELDS).alias("other_actor"),
            unix_seconds("event_ts").alias("second"),
            *_KIND,
        )
    )


def _compute_skew_threshold(events: Checkpoint) -> int:
    """Return the event count above which a pair is skewed: the mean shuffle partition size, capped at `MAX_UNCUT_EVENTS`."""
    num_partitions = int(
        events.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return min(events.row_count // num_partitions, MAX_UNCUT_EVENTS)


def _build_timelines(
    events: DataFrame, skew_threshold: int, horizon_days: int
) -> DataFrame:
    """Build each pair's timeline, with an `events` count per row. `day` is set for skewed pairs and null otherwise."""
    hashed_df = events.withColumn("pair_hash", F.hash(*_PAIR))
    skewed_pairs = broadcast(_find_skewed_pairs(hashed_df, skew_threshold))
    unsplit_df = hashed_df.join(skewed_pairs, "pair_hash", "left_anti").select(
        *events.columns, lit(1).alias("events")
    )
    skewed_df = hashed_df.join(skewed_pairs, "pair_hash", "left_semi").withColumn(
        "day", floor(col("second") / DAY_SECONDS)
    )
    split_df = _count_events_per_second(skewed_df).unionByName(
        _build_lookahead_rows(skewed_df, horizon_days), allowMissingColumns=True
    )
    return unsplit_df.unionByName(split_df, allowMissingColumns=True)


def _find_skewed_pairs(hashed_df: DataFrame, skew_threshold: int) -> DataFrame:
    """Return the `pair_hash` of the most skewed pairs, limited to `CROWDED_KEYS`.

    Grouping by hash keeps actor names out of the shuffle. A collision is harmless: the other pair is also split by day.
    """
    pair_counts = (
        hashed_df.groupBy("pair_hash").count().filter(col("count") > skew_threshold)
    )
    return (
        pair_counts.orderBy(desc("count"), "pair_hash")
        .limit(CROWDED_KEYS)
        .select("pair_hash")
    )


def _count_events_per_second(skewed_df: DataFrame) -> DataFrame:
    """Count `events` per actor pair, `second`, country and root code."""
    return skewed_df.groupBy(*_PAIR_AND_DAY, "second", *_KIND).agg(
        count("*").alias("events")
    )


def _build_lookahead_rows(skewed_df: DataFrame, horizon_days: int) -> DataFrame:
    """Replicate a pair's first violent `second` of each day to every earlier `day` within the horizon."""
    return (
        skewed_df.filter(_is_violent())
        .groupBy(*_PAIR_AND_DAY)
        .agg(F.min("second").alias("second"))
        .withColumn("root_code", lit(SEVERE_VIOLENCE_CODES.lowest))
        .withColumn("day", explode(sequence(col("day") - horizon_days, col("day") - 1)))
    )


def _summarise_delays(delay_histogram: DataFrame) -> DataFrame:
    """Compute counts and the median from a delay histogram, which has at most one bin per second of the horizon."""
    window = Window.partitionBy(*_KIND)
    followed_count = when(col("delay").isNotNull(), col("warnings")).otherwise(0)
    is_past_half = 2 * F.sum(followed_count).over(window.orderBy("delay")) >= F.sum(
        followed_count
    ).over(window)
    return (
        delay_histogram.withColumn("is_past_half", is_past_half)
        .groupBy(*_KIND)
        .agg(
            F.sum("warnings").alias("warning_count"),
            F.sum(followed_count).alias("followed_count"),
            (F.sum(followed_count) / F.sum("warnings")).alias("followed_share"),
            F.min(when(col("is_past_half"), col("delay"))).alias("median_delay"),
        )
    )
