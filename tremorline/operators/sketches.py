"""Bounded-size sketches for non-additive metrics: distinct counts and quantiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from tremorline.functions.aggregates import sum_columns
from tremorline.functions.times import to_calendar_date, truncate_to_month
from tremorline.operators.summaries import explode_country_and_worldwide
from tremorline.schemas import BIGINT, BINARY, DATE, STRING, schema

ARTICLE_SKETCHES_SCHEMA = schema(
    country_code=STRING, event_date=DATE, event_count=BIGINT, sketch=BINARY
)

# 2**14 registers: a standard error of 0.8 percent, in at most 16 kB.
_SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
_QUANTILES = {"tone_p05": 0.05, "tone_p50": 0.5, "tone_p95": 0.95}


def build_article_sketches(events: DataFrame) -> DataFrame:
    """Count the events with a URL and build a HyperLogLog sketch of distinct URLs, per country and day."""
    # Hash first so that tasks sort 8 bytes per event instead of the full URL.
    url_hash = when(col("source_url").isNotNull(), xxhash64("source_url"))
    return (
        events.select(
            "country_code",
            to_calendar_date("event_ts").alias("event_date"),
            url_hash.alias("article"),
        )
        .groupBy("country_code", "event_date")
        .agg(
            count("article").alias("event_count"),
            hll_sketch_agg("article", _SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_trailing_article_counts(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30, 365)
) -> DataFrame:
    """Estimate distinct articles per country and worldwide, over calendar-day windows ending on the latest sketch date."""
    latest_date = sketches.agg(F.max("event_date")).scalar()
    return (
        sketches.filter(col("event_count") > 0)
        .withColumn("window_days", explode(lit(list(window_days))))
        .filter(datediff(latest_date, "event_date") < col("window_days"))
        .groupBy("country_code", "window_days")
        .agg(*sum_columns("event_count"), hll_union_agg("sketch").alias("sketch"))
        .withColumn("country_code", explode_country_and_worldwide())
        .groupBy("country_code", "window_days")
        .agg(
            *sum_columns("event_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("article_estimate"),
        )
    )


def compute_monthly_tone_quantiles(events: DataFrame) -> DataFrame:
    """Compute the tone count, minimum, maximum and three approximate quantiles per country and month."""
    quantiles = percentile_approx(
        "avg_tone", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        events.filter(col("avg_tone").isNotNull())
        .groupBy("country_code", truncate_to_month("event_ts").alias("month_start"))
        .agg(
            count("*").alias("tone_count"),
            F.min("avg_tone").alias("tone_min"),
            F.max("avg_tone").alias("tone_max"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )
