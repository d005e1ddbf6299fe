"""Pairwise correlation of countries' daily tones, with optional lags.

A self-join on date would produce a row for every country pair on every day. Instead, the
country-by-country matrix is partitioned into tiles, and each task computes one tile from two sets of series.
A task's input is bounded by the number of country codes and dates.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    pmod,
    struct,
    unix_date,
    when,
    xxhash64,
)

from tremorline.functions.aggregates import MIN_DEVIATION
from tremorline.operators.anomalies import compute_daily_tones
from tremorline.schemas import BIGINT, DOUBLE, INT, STRING, schema

_TILES_PER_SIDE = 4
_CORRELATION_SCHEMA = schema(
    leader_code=STRING,
    follower_code=STRING,
    lag_days=INT,
    day_count=BIGINT,
    correlation=DOUBLE,
)


def compute_tone_correlations(
    events: DataFrame, lags: Sequence[int] = (0, 1, 7), min_days: int = 10
) -> DataFrame:
    """Compute Pearson's r between a leader's daily tones and a follower's `lag_days` later, where both exist.

    Pairs with fewer than `min_days` overlapping days are omitted; r is null if either series is constant.
    """
    bucket = pmod(xxhash64("country_code"), _TILES_PER_SIDE)
    is_leader = col("leads")
    other_bucket = col("other_band")
    tile_id = when(is_leader, bucket * _TILES_PER_SIDE + other_bucket).otherwise(
        other_bucket * _TILES_PER_SIDE + bucket
    )

    def correlate(series: pd.DataFrame) -> pd.DataFrame:
        return _correlate_tile(series, lags, min_days)

    return (
        compute_daily_tones(events)
        .groupBy("country_code")
        .agg(
            collect_list(
                struct(unix_date("event_date").alias("day"), "day_tone")
            ).alias("series")
        )
        .withColumn("leads", explode(lit([True, False])))
        .withColumn("other_band", explode(lit(list(range(_TILES_PER_SIDE)))))
        .select(
            tile_id.alias("tile"),
            "leads",
            "country_code",
            "series.day",
            "series.day_tone",
        )
        .groupBy("tile")
        .applyInPandas(correlate, _CORRELATION_SCHEMA)
    )


def _correlate_tile(
    series: pd.DataFrame, lags: Sequence[int], min_days: int
) -> pd.DataFrame:
    leaders = series[series["leads"]]
    followers = series[~series["leads"]]
    if leaders.empty or followers.empty:
        return pd.DataFrame(columns=_CORRELATION_SCHEMA.names)
    # One row per follower and one column per day, plus a trailing NaN column for days not in the index (-1).
    day_index = pd.Index(np.unique(np.concatenate(followers["day"].to_numpy())))
    tone_matrix = np.full((len(followers), len(day_index) + 1), np.nan)
    for row_index, (days, tones) in enumerate(
        zip(followers["day"], followers["day_tone"])
    ):
        tone_matrix[row_index, day_index.get_indexer(days)] = tones

    follower_codes = followers["country_code"].to_numpy()
    rows = []
    for leader_code, days, tones in zip(
        leaders["country_code"], leaders["day"], leaders["day_tone"]
    ):
        sort_indices = np.argsort(days)
        for lag in lags:
            counts, correlations = _pearson(
                tones[sort_indices],
                tone_matrix[:, day_index.get_indexer(days[sort_indices] + lag)],
            )
            valid_mask = (counts >= min_days) & (follower_codes != leader_code)
            rows += [
                (leader_code, code, lag, *stats)
                for code, *stats in zip(
                    follower_codes[valid_mask],
                    counts[valid_mask],
                    correlations[valid_mask],
                )
            ]
    return pd.DataFrame(rows, columns=_CORRELATION_SCHEMA.names)


def _pearson(
    series: np.ndarray, other_series: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the overlapping day count and Pearson's r for each row of `other_series`. NaN marks a missing day.

    Values are mean-centred before multiplication so that floating-point error cannot mask a constant series.
    """
    overlap_mask = ~np.isnan(other_series)
    counts = overlap_mask.sum(axis=1)

    def subtract_mean(values: np.ndarray) -> np.ndarray:
        masked_values = np.where(overlap_mask, values, 0.0)
        return np.where(
            overlap_mask,
            masked_values - (masked_values.sum(axis=1) / counts)[:, None],
            0.0,
        )

    with np.errstate(divide="ignore", invalid="ignore"):
        x = subtract_mean(series)
        y = subtract_mean(other_series)
        xx, yy = (x * x).sum(axis=1), (y * y).sum(axis=1)
        has_variance = np.sqrt(np.minimum(xx, yy) / (counts - 1)) >= MIN_DEVIATION
        return counts, np.where(
            has_variance, np.clip((x * y).sum(axis=1) / np.sqrt(xx * yy), -1, 1), np.nan
        )
