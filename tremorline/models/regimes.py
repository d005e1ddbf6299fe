"""Change point detection for persistent level shifts in a country's tone.

A crisis of a week or two is an escalation, not a level shift. Each country's daily tones are therefore
clipped around their rolling median, which removes short spikes and preserves step changes. The clipped series
is segmented into regimes by optimal partitioning (Jackson et al., "An algorithm for optimal partitioning
of data on an interval", IEEE Signal Processing Letters 12(2), 2005).
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lag, lead, median, unix_date

from tremorline.functions.times import to_calendar_date
from tremorline.operators.anomalies import BASELINE_DAYS, compute_daily_tones
from tremorline.operators.ordering import spread
from tremorline.operators.timeline import latest_event_ts
from tremorline.schemas import INT, schema

MIN_REGIME_DAYS = 30
MIN_SHIFT = 1.5

_MIN_REGIME_TONES = 10
# Penalty per change point, in units of noise variance times the log of the series length.
_CHANGE_POINT_PENALTY = 5.0
_CLIP_STDDEVS = 2.0
_MAD_TO_STDDEV = 1.4826


def find_regimes(
    events: DataFrame, min_days: int = MIN_REGIME_DAYS, min_shift: float = MIN_SHIFT
) -> DataFrame:
    """Return one row per country and regime, numbered from 1. A country with no level shift has a single regime.

    `regime_tone` is the regime's median daily tone and `tone_shift` is the change from the previous
    regime. `norm_is_stale` flags a current regime that began with a shift in the last year: the country's
    one-year baseline still includes days at the old level, so its z-scores are biased.

    Args:
        min_days: The minimum regime duration, in calendar days.
        min_shift: The minimum change in tone that counts as a level shift.
    """
    daily_tones = compute_daily_tones(events).select(
        "country_code", "event_date", unix_date("event_date").alias("day"), "day_tone"
    )

    def assign_regime_numbers(country_pdf: pd.DataFrame) -> pd.DataFrame:
        country_pdf = country_pdf.sort_values("day")
        change_points = find_change_points(
            country_pdf["day"].to_numpy(),
            country_pdf["day_tone"].to_numpy(),
            min_days,
            min_shift,
        )
        return country_pdf.assign(
            regime_no=1
            + np.searchsorted(change_points, np.arange(len(country_pdf)), side="right")
        )

    regime_window = Window.partitionBy("country_code").orderBy("regime_no")
    started_within_baseline = (
        datediff(to_calendar_date(latest_event_ts(events)), "start_date")
        < BASELINE_DAYS
    )
    return (
        spread(daily_tones, "country_code")
        .groupBy("country_code")
        .applyInPandas(assign_regime_numbers, schema(daily_tones.schema, regime_no=INT))
        .groupBy("country_code", "regime_no")
        .agg(
            F.min("event_date").alias("start_date"),
            F.max("event_date").alias("end_date"),
            count("*").alias("tone_days"),
            median("day_tone").alias("regime_tone"),
        )
        .withColumn(
            "tone_shift", col("regime_tone") - lag("regime_tone").over(regime_window)
        )
        .withColumn("is_current", lead("regime_no").over(regime_window).isNull())
        .withColumn(
            "norm_is_stale",
            col("is_current") & (col("regime_no") > 1) & started_within_baseline,
        )
    )


def find_change_points(
    days: np.ndarray, tones: np.ndarray, min_days: int, min_shift: float
) -> list[int]:
    """Return the indices at which a new regime starts in one country's time series."""
    rolling_median = (
        pd.Series(tones)
        .rolling(2 * min_days - 1, center=True, min_periods=1)
        .median()
        .to_numpy()
    )
    clip_limit = (
        _CLIP_STDDEVS * _MAD_TO_STDDEV * np.median(np.abs(tones - rolling_median))
    )
    residuals = np.clip(tones - rolling_median, -clip_limit, clip_limit)
    penalty = (
        _CHANGE_POINT_PENALTY
        * np.log(len(tones))
        * _estimate_long_run_variance(residuals)
        + min_shift**2
    )
    change_points = _find_optimal_change_points(
        days, rolling_median + residuals, min_days, penalty
    )
    while change_points:
        shifts = np.abs(
            np.diff([np.median(regime) for regime in np.split(tones, change_points)])
        )
        if shifts.min() >= min_shift:
            break
        del change_points[shifts.argmin()]
    return change_points


def _estimate_long_run_variance(residuals: np.ndarray) -> float:
    """Estimate the long-run variance of the daily residuals, adjusting for lag-1 autocorrelation."""
    sum_of_squares = residuals @ residuals
    autocorrelation = (
        np.clip(residuals[1:] @ residuals[:-1] / sum_of_squares, 0.0, 0.9)
        if sum_of_squares
        else 0.0
    )
    return (
        sum_of_squares / len(residuals) * (1 + autocorrelation) / (1 - autocorrelation)
    )


def _find_optimal_change_points(
    days: np.ndarray, values: np.ndarray, min_days: int, penalty: float
) -> list[int]:
    """Return the change points that minimise the within-segment squared error plus a penalty per change point."""
    prefix_sums = np.concatenate([[0.0], np.cumsum(values - values.mean())])
    best_gain = np.full(len(prefix_sums), -np.inf)
    last_change_point = np.zeros(len(prefix_sums), int)
    best_gain[0] = 0.0
    for end in range(_MIN_REGIME_TONES, len(prefix_sums)):
        start_limit = np.searchsorted(days, days[end - 1] - min_days + 1, side="right")
        starts = np.arange(min(start_limit, end - _MIN_REGIME_TONES + 1))
        if starts.size:
            gains = (
                best_gain[starts]
                + (prefix_sums[end] - prefix_sums[starts]) ** 2 / (end - starts)
                - penalty
            )
            last_change_point[end], best_gain[end] = gains.argmax(), gains.max()
    change_points, position = [], len(values)
    while position := int(last_change_point[position]):
        change_points.insert(0, position)
    return change_points
