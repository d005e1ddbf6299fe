"""Reliability checks for escalation alerts: single-outlet sensitivity and threshold backtesting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, broadcast, explode, expr, lit

from tremorline.functions.aggregates import z_score
from tremorline.operators.anomalies import (
    Z_SCORE_THRESHOLD,
    is_escalated,
    compute_score_history,
    compute_tone_scores,
)
from tremorline.operators.ordering import top_n_per_key
from tremorline.operators.outlets import with_outlet
from tremorline.operators.summaries import tone_aggregates
from tremorline.operators.timeline import country_date_window, filter_trailing_days


def compute_outlet_sensitivity(
    events: DataFrame, threshold: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Rescore each escalated country without the outlet that lowers its tone most in the last 24 hours.

    The baseline is unchanged. `holds` is false if the country would no longer be escalated, or would
    have no tone values left. Countries with no recent tone from a known outlet are omitted.
    """
    recent_events = filter_trailing_days(events, days=1).filter("avg_tone IS NOT NULL")
    escalated = compute_tone_scores(events).filter(is_escalated(threshold))
    # Safe to broadcast: at most one row per two-letter country code.
    country_totals = broadcast(
        recent_events.groupBy("country_code")
        .agg(*tone_aggregates())
        .join(escalated, "country_code")
    )
    outlet_scores = (
        with_outlet(recent_events)
        .groupBy("country_code", "outlet")
        .agg(expr("count(*) AS outlet_events"), expr("sum(avg_tone) AS outlet_sum"))
        .join(country_totals, "country_code")
        .selectExpr(
            "*",
            "try_divide(tone_sum - outlet_sum, tone_count - outlet_events) AS other_tone",
        )
        .withColumn(
            "z_without", z_score("other_tone", "baseline_mean", "baseline_stddev")
        )
    )
    # Round so that outlets with equal tones tie regardless of floating-point summation order.
    sort_order = [F.round("z_without", 9).desc_nulls_first(), asc("outlet")]
    return top_n_per_key(
        outlet_scores, ["country_code"], sort_order, 1, "rank"
    ).selectExpr(
        "country_code",
        "z_score",
        "event_count",
        "outlet",
        "outlet_events",
        "z_without",
        f"coalesce(z_without <= {-threshold!r}, false) AS holds",
    )


def backtest_thresholds(
    events: DataFrame,
    thresholds: Sequence[float] = (1.5, 2.0, 2.5, 3.0, 4.0),
    follow_up_days: int = 3,
) -> DataFrame:
    """Backtest each threshold on the full event log, to weigh false positives against missed crises.

    An alert is raised on the first of a run of consecutive escalated days. It is confirmed if the mean tone
    over the next `follow_up_days` is at least one standard deviation below the same baseline.
    `confirmed_share` excludes alerts with no tone data in the follow-up period.
    """
    follow_up_tone = avg("day_tone").over(
        country_date_window().rangeBetween(1, follow_up_days)
    )
    z_yesterday = F.max("z_score").over(country_date_window().rangeBetween(-1, -1))
    return (
        compute_score_history(events)
        .withColumns({"later_tone": follow_up_tone, "z_yesterday": z_yesterday})
        .withColumn(
            "is_confirmed",
            z_score("later_tone", "baseline_mean", "baseline_stddev") <= -1,
        )
        .withColumn(
            "threshold", explode(lit([float(threshold) for threshold in thresholds]))
        )
        .filter("z_score <= -threshold")
        .selectExpr("*", "coalesce(z_yesterday > -threshold, true) AS is_alert")
        .groupBy("threshold")
        .agg(
            expr("count(*) AS escalated_days"),
            expr("count_if(is_alert) AS alert_count"),
            expr("count_if(is_alert AND is_confirmed) AS confirmed_count"),
            expr(
                "avg(CAST(is_confirmed AS int)) FILTER (WHERE is_alert) AS confirmed_share"
            ),
        )
    )
