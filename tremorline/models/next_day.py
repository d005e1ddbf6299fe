"""Next-day forecasts of each country's tone and escalation probability.

All countries share one model, since most have too little history for their own. It is trained on
the days before the test period, and each day's features use window frames that end on the previous
day.

Each feature has a heuristic prior weight, which training adjusts under a ridge penalty. Predictions therefore
rely on the priors when history is short and shift smoothly towards the data as the log grows.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    expr,
    lit,
    row_number,
)

from tremorline.functions.times import to_calendar_date
from tremorline.operators.anomalies import (
    BASELINE_DAYS,
    compute_daily_tones,
    is_escalated,
    compute_score_history,
)
from tremorline.operators.ordering import spread
from tremorline.operators.timeline import country_date_window, latest_event_ts
from tremorline.scratch import ScratchSpace

# Lookback length in days -> fraction of its deviation expected to persist to the next day.
_PRIOR_WEIGHTS_BY_LOOKBACK = {1: 0.4, 2: 0.2, 4: 0.1, 7: 0.0, 30: 0.0}
# Weight of the zero-deviation prior in a lookback. For scale, a day with one tone value has weight 0.5.
_SHRINKAGE_WEIGHT = 0.25
# Strength of each prior, as an equivalent number of country-days with a feature value of 1.
_PRIOR_DAYS = 50.0
_MAX_SCORE = 4.0


class _Feature(NamedTuple):
    value: Column
    prior: float


def forecast_tones(
    events: DataFrame, scratch: ScratchSpace, test_days: int = 28
) -> DataFrame:
    """Return each country's predicted, actual and baseline tone for the last `test_days` days of the log.

    The baseline is the mean of all earlier daily tones. The model learns how much recent deviations
    from it persist, and how far to shrink the baseline of a short history towards the global mean.
    """
    daily_tones = scratch.keep(compute_daily_tones(events)).rows
    history_window = country_date_window().rowsBetween(Window.unboundedPreceding, -1)
    baseline = col("baseline_tone")
    features = [
        *(
            _Feature(expr(_shrunk_deviation(days, "baseline_tone")), weight)
            for days, weight in _PRIOR_WEIGHTS_BY_LOOKBACK.items()
        ),
        _Feature(
            (col("world_tone") - baseline) / row_number().over(country_date_window()),
            0.5,
        ),
        _Feature(lit(1.0), 0.0),
    ]
    daily_features = scratch.keep(
        spread(
            daily_tones.join(_compute_global_mean_tones(daily_tones), "event_date"),
            "country_code",
        )
        .withColumn("baseline_tone", avg("day_tone").over(history_window))
        .withColumn("inputs", array(*(feature.value for feature in features)))
        .filter(baseline.isNotNull())
        .withColumns(
            {
                "label": col("day_tone") - baseline,
                "is_test": _is_test_day(events, test_days),
            }
        )
    )
    return _fit_and_predict(daily_features.rows, features, "gaussian").select(
        "country_code",
        "event_date",
        col("day_tone").alias("actual_tone"),
        baseline,
        (baseline + col("prediction")).alias("predicted_tone"),
    )


def escalation_risks(
    events: DataFrame, scratch: ScratchSpace, test_days: int = 60
) -> DataFrame:
    """Return each country's escalation `risk` and actual outcome for the last `test_days` days of the log.

    Crises last several days, so recent deviations from the baseline are the strongest predictors. The other features
    capture the chance of crossing the threshold through noise: a low-variance or short baseline, or few events per day.
    """

    def recent_z_score(lookback_days: int) -> Column:
        score_sql = f"try_divide({_shrunk_deviation(lookback_days, 'baseline_mean')}, baseline_stddev)"
        return expr(f"least(greatest({score_sql}, -{_MAX_SCORE}), {_MAX_SCORE})")

    features = [
        *(
            _Feature(recent_z_score(days), -weight)
            for days, weight in _PRIOR_WEIGHTS_BY_LOOKBACK.items()
        ),
        _Feature(expr("ln(baseline_stddev + 0.1)"), -1.0),
        _Feature(expr("try_divide(1, baseline_days)"), 2.0),
        _Feature(expr(_reliability_weighted_sum(1)), 0.0),
        _Feature(
            avg(1 / col("tone_count")).over(
                country_date_window().rangeBetween(-BASELINE_DAYS, -1)
            ),
            0.0,
        ),
        _Feature(lit(1.0), -3.0),
    ]
    daily_features = scratch.keep(
        compute_score_history(events)
        .withColumn("inputs", array(*(feature.value for feature in features)))
        .filter(col("z_score").isNotNull())
        .withColumns(
            {
                "label": is_escalated().cast("double"),
                "is_test": _is_test_day(events, test_days),
            }
        )
    )
    return _fit_and_predict(daily_features.rows, features, "binomial").select(
        "country_code",
        "event_date",
        is_escalated().alias("was_escalated"),
        col("prediction").alias("risk"),
    )


def _compute_global_mean_tones(daily_tones: DataFrame) -> DataFrame:
    """Average all countries' daily tones before each date. The unpartitioned window processes only one row per date."""
    history_window = Window.orderBy("event_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    daily_totals = daily_tones.groupBy("event_date").agg(
        F.sum("day_tone").alias("total"), count("*").alias("countries")
    )
    global_mean = F.sum("total").over(history_window) / F.sum("countries").over(
        history_window
    )
    return daily_totals.select("event_date", global_mean.alias("world_tone"))


def _is_test_day(events: DataFrame, test_days: int) -> Column:
    return datediff(to_calendar_date(latest_event_ts(events)), "event_date") < test_days


def _reliability_weighted_sum(lookback_days: int, value_sql: str = "1") -> str:
    """Build SQL that sums `value_sql` over the preceding days, weighting each by the reliability of its tone."""
    window_sql = f"PARTITION BY country_code ORDER BY unix_date(event_date) RANGE BETWEEN {lookback_days} PRECEDING AND 1 PRECEDING"
    return f"coalesce(sum({value_sql} * tone_count / (tone_count + 1)) OVER ({window_sql}), 0)"


def _shrunk_deviation(lookback_days: int, baseline_column: str) -> str:
    """Build SQL for the mean tone deviation from the baseline over a lookback, shrunk towards 0 when data is sparse."""
    total_weight = _reliability_weighted_sum(lookback_days)
    return f"({_reliability_weighted_sum(lookback_days, 'day_tone')} - {baseline_column} * {total_weight}) / ({total_weight} + {_SHRINKAGE_WEIGHT})"


def _fit_and_predict(
    daily_features: DataFrame,
    features: Sequence[_Feature],
    family: Literal["gaussian", "binomial"],
) -> DataFrame:
    """Fit corrections to the prior weights on the training rows and return the test rows with a `prediction` column.

    Spark's built-in penalty applies to standardised features, so it barely regularises a low-variance feature.
    The ridge penalty is instead implemented as one pseudo-observation per feature, labelled to imply zero correction.
    """
    prior_offset = sum(
        col("inputs")[i] * feature.prior for i, feature in enumerate(features)
    )
    pseudo_observations = daily_features.sparkSession.range(
        0, len(features), numPartitions=1
    ).select(
        array(*((col("id") == i).cast("double") for i in range(len(features)))).alias(
            "inputs"
        ),
        lit(0.0 if family == "gaussian" else 0.5).alias("label"),
        lit(False).alias("is_test"),
        lit(0.0).alias("prior"),
        lit(_PRIOR_DAYS).alias("weight"),
    )
    examples = (
        daily_features.withColumns({"prior": prior_offset, "weight": lit(1.0)})
        .unionByName(pseudo_observations, allowMissingColumns=True)
        .withColumn("features", array_to_vector(col("inputs")))
    )
    estimator = GeneralizedLinearRegression(
        family=family, fitIntercept=False, offsetCol="prior", weightCol="weight"
    )
    return estimator.fit(examples.filter(~col("is_test"))).transform(
        examples.filter("is_test")
    )
