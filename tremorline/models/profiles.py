"""Conflict profiles: k-means clusters of monthly root code distributions across all countries."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    lit,
    sqrt,
    transform,
    zip_with,
)

from tremorline.errors import NotConvergedError
from tremorline.functions.times import truncate_to_month
from tremorline.scratch import ScratchSpace
from tremorline.session import run_concurrently
from tremorline.settings import CONFLICT_CODES, RootCodeRange

_STARTS_PER_ATTEMPT = 3
_MAX_STARTS = 30


def monthly_root_code_shares(
    events: DataFrame, min_events: int = 10, root_codes: RootCodeRange = CONFLICT_CODES
) -> DataFrame:
    """Return each root code's share of events, as `mix`, for every country-month with at least `min_events` events."""
    codes = range(root_codes.lowest, root_codes.highest + 1)
    shares = [count_if(col("root_code") == code) / count("*") for code in codes]
    return (
        events.groupBy(
            "country_code", truncate_to_month("event_ts").alias("month_start")
        )
        .agg(count("*").alias("event_count"), array(*shares).alias("mix"))
        .filter(col("event_count") >= min_events)
    )


def assign_profiles(
    distributions: DataFrame, scratch: ScratchSpace, profile_count: int = 4
) -> DataFrame:
    """Replace `mix` with the nearest centroid's `profile_no` and the Euclidean distance to it, `centre_distance`."""
    distributions = scratch.keep(distributions).rows
    centroids = fit_centroids(distributions, profile_count)
    centroid_array = lit(centroids).cast("array<array<double>>")

    def euclidean_distance(centroid: Column) -> Column:
        squared_diffs = zip_with(
            "mix", centroid, lambda share, centroid_share: (share - centroid_share) ** 2
        )
        return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))

    return (
        distributions.withColumn(
            "distances", transform(centroid_array, euclidean_distance)
        )
        .withColumn(
            "profile_no",
            array_position("distances", array_min("distances")).cast("int"),
        )
        .withColumn("centre_distance", array_min("distances"))
        .drop("mix", "distances")
    )


def fit_centroids(distributions: DataFrame, profile_count: int) -> list[list[float]]:
    """Fit the profile centroids and return them in ascending order of mean severity.

    If there are at most `profile_count` distinct distributions, each becomes its own centroid.
    """
    centroids = [
        shares
        for (shares,) in distributions.select("mix").distinct().take(profile_count + 1)
    ]
    if len(centroids) > profile_count:
        centroids = [
            centroid.tolist()
            for centroid in _fit_best_kmeans(
                distributions, profile_count
            ).clusterCenters()
        ]
    return sorted(
        centroids,
        key=lambda centroid: (
            sum(severity * share for severity, share in enumerate(centroid)),
            centroid,
        ),
    )


def _fit_best_kmeans(distributions: DataFrame, profile_count: int) -> KMeansModel:
    """Fit k-means with several seeds and return the lowest-cost model that has no empty clusters."""
    points = distributions.select(array_to_vector(col("mix")).alias("features"))
    for first_seed in range(0, _MAX_STARTS, _STARTS_PER_ATTEMPT):
        estimators = [
            KMeans(
                k=profile_count,
                seed=seed,
                initSteps=profile_count,
                maxIter=500,
                tol=1e-9,
            )
            for seed in range(first_seed, first_seed + _STARTS_PER_ATTEMPT)
        ]
        models = run_concurrently(
            distributions.sparkSession,
            *(partial(estimator.fit, points) for estimator in estimators),
        )
        for model in sorted(models, key=lambda model: model.summary.trainingCost):
            if all(model.summary.clusterSizes):
                return model
    raise NotConvergedError(
        f"each of {_MAX_STARTS} starts of k-means left a profile empty"
    )
