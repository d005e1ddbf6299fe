"""Estimate each outlet's tone bias, controlling for the countries and months it covers.

The model is `tone = mean + effect(country, month) + effect(outlet)`, fitted by ridge regression.

The number of outlets is unbounded, but the number of *contexts* (country-month pairs) is limited. The
outlet effects are therefore eliminated from the normal equations, and the reduced system is solved by
conjugate gradients. Only vectors with one entry per context are collected to the driver; each iteration
is one pass over a table with one row per outlet.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, struct, xxhash64

from tremorline.errors import NotConvergedError
from tremorline.functions.aggregates import sum_columns
from tremorline.functions.times import truncate_to_month
from tremorline.operators.outlets import with_outlet
from tremorline.scratch import ScratchSpace

PENALTY = 10.0


def outlet_biases(
    events: DataFrame,
    scratch: ScratchSpace,
    penalty: float = PENALTY,
    tolerance: float = 0.005,
) -> DataFrame:
    """Return each outlet's `event_count`, `raw_tone` and fitted effect, `tone_bias`.

    Args:
        penalty: The L2 regularisation strength. An outlet with this many events has its
            observed bias shrunk by about half.
        tolerance: A guaranteed bound on each bias's distance from the optimum.
    """
    if penalty <= 0:
        raise ValueError(
            f"the effects are unique only with a positive penalty, got {penalty}"
        )
    outlets = scratch.keep(_aggregate_outlet_coverage(events)).rows

    # `weight` is the fraction of an outlet's effect determined by its events in one context.
    count = col("count")
    weight = col("count") / (col("event_count") + penalty)
    contexts = (
        outlets.select("event_count", "tone_sum", inline("coverage"))
        .groupBy("context")
        .agg(
            *sum_columns("count", "tone"),
            F.sum(col("tone") - weight * col("tone_sum")).alias("unexplained_tone"),
            F.sum(weight * penalty).alias("unexplained_count"),
            (F.sum(count - weight * count) + penalty).alias("diagonal"),
        )
        .toArrow()
        .sort_by("context")
        .to_pandas()
    )
    context_keys = contexts["context"].to_numpy()
    global_mean = contexts["tone"].sum() / max(contexts["count"].sum(), 1)

    def matvec(effects: np.ndarray) -> np.ndarray:
        return (
            contexts["count"].to_numpy() + penalty
        ) * effects - _compute_absorbed_effects(outlets, context_keys, effects, penalty)

    context_effects = _solve_conjugate_gradient(
        matvec,
        target=(
            contexts["unexplained_tone"] - global_mean * contexts["unexplained_count"]
        ).to_numpy(),
        diagonal=contexts["diagonal"].to_numpy(),
        row_sums=contexts["unexplained_count"].to_numpy() + penalty,
        tolerance=tolerance,
    )

    def add_bias(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch["event_count"].to_numpy()
            tone_sums = batch["tone_sum"].to_numpy()
            expected_sums = _CoverageMatrix(batch, context_keys).per_outlet(
                global_mean + context_effects
            )
            estimates = {
                "raw_tone": tone_sums / counts,
                "tone_bias": (tone_sums - expected_sums) / (counts + penalty),
            }
            yield pa.record_batch(
                {"outlet": batch["outlet"], "event_count": counts, **estimates}
            )

    return outlets.mapInArrow(
        add_bias, "outlet string, event_count bigint, raw_tone double, tone_bias double"
    )


def _aggregate_outlet_coverage(events: DataFrame) -> DataFrame:
    """Return one row per outlet, with the `count` and summed `tone` of its events in each context."""
    return (
        with_outlet(events.where(col("avg_tone").isNotNull()))
        .groupBy(
            "outlet",
            xxhash64("country_code", truncate_to_month("event_ts")).alias("context"),
        )
        .agg(F.count("*").alias("count"), F.sum("avg_tone").alias("tone"))
        .groupBy("outlet")
        .agg(
            F.sum("count").alias("event_count"),
            F.sum("tone").alias("tone_sum"),
            collect_list(struct("context", "count", "tone")).alias("coverage"),
        )
    )


class _CoverageMatrix:
    """A sparse outlet-by-context matrix of event counts for a batch of outlets."""

    def __init__(self, batch: pa.RecordBatch, context_keys: np.ndarray):
        entries = batch["coverage"].flatten()
        self._shape = len(batch), len(context_keys)
        self._outlet = batch["coverage"].value_parent_indices().to_numpy()
        self._context = np.searchsorted(
            context_keys, entries.field("context").to_numpy()
        )
        self._count = entries.field("count").to_numpy()

    def per_outlet(self, context_values: np.ndarray) -> np.ndarray:
        """Sum the context values for each outlet, weighted by event count."""
        return np.bincount(
            self._outlet, self._count * context_values[self._context], self._shape[0]
        )

    def per_context(self, outlet_values: np.ndarray) -> np.ndarray:
        """Sum the outlet values for each context, weighted by event count."""
        return np.bincount(
            self._context, self._count * outlet_values[self._outlet], self._shape[1]
        )


def _compute_absorbed_effects(
    outlets: DataFrame, context_keys: np.ndarray, effects: np.ndarray, penalty: float
) -> np.ndarray:
    """Compute, per context, how much of `effects` the optimal outlet effects would absorb."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(context_keys))
        for batch in batches:
            coverage = _CoverageMatrix(batch, context_keys)
            total += coverage.per_context(
                coverage.per_outlet(effects)
                / (batch["event_count"].to_numpy() + penalty)
            )
        yield pa.record_batch({"context": context_keys, "total": total})

    totals = (
        outlets.mapInArrow(compute_partial_sums, "context bigint, total double")
        .groupBy("context")
        .agg(*sum_columns("total"))
    )
    return totals.toArrow().sort_by("context")["total"].to_numpy()


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    target: np.ndarray,
    diagonal: np.ndarray,
    row_sums: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve `matvec(x) = target` by preconditioned conjugate gradients, to within `tolerance` in every entry.

    The matrix has positive row sums and non-positive off-diagonal entries, so its inverse is non-negative.
    Each entry's error is therefore bounded by the largest ratio of an absolute residual to its row sum.
    """

    def precondition(residual: np.ndarray) -> np.ndarray:
        # The second term corrects the slowest-converging direction, a uniform shift of all contexts, in one step.
        return residual / diagonal + residual.sum() / row_sums.sum()

    solution, residual = np.zeros_like(target), target
    direction = np.zeros_like(target)
    previous_rho = 1.0
    # In exact arithmetic, one iteration per unknown would be enough.
    for _ in range(10 * len(target) + 1):
        if np.all(np.abs(residual) <= tolerance * row_sums):
            return solution
        preconditioned_residual = precondition(residual)
        rho = residual @ preconditioned_residual
        direction = preconditioned_residual + rho / previous_rho * direction
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution, residual, previous_rho = (
            solution + step_size * direction,
            residual - step_size * product,
            rho,
        )
    raise NotConvergedError("the outlet effects have not settled")
