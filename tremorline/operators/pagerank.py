"""Weighted PageRank.

With uniform teleportation, including from dangling nodes, the stationary distribution is proportional to the
solution of `score = 1 + damping * inflow(score)`, so dangling nodes need no special handling.

Duplicate links are aggregated into weighted edges and partitioned once by source, with high-degree nodes salted
across partitions. Each iteration then shuffles only scores, to join them to the edges and sum them by target. It
starts from the optimal linear combination of the last few results (Walker and Ni, "Anderson acceleration for
fixed-point iterations", SIAM J. Numer. Anal. 49(4), 2011), which roughly halves the number of iterations.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tremorline.errors import NotConvergedError
from tremorline.functions.aggregates import sum_columns
from tremorline.operators.joins import look_up
from tremorline.scratch import Checkpoint, ScratchSpace

DAMPING = 0.85
MAX_PASSES = 1000

_LINKS_PER_SALT = 10_000
_HISTORY_SIZE = 6


def pagerank(
    links: DataFrame,
    scratch: ScratchSpace,
    damping: float = DAMPING,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Return each `node` with its `links_out`, `links_in` and `rank`. The ranks sum to 1.

    Args:
        links: One row per link from `source` to `target`. Duplicate links increase the edge weight.
        scratch: Checkpoint storage for the graph and the latest iteration's scores.
        tolerance: Convergence threshold on the maximum relative change in any score.

    Raises:
        NotConvergedError: If the scores do not converge within `MAX_PASSES` iterations.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie strictly between 0 and 1, got {damping}")
    graph = scratch.keep(
        links.groupBy("source", "target").agg(expr("count(*) AS weight"))
    ).rows
    outgoing = graph.selectExpr(
        "source AS node", "weight AS links_out", "0 AS links_in"
    )
    degrees = (
        outgoing.union(graph.selectExpr("target", "0", "weight"))
        .groupBy("node")
        .agg(*sum_columns("links_out", "links_in"))
    )
    nodes = scratch.keep(
        degrees.selectExpr(
            "*",
            "monotonically_increasing_id() AS id",
            f"ceil(links_out / {_LINKS_PER_SALT}) AS salts",
        )
    )
    edges = (
        _build_salted_edges(graph, nodes, scratch).repartition("id", "salt").persist()
    )
    try:
        state = _iterate_until_converged(edges, nodes.rows, scratch, damping, tolerance)
    finally:
        edges.unpersist()
    rank = col("scores")[0] / state.metrics["total"]
    return nodes.rows.join(state.rows, "id").select(
        *degrees.columns, rank.alias("rank")
    )


def _build_salted_edges(
    graph: DataFrame, nodes: Checkpoint, scratch: ScratchSpace
) -> DataFrame:
    """Return edges between node ids, each with its `share` of the source's score and one of the source's salts."""
    targets = nodes.select("node AS target", "id AS target_id", "links_in")
    sources = nodes.select("node AS source", "id", "links_out", "salts")
    with_target_ids = scratch.keep(
        look_up(graph, targets, ["target"], "links_in").select(
            "source", "target_id", "weight"
        )
    )
    return look_up(with_target_ids.rows, sources, ["source"], "links_out").selectExpr(
        "id",
        "pmod(xxhash64(target_id), salts) AS salt",
        "target_id",
        "weight / links_out AS share",
    )


def _iterate_until_converged(
    edges: DataFrame,
    nodes: DataFrame,
    scratch: ScratchSpace,
    damping: float,
    tolerance: float,
) -> Checkpoint:
    """Iterate to convergence, tracking each node's recent `scores` and their residuals (`steps`), newest first."""
    state = scratch.keep(
        nodes.selectExpr("id", "salts", "array(1D) AS scores", "array(1D) AS steps")
    )
    weights = [1.0]
    for _ in range(MAX_PASSES):
        history_indices = range(min(len(weights) + 1, _HISTORY_SIZE))
        dot_products = ", ".join(
            f"sum(steps[{i}] * steps[{j}])"
            for i in history_indices
            for j in history_indices
        )
        previous_state = state
        state = scratch.keep(
            _compute_next_state(edges, previous_state.rows, weights, damping),
            total=expr("sum(scores[0])"),
            change=expr("coalesce(max(abs(steps[0]) / greatest(scores[0], 1)), 0)"),
            step_products=expr(f"array({dot_products})"),
        )
        scratch.discard(previous_state)
        if state.metrics["change"] <= tolerance:
            return state
        weights = _compute_anderson_weights(
            np.reshape(state.metrics["step_products"], (len(history_indices), -1))
        )
    raise NotConvergedError(f"PageRank has not settled after {MAX_PASSES} passes")


def _compute_next_state(
    edges: DataFrame, state: DataFrame, weights: list[float], damping: float
) -> DataFrame:
    input_score = " + ".join(
        f"double({weight!r}) * scores[{i}]" for i, weight in enumerate(weights)
    )
    source_scores = state.filter("salts > 0").selectExpr(
        "id", "explode(sequence(0, salts - 1)) AS salt", f"{input_score} AS score"
    )
    inflow = (
        edges.join(source_scores.hint("shuffle_hash"), ["id", "salt"])
        .groupBy(col("target_id").alias("id"))
        .agg(expr("sum(share * score) AS inflow"))
    )
    new_score = f"1 + {damping!r} * coalesce(inflow, 0)"
    return state.join(inflow, "id", "left").selectExpr(
        "id",
        "salts",
        f"slice(array({new_score}) || scores, 1, {_HISTORY_SIZE}) AS scores",
        f"slice(array({new_score} - ({input_score})) || steps, 1, {_HISTORY_SIZE}) AS steps",
    )


def _compute_anderson_weights(gram_matrix: np.ndarray) -> list[float]:
    """Return the weights, summing to 1, that minimise the norm of the weighted sum of recent residuals."""
    # Residuals become nearly collinear in later iterations, so regularise the diagonal to keep the system solvable.
    weights = np.linalg.solve(
        gram_matrix * (1 + 1e-10 * np.eye(len(gram_matrix))), np.ones(len(gram_matrix))
    )
    return (weights / weights.sum()).tolist()
