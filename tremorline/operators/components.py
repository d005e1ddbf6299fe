"""Connected components by randomised contraction, for graphs of any size and diameter.

Each iteration merges every node into the neighbour, or itself, with the lowest random hash. This shrinks
any graph by a constant factor on average, including long chains (Bögeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020). An iteration is one aggregation and two lookups,
so the edges of a high-degree node are aggregated map-side and never shuffled to a single partition.
Once the graph is small enough, a single task labels it in memory.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tremorline.operators.joins import look_up
from tremorline.schemas import schema
from tremorline.scratch import Checkpoint, ScratchSpace

MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame,
    scratch: ScratchSpace,
    max_edges_per_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Label each `node` connected to another node with its `component`: the lowest reachable node id.

    Args:
        edges: Two columns of node ids, both integers or both strings. Direction and duplicates are ignored.
        scratch: Checkpoint storage for the result and the intermediate graphs.
    """
    graph = scratch.keep(_build_simple_graph(edges))
    merge_mappings = []
    while graph.row_count > max_edges_per_task:
        merge_mappings.append(
            scratch.keep(_choose_merges(graph.rows, seed=len(merge_mappings)))
        )
        graph = _contract_graph(graph, merge_mappings[-1], scratch)

    node_type = graph.rows.schema["low"].dataType
    labels = graph.rows.groupBy().applyInPandas(
        _label_components_locally, schema(node=node_type, component=node_type)
    )
    for merge_mapping in reversed(merge_mappings):
        groups = merge_mapping.rows.groupBy("merged_into").count()
        labelled_groups = scratch.keep(with_component(groups, "merged_into", labels))
        labels = look_up(
            merge_mapping.rows, labelled_groups, ["merged_into"], "count"
        ).select("node", "component")
    labels = scratch.keep(labels).rows
    if not merge_mappings:
        return labels
    canonical_ids = scratch.keep(
        labels.groupBy("component").agg(
            expr("min(node) AS lowest"), expr("count(*) AS count")
        )
    )
    return look_up(labels, canonical_ids, ["component"], "count").selectExpr(
        "node", "lowest AS component"
    )


def with_component(
    df: DataFrame, node_column: str, labels: DataFrame, output_column: str = "component"
) -> DataFrame:
    """Add the component id to rows with distinct node ids. Unlabelled nodes default to their own id."""
    labelled = df.join(labels.toDF(node_column, output_column), node_column, "left")
    return labelled.withColumn(output_column, coalesce(output_column, node_column))


def _build_simple_graph(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least(*edges.columns).alias("low"), greatest(*edges.columns).alias("high")
    )
    return canonical_edges.where(col("low") != col("high")).distinct()


def _choose_merges(graph: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_column: str) -> Column:
        return xxhash64(lit(seed), node_column)

    min_hash_node = when(hash_node("low") <= hash_node("high"), col("low")).otherwise(
        col("high")
    )
    return (
        graph.select(
            explode(array("low", "high")).alias("node"), min_hash_node.alias("winner")
        )
        .groupBy("node")
        .agg(
            min_by("winner", hash_node("winner")).alias("merged_into"),
            count("*").alias("degree"),
        )
    )


def _contract_graph(
    graph: Checkpoint, merge_mapping: Checkpoint, scratch: ScratchSpace
) -> Checkpoint:
    """Replace both endpoints of each edge with their merge targets, and discard the old graph's checkpoint."""

    def remap_and_swap_endpoints(edges: Checkpoint) -> DataFrame:
        return look_up(
            edges.rows.toDF("node", "other"), merge_mapping, ["node"], "degree"
        ).select("other", "merged_into")

    partially_remapped = scratch.keep(remap_and_swap_endpoints(graph))
    contracted = scratch.keep(
        _build_simple_graph(remap_and_swap_endpoints(partially_remapped))
    )
    scratch.discard(graph)
    scratch.discard(partially_remapped)
    return contracted


def compute_component_labels(edges: np.ndarray, node_count: int) -> np.ndarray:
    """Return the lowest reachable node for each node, given an in-memory 2 x E edge array.

    Uses union-find: link each tree to its lowest neighbouring tree and compress paths until no edge joins two trees.
    """
    parent = np.arange(node_count)
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return parent


def _label_components_locally(edges: pd.DataFrame) -> pd.DataFrame:
    node_indices, nodes = pd.factorize(
        pd.concat([edges["low"], edges["high"]]), sort=True
    )
    return pd.DataFrame(
        {
            "node": nodes,
            "component": nodes[
                compute_component_labels(node_indices.reshape(2, -1), len(nodes))
            ],
        }
    )
