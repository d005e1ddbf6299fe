"""The actor interaction graph derived from conflict events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least

from tremorline.functions.times import truncate_to_month
from tremorline.operators.cleaning import (
    deduplicate_events,
    parse_records,
    filter_by_root_codes,
)
from tremorline.operators.pagerank import pagerank
from tremorline.scratch import ScratchSpace
from tremorline.settings import SEVERE_VIOLENCE_CODES

ACTOR_NAME_FIELDS = ("actor1_name", "actor2_name")

_ACTOR_COUNTRY_FIELDS = ("actor1_country_code", "actor2_country_code")


def _extract_conflict_actions(
    records: DataFrame, parsed_columns: Sequence[str], raw_columns: Sequence[str]
) -> DataFrame:
    """Return the given columns from each conflict event's first record. Coordinates are not required."""
    parsed = parse_records(
        filter_by_root_codes(records), ["event_id", *parsed_columns], carry=raw_columns
    )
    return deduplicate_events(
        parsed.filter("event_id IS NOT NULL"), *parsed_columns, *raw_columns
    )


def build_actor_edges(records: DataFrame) -> DataFrame:
    """Build a `source` to `target` edge for each conflict event whose first record names two different actors."""
    edges = (
        _extract_conflict_actions(records, (), ACTOR_NAME_FIELDS)
        .select(*ACTOR_NAME_FIELDS)
        .toDF("source", "target")
    )
    return edges.filter("source != target")


def compute_actor_centrality(records: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Compute outgoing and incoming action counts and PageRank (`centrality`) for each actor in the graph."""
    return pagerank(build_actor_edges(records), scratch).toDF(
        "actor_name", "actions_made", "actions_received", "centrality"
    )


def aggregate_cross_border_actions(records: DataFrame) -> DataFrame:
    """Aggregate cross-border conflict actions by month, source country and target country.

    Countries come from the feed's actor country codes, not the event location. `returned_events` counts
    the same month's actions in the reverse direction, which distinguishes mutual from one-sided conflict.
    """
    actions = _extract_conflict_actions(
        records, ["event_ts", "root_code", "goldstein"], _ACTOR_COUNTRY_FIELDS
    )
    pair_columns = ("source_country", "target_country")
    undirected_pair_window = Window.partitionBy(
        "month_start", least(*pair_columns), greatest(*pair_columns)
    )
    return (
        actions.withColumnsRenamed(dict(zip(_ACTOR_COUNTRY_FIELDS, pair_columns)))
        .filter("source_country != target_country AND event_ts IS NOT NULL")
        .groupBy(truncate_to_month("event_ts").alias("month_start"), *pair_columns)
        .agg(
            expr("count(*) AS event_count"),
            expr(
                f"count_if(root_code >= {SEVERE_VIOLENCE_CODES.lowest}) AS severe_events"
            ),
            expr("avg(goldstein) AS avg_goldstein"),
        )
        .withColumn(
            "returned_events",
            F.sum("event_count").over(undirected_pair_window) - col("event_count"),
        )
    )
