"""Story clustering: groups events that share an article, directly or transitively.

Each URL is replaced by a surrogate key, its minimum event id (`lead`), which keeps long strings out of later
shuffles. Each event is assigned the minimum `lead` among its URLs (`home`). Only an event with several URLs can
connect two `lead` keys, so the iterative connected components step runs on a small part of the input.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tremorline.functions.aggregates import sum_columns
from tremorline.functions.urls import extract_host
from tremorline.operators.components import connected_components, with_component
from tremorline.operators.joins import look_up
from tremorline.scratch import Checkpoint, ScratchSpace


def cluster_stories(mentions: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each event's `story_id` (the story's minimum event id) with the story's event and URL counts.

    Args:
        mentions: Rows of `event_id` and `source_url`, which may contain duplicates. A URL without a host links no events.
    """
    mentions = mentions.select("event_id", "source_url")
    articles = scratch.keep(
        mentions.filter(extract_host("source_url") != "")
        .groupBy("source_url")
        .agg(expr("min(event_id) AS lead"), expr("count(*) AS mentions"))
    )
    links = scratch.keep(
        look_up(mentions, articles, ["source_url"], "mentions").select(
            "event_id", "lead"
        )
    ).rows
    assignments = scratch.keep(
        links.groupBy("event_id").agg(
            expr("min(lead) AS home"), expr("count(*) AS mentions")
        ),
        repeated=expr("count_if(mentions > 1)"),
    )
    labels = connected_components(_build_bridge_edges(links, assignments), scratch)
    story_lookup = _assign_leads_to_stories(
        assignments.rows, articles.rows, labels, scratch
    )
    return look_up(assignments.rows, story_lookup, ["home"], "events").select(
        "event_id", "story_id", "story_events", "story_urls"
    )


def _build_bridge_edges(links: DataFrame, assignments: Checkpoint) -> DataFrame:
    """For each event with multiple mentions, build an edge from its `home` to each of its `lead` keys."""
    repeated_events = replace(
        assignments,
        rows=assignments.rows.filter("mentions > 1"),
        row_count=assignments.metrics["repeated"],
    )
    return look_up(links, repeated_events, ["event_id"], "mentions").select(
        "home", "lead"
    )


def _assign_leads_to_stories(
    assignments: DataFrame,
    articles: DataFrame,
    labels: DataFrame,
    scratch: ScratchSpace,
) -> Checkpoint:
    """Build a lookup from each `lead` (as `home`) to its count of assigned `events`, its story and the story's size."""
    partial_counts = assignments.selectExpr("home", "1 AS events", "0 AS urls").union(
        articles.selectExpr("lead", "0", "1")
    )
    node_counts = partial_counts.groupBy("home").agg(*sum_columns("events", "urls"))
    nodes = scratch.keep(with_component(node_counts, "home", labels, "story_id")).rows
    story_sizes = nodes.groupBy("story_id").agg(
        expr("sum(events) AS story_events"), expr("sum(urls) AS story_urls")
    )
    return scratch.keep(
        look_up(nodes, scratch.keep(story_sizes), ["story_id"], "story_urls")
    )
