"""Cluster conflict events with different ids and articles into incidents, one per real-world occurrence.

Reports are linked if they share the same actors and reported date (their *signature*) and fall in the same or
adjacent cells of a fine grid. Matching uses the reported date rather than the publication date, so late coverage
is assigned to the right incident and events that recur daily stay separate.

Some reports are partial: they omit one actor or have only a country-level location. A group of partial reports
is merged into the largest matching group that is more specific. It merges into only one group, so a partial report
never links two incidents. A report with no actors or no usable location forms its own incident.

There are no pairwise comparisons. Reports with the same signature and cell are aggregated into a *site*, and
only sites are linked, so the cost per report stays constant even for an incident with millions of reports.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    lit,
    lower,
    nullif,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from tremorline.functions.times import to_calendar_date, parse_feed_time
from tremorline.operators.actors import ACTOR_NAME_FIELDS
from tremorline.operators.cleaning import extract_conflict_events, deduplicate_events
from tremorline.operators.components import connected_components, with_component
from tremorline.operators.grids import (
    has_valid_coordinates,
    build_cell_adjacency,
    with_cell,
)
from tremorline.operators.joins import look_up
from tremorline.scratch import ScratchSpace

# About 11 km, which covers the variation in coordinates reported for the same town.
INCIDENT_RADIUS = 0.1

# The feed's geo type for a country-level location.
_COUNTRY_GEO_TYPE = "1"
_GEO_FIELDS = ("action_geo_type", "action_geo_country_code")
_SITE_KEY = ("signature", "cell_x", "cell_y")


def cluster_incidents(
    records: DataFrame,
    scratch: ScratchSpace,
    radius: float = INCIDENT_RADIUS,
    same_action: bool = True,
) -> DataFrame:
    """Return one row per conflict event in the raw records, with its incident id and incident size.

    `incident_id` is the lowest event id in the incident. `incident_weight` sums to 1 per incident,
    so summing it counts incidents rather than reports.

    Args:
        radius: Grid cell size in degrees. Matching reports closer than this are always linked.
        same_action: Whether reports must also match on root code and actor roles, which outlets often disagree
            on. If False, an incident covers all interactions between two actors at one location on one day.
    """
    reports = scratch.keep(_build_report_signatures(records, radius, same_action)).rows
    sites = scratch.keep(_aggregate_sites(reports)).rows
    site_components = connected_components(
        build_cell_adjacency(sites, "site", within=["signature"]), scratch
    )
    grouped_sites = scratch.keep(
        with_component(sites, "site", site_components, "group")
    ).rows
    edges = grouped_sites.select("site", "group").union(
        _match_partial_groups(grouped_sites, scratch)
    )
    labelled_sites = with_component(
        sites, "site", connected_components(edges, scratch), "incident_id"
    )
    clustered = look_up(
        reports,
        scratch.keep(labelled_sites.select(*_SITE_KEY, "reports", "incident_id")),
        _SITE_KEY,
        "reports",
    )
    clustered = scratch.keep(
        clustered.select(
            "event_id", "incident_id", "incident_date", "root_code", "source_url"
        )
    ).rows
    incident_sizes = clustered.groupBy("incident_id").agg(
        expr("count(*) AS incident_events"),
        expr("count(DISTINCT source_url) AS incident_articles"),
    )
    return look_up(
        clustered, scratch.keep(incident_sizes), ["incident_id"], "incident_events"
    ).selectExpr(
        "event_id",
        "incident_id",
        "incident_date",
        "root_code",
        "incident_events",
        "incident_articles",
        "1 / incident_events AS incident_weight",
    )


def _normalise_actor_name(actor_col: str) -> Column:
    """Normalise case, whitespace and punctuation, and strip a leading "the" or trailing single letter. Null if empty."""
    cleaned_name = trim(regexp_replace(lower(actor_col), r"[^\p{L}\p{N}]+", " "))
    return nullif(regexp_replace(cleaned_name, r"^the | \p{L}$", ""), lit(""))


def _build_report_signatures(
    records: DataFrame, radius: float, same_action: bool
) -> DataFrame:
    """Return the first report per event id, with its grid cell and its signature of `occasion` and `actors`."""
    fields = ["sql_date", *ACTOR_NAME_FIELDS, *_GEO_FIELDS]
    events = extract_conflict_events(records, optional=["source_url"], carry=fields)
    reported_date = to_calendar_date(parse_feed_time(concat("sql_date", lit("000000"))))
    roles = ("by ", "on ") if same_action else ("", "")
    actor_names = array(
        *(
            concat(lit(role), _normalise_actor_name(actor))
            for role, actor in zip(roles, ACTOR_NAME_FIELDS)
        )
    )
    # The feed uses (0, 0) for records it could not geocode.
    is_geocoded = has_valid_coordinates() & expr("lon != 0 OR lat != 0")
    singleton_id = when(~is_geocoded | (size("actors") == 0), col("event_id"))
    reports = (
        deduplicate_events(
            events, "event_ts", "root_code", "lat", "lon", "source_url", *fields
        )
        .withColumn("actors", sort_array(array_compact(actor_names)))
        .withColumn(
            "incident_date", coalesce(reported_date, to_calendar_date("event_ts"))
        )
        .withColumn(
            "occasion",
            concat_ws("|", "incident_date", *["root_code"] * same_action, singleton_id),
        )
        .withColumn("signature", concat_ws("|", "occasion", "actors"))
    )
    reports_with_cells = with_cell(reports, radius).fillna({"cell_x": 0, "cell_y": 0})
    report_cols = (
        "event_id",
        "incident_date",
        "root_code",
        "source_url",
        "occasion",
        "actors",
    )
    return reports_with_cells.select(*report_cols, *_GEO_FIELDS, *_SITE_KEY)


def _aggregate_sites(reports: DataFrame) -> DataFrame:
    return reports.groupBy(*_SITE_KEY, "occasion", "actors").agg(
        expr("min(event_id) AS site"),
        expr("count(*) AS reports"),
        expr("min(action_geo_country_code) AS country"),
        expr(
            f"bool_or(action_geo_type IS DISTINCT FROM '{_COUNTRY_GEO_TYPE}') AS is_pinpointed"
        ),
    )


def _match_partial_groups(sites: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Match each partial `group` to a more specific `host` group, ranking candidates by specificity, then size.

    Each site emits a join key for every less specific description it matches. Only the best host per key is
    kept, and partial groups join on their own keys.
    """

    def cell_key(actors: Column, dx: int = 0, dy: int = 0) -> Column:
        return xxhash64("occasion", actors, col("cell_x") + dx, col("cell_y") + dy)

    def country_key(actors: Column) -> Column:
        return when(col("country").isNotNull(), xxhash64("occasion", actors, "country"))

    def single_actor_keys(actor: Column) -> Column:
        neighbour_keys = (
            cell_key(array(actor), dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)
        )
        return array(*neighbour_keys, country_key(array(actor)))

    specificity = F.max(2 * size("actors") + col("is_pinpointed").cast("int")).alias(
        "detail"
    )
    groups = scratch.keep(
        sites.groupBy("group").agg(specificity, F.sum("reports").alias("group_reports"))
    )
    sites = look_up(sites, groups, ["group"], "group_reports")
    actors = col("actors")
    has_precise_location = col("detail") % 2 == 1
    has_both_actors = size(actors) == 2

    candidate_keys = concat(
        array(when(has_precise_location, country_key(actors))),
        when(has_both_actors, flatten(transform(actors, single_actor_keys))).otherwise(
            array()
        ),
    )
    best_candidates = (
        sites.withColumn("description", explode(array_compact(candidate_keys)))
        .groupBy("description")
        .agg(F.max(struct("detail", "group_reports", "group")).alias("host"))
    )
    lookup_keys = array(
        when(~has_both_actors, cell_key(actors)),
        when(~has_precise_location, country_key(actors)),
    )
    return (
        sites.select(
            "group", "detail", explode(array_compact(lookup_keys)).alias("description")
        )
        .join(best_candidates, "description")
        .filter(col("host.detail") > col("detail"))
        .groupBy("group")
        .agg(F.max("host")["group"].alias("host"))
    )
