"""Regional crises: neighbouring countries that are escalated on the same day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    size,
    sort_array,
)

from tremorline.operators.anomalies import (
    Z_SCORE_THRESHOLD,
    is_escalated,
    compute_score_history,
)
from tremorline.operators.components import connected_components, with_component
from tremorline.scratch import ScratchSpace


def find_escalated_regions(
    events: DataFrame,
    boundaries: DataFrame,
    scratch: ScratchSpace,
    threshold: float = Z_SCORE_THRESHOLD,
) -> DataFrame:
    """Assign each escalated country and day to a region, which is a connected component of escalated neighbours.

    Countries are neighbours if their boundaries share a vertex. `region_code` is the region's lowest country code.
    """
    escalated_df = scratch.keep(
        compute_score_history(events)
        .filter(is_escalated(threshold))
        .select(
            "event_date",
            "country_code",
            "z_score",
            concat_ws(" ", "event_date", "country_code").alias("node"),
        )
    ).rows
    # Linking each country at a shared vertex to the minimum node connects them without generating all pairs.
    min_node = F.min("node").over(Window.partitionBy("event_date", "meeting"))
    edges = escalated_df.join(
        _find_countries_sharing_vertices(boundaries), "country_code"
    ).select("node", min_node.alias("lowest"))
    region_window = Window.partitionBy("component")
    return with_component(
        escalated_df, "node", connected_components(edges, scratch)
    ).select(
        "event_date",
        "country_code",
        "z_score",
        F.min("country_code").over(region_window).alias("region_code"),
        count("*").over(region_window).cast("int").alias("region_size"),
    )


def _find_countries_sharing_vertices(boundaries: DataFrame) -> DataFrame:
    """Return each distinct set of countries that share a vertex (`meeting`), with one row per member `country_code`."""
    return (
        boundaries.select(
            "country_code", explode(flatten(flatten("polygons"))).alias("position")
        )
        .groupBy(get("position", 0), get("position", 1))
        .agg(sort_array(collect_set("country_code")).alias("meeting"))
        .filter(size("meeting") > 1)
        .select("meeting", explode("meeting").alias("country_code"))
        .distinct()
    )
