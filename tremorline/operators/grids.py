"""Event aggregation on a regular longitude/latitude grid, independent of country borders."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    min_by,
    size,
)

from tremorline.functions.aggregates import most_frequent, sum_columns
from tremorline.functions.geometry import grid_cell_index
from tremorline.functions.times import age_in_days, timestamp_literal
from tremorline.operators.cleaning import extract_conflict_events, deduplicate_events
from tremorline.operators.components import connected_components, with_component
from tremorline.operators.summaries import mean_tone, tone_aggregates
from tremorline.scratch import ScratchSpace

# Cell size in degrees per zoom level. Each size is a multiple of the finest.
ZOOM_LEVELS = {1: 8.0, 2: 2.0, 3: 0.5}
FINEST_CELL_SIZE = min(ZOOM_LEVELS.values())

# Must exceed the finest grid's row count, so that x * _CELLS_PER_COLUMN + y orders cells by x, then y.
_CELLS_PER_COLUMN = 1024


def has_valid_coordinates() -> Column:
    """Return whether `lon` and `lat` are within their valid ranges."""
    return col("lon").between(-180, 180) & col("lat").between(-90, 90)


def with_cell(points: DataFrame, cell_size: float) -> DataFrame:
    """Add the grid cell indices `cell_x` and `cell_y`."""
    return points.selectExpr(
        "*",
        f"{grid_cell_index('lon', cell_size)} AS cell_x",
        f"{grid_cell_index('lat', cell_size)} AS cell_y",
    )


def assign_events_to_grid(records: DataFrame, *columns: str) -> DataFrame:
    """Return the finest grid cell and `columns` for each conflict event's first record with valid coordinates."""
    events = extract_conflict_events(records, optional=columns).filter(
        has_valid_coordinates()
    )
    return deduplicate_events(
        with_cell(events, FINEST_CELL_SIZE), "cell_x", "cell_y", *columns
    )


def build_cell_adjacency(
    cells: DataFrame, node_column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Build edges connecting the node ids of cells that share a side or corner, grouped by `within`.

    Two cells are adjacent if and only if they share a corner, and at most four cells share any corner.
    """
    corners = [
        expr(f"struct(cell_x + {dx} AS x, cell_y + {dy} AS y)")
        for dx in (0, 1)
        for dy in (0, 1)
    ]
    return (
        cells.select(*within, node_column, inline(array(*corners)))
        .groupBy(*within, "x", "y")
        .agg(collect_list(node_column).alias("nodes"))
        .filter(size("nodes") > 1)
        .select(array_min("nodes").alias("lowest"), explode("nodes").alias("other"))
    )


def build_heat_map(events: DataFrame) -> DataFrame:
    """Compute the event count, mean tone and most frequent root code per cell at each zoom level.

    Args:
        events: Output of `assign_events_to_grid`, including `root_code` and `avg_tone`.
    """

    def build_cell_struct(zoom_level: int, cell_size: float) -> Column:
        x, y = (
            grid_cell_index(axis, cell_size / FINEST_CELL_SIZE)
            for axis in ("cell_x", "cell_y")
        )
        return expr(f"struct({zoom_level} AS zoom_level, {x} AS cell_x, {y} AS cell_y)")

    cell_key = ("zoom_level", "cell_x", "cell_y")
    metric_columns = ("event_count", "tone_sum", "tone_count")
    return (
        events.groupBy("cell_x", "cell_y", "root_code")
        .agg(*tone_aggregates())
        .select(
            inline(
                array(*(build_cell_struct(*level) for level in ZOOM_LEVELS.items()))
            ),
            "root_code",
            *metric_columns,
        )
        .groupBy(*cell_key, "root_code")
        .agg(*sum_columns(*metric_columns))
        .groupBy(*cell_key)
        .agg(
            *sum_columns("event_count"),
            mean_tone().alias("avg_tone"),
            most_frequent("root_code", "event_count").alias("top_root_code"),
        )
    )


def find_hotspots(events: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Cluster adjacent cells with at least the mean event count, given `assign_events_to_grid` output.

    Each cluster is identified by its lowest (x, y) cell. The grid has about 260,000 cells, which bounds
    the data size after the first aggregation.
    """
    cell_counts = scratch.keep(
        events.groupBy("cell_x", "cell_y").agg(count("*").alias("event_count")),
        events=F.sum("event_count"),
    )
    dense_cells = cell_counts.rows.filter(
        col("event_count") * cell_counts.row_count >= lit(cell_counts.metrics["events"])
    )
    dense_cells = dense_cells.withColumn(
        "cell", col("cell_x") * _CELLS_PER_COLUMN + col("cell_y")
    )
    cluster_labels = connected_components(
        build_cell_adjacency(dense_cells, "cell"), scratch
    )
    cluster_window = Window.partitionBy("component")
    return with_component(dense_cells, "cell", cluster_labels).select(
        "cell_x",
        "cell_y",
        "event_count",
        min_by("cell_x", "cell").over(cluster_window).alias("cluster_x"),
        min_by("cell_y", "cell").over(cluster_window).alias("cluster_y"),
        count("*").over(cluster_window).alias("cluster_cells"),
        F.sum("event_count").over(cluster_window).alias("cluster_events"),
    )


def compute_cell_surge_scores(
    events: DataFrame,
    clock: datetime,
    cell_size: float = ZOOM_LEVELS[2],
    recent_days: int = 7,
    baseline_days: int = 90,
    threshold: float = 3.0,
) -> DataFrame:
    """Score each cell's share of recent events against its share during the baseline period.

    Comparing shares controls for growth in overall feed volume. `surge_score` is the binomial z-score of
    the cell's recent event count, given the fraction of events that are recent across all cells. Cells
    with no recent events are omitted.

    Args:
        events: Output of `assign_events_to_grid`, including `event_ts`.
    """
    cell_columns = [
        expr(f"{grid_cell_index(axis, cell_size / FINEST_CELL_SIZE)} AS {axis}")
        for axis in ("cell_x", "cell_y")
    ]
    # The unpartitioned window is safe: one row per grid cell.
    recent_share_sql = (
        "sum(recent_events) OVER () / sum(recent_events + baseline_events) OVER ()"
    )
    score_sql = "try_divide(recent_events - expected_events, sqrt(expected_events * (1 - share)))"
    return (
        events.select(
            *cell_columns,
            age_in_days("event_ts", timestamp_literal(clock)).alias("age_days"),
        )
        .filter(f"age_days >= 0 AND age_days < {recent_days + baseline_days}")
        .groupBy("cell_x", "cell_y")
        .agg(
            expr(f"count_if(age_days < {recent_days}) AS recent_events"),
            expr(f"count_if(age_days >= {recent_days}) AS baseline_events"),
        )
        .selectExpr("*", f"{recent_share_sql} AS share")
        .selectExpr("*", "share * (recent_events + baseline_events) AS expected_events")
        .selectExpr("*", f"{score_sql} AS surge_score")
        .selectExpr(
            "*", f"coalesce(surge_score >= {threshold!r}, false) AS is_emerging"
        )
        .filter("recent_events > 0")
        .drop("share")
    )
