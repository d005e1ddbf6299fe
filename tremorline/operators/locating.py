"""Spatial indexes that assign points to countries using equi-joins.

Spark has no spatial predicate. Each index converts the boundaries into a table keyed by grid cell,
so a point is tested against only a few candidate edges and all the work stays in the JVM.

Index size is measured at build time. A small index is broadcast, so the points are never shuffled and
skewed locations add no cost. A large index uses a shuffle join with salted cell keys, and adaptive
query execution splits any partitions that remain skewed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, pmod

from tremorline.functions.geometry import (
    grid_cell_index,
    cells_between,
    distance_to_edge,
    count_ray_crossings,
    upward_edge,
)
from tremorline.operators.joins import look_up
from tremorline.operators.ordering import spread
from tremorline.scratch import Checkpointer, ScratchSpace
from tremorline.sources.boundaries import extract_ring_edges

CELL_DEGREES = 1.0
# Combined limit on cells and edges, at roughly 60 bytes each.
MAX_BROADCAST_ENTRIES = 3_000_000
# Distances that differ by less than this many degrees are treated as equal.
DISTANCE_TOLERANCE = 1e-9

_CELL = ("cell_x", "cell_y")
_CELL_COPIES = 16
_POLYGON_ROW = ("cell_y", "country_code", "feature_id", "polygon_no")
_ALONG_ROW = f"PARTITION BY {', '.join(_POLYGON_ROW)}"


class _CellTable:
    """Lookup table keyed by grid cell, broadcast if it is small enough."""

    def __init__(self, rows: DataFrame, entries_per_row: str, scratch: Checkpointer):
        checkpoint = scratch.keep(rows, entries=expr(f"sum({entries_per_row})"))
        self.is_empty = checkpoint.row_count == 0
        self._rows = checkpoint.rows
        self._is_small = (
            self.is_empty or checkpoint.metrics["entries"] <= MAX_BROADCAST_ENTRIES
        )

    def _look_up(self, points: DataFrame, cell_x: str, cell_y: str) -> DataFrame:
        keyed_points = points.selectExpr(
            "*", f"{cell_x} AS cell_x", f"{cell_y} AS cell_y"
        )
        if self._is_small:
            return keyed_points.join(broadcast(self._rows), list(_CELL), "left")
        salted_points = keyed_points.withColumn(
            "cell_copy", pmod(F.hash(*points.columns), lit(_CELL_COPIES))
        )
        replicated_cells = self._rows.selectExpr(
            "*", f"explode(sequence(0, {_CELL_COPIES - 1})) AS cell_copy"
        )
        return salted_points.join(
            replicated_cells.hint("merge"), [*_CELL, "cell_copy"], "left"
        )


def _index_edges_by_cell(boundaries: DataFrame, size: float) -> DataFrame:
    """Explode each edge into one row per grid cell that its bounding box intersects."""
    return extract_ring_edges(boundaries).selectExpr(
        "*",
        f"explode({cells_between('edge.x1', 'edge.x2', size)}) AS cell_x",
        f"explode({cells_between('edge.y1', 'edge.y2', size)}) AS cell_y",
    )


class CountryIndex(_CellTable):
    """Exact point-in-polygon index for finding the shapes that strictly contain a point (`lon`, `lat`).

    Uses ray casting: a point is inside a polygon if an eastward ray crosses its rings an odd number of
    times. Crossings beyond the point's own cell are precomputed, so interior cells store no edges and
    border cells store only their own. The result does not depend on `cell_size`; smaller cells suit
    more detailed boundaries.
    """

    _CONTAINING = f"filter(polygons, p -> (p.east_crossings + {count_ray_crossings('lon', 'lat', 'p.edges')}) % 2 = 1)"

    def __init__(
        self,
        boundaries: DataFrame,
        scratch: Checkpointer,
        cell_size: float = CELL_DEGREES,
    ):
        self._size = cell_size
        cells = self._fill_inland(self._border_cells(boundaries))
        super().__init__(
            cells, "size(polygons) + size(flatten(polygons.edges))", scratch
        )

    def assign(self, points: DataFrame) -> DataFrame:
        """Add `country_code`: the lowest code among the shapes that contain the point, or null."""
        country_code_expr = f"explode_outer(slice({self._CONTAINING}.country_code, 1, 1)) AS country_code"
        return self._cells_of(points).selectExpr(*points.columns, country_code_expr)

    def locate(self, points: DataFrame) -> DataFrame:
        """Add `country_code` as in `assign`, dropping points outside all shapes."""
        return self.assign(points).filter("country_code IS NOT NULL")

    def containing_shapes(self, points: DataFrame) -> DataFrame:
        """Return one row per point and containing shape, with `feature_id` and `country_code`."""
        shape_struct = (
            "named_struct('feature_id', p.feature_id, 'country_code', p.country_code)"
        )
        shapes_expr = f"inline(array_distinct(transform({self._CONTAINING}, p -> {shape_struct})))"
        return self._cells_of(points).selectExpr(*points.columns, shapes_expr)

    def _cells_of(self, points: DataFrame) -> DataFrame:
        return self._look_up(
            points,
            grid_cell_index("lon", self._size),
            grid_cell_index("lat", self._size),
        )

    def _border_cells(self, boundaries: DataFrame) -> DataFrame:
        """For each polygon and border cell, return the `edges` to test and the `top_crossings` starting there.

        East of a cell, a ray at any latitude has the same crossing parity as the top boundary of the grid
        row, except for ring segments that end at one of the cell's own edges. To correct the parity, a
        vertical closing edge is added from each such endpoint to below the row.
        """
        size = self._size

        def build_closing_edge(x: str, y: str) -> str:
            ends_east_of_cell = f"{grid_cell_index(y, size)} = cell_y AND {grid_cell_index(x, size)} > cell_x"
            return f"if({ends_east_of_cell}, array({upward_edge(x, f'{y} - 2 * {size!r}', x, y)}), array())"

        edges = f"array(edge) || {build_closing_edge('edge.x1', 'edge.y1')} || {build_closing_edge('edge.x2', 'edge.y2')}"
        crosses_top = f"{grid_cell_index('edge.y2', size)} > cell_y AND {grid_cell_index('least(edge.x1, edge.x2)', size)} = cell_x"
        return (
            spread(_index_edges_by_cell(boundaries, size), "cell_y")
            .selectExpr(
                *_POLYGON_ROW,
                "cell_x AS border",
                f"{edges} AS edges",
                f"{crosses_top} AS crosses_top",
            )
            .groupBy(*_POLYGON_ROW, "border")
            .agg(
                expr("flatten(collect_list(edges)) AS edges"),
                expr("count_if(crosses_top) AS top_crossings"),
            )
        )

    @staticmethod
    def _fill_inland(border_cells: DataFrame) -> DataFrame:
        """Add the interior cells between borders and collect each cell's `polygons`, sorted by country code."""
        east_to_west_window = f"({_ALONG_ROW} ORDER BY border DESC)"
        polygon_struct = "struct(country_code, feature_id, east_crossings, if(cell_x = border, edges, array()) AS edges)"
        return (
            border_cells.selectExpr(
                "*",
                f"sum(top_crossings) OVER {east_to_west_window} - top_crossings AS east_crossings",
                f"lag(border) OVER {east_to_west_window} AS next_border",
            )
            .selectExpr(
                "*",
                "explode(sequence(border, if(east_crossings % 2 = 1, next_border - 1, border))) AS cell_x",
            )
            .groupBy(*_CELL)
            .agg(expr(f"sort_array(collect_list({polygon_struct})) AS polygons"))
        )


class ApproximateCountryIndex(_CellTable):
    """Faster, approximate index that can misassign only points within `tolerance` degrees of a border or coast.

    Each point is snapped to the nearest horizontal scanline, on which each country's longitude intervals
    are precomputed. No edges are stored, so the index size does not grow with the resolution of the
    boundaries.
    """

    _TILE_DEGREES = 16.0

    def __init__(
        self, boundaries: DataFrame, scratch: ScratchSpace, tolerance: float = 0.1
    ):
        # Snapping moves a point by at most half the spacing, which leaves a margin for rounding error.
        self._spacing = 1.875 * tolerance
        super().__init__(self._stretches(boundaries), "size(stretches)", scratch)

    def assign(self, points: DataFrame) -> DataFrame:
        """Add `country_code`, which is null for points outside all shapes."""
        nearest_scanline = grid_cell_index(
            f"lat + {self._spacing / 2!r}", self._spacing
        )
        country_code_expr = "get(filter(stretches, s -> s.west <= lon AND lon <= s.east), 0).country_code AS country_code"
        points_with_tiles = self._look_up(
            points, grid_cell_index("lon", self._TILE_DEGREES), nearest_scanline
        )
        return points_with_tiles.selectExpr(*points.columns, country_code_expr)

    def _stretches(self, boundaries: DataFrame) -> DataFrame:
        start_row = grid_cell_index("edge.y1", self._spacing)
        end_row = grid_cell_index("edge.y2", self._spacing)
        edge_fraction = f"least(greatest((cell_y * {self._spacing!r} - edge.y1) / (edge.y2 - edge.y1), 0), 1)"
        window = f"({_ALONG_ROW} ORDER BY west)"
        return (
            extract_ring_edges(boundaries)
            .filter(f"{start_row} < {end_row}")
            .selectExpr("*", f"explode(sequence({start_row} + 1, {end_row})) AS cell_y")
            .selectExpr(
                *_POLYGON_ROW,
                f"edge.x1 + {edge_fraction} * (edge.x2 - edge.x1) AS west",
            )
            .transform(spread, "cell_y")
            .selectExpr(
                "*",
                f"lead(west) OVER {window} AS east",
                f"row_number() OVER {window} % 2 = 1 AS enters",
            )
            .filter("enters")
            .selectExpr(
                "*",
                f"explode({cells_between('west', 'east', self._TILE_DEGREES)}) AS cell_x",
            )
            .groupBy(*_CELL)
            .agg(
                expr(
                    "sort_array(collect_list(struct(country_code, west, east))) AS stretches"
                )
            )
        )


class BorderIndex(_CellTable):
    """Index for finding the country whose boundary is nearest to a point, within `max_distance` degrees."""

    def __init__(
        self, boundaries: DataFrame, scratch: ScratchSpace, max_distance: float = 1.0
    ):
        self._reach, self._scratch = max_distance, scratch
        super().__init__(
            _index_edges_by_cell(boundaries, max_distance).select(
                *_CELL, "country_code", "edge"
            ),
            "1",
            scratch,
        )

    def nearest(self, points: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the nearest `country_code` and its `distance_deg` per key. `keys` must determine the point.

        Ties are broken by the lowest country code. Both columns are null if no shape is within the maximum
        distance. Points are deduplicated, so each distinct location is computed only once.
        """
        keyed_points = self._scratch.keep(
            points.select(*keys, "lon", "lat").distinct()
        ).rows
        nearest_countries = self._scratch.keep(
            self._solve(keyed_points.groupBy("lon", "lat").count())
        )
        return look_up(keyed_points, nearest_countries, ["lon", "lat"], "count").select(
            *keys, "country_code", "distance_deg"
        )

    def _solve(self, points: DataFrame) -> DataFrame:
        def explode_nearby_cells(axis: str) -> str:
            radius = self._reach + 2 * DISTANCE_TOLERANCE
            return f"explode_outer({cells_between(f'{axis} - {radius!r}', f'{axis} + {radius!r}', self._reach)})"

        nearest_candidates = (
            f"filter(countries, c -> c.distance <= shortest + {DISTANCE_TOLERANCE})"
        )
        return (
            # Repartition by point before the join fans out, so the aggregations need no further shuffle.
            self._look_up(
                spread(points, "lon", "lat"),
                explode_nearby_cells("lon"),
                explode_nearby_cells("lat"),
            )
            .groupBy(*points.columns, "country_code")
            .agg(expr(f"min({distance_to_edge('lon', 'lat', 'edge')}) AS distance"))
            .groupBy(*points.columns)
            .agg(
                expr(
                    f"min(distance) FILTER (WHERE distance <= {self._reach!r}) AS shortest"
                ),
                expr("collect_list(struct(country_code, distance)) AS countries"),
            )
            .selectExpr(
                *points.columns,
                f"array_min({nearest_candidates}.country_code) AS country_code",
                f"if(shortest < {DISTANCE_TOLERANCE}, 0, shortest) AS distance_deg",
            )
        )
