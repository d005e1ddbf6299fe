"""SQL expressions for planar geometry on longitude (x) and latitude (y), in degrees.

An edge is a struct (x1, y1, x2, y2), normalised so that y1 <= y2. Adjacent countries therefore use
identical arithmetic on a shared border, so floating-point rounding cannot place a point inside both.
"""


def grid_cell_index(degrees: str, cell_size: float) -> str:
    """Return the grid cell index along one axis, or null if the index overflows an int."""
    return f"try_cast(floor(({degrees}) / double({cell_size!r})) AS int)"


def cells_between(start: str, end: str, cell_size: float) -> str:
    """Return an array of the cell indices between two coordinates, inclusive, in either direction."""
    return f"sequence({grid_cell_index(start, cell_size)}, {grid_cell_index(end, cell_size)})"


def upward_edge(x1: str, y1: str, x2: str, y2: str) -> str:
    """Build an edge struct from two points, with the lower endpoint first."""
    format_edge = "named_struct('x1', {}, 'y1', {}, 'x2', {}, 'y2', {})".format
    return f"if({y1} <= {y2}, {format_edge(x1, y1, x2, y2)}, {format_edge(x2, y2, x1, y1)})"


def count_ray_crossings(x: str, y: str, edges: str) -> str:
    """Count the edges in an array crossed by a ray cast east from the point; null if the point is on an edge.

    This is the division-free crossing test of Hormann and Agathos, "The point in polygon problem for
    arbitrary polygons", Computational Geometry 20(3), 2001.
    """
    cross_product = f"(e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1)"
    return f"""aggregate({edges}, 0, (crossings, e) ->
        CASE WHEN {y} < e.y1 OR {y} > e.y2 THEN crossings
             WHEN {cross_product} = 0 AND {x} >= least(e.x1, e.x2) AND {x} <= greatest(e.x1, e.x2) THEN NULL
             WHEN {cross_product} > 0 AND {y} < e.y2 THEN crossings + 1
             ELSE crossings
        END)"""


def distance_to_edge(x: str, y: str, edge: str) -> str:
    """Return the shortest Euclidean distance from a point to an edge."""
    edge_dx = f"({edge}.x2 - {edge}.x1)"
    edge_dy = f"({edge}.y2 - {edge}.y1)"
    point_dx = f"({x} - {edge}.x1)"
    point_dy = f"({y} - {edge}.y1)"
    projection = f"try_divide({point_dx} * {edge_dx} + {point_dy} * {edge_dy}, {edge_dx} * {edge_dx} + {edge_dy} * {edge_dy})"
    clamped_projection = f"least(greatest({projection}, 0), 1)"
    return f"sqrt(pow({point_dx} - {clamped_projection} * {edge_dx}, 2) + pow({point_dy} - {clamped_projection} * {edge_dy}, 2))"
