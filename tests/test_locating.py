"""Tests for country boundaries, point-in-polygon joins and nearest-country lookups."""

import json
import math
import random
from itertools import pairwise

import pytest

from tests.builders import (
    TWO_COUNTRIES,
    make_boundaries_df,
    make_box,
    make_df,
    make_geometry,
    make_shapes_df,
)
from tests.expected import run_reference_sql, collect_rows, collect_sorted_tuples
from tremorline.errors import EmptyInputError
from tremorline.operators import locating
from tremorline.operators.locating import (
    BorderIndex,
    CountryIndex,
    ApproximateCountryIndex,
)
from tremorline.queries import definitions
from tremorline.queries.places import locate_events_approx
from tremorline.schemas import DOUBLE, schema
from tremorline.sources.boundaries import (
    describe_boundaries,
    read_geojson,
    require_boundaries,
)
from tremorline.sources.feed import write_geojson

MULTIPOLYGON_WITH_HOLE = make_geometry(
    [[(32, 0), (0, 16), (-32, 0), (0, -16)], make_box(-2, -2, 2, 2)],
    [make_box(28, 12, 34, 16)],
)


def make_points_df(spark, points):
    return make_df(
        spark, schema(lon=DOUBLE, lat=DOUBLE), ({"lon": x, "lat": y} for x, y in points)
    )


def generate_star_rings(seed):
    """Generate overlapping star-shaped rings, snapped to a quarter-degree grid so that doubles are exact."""
    rng, rings = random.Random(seed), {}
    for code in ("AA", "BB", "CC", "DD", "EE"):
        x, y = rng.randint(-24, 24), rng.randint(-24, 24)
        polar_coords = [
            (rng.uniform(6, 30), step * math.tau / 14) for step in range(14)
        ]
        rings[code] = [
            (round(x + r * math.cos(a)) / 4, round(y + r * math.sin(a)) / 4)
            for r, a in polar_coords
        ]
    return rings


def distance_to_ring(point, ring):
    def distance_to_edge(start, end):
        offset = complex(*point) - complex(*start)
        edge = complex(*end) - complex(*start)
        return (
            abs(offset - min(max((offset / edge).real, 0), 1) * edge)
            if edge
            else abs(offset)
        )

    return min(
        distance_to_edge(start, end) for start, end in pairwise([*ring, ring[0]])
    )


def is_inside_ring(point, ring):
    """Check containment using the winding number, as a reference independent of ray casting."""
    if distance_to_ring(point, ring) < 1e-12:
        return False
    vectors = [complex(*vertex) - complex(*point) for vertex in [*ring, ring[0]]]
    return (
        round(
            sum(math.atan2((b / a).imag, (b / a).real) for a, b in pairwise(vectors))
            / math.tau
        )
        % 2
        == 1
    )


def make_boundaries_from_rings(spark, rings):
    return make_boundaries_df(
        spark, *((code, make_geometry([ring])) for code, ring in rings.items())
    )


def test_valid_boundaries_require_polygon_and_two_letter_uppercase_code(spark):
    square = make_geometry([make_box(0, 0, 1, 1)])
    invalid_features = [
        (iso, square) for iso in ("-99", "usa", "aa", "AA ", "AA\n", None)
    ]
    invalid_features += [("BB", None), ("CC", {"type": "Point", "coordinates": [0, 0]})]
    summary_df = describe_boundaries(
        make_boundaries_df(spark, ("NA", MULTIPOLYGON_WITH_HOLE), *invalid_features)
    )
    assert collect_sorted_tuples(summary_df, *summary_df.columns) == [
        (1, "NA", None, 2, 1, 15, -32.0, -16.0, 34.0, 16.0)
    ]
    with pytest.raises(EmptyInputError):
        require_boundaries(make_boundaries_df(spark, *invalid_features))


def test_geojson_round_trip_preserves_shapes(spark, tmp_path):
    high_precision_geometry = make_geometry(
        [[(0.1 + 0.2, 1e-7), (179.99999999999997, -0.5), (1 / 3, 89)]]
    )
    shapes_df = make_shapes_df(
        spark,
        ("NA", high_precision_geometry),
        (None, MULTIPOLYGON_WITH_HOLE),
        ("BB", None),
    )
    write_geojson(shapes_df, str(tmp_path / "shapes"))
    actual = collect_sorted_tuples(
        read_geojson(spark, str(tmp_path / "shapes")),
        "feature_id",
        "iso",
        "geometry_json",
    )
    assert [
        (feature_id, iso, text and json.loads(text)) for feature_id, iso, text in actual
    ] == [
        (1, "NA", high_precision_geometry),
        (2, None, MULTIPOLYGON_WITH_HOLE),
        (3, "BB", None),
    ]


def test_containment_excludes_borders_and_holes(spark, scratch):
    inside = [(10, 1), (-10, 0), (-10, 2), (30, 14)]
    outside = [
        (0, 0),
        (2, 0),
        (16, 8),
        (32, 0),
        (20, 10),
        (370, 1),
        (1e300, -1e300),
        (None, 1),
    ]
    country_index = CountryIndex(
        make_boundaries_df(spark, ("AA", MULTIPOLYGON_WITH_HOLE)), scratch
    )
    assigned = collect_sorted_tuples(
        country_index.assign(make_points_df(spark, inside + outside)),
        "lon",
        "lat",
        "country_code",
    )
    assert {(x, y): code for x, y, code in assigned} == dict.fromkeys(
        inside, "AA"
    ) | dict.fromkeys(outside)


def test_overlapping_shapes_all_match_and_locate_picks_lowest_code(spark, scratch):
    nested_polygons = make_geometry([make_box(0, 0, 9, 9)], [make_box(1, 1, 8, 8)])
    features = [
        ("ZZ", nested_polygons),
        ("BB", make_geometry([make_box(2, 2, 6, 6)])),
        ("BB", make_geometry([make_box(3, 3, 7, 7)])),
    ]
    country_index = CountryIndex(make_boundaries_df(spark, *features), scratch)
    point_df = make_points_df(spark, [(4, 4)])
    assert collect_sorted_tuples(
        country_index.containing_shapes(point_df), "feature_id", "country_code"
    ) == [(1, "ZZ"), (2, "BB"), (3, "BB")]
    assert collect_sorted_tuples(country_index.locate(point_df), "country_code") == [
        ("BB",)
    ]


@pytest.mark.parametrize(
    ("cell_size", "broadcast"),
    [(1, True), (0.25, True), (0.7, True), (90, True), (2, False)],
)
def test_country_index_matches_brute_force(
    spark, scratch, monkeypatch, cell_size, broadcast
):
    if not broadcast:
        monkeypatch.setattr(locating, "MAX_BROADCAST_ENTRIES", 0)
    rings = generate_star_rings(seed=cell_size)
    points = [(x / 4, y / 4) for x in range(-56, 57) for y in range(-56, 57)]
    country_index = CountryIndex(
        make_boundaries_from_rings(spark, rings), scratch, cell_size
    )
    actual = collect_sorted_tuples(
        country_index.containing_shapes(make_points_df(spark, points)),
        "lon",
        "lat",
        "country_code",
    )
    assert actual == [
        (*point, code)
        for point in points
        for code, ring in rings.items()
        if is_inside_ring(point, ring)
    ]


def test_approximate_index_is_exact_except_near_borders(spark, scratch):
    rings = generate_star_rings(seed=1)
    rng = random.Random(2)
    points = [(rng.uniform(-14, 14), rng.uniform(-14, 14)) for _ in range(8000)] + [
        (1e300, 0)
    ]
    country_index = ApproximateCountryIndex(
        make_boundaries_from_rings(spark, rings), scratch
    )
    assigned = collect_sorted_tuples(
        country_index.assign(make_points_df(spark, points)),
        "lon",
        "lat",
        "country_code",
    )
    assert len(assigned) == len(points)
    for *point, code in assigned:
        containing_codes = {
            iso for iso, ring in rings.items() if is_inside_ring(point, ring)
        }
        nearby_codes = {
            iso for iso, ring in rings.items() if distance_to_ring(point, ring) <= 0.1
        }
        assert code in (
            {None, *containing_codes, *nearby_codes}
            if nearby_codes
            else {min(containing_codes, default=None)}
        )


def test_locate_events_approx_is_within_tolerance_on_sample_data(spark, samples):
    data_dir = str(samples / "sf0.01")
    exact_rows = run_reference_sql(
        data_dir,
        f"""WITH {definitions.build_located_cte()}
        SELECT DISTINCT file_name, line_no, lon, lat, country_code FROM typed LEFT JOIN placed USING (lon, lat)
        WHERE lon IS NOT NULL AND lat IS NOT NULL ORDER BY 1, 2""",
    )
    rings = run_reference_sql(
        data_dir,
        f"WITH {definitions.RINGS_CTE} SELECT iso, [xy[:2] FOR xy IN ring] AS ring FROM rings",
    )
    approx_df = locate_events_approx(spark, data_dir)
    for (*key, lon, lat, code), expected in zip(
        collect_sorted_tuples(approx_df, *approx_df.columns), exact_rows, strict=True
    ):
        assert [*key, lon, lat] == list(expected.values())[:4]
        if code != expected["country_code"]:
            candidate_rings = [
                row["ring"]
                for row in rings
                if row["iso"] in (code, expected["country_code"])
            ]
            assert (
                min(distance_to_ring((lon, lat), ring) for ring in candidate_rings)
                <= 0.1
            )


def test_nearest_country_matches_brute_force(spark, scratch):
    rings = generate_star_rings(seed=3)
    rng = random.Random(4)
    points_df = make_points_df(
        spark, [(rng.uniform(-16, 16), rng.uniform(-16, 16)) for _ in range(2000)]
    )
    border_index = BorderIndex(make_boundaries_from_rings(spark, rings), scratch)
    for row in collect_rows(
        border_index.nearest(
            points_df.selectExpr("*", "lon AS x", "lat AS y"), ["x", "y"]
        )
    ):
        distance, code = min(
            (distance_to_ring((row["x"], row["y"]), ring), code)
            for code, ring in rings.items()
        )
        expected = (code, pytest.approx(distance)) if distance <= 1 else (None, None)
        assert (row["country_code"], row["distance_deg"]) == expected


def test_nearest_country_on_border_and_at_max_distance(spark, scratch):
    points_df = make_points_df(
        spark, [(10, 5), (10, 5), (21, 5), (21.01, 5), (1e300, 5)]
    ).selectExpr("*", "lon AS x")
    nearest_df = BorderIndex(
        make_boundaries_df(spark, *TWO_COUNTRIES), scratch
    ).nearest(points_df, ["x"])
    assert collect_sorted_tuples(nearest_df, *nearest_df.columns) == [
        (10, "AA", 0),
        (21, "NA", 1),
        (21.01, None, None),
        (1e300, None, None),
    ]
