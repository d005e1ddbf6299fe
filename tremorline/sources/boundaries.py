"""Read and parse country boundaries from GeoJSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tremorline.errors import EmptyInputError
from tremorline.functions.geometry import upward_edge
from tremorline.schemas import COUNTRY_CODE_PATTERN

NO_VALID_SHAPE_MESSAGE = "the boundaries hold no polygon with a two-letter country code"

_FEATURE_COLLECTION_SCHEMA = """
    features array<struct<id: string, properties: struct<COUNTRY: string, ISO: string>, geometry: string>>
"""
# Nesting order: polygons > rings > positions > [longitude, latitude].
_POLYGONS_SCHEMA = "array<array<array<array<double>>>>"


def read_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Read a FeatureCollection file, or a folder of them, into a DataFrame matching `COUNTRY_SHAPES_SCHEMA`.

    Features without a numeric id are assigned a hash of their file name and position.
    """
    collections = spark.read.schema(_FEATURE_COLLECTION_SCHEMA).json(
        path, multiLine=True, mode="FAILFAST"
    )
    return collections.selectExpr(
        "_metadata.file_name", "posexplode(features) AS (feature_no, feature)"
    ).selectExpr(
        "coalesce(try_cast(feature.id AS bigint), xxhash64(file_name, feature_no)) AS feature_id",
        "feature.properties.COUNTRY AS country_name",
        "feature.properties.ISO AS iso",
        "feature.geometry AS geometry_json",
    )


def parse_valid_boundaries(shapes: DataFrame) -> DataFrame:
    """Parse the Polygon and MultiPolygon features that have a two-letter uppercase country code.

    Returns `feature_id`, `country_code`, `country_name` and `polygons`. A polygon's first ring is its
    exterior ring and the others are holes.
    """
    polygons_sql = f"from_json(if(kind = 'Polygon', '[' || coordinates || ']', coordinates), '{_POLYGONS_SCHEMA}')"
    return (
        shapes.filter(col("iso").rlike(COUNTRY_CODE_PATTERN))
        .selectExpr(
            "*",
            "json_tuple(geometry_json, 'type', 'coordinates') AS (kind, coordinates)",
        )
        .filter("kind IN ('Polygon', 'MultiPolygon') AND coordinates IS NOT NULL")
        .selectExpr(
            "feature_id",
            "iso AS country_code",
            "country_name",
            f"{polygons_sql} AS polygons",
        )
    )


def require_boundaries(boundaries: DataFrame) -> DataFrame:
    """Return `boundaries` unchanged, or raise `EmptyInputError` if it is empty."""
    if boundaries.isEmpty():
        raise EmptyInputError(NO_VALID_SHAPE_MESSAGE)
    return boundaries


def describe_boundaries(boundaries: DataFrame) -> DataFrame:
    """Compute the polygon, hole and vertex counts and the bounding box of each feature."""
    positions_sql = "flatten(flatten(polygons))"
    lons_sql, lats_sql = (
        f"transform({positions_sql}, position -> get(position, {axis}))"
        for axis in (0, 1)
    )
    return boundaries.selectExpr(
        "feature_id",
        "country_code",
        "country_name",
        "size(polygons) AS polygon_count",
        "aggregate(polygons, 0, (holes, rings) -> holes + greatest(size(rings) - 1, 0)) AS hole_count",
        f"size({positions_sql}) AS vertex_count",
        f"array_min({lons_sql}) AS min_lon",
        f"array_min({lats_sql}) AS min_lat",
        f"array_max({lons_sql}) AS max_lon",
        f"array_max({lats_sql}) AS max_lat",
    )


def extract_ring_edges(boundaries: DataFrame) -> DataFrame:
    """Explode rings into one row per `edge`, with its `feature_id`, `country_code` and `polygon_no`."""
    polygon_columns = ("feature_id", "country_code", "polygon_no")
    edge_sql = upward_edge(
        "get(here, 0)", "get(here, 1)", "get(there, 0)", "get(there, 1)"
    )
    return (
        boundaries.selectExpr(
            "feature_id", "country_code", "posexplode(polygons) AS (polygon_no, rings)"
        )
        .selectExpr(*polygon_columns, "explode(rings) AS ring")
        .selectExpr(
            *polygon_columns,
            "inline(arrays_zip(ring, slice(ring, 2, size(ring)))) AS (here, there)",
        )
        .filter("there IS NOT NULL")
        .selectExpr(*polygon_columns, f"{edge_sql} AS edge")
    )
