"""Builders for small test inputs. All events, outlets, actors and countries are synthetic."""

import io
import json
import zipfile
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tremorline import schemas
from tremorline.sources.boundaries import parse_valid_boundaries
from tremorline.sources.feed import Feed
from tremorline.sources.tables import TABLE_SCHEMAS, table_path

REFERENCE_TIME = datetime(2024, 1, 30, 12, tzinfo=UTC)

Ring = Sequence[tuple[float, float]]


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    ).coalesce(2)


def time_ago(days: float = 0, seconds: int = 0) -> datetime:
    return REFERENCE_TIME - timedelta(days=days, seconds=seconds)


def file_name(slot_no: int = 0, serial: int = 0) -> str:
    """Return the name of the feed file `slot_no` 15-minute intervals after `REFERENCE_TIME`."""
    return f"{REFERENCE_TIME + timedelta(minutes=15 * slot_no):%Y%m%d%H%M%S}.{serial:07d}.translation.export.CSV.zip"


def make_event(event_id: int, **overrides: object) -> dict:
    """Build a geolocated event that fits both the event log and pending events schemas."""
    return {
        "event_id": event_id,
        "event_ts": REFERENCE_TIME,
        "country_code": "AA",
        "root_code": 14,
        "avg_tone": -2.0,
        "goldstein": -5.0,
        "num_sources": 1,
        "num_articles": 1,
        "source_url": f"https://news.example/{event_id}",
        "file_name": file_name(),
        "line_no": event_id,
    } | overrides


def make_event_log_df(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    return make_df(spark, schemas.EVENT_LOG_SCHEMA, events)


def make_pending_events_df(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    return make_df(spark, schemas.PENDING_EVENTS_SCHEMA, events)


def make_daily_tone_log_df(
    spark: SparkSession, **tones_by_country: Sequence[float | None]
) -> DataFrame:
    """Build an event log with one event per country per day. Every series ends on the date of `REFERENCE_TIME`."""
    daily_tones = [
        (code, len(tones) - 1 - position, tone)
        for code, tones in tones_by_country.items()
        for position, tone in enumerate(tones)
    ]
    return make_event_log_df(
        spark,
        (
            make_event(n, country_code=code, event_ts=time_ago(days_ago), avg_tone=tone)
            for n, (code, days_ago, tone) in enumerate(daily_tones)
        ),
    )


def make_feed_record(event_id: int, **overrides: object) -> dict:
    """Build a raw feed record for a conflict event at (5, 5)."""
    return {
        "file_name": file_name(),
        "line_no": event_id,
        "global_event_id": str(event_id),
        "event_root_code": "14",
        "goldstein_scale": "-5",
        "num_sources": "1",
        "num_articles": "1",
        "avg_tone": "-2",
        "action_geo_lat": "5",
        "action_geo_long": "5",
        "date_added": f"{REFERENCE_TIME:%Y%m%d%H%M%S}",
        "source_url": f"https://news.example/{event_id}",
    } | overrides


def make_feed_records_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return make_df(spark, schemas.FEED_ROWS_SCHEMA, records)


def make_zip(*members: str | bytes, compression: int = zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for index, member in enumerate(members):
            archive.writestr(f"member-{index}.CSV", member)
    return buffer.getvalue()


def make_feed_archive(*records: dict) -> bytes:
    return make_zip(
        "".join(
            "\t".join(row.get(field) or "" for field in schemas.FEED_FIELDS) + "\n"
            for row in records
        )
    )


def make_box(west: float, south: float, east: float, north: float) -> Ring:
    return [(west, south), (east, south), (east, north), (west, north)]


def make_geometry(*polygons: Sequence[Ring]) -> dict:
    """Build a GeoJSON geometry from polygons with open rings, closing each ring."""
    closed_polygons = [
        [[list(vertex) for vertex in [*ring, ring[0]]] for ring in rings]
        for rings in polygons
    ]
    if len(closed_polygons) == 1:
        return {"type": "Polygon", "coordinates": closed_polygons[0]}
    return {"type": "MultiPolygon", "coordinates": closed_polygons}


def _shape_rows(features: Iterable[tuple[str | None, dict | None]]) -> list[dict]:
    return [
        {
            "feature_id": feature_id,
            "iso": iso,
            "geometry_json": geometry and json.dumps(geometry),
        }
        for feature_id, (iso, geometry) in enumerate(features, start=1)
    ]


def make_shapes_df(
    spark: SparkSession, *features: tuple[str | None, dict | None]
) -> DataFrame:
    return make_df(spark, schemas.COUNTRY_SHAPES_SCHEMA, _shape_rows(features))


def make_boundaries_df(
    spark: SparkSession, *features: tuple[str | None, dict | None]
) -> DataFrame:
    return parse_valid_boundaries(make_shapes_df(spark, *features))


TWO_COUNTRIES = (
    ("AA", make_geometry([make_box(0, 0, 10, 10)])),
    ("NA", make_geometry([make_box(10, 0, 20, 10)])),
)


def write_feed(
    feed_dir: Path,
    files: dict[str, bytes | None],
    features: Sequence[tuple] = TWO_COUNTRIES,
) -> Feed:
    """Write a feed to disk. The manifest lists all `files`, but those whose content is None are not written."""
    landing_dir = feed_dir / "landing"
    manifest_path = feed_dir / "index.txt"
    boundaries_path = feed_dir / "countries.geojson"
    landing_dir.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        if content is not None:
            (landing_dir / name).write_bytes(content)
    manifest_path.write_text(
        "".join(f"1 00 http://feed.example/{name}\n" for name in files)
    )
    geojson_features = [
        {"type": "Feature", "properties": {"ISO": iso}, "geometry": geometry}
        for iso, geometry in features
    ]
    boundaries_path.write_text(
        json.dumps(
            {"type": "FeatureCollection", "features": geojson_features}, indent=1
        )
    )
    return Feed(str(manifest_path), str(landing_dir), str(boundaries_path))


def write_tables(
    data_dir: Path, archives: dict[str, bytes] | None = None, **tables: Iterable[dict]
) -> str:
    """Write input tables for the built-in queries, using `TWO_COUNTRIES`. Omitted tables with no default are empty."""
    tables = {
        "country_shapes": _shape_rows(TWO_COUNTRIES),
        "feed_archives": [
            {"file_name": name, "zip_bytes": content}
            for name, content in (archives or {}).items()
        ],
        "feed_manifest": [
            {"manifest_line": f"http://feed.example/{name}"} for name in archives or ()
        ],
        "reputable_domains": [{"domain_name": "wire.example"}],
    } | tables
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(
            list(tables.get(name, ())), to_arrow_schema(schema)
        )
        pq.write_table(table, table_path(str(data_dir), name))
    return str(data_dir)
