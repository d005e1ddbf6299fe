"""Feed input paths, and helpers to restore a feed's files from its archive tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    floor,
    lit,
    monotonically_increasing_id,
    struct,
    try_parse_json,
)

from tremorline.filesystem import write_files
from tremorline.session import run_concurrently
from tremorline.sources.manifest import parse_manifest

_FEATURES_PER_FILE = 1_000


@dataclass(frozen=True)
class Feed:
    """The input paths of an ingest run.

    Attributes:
        manifest: The text file that lists the feed's files.
        landing: The folder that the listed ZIP files are downloaded to, under their original names.
        boundaries: A GeoJSON FeatureCollection with the properties COUNTRY and ISO.
    """

    manifest: str
    landing: str
    boundaries: str


def write_manifest(manifest: DataFrame, path: str) -> None:
    """Write a table of manifest lines as text."""
    manifest.select("manifest_line").write.text(path)


def write_archives(archives: DataFrame, landing_dir: str) -> None:
    """Write a table of archives as ZIP files."""
    write_files(archives.select("file_name", "zip_bytes"), landing_dir)


def write_geojson(shapes: DataFrame, path: str) -> None:
    """Write a table of shapes as FeatureCollection files. Geometry that is not valid JSON is written as null."""
    feature = struct(
        lit("Feature").alias("type"),
        col("feature_id").alias("id"),
        struct(col("country_name").alias("COUNTRY"), col("iso").alias("ISO")).alias(
            "properties"
        ),
        try_parse_json("geometry_json").alias("geometry"),
    )
    file_no = floor(monotonically_increasing_id() / _FEATURES_PER_FILE)
    collections = (
        shapes.select(feature.alias("feature"), file_no.alias("file_no"))
        .groupBy("file_no")
        .agg(collect_list("feature").alias("features"))
        .select(lit("FeatureCollection").alias("type"), "features")
    )
    collections.write.option("maxRecordsPerFile", 1).json(path, ignoreNullFields=False)


def restore_feed(
    manifest: DataFrame,
    archives: DataFrame,
    shapes: DataFrame,
    output_dir: str,
    slot_count: int,
) -> Feed:
    """Restore a feed's files from archive tables so that past deliveries can be replayed through ingest.

    Archives older than the latest `slot_count` slots are skipped, since a run of that size never reads them.
    """
    feed = Feed(
        f"{output_dir}/manifest", f"{output_dir}/landing", f"{output_dir}/boundaries"
    )
    latest_slots = (
        parse_manifest(manifest)
        .select("slot")
        .distinct()
        .orderBy(desc("slot"))
        .limit(slot_count)
    )
    recent_archives = archives.filter(
        col("file_name") >= latest_slots.agg(F.min("slot")).scalar()
    )
    run_concurrently(
        manifest.sparkSession,
        lambda: write_manifest(manifest, feed.manifest),
        lambda: write_archives(recent_archives, feed.landing),
        lambda: write_geojson(shapes, feed.boundaries),
    )
    return feed
