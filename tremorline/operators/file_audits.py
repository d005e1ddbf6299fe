"""Feed file audits: delivery status, readability and integrity against the manifest."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    inline,
    length,
    lit,
    map_keys,
    md5,
    when,
)

from tremorline.functions.urls import ascii_lower
from tremorline.schemas import FEED_FIELDS
from tremorline.sources.archives import inspect_archive
from tremorline.sources.decoding import NOT_LANDED


def inspect_archives(archives: DataFrame) -> DataFrame:
    """Replace `zip_bytes` with `status`, `error_text`, `widths` (a histogram of field counts) and `byte_count`."""
    passthrough_columns = [name for name in archives.columns if name != "zip_bytes"]
    # The generator prevents Catalyst from decompressing the file again for each downstream filter.
    inspection = inline(array(inspect_archive("zip_bytes")))
    return archives.select(
        *passthrough_columns,
        inspection,
        length("zip_bytes").cast("bigint").alias("byte_count"),
    )


def _count_records_where(condition: str = "true") -> Column:
    """Count the records in an inspected archive whose `width` satisfies `condition`."""
    return expr(
        f"aggregate(map_values(map_filter(widths, (width, n) -> {condition})), 0L, (total, n) -> total + n)"
    )


def readable_record_count() -> Column:
    """Return an inspected archive's record count, or 0 if it is not fully readable."""
    return when(col("status") == "ok", _count_records_where()).otherwise(0)


def audit_archives(manifest: DataFrame, archives: DataFrame) -> DataFrame:
    """Report the status of every file that is in the manifest, has landed, or both."""
    manifest_counts = manifest.groupBy("file_name").agg(
        count("*").alias("times_listed")
    )
    landed_files = inspect_archives(archives).withColumn(
        "record_count", readable_record_count()
    )
    has_landed = col("status").isNotNull()
    return manifest_counts.join(landed_files, "file_name", "full").select(
        "file_name",
        coalesce("times_listed", lit(0)).alias("times_listed"),
        coalesce("status", lit("absent")).alias("status"),
        "byte_count",
        coalesce("record_count", lit(0)).alias("record_count"),
        when(has_landed, col("error_text")).otherwise(NOT_LANDED).alias("error_text"),
    )


def audit_record_widths(
    archives: DataFrame, expected_width: int = len(FEED_FIELDS)
) -> DataFrame:
    """Count the records with too few or too many fields in each archive, skipping corrupt archives.

    `layout_changed` is true if all records have the same unexpected width, which stray tabs cannot explain.
    """
    min_width = array_min(map_keys("widths"))
    max_width = array_max(map_keys("widths"))
    return (
        inspect_archives(archives)
        .filter(col("status") != "damaged")
        .select(
            "file_name",
            _count_records_where().alias("record_count"),
            _count_records_where(f"width < {expected_width}").alias("short_records"),
            _count_records_where(f"width > {expected_width}").alias("wide_records"),
            min_width.alias("min_width"),
            max_width.alias("max_width"),
            coalesce(
                (min_width == max_width) & (max_width != expected_width), lit(False)
            ).alias("layout_changed"),
        )
    )


def verify_archives(archives: DataFrame, manifest: DataFrame) -> DataFrame:
    """Check whether each archive's size and MD5 checksum match any of its manifest entries."""
    actual = archives.select(
        "file_name",
        length("zip_bytes").cast("bigint").alias("byte_count"),
        md5("zip_bytes").alias("checksum"),
    )
    expected = manifest.selectExpr(
        "file_name", "claimed_size", "claimed_checksum", "true AS is_listed"
    ).distinct()
    size_matches = col("claimed_size") == col("byte_count").cast("string")
    verification_status = (
        when(count("is_listed") == 0, "unlisted")
        .when(count("claimed_size") == 0, "no_claim")
        .when(
            bool_or(
                size_matches & (ascii_lower("claimed_checksum") == col("checksum"))
            ),
            "match",
        )
        .when(bool_or(size_matches), "wrong_checksum")
        .otherwise("wrong_size")
    )
    return (
        actual.join(expected, "file_name", "left")
        .groupBy(*actual.columns)
        .agg(verification_status.alias("verdict"))
    )
