"""Audit country assignments against the feed's own country codes and for overlapping boundaries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number

from tremorline.functions.aggregates import most_frequent, sum_columns
from tremorline.operators.cleaning import (
    extract_conflict_events,
    extract_geocoded_records,
)
from tremorline.operators.joins import look_up
from tremorline.operators.locating import CountryIndex
from tremorline.scratch import ScratchSpace


def _extract_points_with_feed_code(records: DataFrame, *value_cols: str) -> DataFrame:
    """Return distinct records that have both coordinates and a feed country code, renamed to `feed_code`."""
    records_with_code = records.withColumnRenamed(
        "action_geo_country_code", "feed_code"
    ).filter("feed_code IS NOT NULL")
    return extract_geocoded_records(records_with_code, value_cols, carry=["feed_code"])


def build_country_code_crosswalk(
    records: DataFrame, country_index: CountryIndex
) -> DataFrame:
    """Count records per feed country code and assigned country, flagging each code's most frequent country."""
    code_window = Window.partitionBy("feed_code")
    return (
        country_index.locate(_extract_points_with_feed_code(records))
        .groupBy("feed_code", "country_code")
        .agg(count("*").alias("record_count"))
        .withColumn(
            "code_share", col("record_count") / F.sum("record_count").over(code_window)
        )
        .withColumn(
            "is_best",
            row_number().over(code_window.orderBy(desc("record_count"), "country_code"))
            == 1,
        )
    )


def find_swapped_coordinates(
    records: DataFrame, country_index: CountryIndex, scratch: ScratchSpace
) -> DataFrame:
    """Return records whose latitude and longitude are swapped, with the corrected coordinates.

    A record is flagged if it lies outside the most frequent country for its feed code, but inside it after
    swapping the coordinates. `found_code` is the country that ingest would assign, or null for a point at sea.
    """
    original = country_index.assign(
        _extract_points_with_feed_code(records, "event_id")
    ).withColumnRenamed("country_code", "found_code")
    swapped = scratch.keep(
        country_index.assign(
            original.withColumns({"lon": col("lat"), "lat": col("lon")})
        )
    ).rows
    expected_countries = scratch.keep(
        swapped.groupBy("feed_code", "found_code")
        .agg(expr("count(found_code) AS located"), expr("count(*) AS records"))
        .groupBy("feed_code")
        .agg(
            most_frequent("found_code", "located").alias("usual_code"),
            *sum_columns("records")
        )
    )
    return (
        look_up(swapped, expected_countries, ["feed_code"], "records")
        .filter(
            "country_code = usual_code AND found_code IS DISTINCT FROM country_code"
        )
        .select(
            "file_name",
            "line_no",
            "event_id",
            "feed_code",
            "found_code",
            "country_code",
            "lon",
            "lat",
        )
    )


def count_overlap_losses(records: DataFrame, country_index: CountryIndex) -> DataFrame:
    """Count each country's conflict records that are assigned to a lower country code because their shapes overlap.

    Records are aggregated by point first, so each distinct point is looked up only once.
    """
    point_counts = (
        extract_conflict_events(records, optional=())
        .distinct()
        .groupBy("lon", "lat")
        .count()
    )
    return (
        country_index.containing_shapes(point_counts)
        .groupBy("lon", "lat", "count")
        .agg(expr("sort_array(collect_set(country_code)) AS codes"))
        .selectExpr(
            "codes[0] AS assigned_code",
            "explode(slice(codes, 2, size(codes))) AS other_code",
            "count",
        )
        .groupBy("assigned_code", "other_code")
        .agg(expr("sum(count) AS record_count"), expr("count(*) AS point_count"))
    )
