"""Data quality reports on feed records: field validity and ingestion outcomes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    when,
)

from tremorline.functions.aggregates import sum_columns
from tremorline.functions.times import feed_date
from tremorline.operators.cleaning import (
    RECORD_KEY,
    REQUIRED_COLUMNS,
    FIELD_PARSERS,
    rejection_reason,
    parse_records,
)
from tremorline.operators.locating import CountryIndex
from tremorline.schemas import FEED_FIELDS, FEED_ROWS_SCHEMA, STRING, schema
from tremorline.settings import CONFLICT_CODES, RootCodeRange

QUARANTINE_SCHEMA = schema(FEED_ROWS_SCHEMA, outcome=STRING)
QUARANTINE_REASONS = ("bad_root_code", "no_id", "no_time", "no_point", "no_country")


def profile_field_quality(records: DataFrame) -> DataFrame:
    """Count the missing, malformed and valid values of each numeric or time field per feed date."""
    parsers = [
        field_parser
        for name, field_parser in FIELD_PARSERS.items()
        if name != "source_url"
    ]
    # Null if a field is missing, otherwise whether it parses. Deduplication then shuffles these flags instead of raw values.
    validity_flags = [
        when(isnotnull(field), isnotnull(parse(field))).alias(field)
        for field, parse in parsers
    ]
    field_counts = [expr(f"""struct(
            '{field}' AS field_name,
            count_if({field} IS NULL) AS missing_count,
            count_if(NOT {field}) AS malformed_count,
            count_if({field}) AS valid_count)""") for field, _ in parsers]
    return (
        records.select(*RECORD_KEY, *validity_flags)
        .distinct()
        .groupBy(feed_date("file_name").alias("feed_date"))
        .agg(array(*field_counts).alias("fields"))
        .select("feed_date", inline("fields"))
    )


def validate_records(
    records: DataFrame,
    countries: CountryIndex,
    root_codes: RootCodeRange = CONFLICT_CODES,
) -> DataFrame:
    """Return each distinct record's key, parsed `event_id` and `outcome`, which is null if it is eligible for the log.

    To reduce shuffle size, only records to be quarantined retain their fields, in the `raw` struct.
    """
    with_raw_df = records.selectExpr("*", f"struct({', '.join(FEED_FIELDS)}) AS raw")
    outcome = coalesce(
        rejection_reason(root_codes), when(col("country_code").isNull(), "no_country")
    )
    return (
        countries.assign(parse_records(with_raw_df, REQUIRED_COLUMNS, carry=["raw"]))
        .withColumn("outcome", outcome)
        .selectExpr(
            *RECORD_KEY,
            "event_id",
            "outcome",
            f"if(outcome IN {QUARANTINE_REASONS}, raw, NULL) AS raw",
        )
        .distinct()
    )


def get_quarantine_records(validated_df: DataFrame) -> DataFrame:
    """Return the records to quarantine, with the columns of `QUARANTINE_SCHEMA`."""
    return validated_df.filter(col("outcome").isin(*QUARANTINE_REASONS)).select(
        *RECORD_KEY, "raw.*", "outcome"
    )


def compute_ingest_funnel(validated_df: DataFrame, event_log: DataFrame) -> DataFrame:
    """Count the validated records per feed date and final outcome.

    Records that passed validation are classified as 'known_id', 'repeated_id' or 'new_event'.
    """
    valid_id = when(col("outcome").isNull(), col("event_id")).alias("event_id")
    record_counts = validated_df.groupBy(
        valid_id, "outcome", feed_date("file_name").alias("feed_date")
    ).count()
    # File names start with their date, so an id's first record falls on its earliest feed date.
    is_first_day = col("feed_date") == F.min("feed_date").over(
        Window.partitionBy("event_id")
    )
    resolved_outcome = coalesce("outcome", when(col("is_logged"), "known_id"))
    # Split each count in two: at most one new event, and the remaining records.
    new_events = col("new_events")
    outcome_counts = create_map(
        coalesce(resolved_outcome, lit("repeated_id")),
        col("count") - new_events,
        lit("new_event"),
        new_events,
    )
    return (
        record_counts.join(
            event_log.select("event_id", lit(True).alias("is_logged")),
            "event_id",
            "left",
        )
        .withColumn(
            "new_events", (resolved_outcome.isNull() & is_first_day).cast("bigint")
        )
        .select("feed_date", explode(outcome_counts).alias("outcome", "record_count"))
        .filter(col("record_count") > 0)
        .groupBy("feed_date", "outcome")
        .agg(*sum_columns("record_count"))
    )
