"""Parse and validate raw feed records to produce typed conflict events."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, call_function, col, expr, inline, lit, struct

from tremorline.functions.numbers import parse_number, parse_whole_number
from tremorline.functions.times import parse_feed_time
from tremorline.operators.ordering import first_per_key
from tremorline.settings import CONFLICT_CODES, RootCodeRange

# Identifies a record, and orders records with the same event id by arrival.
RECORD_KEY = ("file_name", "line_no")


class FieldParser(NamedTuple):
    """A raw field name and the function that parses it."""

    field: str
    parse: Callable[[str], Column]

    def column(self) -> Column:
        return self.parse(self.field)


FIELD_PARSERS = {
    "event_id": FieldParser("global_event_id", parse_whole_number),
    "event_ts": FieldParser("date_added", parse_feed_time),
    "root_code": FieldParser("event_root_code", parse_whole_number),
    "goldstein": FieldParser("goldstein_scale", parse_number),
    "avg_tone": FieldParser("avg_tone", parse_number),
    "num_sources": FieldParser("num_sources", parse_whole_number),
    "num_articles": FieldParser("num_articles", parse_whole_number),
    "lat": FieldParser("action_geo_lat", parse_number),
    "lon": FieldParser("action_geo_long", parse_number),
    "source_url": FieldParser("source_url", col),
}
PARSED_SOURCE_FIELDS = tuple(parser.field for parser in FIELD_PARSERS.values())
REQUIRED_COLUMNS = ("event_id", "event_ts", "root_code", "lat", "lon")
OPTIONAL_COLUMNS = tuple(name for name in FIELD_PARSERS if name not in REQUIRED_COLUMNS)


def parse_records(
    records: DataFrame,
    parsed_columns: Sequence[str] = tuple(FIELD_PARSERS),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the record key, the typed `parsed_columns` and the raw passthrough columns in `carry`.

    Parsing is wrapped in a single-row generator. Catalyst would otherwise inline the parse expressions
    into every downstream filter and join key that uses them.
    """
    parse_exprs = [
        parser.column().alias(name)
        for name, parser in FIELD_PARSERS.items()
        if name in parsed_columns
    ]
    return records.select(*RECORD_KEY, inline(array(struct(*parse_exprs))), *carry)


def rejection_reason(root_codes: RootCodeRange = CONFLICT_CODES) -> Column:
    """Return the reason a parsed record is rejected, or null if it is a valid event."""
    return expr(f"""
        CASE WHEN root_code IS NULL THEN 'bad_root_code'
             WHEN root_code < {root_codes.lowest} OR root_code > {root_codes.highest} THEN 'not_conflict'
             WHEN event_id IS NULL THEN 'no_id'
             WHEN event_ts IS NULL THEN 'no_time'
             WHEN lat IS NULL OR lon IS NULL THEN 'no_point'
        END""")


def filter_by_root_codes(
    records: DataFrame, root_codes: RootCodeRange = CONFLICT_CODES
) -> DataFrame:
    """Return the raw records whose root code is in the given range."""
    root_code = FIELD_PARSERS["root_code"].column()
    return records.filter(
        call_function(
            "between", root_code, lit(root_codes.lowest), lit(root_codes.highest)
        )
    )


def extract_conflict_events(
    records: DataFrame,
    root_codes: RootCodeRange = CONFLICT_CODES,
    optional: Sequence[str] = OPTIONAL_COLUMNS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the parsed records in the root code range that have an id, a timestamp and coordinates.

    Duplicate ids and rows are retained. Nullable columns are parsed only if listed in `optional`.
    """
    parsed = parse_records(
        filter_by_root_codes(records, root_codes), (*REQUIRED_COLUMNS, *optional), carry
    )
    return parsed.filter(rejection_reason(root_codes).isNull()).withColumn(
        "root_code", col("root_code").cast("int")
    )


def extract_geocoded_records(
    records: DataFrame, parsed_columns: Sequence[str] = (), carry: Sequence[str] = ()
) -> DataFrame:
    """Return parsed records with coordinates, dropping duplicate deliveries. Other fields may be null."""
    return (
        parse_records(records, ("lat", "lon", *parsed_columns), carry)
        .dropna(subset=["lat", "lon"])
        .distinct()
    )


def deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Keep the first row per event id, with the record key and `columns`.

    A record inside overlapping shapes has one row per shape; the lowest country code breaks the tie.
    """
    sort_order = [
        *RECORD_KEY,
        *(["country_code"] if "country_code" in events.columns else []),
    ]
    return first_per_key(
        events.select("event_id", *sort_order, *columns), ["event_id"], sort_order
    )
