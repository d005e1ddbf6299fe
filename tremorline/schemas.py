"""Explicit schemas for the feed and the stored tables. The library never uses schema inference."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()

COUNTRY_CODE_PATTERN = r"^[A-Z]{2}\z"


def schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from `columns`, appended to the fields of `base` if given."""
    return StructType(
        [*(base or ()), *(StructField(name, dtype) for name, dtype in columns.items())]
    )


_ACTOR_FIELDS = (
    "code",
    "name",
    "country_code",
    "known_group_code",
    "ethnic_code",
    "religion1_code",
    "religion2_code",
    "type1_code",
    "type2_code",
    "type3_code",
)
_GEO_FIELDS = (
    "type",
    "full_name",
    "country_code",
    "adm1_code",
    "adm2_code",
    "lat",
    "long",
    "feature_id",
)

# The 61 fields of a feed record, in file order. Edit this list when the feed's layout changes.
FEED_FIELDS = (
    "global_event_id",
    "sql_date",
    "month_year",
    "event_year",
    "fraction_date",
    *(f"{actor}_{field}" for actor in ("actor1", "actor2") for field in _ACTOR_FIELDS),
    "is_root_event",
    "event_code",
    "event_base_code",
    "event_root_code",
    "quad_class",
    "goldstein_scale",
    "num_mentions",
    "num_sources",
    "num_articles",
    "avg_tone",
    *(
        f"{prefix}_geo_{field}"
        for prefix in ("actor1", "actor2", "action")
        for field in _GEO_FIELDS
    ),
    "date_added",
    "source_url",
)

FEED_MANIFEST_SCHEMA = schema(manifest_line=STRING)
FEED_ARCHIVES_SCHEMA = schema(file_name=STRING, landed_at=TIMESTAMP, zip_bytes=BINARY)
FEED_ROWS_SCHEMA = schema(
    file_name=STRING, line_no=BIGINT, **dict.fromkeys(FEED_FIELDS, STRING)
)
COUNTRY_SHAPES_SCHEMA = schema(
    feature_id=BIGINT, country_name=STRING, iso=STRING, geometry_json=STRING
)
ROOT_CODES_SCHEMA = schema(root_code=BIGINT, code_label=STRING)
REPUTABLE_DOMAINS_SCHEMA = schema(domain_name=STRING)

EVENT_LOG_SCHEMA = schema(
    event_id=BIGINT,
    event_ts=TIMESTAMP,
    country_code=STRING,
    root_code=INT,
    avg_tone=DOUBLE,
    goldstein=DOUBLE,
    num_sources=BIGINT,
    num_articles=BIGINT,
    source_url=STRING,
)
PENDING_EVENTS_SCHEMA = schema(EVENT_LOG_SCHEMA, file_name=STRING, line_no=BIGINT)
SKIPPED_FILES_SCHEMA = schema(
    file_name=STRING, status=STRING, error_text=STRING, reported_at=TIMESTAMP
)

DAILY_SUMMARY_SCHEMA = schema(
    country_code=STRING,
    summary_type=STRING,
    summary_date=DATE,
    avg_tone=DOUBLE,
    event_count=BIGINT,
    avg_goldstein=DOUBLE,
)
MAP_LAYER_SCHEMA = schema(
    objectid=BIGINT,
    iso=STRING,
    country_name=STRING,
    avg_tone_yesterday=DOUBLE,
    avg_tone_7d=DOUBLE,
    avg_tone_30d=DOUBLE,
    avg_tone_365d=DOUBLE,
)
TOP_ARTICLES_SCHEMA = schema(
    country_code=STRING,
    article_rank=INT,
    sourceurl=STRING,
    numarticles=BIGINT,
    numsources=BIGINT,
    eventrootcode=INT,
    is_reputable=INT,
)
PUBLISH_RECEIPTS_SCHEMA = schema(
    receipt_id=BIGINT,
    target_table=STRING,
    sent_at=TIMESTAMP,
    rows_sent=BIGINT,
    response_json=STRING,
)
TONE_ALERTS_SCHEMA = schema(
    country_code=STRING,
    event_count=BIGINT,
    z_before=DOUBLE,
    z_score=DOUBLE,
    alert_state=STRING,
)
