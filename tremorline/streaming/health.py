"""Monitor incoming feed files for late arrival, corruption and schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    size,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from tremorline.functions.times import (
    HOUR_SECONDS,
    feed_date,
    extract_slot,
    parse_slot_time,
)
from tremorline.operators.file_audits import readable_record_count, inspect_archives
from tremorline.schemas import BIGINT, DATE, schema
from tremorline.session import configured
from tremorline.storage.versioned import VersionedTable
from tremorline.streaming.batches import start_stream

_STATE_PARTITIONS = 2
_HEALTH_SCHEMA = schema(
    feed_date=DATE,
    file_count=BIGINT,
    slot_count=BIGINT,
    late_files=BIGINT,
    damaged_files=BIGINT,
    too_wide_files=BIGINT,
    record_count=BIGINT,
)


def compute_daily_health(
    archives_df: DataFrame, grace_seconds: int = HOUR_SECONDS
) -> DataFrame:
    """Count received, late and unreadable archives per feed date. Accepts batch or streaming input."""
    deadline = timestamp_seconds(
        unix_seconds(parse_slot_time("file_name")) + grace_seconds
    )
    return (
        inspect_archives(archives_df)
        .groupBy(feed_date("file_name").alias("feed_date"))
        .agg(
            count("*").alias("file_count"),
            # Streaming does not support distinct counts. The set stays small, as a day has only 96 slots.
            size(collect_set(extract_slot("file_name")))
            .cast("bigint")
            .alias("slot_count"),
            count_if(col("landed_at") > deadline).alias("late_files"),
            count_if(col("status") == "damaged").alias("damaged_files"),
            count_if(col("status") == "too_wide").alias("too_wide_files"),
            F.sum(readable_record_count()).alias("record_count"),
        )
    )


class FeedHealth:
    """Maintains a table of `compute_daily_health` results, with its checkpoint, under one folder.

    The state is one small row per day, so it stays in Spark's state store without a watermark.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._checkpoint = f"{path}/checkpoint"
        self.health = VersionedTable(spark, f"{path}/health", _HEALTH_SCHEMA)

    def start(self, archives_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream matching `FEED_ARCHIVES_SCHEMA`."""
        # Use few state partitions: each writes a file per batch, and the state is only one row per day.
        with configured(
            archives_df.sparkSession,
            {"spark.sql.shuffle.partitions": _STATE_PARTITIONS},
        ):
            return start_stream(
                compute_daily_health(archives_df),
                lambda df, _: self.health.replace(df),
                self._checkpoint,
                every,
                "complete",
            )

    def read(self) -> DataFrame:
        """Return the health metrics for every feed date processed so far."""
        return self.health.read()
