"""Average tone per country over a window that slides hourly, computed from a stream of raw records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from tremorline.functions.times import (
    HOUR_SECONDS,
    to_calendar_date,
    periods_since_epoch,
)
from tremorline.operators.cleaning import extract_conflict_events, deduplicate_events
from tremorline.operators.locating import CountryIndex
from tremorline.operators.summaries import tone_aggregates
from tremorline.schemas import STRING, TIMESTAMP, schema
from tremorline.settings import CONFLICT_CODES, RootCodeRange
from tremorline.storage.keyed import KeyedTable
from tremorline.storage.versioned import VersionedTable
from tremorline.streaming.batches import (
    SEEN_EVENTS,
    TONE_TOTALS,
    add_tone_totals,
    insert_new_events,
    start_stream,
)


class SlidingTone:
    """Maintains a table of sliding-window tone aggregates, with its state and checkpoint, under one folder."""

    def __init__(self, spark: SparkSession, path: str, window_hours: int = 24):
        self._window_hours = window_hours
        self._checkpoint = f"{path}/checkpoint"
        self.seen = KeyedTable(spark, f"{path}/seen_events", SEEN_EVENTS)
        self.windows = VersionedTable(
            spark,
            f"{path}/windows",
            schema(country_code=STRING, window_start=TIMESTAMP, **TONE_TOTALS),
        )

    def start(
        self,
        records_df: DataFrame,
        countries: CountryIndex,
        root_codes: RootCodeRange = CONFLICT_CODES,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start the query on a stream matching `FEED_ROWS_SCHEMA`. Each event id is counted once, however late."""

        def geolocate_and_apply(batch_df: DataFrame, batch_key: str) -> None:
            self.apply_batch(countries.locate(batch_df), batch_key)

        events_df = extract_conflict_events(
            records_df, root_codes, optional=["avg_tone"]
        )
        return start_stream(events_df, geolocate_and_apply, self._checkpoint, every)

    def apply_batch(self, batch_df: DataFrame, batch_key: str) -> None:
        """Aggregate a batch's new events into every window that contains them."""
        new_events_df = insert_new_events(
            self.seen, deduplicate_events(batch_df, "event_ts", "avg_tone"), batch_key
        )
        # Pre-aggregate by hour to avoid exploding individual events into windows.
        hour = col("hour")
        windows_df = (
            new_events_df.groupBy(
                "country_code",
                periods_since_epoch("event_ts", HOUR_SECONDS).alias("hour"),
            )
            .agg(*tone_aggregates())
            .withColumn("hour", explode(sequence(hour - self._window_hours + 1, hour)))
            .withColumn("window_start", timestamp_seconds(hour * HOUR_SECONDS))
            .drop("hour")
        )
        add_tone_totals(
            self.windows,
            windows_df,
            ["country_code", "window_start"],
            to_calendar_date("window_start"),
            batch_key,
        )

    def read(self) -> DataFrame:
        """Return the event count and average tone for each country's non-empty windows."""
        return self.windows.read().select(
            "country_code", "window_start", "event_count", "avg_tone"
        )
