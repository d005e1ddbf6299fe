"""A change data feed of the event log, for replicas that need only inserts and count updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tremorline.operators.joins import KeyFilter
from tremorline.operators.merging import (
    ARRIVAL_ORDER,
    COUNT_COLUMNS,
    build_change_records,
)
from tremorline.schemas import BIGINT, INT, STRING, schema
from tremorline.storage.keyed import KeyedTable
from tremorline.streaming.batches import is_batch_committed, start_stream

_CHANGES_SCHEMA = schema(
    event_id=BIGINT,
    change_no=INT,
    change_kind=STRING,
    file_name=STRING,
    line_no=BIGINT,
    num_sources=BIGINT,
    num_articles=BIGINT,
)


class ChangeFeed:
    """Maintains an append-only table of the changes that a stream makes to `log`, under one folder.

    `log` is the replicas' initial snapshot and must not change across restarts. An event's current
    counts come from its latest change record, so no separate state table is needed.
    """

    def __init__(self, spark: SparkSession, path: str, log: DataFrame):
        self._start = log.select("event_id", lit(0).alias("change_no"), *COUNT_COLUMNS)
        self._checkpoint = f"{path}/checkpoint"
        self.changes = KeyedTable(spark, f"{path}/changes", _CHANGES_SCHEMA)

    def start(self, events_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream matching `PENDING_EVENTS_SCHEMA`."""
        projected_df = events_df.select("event_id", *ARRIVAL_ORDER, *COUNT_COLUMNS)
        return start_stream(projected_df, self.apply_batch, self._checkpoint, every)

    def apply_batch(self, batch_df: DataFrame, batch_key: str) -> None:
        """Append the change records for a batch."""
        if not is_batch_committed(self.changes, batch_key):
            key_filter = KeyFilter(batch_df)
            history_df = key_filter.narrow(self._start).unionByName(
                self.changes.look_up(key_filter).select(*self._start.columns)
            )
            self.changes.append(
                build_change_records(history_df, batch_df), batch=batch_key
            )

    def read(self) -> DataFrame:
        """Return all change records."""
        return self.changes.read()
