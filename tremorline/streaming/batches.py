"""Helpers for exactly-once micro-batch writes to stored tables.

Duplicate and late events can arrive months later, so no watermark could safely evict their state.
These jobs therefore keep their state in tables instead of the executors' state stores.

Spark retries the last batch after a failure. Each table records its latest batch key in the same
commit as the data, and skips that batch if it is retried.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import trunc, try_divide
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tremorline.functions.aggregates import sum_columns
from tremorline.operators.joins import KeyFilter
from tremorline.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, schema
from tremorline.scratch import ScratchSpace
from tremorline.storage.keyed import MAX_APPENDED_FOLDERS, KeyedTable
from tremorline.storage.versioned import VersionedTable, get_partition_value

SEEN_EVENTS = schema(
    event_id=BIGINT, event_ts=TIMESTAMP, country_code=STRING, avg_tone=DOUBLE
)
SEEN_FILES = schema(file_name=STRING)
TONE_TOTALS = {
    "event_count": BIGINT,
    "avg_tone": DOUBLE,
    "tone_sum": DOUBLE,
    "tone_count": BIGINT,
}

# By default, the file source ignores files more than a week older than the newest file it has seen.
ANY_FILE_AGE = {"maxFileAge": "36500d"}


def read_parquet_stream(
    spark: SparkSession, folder: str, columns: StructType
) -> DataFrame:
    """Read the Parquet files in a folder and its subfolders as a stream."""
    return (
        spark.readStream.schema(columns)
        .options(**ANY_FILE_AGE)
        .parquet(folder, recursiveFileLookup=True)
    )


def create_polling_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one batch per trigger, for jobs whose tasks poll for new input."""
    return (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )


def start_stream(
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, str], object],
    checkpoint: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a query that calls `apply_batch` with each micro-batch and its unique batch key.

    Args:
        every: The trigger interval, such as "15 minutes". If omitted, the query processes all
            available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids reset with a new checkpoint, so include the query id to keep the key unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        apply_batch(batch_df, f"{query_id}/{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


def is_batch_committed(table: VersionedTable, batch_key: str) -> bool:
    """Return whether the table's latest streaming commit was for this batch."""
    return table.current().notes.get("batch") == batch_key


def insert_new_events(
    seen_table: KeyedTable,
    events: DataFrame,
    batch_key: str,
    also_known: DataFrame | None = None,
) -> DataFrame:
    """Insert events whose id is in neither `seen_table` nor `also_known`. Expects one row per id.

    Returns the inserted rows. Retrying the batch returns the same rows.
    """
    if not is_batch_committed(seen_table, batch_key):
        with ScratchSpace(seen_table.spark) as scratch:
            batch = scratch.keep(events)
            key_filter = KeyFilter(batch.rows, batch_rows=batch.row_count)
            existing_ids_df = seen_table.look_up(key_filter).select("event_id")
            if also_known is not None:
                existing_ids_df = existing_ids_df.union(
                    key_filter.narrow(also_known).select("event_id")
                )
            seen_table.append(
                batch.rows.join(existing_ids_df, "event_id", "left_anti"),
                batch=batch_key,
            )
    return seen_table.scan(seen_table.current().notes["added"])


def insert_new_files(
    seen_table: VersionedTable, files: DataFrame, batch_key: str
) -> tuple[DataFrame, int]:
    """Insert files whose `file_name` is not in `seen_table`, without collecting names to the driver.

    Returns the inserted rows and their count. Retrying the batch returns the same result.
    """
    if not is_batch_committed(seen_table, batch_key):
        if len(seen_table.current().folders) > MAX_APPENDED_FOLDERS:
            seen_table.compact()
            seen_table.vacuum()
        with ScratchSpace(seen_table.spark) as scratch:
            # Force a sort-merge join: file names compress so well that Spark would broadcast millions of them.
            new_files = scratch.keep(
                files.join(seen_table.read().hint("merge"), "file_name", "left_anti")
            )
            if not new_files.row_count:
                return seen_table.scan([]), 0
            seen_table.append(
                new_files.rows, batch=batch_key, files=new_files.row_count
            )
    latest_version = seen_table.current()
    return seen_table.scan(latest_version.folders[-1:]), latest_version.notes["files"]


def add_tone_totals(
    table: VersionedTable,
    totals_df: DataFrame,
    group_keys: Sequence[str],
    day: Column,
    batch_key: str,
) -> None:
    """Merge a batch's `tone_aggregates` into a table exactly once, rewriting only the affected month partitions.

    Args:
        group_keys: The grouping columns. Their cardinality must be bounded by the date range.
        day: An expression that derives a row's date from its grouping columns.
    """
    if is_batch_committed(table, batch_key):
        return
    next_version = table.current().next()
    month = trunc(day, "month").cast("string").alias("month")
    months = {value for (value,) in totals_df.select(month).distinct().collect()}
    affected_folders = [
        name
        for name in next_version.folders
        if get_partition_value(name, "month") in {*months, ""}
    ]
    combined_df = (
        table.scan(affected_folders).select(*totals_df.columns).unionByName(totals_df)
    )
    merged_df = combined_df.groupBy(*group_keys).agg(
        *sum_columns("event_count", "tone_sum", "tone_count")
    )
    merged_df = merged_df.select(
        "*", try_divide("tone_sum", "tone_count").alias("avg_tone"), month
    )
    rewritten_folders, _ = table.stage(
        merged_df.hint("rebalance", "month"), split_by="month"
    )
    unchanged_folders = [
        name for name in next_version.folders if name not in affected_folders
    ]
    table.commit(
        next_version.holding([*unchanged_folders, *rewritten_folders]).noting(
            batch=batch_key
        )
    )
