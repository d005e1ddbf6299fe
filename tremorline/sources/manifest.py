"""Read and parse the feed manifest, a text file whose lines normally have the format `size checksum URL`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, desc, substring_index

from tremorline.errors import EmptyInputError
from tremorline.functions.times import extract_slot
from tremorline.operators.ordering import with_global_row_number
from tremorline.scratch import ScratchSpace

# Substring that distinguishes event files from the other file types in the manifest.
EVENT_FILE_MARKER = ".translation.export.CSV.zip"


@dataclass(frozen=True)
class SlotRange:
    """An inclusive range of consecutive manifest slots, with its distinct file count."""

    first_slot: str
    last_slot: str
    file_count: int


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest into a single `manifest_line` column."""
    return spark.read.text(path, lineSep="\n").toDF("manifest_line")


def parse_manifest(manifest: DataFrame, marker: str = EVENT_FILE_MARKER) -> DataFrame:
    """Parse each line that lists an event file into `url`, `file_name` and `slot`.

    `claimed_size` and `claimed_checksum` are null unless the line has exactly three tokens.
    """
    return (
        manifest.filter(col("manifest_line").contains(marker))
        .selectExpr(r"regexp_extract_all(manifest_line, r'\S+', 0) AS tokens")
        .selectExpr(
            "try_element_at(tokens, -1) AS url",
            "if(size(tokens) = 3, get(tokens, 0), NULL) AS claimed_size",
            "if(size(tokens) = 3, get(tokens, 1), NULL) AS claimed_checksum",
        )
        .withColumn("file_name", substring_index("url", "/", -1))
        .withColumn("slot", extract_slot("file_name"))
    )


def get_latest_slot_ranges(
    entries: DataFrame, slot_count: int, slots_per_batch: int | None = None
) -> list[SlotRange]:
    """Return the latest `slot_count` manifest slots, oldest first, as one range or split into batches.

    Only one count per slot is collected to the driver, regardless of how many files a slot has.

    Raises:
        EmptyInputError: If the manifest lists no event files.
    """
    batch_size = slot_count if slots_per_batch is None else slots_per_batch
    if min(slot_count, batch_size) < 1:
        raise ValueError("a run and its batches must have at least one slot")
    files_per_slot = entries.groupBy("slot").agg(
        count_distinct("file_name").alias("files")
    )
    counts = files_per_slot.orderBy(desc("slot")).take(slot_count)[::-1]
    if not counts:
        raise EmptyInputError("the feed index lists no event file")
    batches = (
        counts[start : start + batch_size]
        for start in range(0, len(counts), batch_size)
    )
    return [
        SlotRange(batch[0].slot, batch[-1].slot, sum(row.files for row in batch))
        for batch in batches
    ]


def filter_files_by_slots(entries: DataFrame, slot_range: SlotRange) -> DataFrame:
    """Filter manifest entries to the given slot range."""
    return entries.filter(
        col("slot").between(slot_range.first_slot, slot_range.last_slot)
    )


def build_file_queue(
    entries: DataFrame, slot_count: int, scratch: ScratchSpace
) -> DataFrame:
    """Assign queue positions to the entries in the latest slots, oldest first by file name and then URL."""
    (slot_range,) = get_latest_slot_ranges(entries, slot_count)
    # The id tiebreaker avoids skew by letting a heavily duplicated entry spread across several tasks.
    latest_entries = filter_files_by_slots(entries, slot_range).selectExpr(
        "url", "file_name", "slot", "monotonically_increasing_id() AS id"
    )
    queue = with_global_row_number(
        latest_entries, ["file_name", "url", "id"], "queue_position", scratch
    )
    return queue.select("queue_position", "url", "file_name", "slot")
