"""Ingestion of feed files into the event log: select, unpack, clean, locate and merge."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, current_timestamp, isnotnull, md5

from tremorline.errors import EmptyInputError
from tremorline.operators.cleaning import (
    PARSED_SOURCE_FIELDS,
    rejection_reason,
    parse_records,
)
from tremorline.operators.locating import CELL_DEGREES, CountryIndex
from tremorline.operators.merging import merge_event_versions
from tremorline.scratch import ScratchSpace
from tremorline.session import run_concurrently
from tremorline.settings import (
    CONFLICT_CODES,
    RUN_MODES,
    SLOTS_PER_BATCH,
    RootCodeRange,
    RunSettings,
)
from tremorline.sources.archives import (
    fetch_and_unpack,
    is_skipped,
    is_status_row,
    select_data_records,
)
from tremorline.sources.boundaries import (
    NO_VALID_SHAPE_MESSAGE,
    read_geojson,
    parse_valid_boundaries,
)
from tremorline.sources.feed import Feed
from tremorline.sources.manifest import (
    SlotRange,
    filter_files_by_slots,
    parse_manifest,
    get_latest_slot_ranges,
    read_manifest,
)
from tremorline.storage.cache import Cache
from tremorline.storage.event_log import MergeResult
from tremorline.storage.store import Store

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LocatedBatch:
    """The located conflict events from a batch of files."""

    events: DataFrame
    records_kept: int
    files_read: int


@dataclass(frozen=True)
class BatchReport:
    """Metrics for one committed batch of a catch-up run."""

    batch_no: int
    first_slot: str
    last_slot: str
    files_listed: int
    files_read: int
    records_kept: int
    events_added: int


def load_countries(store: Store, boundaries_path: str) -> CountryIndex:
    """Load the country index for a GeoJSON boundary file. It is cached in the store until the file's content changes.

    Raises:
        EmptyInputError: If the file has no valid geometry.
    """
    checksums = (
        store.spark.read.format("binaryFile")
        .load(boundaries_path)
        .select(md5("content"))
        .collect()
    )
    cache = Cache(
        store.country_index,
        repr([CELL_DEGREES, *sorted(checksum for (checksum,) in checksums)]),
    )
    countries = CountryIndex(
        parse_valid_boundaries(read_geojson(store.spark, boundaries_path)), cache
    )
    if countries.is_empty:
        raise EmptyInputError(NO_VALID_SHAPE_MESSAGE)
    return countries


@contextmanager
def take_delivery(
    store: Store,
    unpacked: DataFrame,
    countries: CountryIndex,
    root_codes: RootCodeRange = CONFLICT_CODES,
    batch_name: str | None = None,
) -> Iterator[LocatedBatch]:
    """Clean and locate unpacked records in one pass, and record unreadable files in `skipped_files`.

    The yielded batch is readable only inside the `with` block. Retrying with the same `batch_name`
    does not record its unreadable files again.
    """
    parsed_df = parse_records(unpacked, carry=["status", "error_text"])
    located_df = countries.assign(
        parsed_df.filter(is_status_row() | rejection_reason(root_codes).isNull())
    )
    with ScratchSpace(store.spark) as scratch:
        checkpoint = scratch.keep(
            located_df.filter(is_status_row() | isnotnull("country_code")).drop(
                "lat", "lon"
            ),
            files=count_if(is_status_row()),
            skipped=count_if(is_skipped()),
        )
        num_files = checkpoint.metrics["files"]
        num_skipped = checkpoint.metrics["skipped"]
        is_retry = (
            batch_name
            and store.skipped_files.current().notes.get("batch") == batch_name
        )
        if num_skipped and not is_retry:
            skipped_df = checkpoint.rows.filter(is_skipped()).withColumn(
                "reported_at", current_timestamp()
            )
            store.skipped_files.append(
                skipped_df, **({"batch": batch_name} if batch_name else {})
            )
            logger.warning(
                "skipped %d of %d files; see %s",
                num_skipped,
                num_files,
                store.skipped_files.folder.uri,
            )
        yield LocatedBatch(
            select_data_records(checkpoint.rows),
            records_kept=checkpoint.row_count - num_files,
            files_read=num_files - num_skipped,
        )


def merge_unpacked(
    store: Store,
    unpacked: DataFrame,
    countries: CountryIndex,
    settings: RunSettings,
    batch_name: str | None = None,
) -> MergeResult:
    """Upsert the events from unpacked files into the log in a single commit."""
    with take_delivery(
        store, unpacked, countries, settings.root_codes, batch_name
    ) as located_batch:
        return store.log.upsert(
            located_batch.events, located_batch.records_kept, settings.retention_days
        )


class _ValidatedFeed:
    """A feed whose boundaries and manifest have been validated, with its `countries` and the `batches` to read."""

    def __init__(
        self, store: Store, feed: Feed, slots: int, slots_per_batch: int | None = None
    ):
        self._landing = feed.landing
        self._listed = parse_manifest(read_manifest(store.spark, feed.manifest))
        self.countries, self.batches = run_concurrently(
            store.spark,
            lambda: load_countries(store, feed.boundaries),
            lambda: get_latest_slot_ranges(self._listed, slots, slots_per_batch),
        )

    def unpack(self, slots: SlotRange) -> DataFrame:
        logger.info(
            "reading %d files of the slots %s to %s",
            slots.file_count,
            slots.first_slot,
            slots.last_slot,
        )
        return fetch_and_unpack(
            filter_files_by_slots(self._listed, slots),
            slots.file_count,
            self._landing,
            PARSED_SOURCE_FIELDS,
        )


def ingest(store: Store, feed: Feed, settings: RunSettings) -> MergeResult:
    """Merge the feed's latest slots into the log. The merge is idempotent, so runs may cover overlapping slots.

    Raises:
        EmptyInputError: If there is no valid geometry or the manifest lists no files. No table is modified in that case.
    """
    source = _ValidatedFeed(store, feed, settings.run_size)
    return merge_unpacked(
        store, source.unpack(source.batches[0]), source.countries, settings
    )


def rebuild(store: Store, feed: Feed, settings: RunSettings) -> None:
    """Overwrite the log, labels and summary using the feed's latest slots.

    Raises:
        EmptyInputError: If there is no valid geometry or the manifest lists no files. No table is modified in that case.
    """
    source = _ValidatedFeed(store, feed, replace(settings, rebuild=True).run_size)
    with take_delivery(
        store, source.unpack(source.batches[0]), source.countries, settings.root_codes
    ) as located_batch:
        store.rebuild(
            merge_event_versions(located_batch.events), settings.retention_days
        )


def catch_up(
    store: Store,
    feed: Feed,
    run_id: str,
    slots: int = RUN_MODES["weekly"],
    slots_per_batch: int = SLOTS_PER_BATCH,
    root_codes: RootCodeRange = CONFLICT_CODES,
    max_batches: int | None = None,
) -> list[BatchReport]:
    """Backfill a long range of feed slots, oldest first, committing after each batch.

    The run's batch plan and the reports so far are committed together with the log. Calling again with
    the same `run_id` therefore resumes after the last committed batch, even if the feed has grown.

    Args:
        max_batches: Stop after this many batches, for instance to fit a maintenance window.

    Returns:
        The reports of all batches that the run has committed, in this call or in earlier ones.
    """
    source = _ValidatedFeed(store, feed, slots, slots_per_batch)
    progress = store.log.table.current().notes.get("catch_up")
    if not progress or progress["run_id"] != run_id:
        progress = {
            "run_id": run_id,
            "batches": [asdict(batch) for batch in source.batches],
            "reports": [],
        }
    for batch_spec in progress["batches"][len(progress["reports"]) :][:max_batches]:
        batch = SlotRange(**batch_spec)
        with take_delivery(
            store, source.unpack(batch), source.countries, root_codes
        ) as located_batch:
            merge = store.log.prepare_merge(
                located_batch.events, located_batch.records_kept
            )
        report = BatchReport(
            batch_no=len(progress["reports"]) + 1,
            first_slot=batch.first_slot,
            last_slot=batch.last_slot,
            files_listed=batch.file_count,
            files_read=located_batch.files_read,
            records_kept=located_batch.records_kept,
            events_added=merge.inserted,
        )
        progress["reports"].append(asdict(report))
        store.log.table.commit(merge.after.noting(catch_up=progress))
        logger.info("catch-up %s committed %s", run_id, report)
    return [BatchReport(**report) for report in progress["reports"]]
