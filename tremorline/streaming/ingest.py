"""Streaming ingestion into the event log and its downstream dashboard tables.

Merging into the log is idempotent, so reprocessing a batch has no effect. Across batches, arrival
order determines which row of an event counts as the first.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tremorline.operators.cleaning import PARSED_SOURCE_FIELDS
from tremorline.operators.locating import CountryIndex
from tremorline.operators.reputation import TrustedDomains
from tremorline.plans.ingest import merge_unpacked
from tremorline.plans.publish import refresh_dashboard
from tremorline.settings import RunSettings
from tremorline.sources.archives import fetch_and_unpack, list_landed_archives
from tremorline.sources.manifest import parse_manifest
from tremorline.storage.store import Store
from tremorline.storage.versioned import VersionedTable
from tremorline.streaming.batches import (
    ANY_FILE_AGE,
    SEEN_FILES,
    insert_new_files,
    create_polling_stream,
    start_stream,
)


def _noop() -> None:
    """Do nothing. Used as the default `after_batch` callback."""


def make_dashboard_refresher(
    store: Store,
    trusted_domains: TrustedDomains,
    settings: RunSettings,
    clock: Callable[[], datetime] = lambda: datetime.now(UTC),
) -> Callable[[], None]:
    """Return an `after_batch` callback that refreshes the three dashboard tables, calling `clock` each time."""
    return lambda: refresh_dashboard(
        store, trusted_domains, replace(settings, clock=clock())
    )


def ingest_landed_files(
    store: Store,
    landing: str,
    countries: CountryIndex,
    settings: RunSettings,
    checkpoint: str,
    after_batch: Callable[[], None] = _noop,
    every: str | None = None,
) -> StreamingQuery:
    """Merge each new ZIP file in a landing folder into the log. Unreadable files are reported.

    Each batch processes all new files, so file names rather than modification times determine which
    row of an event is the first.

    Spark's file source would collect every file's status on the driver and keep all paths in memory.
    Instead, a task lists the folder and the names are anti-joined against a table of seen files stored
    under the checkpoint. `ingest_announced_files` avoids the listing altogether.
    """
    seen_table = VersionedTable(store.spark, f"{checkpoint}/seen_files", SEEN_FILES)

    def merge_files(_: DataFrame, batch_key: str) -> None:
        files_df, file_count = insert_new_files(
            seen_table, list_landed_archives(store.spark, landing), batch_key
        )
        if file_count:
            unpacked = fetch_and_unpack(
                files_df, file_count, landing, PARSED_SOURCE_FIELDS
            )
            merge_unpacked(store, unpacked, countries, settings, batch_key)
            after_batch()

    return start_stream(
        create_polling_stream(store.spark), merge_files, f"{checkpoint}/polls", every
    )


def ingest_announced_files(
    store: Store,
    landing: str,
    countries: CountryIndex,
    settings: RunSettings,
    checkpoint: str,
    after_batch: Callable[[], None] = _noop,
    every: str | None = None,
    *,
    index_updates: str,
) -> StreamingQuery:
    """Like `ingest_landed_files`, but discover files from manifest updates instead of listing the landing folder.

    Args:
        index_updates: A folder that receives a text file of new manifest lines once the listed files have landed.
    """
    manifest_df = (
        store.spark.readStream.options(**ANY_FILE_AGE)
        .text(index_updates, lineSep="\n")
        .toDF("manifest_line")
    )

    def merge_files(files_df: DataFrame, _: str) -> None:
        merge_unpacked(
            store,
            fetch_and_unpack(files_df, files_df.count(), landing, PARSED_SOURCE_FIELDS),
            countries,
            settings,
        )
        after_batch()

    return start_stream(parse_manifest(manifest_df), merge_files, checkpoint, every)


def ingest_located_events(
    store: Store,
    events_df: DataFrame,
    settings: RunSettings,
    checkpoint: str,
    after_batch: Callable[[], None] = _noop,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert a stream of cleaned, geolocated events matching `PENDING_EVENTS_SCHEMA` into the log."""

    def upsert_batch(batch_df: DataFrame, _: str) -> None:
        store.log.upsert(batch_df, retention_days=settings.retention_days)
        after_batch()

    return start_stream(events_df, upsert_batch, checkpoint, every)
