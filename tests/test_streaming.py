"""Tests for streaming jobs under crashes, restarts and late-arriving data."""

import os
from pathlib import Path
from queue import Queue

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    REFERENCE_TIME,
    TWO_COUNTRIES,
    time_ago,
    make_feed_archive,
    make_boundaries_df,
    make_event,
    file_name,
    make_df,
    make_event_log_df,
    make_daily_tone_log_df,
    make_pending_events_df,
    make_feed_record,
    make_feed_records_df,
    write_feed,
)
from tests.expected import collect_sorted_tuples
from tremorline.operators.locating import CountryIndex
from tremorline.operators.reputation import TrustedDomains
from tremorline.schemas import FEED_ARCHIVES_SCHEMA, PENDING_EVENTS_SCHEMA
from tremorline.settings import RunSettings
from tremorline.storage import keyed
from tremorline.storage.versioned import VersionedTable
from tremorline.streaming import batches
from tremorline.streaming.alerts import EscalationAlerts
from tremorline.streaming.batches import read_parquet_stream
from tremorline.streaming.changes import ChangeFeed
from tremorline.streaming.health import FeedHealth
from tremorline.streaming.ingest import (
    make_dashboard_refresher,
    ingest_announced_files,
    ingest_landed_files,
    ingest_located_events,
)
from tremorline.streaming.replay import replay, split_by_file_name
from tremorline.streaming.sliding_tone import SlidingTone


@pytest.fixture
def crash_after_commit(monkeypatch):
    """Return a helper that runs a stream and fails it after a table commit, before Spark checkpoints the batch."""

    def run_and_crash(table, run_stream):
        original_commit = table.commit

        def commit_and_raise(draft):
            original_commit(draft)
            raise OSError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(table, "commit", commit_and_raise)
            run_stream()

    return run_and_crash


@pytest.fixture
def countries(spark, scratch):
    return CountryIndex(make_boundaries_df(spark, *TWO_COUNTRIES), scratch)


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


def test_split_by_file_name_preserves_file_order_and_all_rows(spark):
    events_df = make_pending_events_df(
        spark, (make_event(n, file_name=file_name(n // 2, n)) for n in range(18))
    )
    ids_per_batch = [
        [n for (n,) in collect_sorted_tuples(batch_df, "event_id")]
        for batch_df in split_by_file_name(events_df)
    ]
    assert len(ids_per_batch) == 3
    assert sum(ids_per_batch, []) == list(range(18))


def test_merges_landed_files_once_regardless_of_age_and_reports_corrupt_files(
    store, countries, tmp_path, crash_after_commit
):
    def run_ingestion():
        ingest_landed_files(
            store, landing_dir, countries, RunSettings(), str(tmp_path / "checkpoint")
        ).awaitTermination()

    landing_dir = write_feed(
        tmp_path,
        {
            file_name(0): make_feed_archive(make_feed_record(1), make_feed_record(2)),
            file_name(1): b"",
        },
    ).landing
    crash_after_commit(store.log.table, run_ingestion)
    write_feed(
        tmp_path,
        {
            file_name(2): make_feed_archive(
                make_feed_record(2, num_sources="7", avg_tone="9"), make_feed_record(3)
            )
        },
    )
    os.utime(Path(landing_dir, file_name(2)), (0, time_ago(900).timestamp()))
    run_ingestion()

    assert collect_sorted_tuples(
        store.log.read(), "event_id", "avg_tone", "num_sources"
    ) == [(1, -2, 1), (2, -2, 7), (3, -2, 1)]
    assert collect_sorted_tuples(store.skipped_files.read(), "file_name", "status") == [
        (file_name(1), "damaged")
    ]


def test_first_row_is_selected_by_file_name_not_modification_time(
    store, countries, tmp_path
):
    files = {
        file_name(slot): make_feed_archive(make_feed_record(1, avg_tone=str(slot)))
        for slot in range(3)
    }
    landing_dir = write_feed(tmp_path, files).landing
    for slot, name in enumerate(files):
        os.utime(Path(landing_dir, name), (0, time_ago(slot).timestamp()))
    ingest_landed_files(
        store, landing_dir, countries, RunSettings(), str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert collect_sorted_tuples(store.log.read(), "event_id", "avg_tone") == [(1, 0)]


def test_checkpoint_metadata_does_not_track_individual_landed_files(
    store, countries, tmp_path
):
    files = {
        file_name(0, number): make_feed_archive(make_feed_record(number))
        for number in range(40)
    }
    ignored_files = dict.fromkeys(
        ["_partial.zip", ".hidden.zip", "notes.txt"],
        make_feed_archive(make_feed_record(99)),
    )
    landing_dir = write_feed(tmp_path, files | ignored_files).landing
    checkpoint_dir = tmp_path / "checkpoint"
    for _ in range(2):
        ingest_landed_files(
            store, landing_dir, countries, RunSettings(), str(checkpoint_dir)
        ).awaitTermination()

    assert collect_sorted_tuples(store.log.read(), "event_id") == [
        (event_id,) for event_id in range(40)
    ]
    assert store.log.table.current().number == 1
    metadata_files = [
        path
        for path in checkpoint_dir.rglob("*")
        if path.is_file() and path.suffix != ".parquet"
    ]
    assert metadata_files and not any(
        b".zip" in path.read_bytes() for path in metadata_files
    )


def test_replayed_batch_reports_skipped_file_once_and_stream_continues(
    store, countries, tmp_path, crash_after_commit
):
    def start(**options):
        return ingest_landed_files(
            store,
            landing_dir,
            countries,
            RunSettings(),
            str(tmp_path / "checkpoint"),
            **options,
        )

    # The corrupt file is synthetic test data.
    landing_dir = write_feed(
        tmp_path,
        {
            file_name(1): make_feed_archive(make_feed_record(1)),
            file_name(2): b"not a ZIP file",
        },
    ).landing
    crash_after_commit(store.skipped_files, lambda: start().awaitTermination())
    write_feed(
        tmp_path,
        {
            file_name(0): make_feed_archive(
                make_feed_record(1, avg_tone="9"), make_feed_record(2)
            )
        },
    )
    row_counts = Queue()
    query = start(
        after_batch=lambda: row_counts.put(store.log.read().count()),
        every="100 milliseconds",
    )
    try:
        assert [row_counts.get(timeout=300) for _ in range(2)] == [1, 2]
    finally:
        query.stop()

    assert collect_sorted_tuples(store.log.read(), "event_id", "avg_tone") == [
        (1, -2),
        (2, -2),
    ]
    assert collect_sorted_tuples(store.skipped_files.read(), "file_name", "status") == [
        (file_name(2), "damaged")
    ]


def test_insert_new_files_deduplicates_and_bounds_folder_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "MAX_APPENDED_FOLDERS", 1)
    seen_table = VersionedTable(spark, str(tmp_path), batches.SEEN_FILES)
    for batch_id in (0, 1, 1, 2, 2):
        landed_df = spark.range(batch_id + 1).selectExpr(
            "concat(id, '.zip') AS file_name"
        )
        new_files_df, file_count = batches.insert_new_files(
            seen_table, landed_df, f"batch {batch_id}"
        )
        assert (collect_sorted_tuples(new_files_df, "file_name"), file_count) == (
            [(f"{batch_id}.zip",)],
            1,
        )
        assert len(seen_table.current().folders) <= 2
    assert seen_table.rows_in_storage() == 3


def test_only_announced_files_are_read(store, countries, tmp_path):
    landing_dir = write_feed(
        tmp_path,
        {
            file_name(slot): make_feed_archive(make_feed_record(slot))
            for slot in range(3)
        },
    ).landing
    updates_dir = tmp_path / "updates"
    checkpoint_dir = str(tmp_path / "checkpoint")
    updates_dir.mkdir()
    for update_no, slots in enumerate([(0, 9), (0, 2)]):
        (updates_dir / f"{update_no}.txt").write_text(
            "".join(f"http://feed.example/{file_name(slot)}\n" for slot in slots)
        )
        ingest_announced_files(
            store,
            landing_dir,
            countries,
            RunSettings(),
            checkpoint_dir,
            index_updates=str(updates_dir),
        ).awaitTermination()

    assert collect_sorted_tuples(store.log.read(), "event_id") == [(0,), (2,)]
    assert collect_sorted_tuples(store.skipped_files.read(), "file_name", "status") == [
        (file_name(9), "absent")
    ]


def test_running_stream_refreshes_dashboard_after_each_batch(
    spark, store, tmp_path, inbox
):
    settings = RunSettings(retention_days=365)
    refresh = make_dashboard_refresher(
        store, TrustedDomains.of(spark), settings, clock=lambda: REFERENCE_TIME
    )
    Path(inbox).mkdir()
    located_df = read_parquet_stream(spark, inbox, PENDING_EVENTS_SCHEMA)
    checkpoint_dir = str(tmp_path / "checkpoint")
    query = ingest_located_events(
        store, located_df, settings, checkpoint_dir, refresh, every="100 milliseconds"
    )

    def send_batch(*events):
        make_pending_events_df(spark, events).coalesce(1).write.mode("append").parquet(
            inbox
        )
        query.processAllAvailable()

    try:
        send_batch(make_event(1, event_ts=time_ago(400)))
        assert collect_sorted_tuples(store.summary.read(), "summary_date") == [
            (time_ago(400).date(),)
        ]
        assert store.top_articles.is_empty()
        # Use a synthetic article URL on one of the default trusted domains.
        send_batch(
            make_event(2), make_event(3, source_url="https://www.bbc.com/made-up")
        )
        assert collect_sorted_tuples(
            store.summary.read(), "summary_date", "event_count"
        ) == [(REFERENCE_TIME.date(), 2)]
        assert collect_sorted_tuples(
            store.top_articles.read(), "article_rank", "is_reputable"
        ) == [(1, 1), (2, 0)]
    finally:
        query.stop()


@pytest.mark.parametrize("table", ["seen", "windows"])
def test_sliding_windows_count_each_event_once(
    spark, countries, tmp_path, inbox, crash_after_commit, table
):
    sliding_tone = SlidingTone(spark, str(tmp_path / "tone"), window_hours=2)
    first_batch = [make_feed_record(1), make_feed_record(1, line_no=2, avg_tone="9")]
    second_batch = [
        make_feed_record(1, avg_tone="9"),
        make_feed_record(2, date_added="20240130135959", avg_tone="-6"),
    ]

    def send_batch(records):
        replay(
            [make_feed_records_df(spark, records)],
            inbox,
            lambda stream_df: sliding_tone.start(stream_df, countries),
        )

    crash_after_commit(getattr(sliding_tone, table), lambda: send_batch(first_batch))
    send_batch([row | {"file_name": file_name(1)} for row in second_batch])

    actual = collect_sorted_tuples(
        sliding_tone.read(), "window_start", "event_count", "avg_tone"
    )
    assert [(window_start.hour, *metrics) for window_start, *metrics in actual] == [
        (11, 1, -2),
        (12, 2, -4),
        (13, 1, -6),
    ]


def test_repeated_batches_bound_folder_count_and_rewrite_only_affected_months(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_APPENDED_FOLDERS", 2)
    sliding_tone = SlidingTone(spark, str(tmp_path), window_hours=1)
    sliding_tone.apply_batch(
        make_pending_events_df(spark, [make_event(0, event_ts=time_ago(100))]), "first"
    )
    old_month_folders = set(sliding_tone.windows.current().folders)
    for batch_id in range(1, 6):
        sliding_tone.apply_batch(
            make_pending_events_df(
                spark, [make_event(0), make_event(batch_id - 1), make_event(batch_id)]
            ),
            f"batch {batch_id}",
        )
        assert len(sliding_tone.seen.current().folders) <= 3
    assert old_month_folders < set(sliding_tone.windows.current().folders)
    assert collect_sorted_tuples(
        sliding_tone.read(), "window_start", "event_count"
    ) == [(time_ago(100), 1), (REFERENCE_TIME, 5)]


def test_alert_is_raised_and_retracted(spark, tmp_path):
    alerts = EscalationAlerts(
        spark,
        str(tmp_path),
        make_daily_tone_log_df(spark, AA=[-1.0, -2.0, -3.0, -50.0]),
    )
    anomalous_df = make_pending_events_df(
        spark, [make_event(10, avg_tone=-5.0), make_event(0, avg_tone=9.0)]
    )
    for _ in range(2):
        alerts.apply_batch(anomalous_df, "first")
        assert collect_sorted_tuples(
            alerts.read(), "event_date", "event_count", "z_score"
        ) == [(REFERENCE_TIME.date(), 1, -3)]
    alerts.apply_batch(
        make_pending_events_df(
            spark, [make_event(10, avg_tone=-90.0), make_event(11, avg_tone=0.0)]
        ),
        "second",
    )
    assert alerts.read().isEmpty()


def test_each_change_is_appended_exactly_once(
    spark, tmp_path, inbox, crash_after_commit
):
    change_feed = ChangeFeed(
        spark,
        str(tmp_path / "feed"),
        make_event_log_df(spark, [make_event(1, num_sources=5)]),
    )

    def send_batch(slot, *rows):
        events = (
            make_event(
                event_id,
                file_name=file_name(slot),
                line_no=line_no,
                num_sources=num_sources,
            )
            for line_no, (event_id, num_sources) in enumerate(rows, 1)
        )
        replay([make_pending_events_df(spark, events)], inbox, change_feed.start)

    crash_after_commit(
        change_feed.changes,
        lambda: send_batch(0, (1, 4), (2, 3), (1, 6), (2, 3), (1, 6)),
    )
    send_batch(1, (2, 2), (2, None), (2, 9), (1, 7))

    assert collect_sorted_tuples(
        change_feed.read(),
        "event_id",
        "change_no",
        "change_kind",
        "line_no",
        "num_sources",
    ) == [
        (1, 1, "update", 3, 6),
        (1, 2, "update", 4, 7),
        (2, 1, "insert", 2, 3),
        (2, 2, "update", 2, None),
    ]


def test_feed_health_attributes_late_file_to_its_slot_date(
    spark, tmp_path, inbox, crash_after_commit
):
    feed_health = FeedHealth(spark, str(tmp_path / "health"))

    def send_file(name, landed_at, content):
        row = {"file_name": name, "landed_at": landed_at, "zip_bytes": content}
        replay([make_df(spark, FEED_ARCHIVES_SCHEMA, [row])], inbox, feed_health.start)

    one_hour_later = time_ago(seconds=-3600)
    crash_after_commit(
        feed_health.health,
        lambda: send_file(
            file_name(0, 1),
            one_hour_later,
            make_feed_archive(make_feed_record(1), make_feed_record(2)),
        ),
    )
    send_file(file_name(0, 2), time_ago(-200), b"")

    assert collect_sorted_tuples(feed_health.read(), *feed_health.read().columns) == [
        (REFERENCE_TIME.date(), 2, 1, 1, 1, 0, 2)
    ]
