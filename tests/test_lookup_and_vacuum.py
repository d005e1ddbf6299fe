"""Tests for ID lookups that avoid a full table scan, and for vacuuming obsolete data files."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    time_ago,
    make_event,
    make_event_log_df,
    make_pending_events_df,
)
from tests.expected import (
    assert_same_rows,
    run_reference_sql,
    collect_rows,
    collect_sorted_tuples,
)
from tremorline.filesystem import OwnedFolder
from tremorline.operators import joins
from tremorline.operators.joins import KeyFilter
from tremorline.queries.log import (
    STORE_VACUUM_CONTENT_SQL,
    event_log_extract,
    store_vacuum,
)
from tremorline.storage import keyed
from tremorline.storage.store import Store


@pytest.fixture
def year(spark, store):
    """Return a twelve-month event log whose IDs increase with event time, from 1000 to 1359."""
    store.log.replace(
        make_event_log_df(
            spark,
            [make_event(1359 - day, event_ts=time_ago(day)) for day in range(360)],
        ),
        rebalance=True,
    )
    return store.log


def list_data_files(table):
    return list(Path(table.folder.uri.removeprefix("file:")).rglob("*.parquet"))


def test_small_lookup_with_old_id_skips_most_files(spark, year):
    year.upsert(
        make_pending_events_df(
            spark, [make_event(1200, num_sources=7), make_event(2000)]
        )
    )
    request_df = make_pending_events_df(
        spark, [make_event(n) for n in (1001, 1001, 1200, 1358, 1359, 1500)]
    )
    result_df = year.look_up(request_df)
    assert collect_sorted_tuples(result_df, "event_id", "is_logged", "num_sources") == [
        (1001, True, 1),
        (1200, True, 7),
        (1358, True, 1),
        (1359, True, 1),
        (1500, False, None),
    ]
    assert (len(result_df.inputFiles()), len(year.read().inputFiles())) == (4, 14)
    assert year.look_up(request_df.limit(0)).isEmpty()


def test_data_files_are_sorted_by_event_id(year):
    for path in list_data_files(year.table):
        ids = pq.read_table(path)["event_id"].to_pylist()
        assert ids == sorted(ids)


def test_last_day_extract_reads_one_monthly_partition(spark, year, tmp_path):
    assert len(event_log_extract(spark, str(tmp_path / "store")).inputFiles()) == 1


@pytest.mark.parametrize(
    "broadcast_limit",
    [joins.MAX_BROADCAST_KEYS, 0],
    ids=["exact keys", "coarse ranges"],
)
def test_range_pushdown_preserves_all_non_null_keys(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_limit)
    keys = [-(2**63), 2**63 - 1, *(n**3 for n in range(-100, 100))]
    keys_df = spark.createDataFrame([(key,) for key in [*keys, None]], "event_id long")
    assert collect_sorted_tuples(KeyFilter(keys_df).narrow(keys_df), "event_id") == [
        (key,) for key in sorted(keys)
    ]


def test_repeated_upserts_keep_folder_count_bounded(spark, store, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_APPENDED_FOLDERS", 2)
    for run in range(1, 7):
        store.log.upsert(
            make_pending_events_df(
                spark, [make_event(0, num_sources=run), make_event(run)]
            )
        )
        assert len(store.log.table.current().folders) <= 6
    assert collect_sorted_tuples(store.log.read(), "event_id", "num_sources") == [
        (0, 6),
        *((run, 1) for run in range(1, 7)),
    ]


def test_vacuum_keeps_only_current_rows_and_reclaims_storage(spark, store, year):
    year.upsert(
        make_pending_events_df(
            spark, [make_event(1300, num_sources=7), make_event(1301), make_event(2000)]
        ),
        retention_days=100,
    )
    expected = collect_rows(year.read())
    bytes_before = sum(path.stat().st_size for path in list_data_files(year.table))
    before, after = store.vacuum()["event_log"]
    assert_same_rows(year.read(), expected)
    assert (
        sum(pq.read_metadata(path).num_rows for path in list_data_files(year.table))
        == len(expected)
        == 101
    )
    assert after.file_count == len(list_data_files(year.table)) < before.file_count
    assert (
        after.byte_count
        == sum(path.stat().st_size for path in list_data_files(year.table))
        < bytes_before
    )
    assert store.vacuum()["event_log"] == (after, after)


def test_interrupted_vacuum_preserves_data_and_completes_on_retry(year, monkeypatch):
    expected = collect_rows(year.read())
    original_remove = OwnedFolder.remove
    year.prune(100)

    def remove_then_raise(folder, name):
        original_remove(folder, name)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(OwnedFolder, "remove", remove_then_raise)
        year.table.vacuum()
    assert_same_rows(
        year.read(), [row for row in expected if row["event_ts"] > time_ago(100)]
    )
    assert year.table.obsolete_folders()
    year.table.vacuum()
    assert not year.table.obsolete_folders() and year.table.rows_in_storage() == 100


def test_vacuum_lists_but_does_not_delete_folders_from_other_runs(
    spark, year, tmp_path
):
    existing_files = list_data_files(year.table)
    reopened_store = Store(spark, str(tmp_path / "store"))
    reopened_store.log.compact(vacuum=True)
    assert all(path.exists() for path in existing_files)
    assert len(reopened_store.log.table.obsolete_folders()) == 1


def test_store_vacuum_matches_reference_on_sample_data(spark, samples):
    data_dir = str(samples / "sf0.001")
    report = collect_rows(store_vacuum(spark, data_dir))
    for row in report:
        assert 0 < row.pop("files_after") < row.pop("files_before")
        assert 0 < row.pop("bytes_after") < row.pop("bytes_before")
    assert_same_rows(report, run_reference_sql(data_dir, STORE_VACUUM_CONTENT_SQL))
