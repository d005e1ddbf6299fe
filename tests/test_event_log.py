"""Tests for event log upserts, retention pruning, compaction and failure handling."""

import random
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.builders import (
    REFERENCE_TIME,
    time_ago,
    make_event,
    file_name,
    make_df,
    make_event_log_df,
    make_pending_events_df,
)
from tests.expected import assert_same_rows, collect_sorted_tuples
from tremorline.errors import ConcurrentWriteError
from tremorline.operators import joins
from tremorline.operators.summaries import compute_daily_totals, with_daily_means
from tremorline.schemas import DAILY_SUMMARY_SCHEMA, EVENT_LOG_SCHEMA, ROOT_CODES_SCHEMA
from tremorline.storage.event_log import EventLog, get_latest_event_time


def upsert_reference(existing_rows, incoming_rows):
    log = {row["event_id"]: dict(row) for row in existing_rows}
    for row in sorted(
        incoming_rows,
        key=lambda row: (row["file_name"], row["line_no"], row["country_code"]),
    ):
        current = log.setdefault(row["event_id"], dict(row))
        for column in ("num_sources", "num_articles"):
            current[column] = (
                None
                if None in (current[column], row[column])
                else max(current[column], row[column])
            )
    return [
        {name: row[name] for name in EVENT_LOG_SCHEMA.names} for row in log.values()
    ]


def make_random_event(rng, event_id, **overrides):
    return make_event(
        event_id,
        event_ts=time_ago(rng.randrange(90)),
        country_code=rng.choice(["AA", "NA"]),
        avg_tone=rng.choice([None, -1.0, -7.5]),
        num_sources=rng.choice([None, *range(12)]),
        num_articles=rng.choice([None, *range(12)]),
        **overrides,
    )


def test_upsert_keeps_first_record_and_max_counts(spark, store):
    existing = [make_event(n, num_sources=3, num_articles=10) for n in (1, 2, 4)] + [
        make_event(3, avg_tone=None)
    ]
    store.log.replace(make_event_log_df(spark, existing))
    changed_fields = {"avg_tone": 5.0, "country_code": "BB", "event_ts": time_ago(-1)}
    incoming = [
        make_event(1, num_sources=7, num_articles=4, **changed_fields),
        make_event(2, num_sources=None, num_articles=12, **changed_fields),
        make_event(3, **changed_fields),
        make_event(5, country_code="ZZ"),
        make_event(5, country_code="CC"),
        make_event(
            5, file_name=file_name(1), line_no=1, num_articles=9, **changed_fields
        ),
    ]
    merge = store.log.upsert(make_pending_events_df(spark, incoming))
    columns = (
        "event_id",
        "event_ts",
        "country_code",
        "avg_tone",
        "num_sources",
        "num_articles",
    )
    assert collect_sorted_tuples(store.log.read(), *columns) == [
        (1, REFERENCE_TIME, "AA", -2.0, 7, 10),
        (2, REFERENCE_TIME, "AA", -2.0, None, 12),
        (3, REFERENCE_TIME, "AA", None, 1, 1),
        (4, REFERENCE_TIME, "AA", -2.0, 3, 10),
        (5, REFERENCE_TIME, "CC", -2.0, 1, 9),
    ]
    change_kinds = dict(
        collect_sorted_tuples(store.log.changes(merge), "event_id", "change_kind")
    )
    assert change_kinds == {1: "updated", 2: "updated", 3: "unchanged", 5: "inserted"}
    assert (merge.inserted, merge.updated, get_latest_event_time(merge.after)) == (
        1,
        2,
        REFERENCE_TIME,
    )


@pytest.mark.parametrize(
    "broadcast_limit",
    [joins.MAX_BROADCAST_KEYS, 0],
    ids=["small batches", "large batches"],
)
def test_batch_upserts_are_idempotent_and_match_row_by_row_reference(
    spark, store, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_limit)
    rng = random.Random(broadcast_limit)
    existing = [make_random_event(rng, event_id) for event_id in range(40)]
    batches = [
        [
            make_random_event(
                rng, rng.randrange(80), file_name=file_name(slot), line_no=n
            )
            for n in range(60)
        ]
        for slot in range(3)
    ]
    store.log.replace(make_event_log_df(spark, existing))
    for batch in batches:
        store.log.upsert(make_pending_events_df(spark, batch + batch[:5]))
    replay_result = store.log.upsert(make_pending_events_df(spark, batches[0]))
    assert (replay_result.inserted, replay_result.updated) == (0, 0)
    assert_same_rows(store.log.read(), upsert_reference(existing, sum(batches, [])))


def test_key_filter_prunes_most_rows_when_batch_exceeds_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 100)
    log_df = spark.range(-50_000, 50_000)
    batch_df = spark.range(49_000, 53_000).union(spark.range(-50_000, 40_000, 9_001))
    filtered_df = joins.KeyFilter(batch_df, "id").narrow(log_df)
    assert_same_rows(filtered_df.join(batch_df, "id"), log_df.join(batch_df, "id"))
    assert filtered_df.count() < 5_000


def test_upsert_does_not_rewrite_existing_files(spark, store):
    store.log.replace(
        make_event_log_df(spark, [make_event(1, event_ts=time_ago(200)), make_event(2)])
    )
    files_before = set(store.log.read().inputFiles())
    store.log.upsert(
        make_pending_events_df(spark, [make_event(1, num_sources=5), make_event(3)])
    )
    assert files_before < set(store.log.read().inputFiles())


@pytest.mark.parametrize(
    "partition_by", [[], ["country_code"]], ids=["flat", "partitioned"]
)
def test_import_copies_data_into_store(spark, store, tmp_path, partition_by):
    events_df = make_event_log_df(
        spark,
        [
            make_event(1, country_code="NA", event_ts=time_ago(400)),
            make_event(2),
            make_event(3, source_url=None),
        ],
    )
    events_df.repartition(3).write.partitionBy(*partition_by).parquet(
        str(tmp_path / "old log")
    )
    store.log.import_table(str(tmp_path / "old log"))
    assert_same_rows(store.log.read(), events_df)
    assert all("/store/" in path for path in store.log.read().inputFiles())
    store.log.prune()
    assert collect_sorted_tuples(store.log.read(), "event_id") == [(2,), (3,)]


def test_log_supports_hadoop_only_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.cluster.link./shared", tmp_path.as_uri()
    )
    make_event_log_df(spark, [make_event(1)]).write.parquet(
        "viewfs://cluster/shared/old"
    )
    log = EventLog(spark, "viewfs://cluster/shared/log")
    log.import_table("viewfs://cluster/shared/old")
    log.upsert(
        make_pending_events_df(spark, [make_event(1, num_sources=4), make_event(2)])
    )
    assert collect_sorted_tuples(log.read(), "event_id", "num_sources") == [
        (1, 4),
        (2, 1),
    ]


def test_empty_log_supports_upsert_prune_and_compact(spark, store):
    store.log.upsert(make_pending_events_df(spark, []), retention_days=365)
    store.log.prune()
    store.log.compact()
    assert store.log.read().dtypes == make_event_log_df(spark, []).dtypes
    assert store.log.read().isEmpty()


def test_failed_upsert_leaves_log_unchanged(spark, store):
    store.log.replace(make_event_log_df(spark, [make_event(1)]))
    failing_expr = when(col("event_id") == 3, raise_error("lost disk")).otherwise(
        col("source_url")
    )
    with pytest.raises(Exception, match="lost disk"):
        store.log.upsert(
            make_pending_events_df(
                spark, [make_event(1, num_sources=9), make_event(3)]
            ).withColumn("source_url", failing_expr)
        )
    assert collect_sorted_tuples(store.log.read(), "event_id", "num_sources") == [
        (1, 1)
    ]


def test_concurrent_writer_cannot_overwrite_commit(spark, store):
    stale_merge = store.log.prepare_merge(
        make_pending_events_df(spark, [make_event(1)])
    )
    store.log.upsert(make_pending_events_df(spark, [make_event(2)]))
    with pytest.raises(ConcurrentWriteError):
        store.log.table.commit(stale_merge.after)
    assert collect_sorted_tuples(store.log.read(), "event_id") == [(2,)]


@pytest.mark.parametrize("grain", ["month", "day"])
def test_prune_deletes_through_cutoff_and_rewrites_only_cutoff_partition(
    spark, tmp_path, grain
):
    log = EventLog(spark, str(tmp_path / "log"), grain)
    timestamps = [
        time_ago(500),
        time_ago(365),
        time_ago(365, seconds=-1),
        time_ago(100),
        REFERENCE_TIME,
    ]
    log.replace(
        make_event_log_df(
            spark,
            [
                make_event(event_id, event_ts=ts)
                for event_id, ts in enumerate(timestamps)
            ],
        )
    )
    recent_files = set(log.read(since=time_ago(100)).inputFiles())
    for _ in range(2):
        log.prune()
        assert collect_sorted_tuples(log.read(), "event_id") == [(2,), (3,), (4,)]
    assert len(recent_files) == 2
    assert recent_files < set(log.read().inputFiles())


def test_upsert_with_retention_drops_expired_events_and_their_revisions(spark, store):
    store.log.replace(
        make_event_log_df(spark, [make_event(1, event_ts=time_ago(400)), make_event(2)])
    )
    first_batch = [
        make_event(1, num_sources=50),
        make_event(2, num_sources=6),
        make_event(3, event_ts=time_ago(380)),
    ]
    store.log.upsert(make_pending_events_df(spark, first_batch), retention_days=365)
    store.log.upsert(
        make_pending_events_df(
            spark, [make_event(1, num_sources=4), make_event(3, event_ts=time_ago(380))]
        ),
        retention_days=365,
    )
    assert collect_sorted_tuples(store.log.read(), "event_id", "num_sources") == [
        (1, 4),
        (2, 6),
    ]


def test_compaction_preserves_rows_and_lists_obsolete_folders(spark, store):
    for run in range(3):
        store.log.upsert(
            make_pending_events_df(
                spark,
                [make_event(0, num_sources=run), make_event(run + 1, source_url=None)],
            )
        )
    fragmented_df = store.log.read()
    before, after = store.log.compact()
    assert (before.file_count, after.file_count) == (5, 1)
    assert 0 < after.byte_count < before.byte_count
    assert_same_rows(store.log.read(), fragmented_df)
    obsolete_names = [
        Path(folder).name for folder in store.log.table.obsolete_folders()
    ]
    assert len(obsolete_names) == 3
    assert not any(
        name in path
        for name in obsolete_names
        for path in store.log.read().inputFiles()
    )


def assert_summary_matches_log(store):
    store.summary.follow(store.log)
    recomputed_df = with_daily_means(compute_daily_totals(store.log.read())).select(
        *DAILY_SUMMARY_SCHEMA.names
    )
    assert_same_rows(store.summary.read(), recomputed_df)


def test_summary_refresh_catches_up_on_upserts_and_pruning(spark, store):
    store.log.replace(
        make_event_log_df(
            spark, [make_event(1, event_ts=time_ago(400), avg_tone=None), make_event(2)]
        )
    )
    assert_summary_matches_log(store)
    store.log.upsert(
        make_pending_events_df(
            spark,
            [
                make_event(2, avg_tone=9.0),
                make_event(3, event_ts=time_ago(400), goldstein=None),
            ],
        )
    )
    store.log.upsert(make_pending_events_df(spark, [make_event(4, avg_tone=-8.0)]))
    assert_summary_matches_log(store)
    assert store.summary.follow(store.log) == 0
    store.log.prune()
    assert_summary_matches_log(store)


def test_summary_refresh_handles_partial_day_at_retention_cutoff(spark, store):
    store.log.replace(
        make_event_log_df(
            spark,
            [
                make_event(1, event_ts=time_ago(365)),
                make_event(2, event_ts=time_ago(365, seconds=-1)),
            ],
        )
    )
    assert_summary_matches_log(store)
    store.log.upsert(
        make_pending_events_df(
            spark, [make_event(3), make_event(4, event_ts=time_ago(370))]
        ),
        retention_days=365,
    )
    store.log.compact()
    store.log.upsert(
        make_pending_events_df(spark, [make_event(5, event_ts=time_ago(380))])
    )
    changes = store.log.turnover(1, 4)
    assert (collect_sorted_tuples(changes.inserted, "event_id"), changes.cutoff) == (
        [(3,), (4,), (5,)],
        time_ago(365),
    )
    assert_summary_matches_log(store)


def test_summary_falls_back_to_full_refresh_without_change_history(spark, store):
    store.log.replace(make_event_log_df(spark, [make_event(1)]))
    assert_summary_matches_log(store)
    store.log.replace(make_event_log_df(spark, [make_event(2, country_code="BB")]))
    assert_summary_matches_log(store)
    store.log.upsert(make_pending_events_df(spark, [make_event(3)]))
    store.log.compact()
    for folder in store.log.table.obsolete_folders():
        shutil.rmtree(folder.removeprefix("file:"))
    assert_summary_matches_log(store)


def test_setup_is_idempotent_and_preserves_existing_rows(spark, store):
    store.labels.replace(
        make_df(
            spark,
            ROOT_CODES_SCHEMA,
            [{"root_code": 12}, {"root_code": 99, "code_label": "Own desk"}],
        )
    )
    store.log.replace(make_event_log_df(spark, [make_event(1)]))
    store.set_up()
    versions = [table.current() for table in store.tables]
    store.set_up()
    assert [table.current() for table in store.tables] == versions
    assert all(version.number for version in versions)
    labels = dict(collect_sorted_tuples(store.labels.read(), "root_code", "code_label"))
    assert (len(labels), labels[12], labels[14], labels[99]) == (
        21,
        None,
        "PROTEST",
        "Own desk",
    )
    assert store.log.read().count() == 1
