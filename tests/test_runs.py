"""End-to-end tests on a small on-disk feed, through the library API and the CLI."""

import json

import pytest

from tests.builders import (
    make_feed_archive,
    make_box,
    make_event,
    file_name,
    make_df,
    make_geometry,
    make_event_log_df,
    make_feed_record,
    write_feed,
)
from tests.expected import collect_sorted_tuples
from tremorline.cli import main
from tremorline.errors import EmptyInputError
from tremorline.plans.ingest import catch_up, ingest, load_countries, rebuild
from tremorline.schemas import MAP_LAYER_SCHEMA, ROOT_CODES_SCHEMA
from tremorline.settings import RootCodeRange, RunSettings
from tremorline.storage.store import Store


def make_feed_cli_args(feed):
    return [
        "--manifest",
        feed.manifest,
        "--landing",
        feed.landing,
        "--boundaries",
        feed.boundaries,
    ]


def test_cli_runs_end_to_end(spark, tmp_path):
    feed = write_feed(
        tmp_path / "a feed",
        {
            file_name(0): make_feed_archive(make_feed_record(1)),
            file_name(1): make_feed_archive(
                make_feed_record(2),
                make_feed_record(3, action_geo_long="15"),
                make_feed_record(4, action_geo_long="10"),
            ),
            file_name(2): b"<html>Not found</html>",
            file_name(3): None,
            file_name(4): make_feed_archive(
                make_feed_record(2, num_sources="8", avg_tone="9"),
                make_feed_record(5, event_root_code="20"),
                make_feed_record(6, avg_tone="-4", source_url="https://wire.example/6"),
            ),
        },
    )
    store_path, articles_path, features_path = (
        str(tmp_path / name) for name in ("the store", "articles", "features")
    )
    store_args = ["--store", store_path, "--location", "top_articles", articles_path]
    make_df(spark, MAP_LAYER_SCHEMA, [{"objectid": 1, "iso": "AA"}]).select(
        "objectid", "iso"
    ).write.parquet(features_path)
    run_args = [
        "--mode",
        "hourly",
        "--root-codes",
        "10",
        "19",
        "--clock",
        "2024-01-31",
        "--trusted",
        "wire.example",
    ]

    assert main(["setup", *store_args, "--map-features", features_path], spark) == 0
    assert (
        main(
            ["run", *store_args, *make_feed_cli_args(feed), *run_args, "--export-json"],
            spark,
        )
        == 0
    )
    assert (
        main(["prune", *store_args], spark)
        == main(["compact", *store_args], spark)
        == 0
    )
    assert (
        main(
            [
                "query",
                "event_breakdown",
                "--data",
                store_path,
                "--output",
                str(tmp_path / "report"),
            ],
            spark,
        )
        == 0
    )

    store = Store(spark, store_path, {"top_articles": articles_path})
    logged_events = collect_sorted_tuples(
        store.log.read(), "event_id", "country_code", "avg_tone", "num_sources"
    )
    assert logged_events == [(2, "AA", -2, 8), (3, "NA", -2, 1), (6, "AA", -4, 1)]
    skipped_files = collect_sorted_tuples(
        store.skipped_files.read(), "file_name", "status"
    )
    assert skipped_files == [(file_name(2), "damaged"), (file_name(3), "absent")]
    assert collect_sorted_tuples(
        store.summary.read(), "country_code", "event_count"
    ) == [("AA", 2), ("NA", 1)]
    assert collect_sorted_tuples(store.map_layer.read(), "avg_tone_yesterday") == [
        (-3,)
    ]
    ranked_articles = collect_sorted_tuples(
        store.top_articles.read(), "country_code", "article_rank", "is_reputable"
    )
    assert ranked_articles == [("AA", 1, 1), ("AA", 2, 0), ("NA", 1, 0)]
    (export_path,) = (tmp_path / "the store").glob(
        "exports/*/daily_summary/chunk-000001.json"
    )
    assert (
        json.loads(export_path.read_text())[0]["attributes"]["summary_date"]
        == 1706572800000
    )
    report = collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "report")),
        "country_code",
        "code_label",
        "event_count",
    )
    assert report == [("AA", "PROTEST", 2), ("NA", "PROTEST", 1)]


def test_cli_watch_applies_one_year_retention(spark, store, tmp_path):
    expired_record = make_feed_record(
        2, date_added="20230130120000", action_geo_long="15"
    )
    feed = write_feed(
        tmp_path, {file_name(): make_feed_archive(make_feed_record(1), expired_record)}
    )
    assert (
        main(
            [
                "watch",
                "--store",
                str(tmp_path / "store"),
                *make_feed_cli_args(feed),
                "--mode",
                "hourly",
            ],
            spark,
        )
        == 0
    )
    assert collect_sorted_tuples(store.log.read(), "event_id") == [(1,)]
    assert collect_sorted_tuples(
        store.alerts.read(), "country_code", "event_count"
    ) == [("AA", 1), ("NA", 0)]


def test_spatial_index_is_rebuilt_only_when_boundaries_change(spark, store, tmp_path):
    def locate_point(iso):
        feed = write_feed(
            tmp_path, {}, [(iso, make_geometry([make_box(0, 0, 10, 10)]))]
        )
        located_df = load_countries(store, feed.boundaries).locate(
            spark.sql("SELECT 5D AS lon, 5D AS lat")
        )
        return (
            collect_sorted_tuples(located_df, "country_code"),
            located_df.inputFiles(),
        )

    initial, unchanged, changed = map(locate_point, ["AA", "AA", "BB"])
    assert initial == unchanged and (initial[0], changed[0]) == ([("AA",)], [("BB",)])


def test_cli_query_writes_result(spark, samples, tmp_path):
    data_dir = str(samples / "sf0.001")
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "check_inputs",
                "--data",
                data_dir,
                "--clock",
                "2024-01-31",
                "--output",
                output_path,
            ],
            spark,
        )
        == 0
    )
    assert (
        collect_sorted_tuples(spark.read.parquet(output_path), "outcome")
        == [("run",)] * 4
    )


@pytest.mark.parametrize(
    ("job", "files", "iso"),
    [
        (ingest, {}, "AA"),
        (rebuild, {file_name(): make_feed_archive(make_feed_record(2))}, "-99"),
    ],
    ids=["no listed file", "no valid shape"],
)
def test_run_with_empty_input_fails_before_modifying_tables(
    spark, store, tmp_path, job, files, iso
):
    store.log.replace(make_event_log_df(spark, [make_event(1)]))
    versions = [table.current() for table in store.tables]
    with pytest.raises(EmptyInputError):
        job(
            store,
            write_feed(
                tmp_path, files, [(iso, make_geometry([make_box(0, 0, 10, 10)]))]
            ),
            RunSettings(),
        )
    assert [table.current() for table in store.tables] == versions


def test_rebuild_overwrites_existing_data_even_with_no_events(spark, store, tmp_path):
    store.log.replace(make_event_log_df(spark, [make_event(1)]))
    store.summary.follow(store.log)
    store.labels.replace(
        make_df(spark, ROOT_CODES_SCHEMA, [{"root_code": 14}, {"root_code": 99}])
    )
    rebuild(
        store,
        write_feed(
            tmp_path,
            {file_name(): make_feed_archive(make_feed_record(2, event_root_code="01"))},
        ),
        RunSettings(),
    )
    assert store.log.read().isEmpty()
    assert store.summary.read().isEmpty()
    labels = dict(collect_sorted_tuples(store.labels.read(), "root_code", "code_label"))
    assert (list(labels), labels[14]) == (list(range(1, 21)), "PROTEST")


def test_catch_up_resumes_original_plan_after_crash(store, tmp_path, monkeypatch):
    files = {
        file_name(slot): make_feed_archive(
            make_feed_record(slot), make_feed_record(100, num_sources=str(slot))
        )
        for slot in range(3)
    }
    feed = write_feed(tmp_path, files)
    original_commit = store.log.table.commit

    def commit_only_once(pending_version):
        if store.log.table.exists():
            raise OSError("power cut")
        original_commit(pending_version)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(store.log.table, "commit", commit_only_once)
        catch_up(store, feed, "after the outage", slots=3, slots_per_batch=2)
    extended_feed = write_feed(
        tmp_path, files | {file_name(3): make_feed_archive(make_feed_record(3))}
    )
    reports = catch_up(
        store, extended_feed, "after the outage", slots=3, slots_per_batch=2
    )

    assert [
        (r.batch_no, r.files_read, r.records_kept, r.events_added) for r in reports
    ] == [(1, 2, 4, 3), (2, 1, 2, 1)]
    assert collect_sorted_tuples(store.log.read(), "event_id", "num_sources") == [
        (0, 1),
        (1, 1),
        (2, 1),
        (100, 2),
    ]


def test_settings_have_defaults_and_reject_invalid_values():
    assert (RunSettings().run_size, RunSettings(rebuild=True).run_size) == (1164, 35040)
    with pytest.raises(ValueError):
        RunSettings(slots=0)
    with pytest.raises(ValueError):
        RootCodeRange(20, 10)
