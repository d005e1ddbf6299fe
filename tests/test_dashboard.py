"""Test dashboard table publishing, JSON exports and receipt reconciliation."""

import json
import random

import pytest

from tests.builders import (
    REFERENCE_TIME,
    time_ago,
    make_event,
    make_df,
    make_event_log_df,
    make_pending_events_df,
)
from tests.expected import assert_same_rows, collect_sorted_tuples
from tremorline.operators.articles import rank_daily_articles, top_articles
from tremorline.operators.receipts import reconcile_receipts
from tremorline.operators.reputation import TrustedDomains
from tremorline.operators.tone import (
    MAP_TONE_COLUMNS,
    compute_totals_by_age,
    compute_trailing_tones,
)
from tremorline.plans.publish import (
    publish_articles,
    publish_dashboard,
    publish_map,
    refresh_dashboard,
)
from tremorline.schemas import MAP_LAYER_SCHEMA, PUBLISH_RECEIPTS_SCHEMA
from tremorline.settings import RunSettings
from tremorline.storage.exports import export_records
from tremorline.storage.store import Store


@pytest.fixture(scope="module")
def trusted(spark):
    return TrustedDomains.of(spark, ["wire.example"])


@pytest.fixture(scope="module")
def windowed_log(spark):
    tones_by_age = {0: -2.0, 1: -4.0, 7: -6.0, 30: -8.0, 400: -10.0}
    events = [
        make_event(days, event_ts=time_ago(days), avg_tone=tone)
        for days, tone in tones_by_age.items()
    ]
    events.append(
        make_event(1000, country_code="BB", event_ts=time_ago(10), avg_tone=3.0)
    )
    events.append(make_event(1001, country_code="NA", avg_tone=None))
    return make_event_log_df(spark, events)


def features(spark, *iso_codes):
    rows = (
        {"objectid": object_id, "iso": iso, **dict.fromkeys(MAP_TONE_COLUMNS, 99.0)}
        for object_id, iso in enumerate(iso_codes)
    )
    return make_df(spark, MAP_LAYER_SCHEMA, rows)


def test_windows_exclude_lower_bound_and_distinguish_no_events_from_null_tones(
    windowed_log,
):
    totals_df = compute_totals_by_age(windowed_log)
    assert collect_sorted_tuples(
        compute_trailing_tones(totals_df), "country_code", *MAP_TONE_COLUMNS
    ) == [
        ("AA", -2, -3, -4, -6),
        ("BB", 0, 0, 3, 3),
        ("NA", None, None, None, None),
    ]
    bounded_df = compute_trailing_tones(totals_df, longest_days=365, empty=None)
    assert collect_sorted_tuples(
        bounded_df, "country_code", "avg_tone_7d", "avg_tone_365d", "events_365d"
    )[:2] == [
        ("AA", -3, -5, 4),
        ("BB", None, 3, 1),
    ]


def test_updates_only_features_with_exact_country_code_match(
    spark, store, windowed_log
):
    store.load_map_features(features(spark, "AA", "AA", "NA", "aa", "AA ", None, "ZZ"))
    publish_map(store, compute_totals_by_age(windowed_log))
    actual = [
        row[1:]
        for row in collect_sorted_tuples(
            store.map_layer.read(), "objectid", "avg_tone_7d", "was_updated"
        )
    ]
    assert actual == [(-3, True), (-3, True), (None, True)] + [(99, False)] * 4


def test_articles_are_deduplicated_before_ranking(spark, trusted):
    articles = [
        ("https://wire.example/a", 2),
        ("https://wire.example/a", 99),
        ("https://WIRE.EXAMPLE/b", 5),
        ("https://notwire.example.test/c", None),
        ("https://wire.test/d", 50),
        (None, 7),
        (None, 70),
        ("https://other.example/e", 7),
    ]
    log_df = make_event_log_df(
        spark,
        (
            make_event(n, source_url=url, num_sources=count)
            for n, (url, count) in enumerate(articles, 1)
        ),
    )
    assert collect_sorted_tuples(
        top_articles(log_df, trusted), "article_rank", "event_id"
    ) == [(1, 3), (2, 1), (3, 4), (4, 5), (5, 6)]
    assert collect_sorted_tuples(
        top_articles(log_df, trusted, reputable_only=True), "event_id"
    ) == [(1,), (3,), (4,)]


def test_previous_rank_requires_same_url_on_previous_day(spark, trusted):
    same_url_events = [
        make_event(
            10 + days, event_ts=time_ago(days), source_url="https://wire.example/live"
        )
        for days in (0, 1, 3)
    ]
    null_url_events = [
        make_event(20 + days, event_ts=time_ago(days), source_url=None)
        for days in (0, 1)
    ]
    ranks = dict(
        collect_sorted_tuples(
            rank_daily_articles(
                make_event_log_df(spark, same_url_events + null_url_events), trusted
            ),
            "event_id",
            "previous_rank",
        )
    )
    assert ranks == {10: 1, 11: None, 13: None, 20: None, 21: None}


def test_last_day_window_has_inclusive_start_and_no_upper_bound(spark, store, trusted):
    timestamps = [time_ago(1, seconds=1), time_ago(1), time_ago(-5)]
    log_df = make_event_log_df(
        spark,
        (make_event(n, event_ts=ts, num_sources=n) for n, ts in enumerate(timestamps)),
    )
    assert (
        publish_articles(
            store,
            log_df,
            trusted,
            RunSettings(clock=REFERENCE_TIME.replace(tzinfo=None)),
        )
        == 2
    )
    assert collect_sorted_tuples(store.top_articles.read(), "numsources") == [
        (1,),
        (2,),
    ]


def test_empty_log_leaves_published_tables_unchanged(spark, store, trusted):
    store.load_map_features(features(spark, "AA"))
    for events in ([make_event(1)], []):
        publish_dashboard(
            store,
            make_event_log_df(spark, events),
            trusted,
            RunSettings(clock=REFERENCE_TIME),
        )
        assert collect_sorted_tuples(store.summary.read(), "event_count") == [(1,)]
        assert collect_sorted_tuples(store.map_layer.read(), "avg_tone_7d") == [(-2,)]
        assert collect_sorted_tuples(store.top_articles.read(), "article_rank") == [
            (1,)
        ]


def test_incremental_refresh_matches_full_publish(spark, store, trusted, tmp_path):
    rng = random.Random(1)
    settings = RunSettings(clock=REFERENCE_TIME)
    events = [
        make_event(
            n,
            event_ts=time_ago(n / 8),
            country_code=rng.choice(["AA", "NA"]),
            avg_tone=rng.uniform(-9, 3),
        )
        for n in range(600)
    ]
    reference_store = Store(spark, str(tmp_path / "afresh"))
    for target_store in (store, reference_store):
        target_store.load_map_features(features(spark, "AA", "NA", "ZZ"))
    for batch in (events[1::2], [*events[::2], make_event(7, num_sources=40)]):
        store.log.upsert(make_pending_events_df(spark, batch))
        refresh_dashboard(store, trusted, settings)
    publish_dashboard(reference_store, store.log.read(), trusted, settings)
    for table_name in ("summary", "map_layer", "top_articles"):
        assert_same_rows(
            getattr(store, table_name).read(),
            getattr(reference_store, table_name).read(),
        )


def test_export_writes_one_json_file_per_chunk_and_preserves_nulls(spark, tmp_path):
    df = spark.range(0, 450, 1, 7).selectExpr(
        "449 - id AS number", "CAST(NULL AS double) AS tone"
    )
    export_records(df, ["number"], str(tmp_path))
    chunks = [
        json.loads(path.read_text()) for path in sorted(tmp_path.glob("chunk-*.json"))
    ]
    assert [len(chunk) for chunk in chunks] == [200, 200, 50]
    assert sum(chunks, []) == [
        {"attributes": {"number": number, "tone": None}} for number in range(450)
    ]
    with pytest.raises(FileExistsError):
        export_records(df, ["number"], str(tmp_path))


def test_reconciliation_counts_only_boolean_true_success_in_well_formed_responses(
    spark,
):
    # The responses are synthetic, and most are intentionally malformed.
    entries = [
        {"success": True},
        {"success": "true"},
        {"success": 1},
        {"Success": True},
        {"error": {"success": True}},
    ]
    expected = {
        json.dumps(
            {"addResults": [*entries, None, 3, [{"success": True}], '{"success":true}']}
        ): (9, 1),
        ' {"updateResults":[{"success":true}], "addResults":[{"success":true},{"success":true}]}\n': (
            2,
            2,
        ),
        '{"addResults":[{"success":true}]} trailing': (0, 0),
        '{"addResults":[{"success":true}]}}': (0, 0),
        '{"addResults":[{"success":true}]},"x":1': (0, 0),
        '{"addResults":[{"success":true}]},{"seal":""}]': (0, 0),
        '{"addResults":[{"success":true}]},{}': (0, 0),
        '{"addResults":[{"success":true},{"success":true,"a":1,"a":2}]}': (2, 2),
        r'{"addResults":[{"success":true,"note":"\\\"\\"},"{\u0022success\u0022:true}"]}': (
            2,
            1,
        ),
        '{"addResults":[{"success":true}]': (0, 0),
        '{"addResults":[{"success":true}],"other":{': (0, 0),
        '[{"addResults":[{"success":true}]}]': (0, 0),
        '{"addresults":[{"success":true}]}': (0, 0),
        '{"addResults":{"success":true}}': (0, 0),
        "{'addResults':[{'success':true}]}": (0, 0),
        "<html>": (0, 0),
        None: (0, 0),
    }
    receipts = [
        {"receipt_id": n, "rows_sent": 2, "response_json": response}
        for n, response in enumerate(expected)
    ]
    report_df = reconcile_receipts(
        make_df(spark, PUBLISH_RECEIPTS_SCHEMA, receipts + receipts[:2])
    )
    assert collect_sorted_tuples(
        report_df, "receipt_id", "results_returned", "rows_committed", "is_complete"
    ) == [
        (n, returned, committed, committed == 2)
        for n, (returned, committed) in enumerate(expected.values())
    ]
