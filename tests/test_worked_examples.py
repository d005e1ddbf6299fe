"""Tests for the built-in queries on small inputs, with hand-computed results for nulls, ties and boundary values."""

from datetime import UTC, date, datetime

import pytest

from tests.builders import (
    REFERENCE_TIME,
    time_ago,
    make_feed_archive,
    make_event,
    file_name,
    make_feed_record,
    write_tables,
)
from tests.expected import assert_same_rows
from tremorline.queries import (
    dashboard,
    escalation,
    log,
    news,
    places,
    records,
    runs,
    tone,
)

TODAY = REFERENCE_TIME.date()
JANUARY = date(2024, 1, 1)
WIRE_URL = "https://wire.example/a"


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a query on the given tables and asserts its rows equal `expected`, ignoring order."""

    def assert_query_result(query, expected, **tables):
        result_df = query(spark, write_tables(tmp_path, **tables))
        assert_same_rows(
            result_df,
            [dict(zip(result_df.columns, row, strict=True)) for row in expected],
        )

    return assert_query_result


def make_date_added_field(timestamp):
    return {"date_added": f"{timestamp:%Y%m%d%H%M%S}"}


def make_baseline_events(first_id, country_code, newest=1):
    """Build events on three prior days whose tones have mean -2 and standard deviation 1."""
    return [
        make_event(
            first_id + n,
            country_code=country_code,
            event_ts=time_ago(newest + n),
            avg_tone=-1.0 - n,
        )
        for n in range(3)
    ]


def test_field_quality_report(expect):
    malformed_record = make_feed_record(
        2,
        avg_tone=None,
        num_sources="1.5",
        action_geo_lat="",
        date_added="20240230120000",
    )
    error_counts = {
        "avg_tone": (1, 0),
        "num_sources": (0, 1),
        "action_geo_lat": (0, 1),
        "date_added": (0, 1),
    }
    valid_fields = [
        "global_event_id",
        "event_root_code",
        "goldstein_scale",
        "num_articles",
        "action_geo_long",
    ]
    expect(
        records.field_quality_report,
        [(TODAY, name, *counts, 1) for name, counts in error_counts.items()]
        + [(TODAY, name, 0, 0, 2) for name in valid_fields],
        feed_rows=[
            make_feed_record(1, event_root_code="03"),
            malformed_record,
            malformed_record,
        ],
    )


def test_log_feed_reconcile_reports_first_matching_finding(expect):
    feed_records = [make_feed_record(n, num_sources="5") for n in range(1, 7)] + [
        make_feed_record(6, line_no=9, num_sources="50")
    ]
    logged_events = [
        make_event(2, country_code="NA", event_ts=time_ago(1)),
        make_event(3, event_ts=time_ago(seconds=1)),
        make_event(4, num_articles=None),
        make_event(5, num_sources=None),
        make_event(6, num_sources=5),
        make_event(7),
    ]
    findings = [
        ("not_logged", 1, 1),
        ("other_country", 1, 2),
        ("other_time", 1, 3),
        ("counts_behind", 1, 4),
    ]
    expected = [("AA", *finding) for finding in [*findings, ("agrees", 2, 5)]]
    expect(
        records.log_feed_reconcile,
        expected,
        feed_rows=feed_records,
        event_log=logged_events,
    )


def test_resent_event_conflicts(expect):
    null_url_event = make_event(2, source_url=None, num_sources=None)
    pending_events = [
        make_event(1, avg_tone=None, num_articles=None),
        null_url_event,
        null_url_event | {"line_no": 9},
        make_event(3),
        make_event(3),
    ]
    expect(
        log.resent_event_conflicts,
        [
            (1, 2, True, False, False, True, False, 4, 1, True),
            (2, 2, False, False, False, False, False, None, 1, False),
        ],
        event_log=[make_event(1, num_sources=4), make_event(4)],
        pending_events=pending_events,
    )


def test_country_code_crosswalk_breaks_ties_by_lowest_code(expect):
    rows = [
        make_feed_record(
            line,
            action_geo_country_code=code,
            action_geo_long=lon,
            event_root_code="01",
        )
        for line, (code, lon) in enumerate(
            [("X", "15"), ("X", "5"), ("X", "10"), ("x", "15"), (None, "5")]
        )
    ]
    expected = [
        ("X", "AA", 1, 0.5, True),
        ("X", "NA", 1, 0.5, False),
        ("x", "NA", 1, 1.0, True),
    ]
    expect(places.country_code_crosswalk, expected, feed_rows=rows + rows[:1])


def test_outlet_profile(expect):
    events = [
        make_event(
            1,
            source_url="http://WWW.Blog.example:80/?via=wire.example",
            country_code="NA",
            avg_tone=None,
        ),
        make_event(
            2, source_url="https://blog.example/b", event_ts=time_ago(3), avg_tone=None
        ),
        make_event(3, source_url="wire.example without a scheme"),
        make_event(4, source_url=None),
    ]
    expect(
        news.outlet_profile,
        [("blog.example", 2, 2, 2, 1, None, "AA", time_ago(3), REFERENCE_TIME)],
        event_log=events,
    )


def test_dominant_outlets_two_percent_threshold_is_inclusive(expect):
    urls = (
        ["http://big.example"] * 195
        + ["http://edge.example"] * 4
        + ["http://rare.example", None]
    )
    expected = [("AA", "big.example", 195, 200), ("AA", "edge.example", 4, 200)]
    expect(
        news.dominant_outlets_approx,
        expected,
        event_log=[make_event(n, source_url=url) for n, url in enumerate(urls)],
    )


def test_tone_by_weighting(expect):
    events = [
        make_event(0, source_url=WIRE_URL, avg_tone=None),
        make_event(1, source_url=WIRE_URL, avg_tone=-1.0, num_articles=3),
        make_event(2, source_url=WIRE_URL, avg_tone=-5.0),
        make_event(3, source_url=None, avg_tone=-9.0, num_articles=-2),
        make_event(4, source_url=None, country_code="NA", num_articles=0),
    ]
    expected = [
        ("AA", JANUARY, 3, -5.0, -2.0, -1.0, -3.0),
        ("NA", JANUARY, 1, -2.0, None, None, None),
    ]
    expect(tone.tone_by_weighting, expected, event_log=events)


CRISIS_EVENTS = [
    *make_baseline_events(10, "AA"),
    make_event(13, event_ts=time_ago(365), root_code=20, avg_tone=90.0),
    make_event(1, root_code=19, avg_tone=-4.0, num_sources=None, source_url=None),
    make_event(2, root_code=19, avg_tone=None, num_sources=9, source_url=None),
    make_event(
        3, root_code=18, avg_tone=None, num_sources=2, event_ts=time_ago(1, seconds=-1)
    ),
    make_event(4, root_code=19, avg_tone=None, source_url=WIRE_URL),
    *make_baseline_events(20, "NA"),
    make_event(5, country_code="NA", avg_tone=-3.9),
]


def test_escalation_drivers_z_score_threshold_is_inclusive(expect):
    expected = [
        ("AA", 14, 0, 3, 0.0, 1.0, None, -2.0),
        ("AA", 18, 1, 0, 0.25, 0.0, None, None),
        ("AA", 19, 3, 0, 0.75, 0.0, -4.0, None),
    ]
    expect(escalation.escalation_drivers, expected, event_log=CRISIS_EVENTS)


def test_escalation_briefing_ranks_reputable_first_and_null_counts_last(expect):
    articles = [
        (4, WIRE_URL, 1, 1),
        (3, "https://news.example/3", 2, 0),
        (1, None, None, 0),
    ]
    expected = [
        ("AA", rank, -2.0, *article) for rank, article in enumerate(articles, start=1)
    ]
    expect(escalation.escalation_briefing, expected, event_log=CRISIS_EVENTS)


def test_map_layer_audit(expect):
    features = [
        {"objectid": object_id, "iso": iso}
        for object_id, iso in enumerate(["AA", "aa", None, "BB"])
    ]
    expected = [
        ("aa", 1, "bad_code", 0),
        (None, 2, "bad_code", 0),
        ("BB", 3, "no_events", 0),
        ("NA", None, "no_feature", 1),
    ]
    expect(
        dashboard.map_layer_audit,
        expected,
        map_layer=features,
        event_log=[make_event(1), make_event(2, country_code="NA")],
    )


def test_country_freshness(expect):
    expected = [
        ("AA", REFERENCE_TIME, REFERENCE_TIME, 0),
        ("NA", time_ago(2), REFERENCE_TIME, 172_800),
    ]
    expect(
        log.country_freshness,
        expected,
        event_log=[make_event(1), *make_baseline_events(2, "NA", newest=2)],
    )


def test_severe_violence_summary_uses_first_record_in_root_code_range(expect):
    rows = [
        make_feed_record(1, event_root_code="17"),
        make_feed_record(
            1, line_no=8, event_root_code="18", avg_tone="-6", goldstein_scale=None
        ),
        make_feed_record(1, line_no=9, event_root_code="20"),
        make_feed_record(2, event_root_code="20", avg_tone="?", goldstein_scale=None),
        make_feed_record(3, event_root_code="21"),
    ]
    expect(
        records.severe_violence_summary,
        [("AA", TODAY, 2, -6.0, None)],
        feed_rows=rows + rows,
    )


def test_combined_feed_summary_deduplicates_by_earliest_file_across_sources(expect):
    expect(
        records.combined_feed_summary,
        [("AA", TODAY, 2, -5.0, -5.0)],
        archives={
            file_name(1): make_feed_archive(
                make_feed_record(1, avg_tone="9"), make_feed_record(2, avg_tone="-8")
            )
        },
        feed_rows=[
            make_feed_record(1),
            make_feed_record(2, file_name=file_name(2), avg_tone="9"),
        ],
    )


def test_empty_snapshot_does_not_overwrite_previous_snapshot(expect):
    midnight = datetime(2024, 1, 30, tzinfo=UTC)
    before_midnight = datetime(2024, 1, 29, 23, 59, 59, tzinfo=UTC)
    expected = [
        (1, "NA", 1, before_midnight, 1),
        *((run, "AA", 1, midnight, min(run, 2)) for run in (1, 2, 3)),
    ]
    events = [
        make_event(1, event_ts=midnight),
        make_event(2, event_ts=before_midnight, country_code="NA"),
    ]
    expect(dashboard.snapshot_replace, expected, event_log=events)


def test_daily_repair_reports_only_slots_with_new_events(expect):
    feed_records = [
        make_feed_record(1),
        make_feed_record(3, **make_date_added_field(time_ago(seconds=-899))),
        make_feed_record(4, action_geo_long="15"),
        make_feed_record(5, **make_date_added_field(time_ago(200, seconds=1))),
    ]
    expect(
        runs.daily_repair,
        [(REFERENCE_TIME, 1, 2, 2), (time_ago(200, seconds=900), 0, 1, 1)],
        archives={file_name(): make_feed_archive(*feed_records)},
        event_log=[make_event(1, event_ts=time_ago(9)), make_event(2)],
    )


def test_scheduled_run_reports_published_values_per_country(expect):
    expect(
        runs.scheduled_run,
        [("AA", 2, 3, -4.0, 2, WIRE_URL), ("NA", 1, 1, None, 0, None)],
        archives={
            file_name(): make_feed_archive(
                make_feed_record(3),
                make_feed_record(4, avg_tone="-6", source_url=WIRE_URL),
            )
        },
        event_log=[
            make_event(1, event_ts=time_ago(7)),
            make_event(2, event_ts=time_ago(3), country_code="NA"),
        ],
        map_layer=[{"objectid": 1, "iso": "AA"}, {"objectid": 2, "iso": "AA"}],
    )


def test_escalation_watch_raises_and_clears_alerts(expect):
    logged_events = [
        *make_baseline_events(10, "AA"),
        make_event(1),
        *make_baseline_events(20, "NA"),
        make_event(2, country_code="NA", avg_tone=-5.0),
    ]
    logged_events += [
        *make_baseline_events(30, "BB"),
        make_event(3, country_code="BB", avg_tone=-4.0),
    ]
    logged_events.append(make_event(4, country_code="CC", event_ts=time_ago(365)))
    expect(
        runs.escalation_watch,
        [
            ("AA", 5, 0.0, -2.0, "raised"),
            ("NA", 5, -3.0, -1.0, "cleared"),
            ("BB", 4, -2.0, -2.0, "ongoing"),
            ("CC", 0, None, None, "none"),
        ],
        archives={
            file_name(): make_feed_archive(
                make_feed_record(5, avg_tone="-6"),
                make_feed_record(6, action_geo_long="15", avg_tone="-1"),
            )
        },
        event_log=logged_events,
    )


def test_retention_merge_and_incremental_refresh_reports(expect):
    tables = {
        "event_log": [
            make_event(1, event_ts=time_ago(365), country_code="NA"),
            make_event(2, event_ts=time_ago(364.5)),
            make_event(3),
        ],
        "pending_events": [
            make_event(3, num_sources=6),
            make_event(4, event_ts=time_ago(366)),
            make_event(5, num_sources=None),
        ],
    }
    expect(
        log.prune_retention,
        [("AA", 2, 2, 0, time_ago(364.5)), ("NA", 1, 0, 1, None)],
        **tables,
    )
    expect(
        log.rolling_window_merge,
        [(date(2023, 1, 1), 2, 1, 2, 1, 1), (JANUARY, 1, 1, 0, 2, 6)],
        **tables,
    )
    refreshed_days = [
        ("AA", time_ago(366).date(), 0, 1, -2.0, -5.0),
        ("AA", TODAY, 1, 2, -2.0, -5.0),
    ]
    expect(log.summary_incremental_refresh, refreshed_days, **tables)


def test_precursors_match_strictly_later_violence_within_seven_days(expect):
    def make_actor_record(event_id, root_code, timestamp, *actors):
        return make_feed_record(
            event_id,
            event_root_code=root_code,
            actor1_name=actors[0],
            actor2_name=actors[1],
            **make_date_added_field(timestamp),
        )

    precursor_records = [
        make_actor_record(1, "13", time_ago(17), "UNION", "POLICE"),
        make_actor_record(2, "13", time_ago(17, seconds=1), "UNION", "POLICE"),
        make_actor_record(3, "13", time_ago(10, seconds=5), "POLICE", "UNION"),
        make_actor_record(4, "14", time_ago(10), "UNION", "POLICE"),
        make_actor_record(5, "14", time_ago(7), "UNION", "COURT"),
        make_actor_record(6, "15", time_ago(7, seconds=-1), "COURT", "POLICE"),
        make_actor_record(7, "16", time_ago(11), "UNION", None),
    ]
    violence_records = [
        make_actor_record(8, "18", time_ago(10), "UNION", "POLICE"),
        make_actor_record(9, "19", REFERENCE_TIME, "COURT", "POLICE"),
    ]
    expected = [("AA", 13, 3, 2, 2 / 3, 5), ("AA", 14, 2, 0, 0.0, None)]
    expect(
        news.violence_precursors,
        expected,
        feed_rows=precursor_records + precursor_records,
        report_rows=violence_records,
    )
