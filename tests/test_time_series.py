"""Tests for z-scores, episodes, rolling metrics and coverage, using small series with hand-computed results."""

import random
from datetime import date

import pytest

from tests.builders import (
    REFERENCE_TIME,
    time_ago,
    make_event,
    file_name,
    make_df,
    make_event_log_df,
    make_daily_tone_log_df,
    make_pending_events_df,
)
from tests.expected import collect_sorted_tuples
from tremorline.operators import anomalies
from tremorline.operators.alert_audits import (
    compute_outlet_sensitivity,
    backtest_thresholds,
)
from tremorline.operators.correlation import compute_tone_correlations
from tremorline.operators.coverage import compute_arrival_lags, find_gaps
from tremorline.operators.summaries import summarise_periods
from tremorline.operators.tone import compute_rolling_tones
from tremorline.schemas import FEED_MANIFEST_SCHEMA
from tremorline.sources.manifest import parse_manifest


def test_z_score_requires_current_tone_and_nonzero_baseline_stddev(spark):
    log_df = make_daily_tone_log_df(
        spark,
        AA=[99.0, *[None] * 361, -1.0, -2.0, -3.0, -5.0],
        BB=[99.0, 98.0, 97.0, 96.0],
        CC=[-1.0, -2.0, -3.0, 9.0],
        DD=[0.1, 0.1 + 1e-12, 0.1, -5.0],
        EE=[-1.0, -5.0],
        FF=[-1.0, -2.0, -3.0, None],
    )
    scores_df = anomalies.compute_tone_scores(log_df)
    assert collect_sorted_tuples(
        scores_df, "country_code", "baseline_days", "baseline_stddev", "z_score"
    ) == [
        ("AA", 3, 1, -3),
        ("BB", 3, 1, -2),
        ("CC", 3, 1, 11),
        ("DD", 3, 0, None),
        ("EE", 1, None, None),
        ("FF", 3, 1, None),
    ]
    assert collect_sorted_tuples(
        anomalies.rank_escalations(scores_df), "severity_rank", "country_code"
    ) == [(1, "AA"), (2, "BB")]


def test_day_without_tone_ends_episode(spark):
    log_df = make_daily_tone_log_df(
        spark, AA=[-1.0, -2.0] * 40 + [-9.0, -20.0, None, -30.0]
    )
    actual = collect_sorted_tuples(
        anomalies.find_escalation_episodes(log_df),
        "start_date",
        "day_count",
        "worst_date",
        "is_ongoing",
    )
    assert actual == [
        (time_ago(3).date(), 2, time_ago(2).date(), False),
        (REFERENCE_TIME.date(), 1, REFERENCE_TIME.date(), True),
    ]


def test_outlet_sensitivity_flags_escalation_driven_by_single_outlet(spark):
    history_df = make_daily_tone_log_df(
        spark, **dict.fromkeys(["AA", "BB", "CC"], [-1.0, -2.0, -3.0, None])
    )
    current_tones = [
        ("AA", "dark", -10),
        ("AA", "calm", -2),
        ("BB", "dark", -9),
        ("BB", "calm", -7),
        ("CC", "dark", -9),
    ]
    events = (
        make_event(0, country_code=code, source_url=f"http://{outlet}/", avg_tone=tone)
        for code, outlet, tone in current_tones
    )
    sensitivity_df = compute_outlet_sensitivity(
        history_df.union(make_event_log_df(spark, events))
    )
    assert collect_sorted_tuples(
        sensitivity_df, "country_code", "z_score", "outlet", "z_without", "holds"
    ) == [
        ("AA", -4, "dark", 0, False),
        ("BB", -6, "dark", -5, True),
        ("CC", -7, "dark", None, False),
    ]


def test_consecutive_escalated_days_count_as_one_alert(spark):
    baseline = [-1.0, -3.0] * 40
    log_df = make_daily_tone_log_df(
        spark,
        AA=[*baseline, -9.0, -9.0],
        BB=[*baseline, -5.0, -2.0],
        CC=[*baseline, -2.0, -5.0],
    )
    backtest_df = backtest_thresholds(log_df, thresholds=[2, 4])
    assert collect_sorted_tuples(backtest_df, *backtest_df.columns) == [
        (2, 4, 3, 1, 0.5),
        (4, 2, 1, 1, 1),
    ]


def test_rolling_tones_are_event_weighted_and_include_days_without_events(spark):
    tones = [(4, -1.0), (4, -1.0), (3, -4.0), (1, None)]
    events = [
        make_event(n, event_ts=time_ago(days), avg_tone=tone)
        for n, (days, tone) in enumerate(tones)
    ]
    rolling_df = compute_rolling_tones(
        make_event_log_df(spark, [*events, make_event(9, country_code="BB")]),
        window_days=(2,),
    )
    actual = collect_sorted_tuples(
        rolling_df.filter("country_code = 'AA'"),
        "as_of_date",
        "day_events",
        "avg_tone_2d",
    )
    assert [row[1:] for row in actual] == [
        (2, -1),
        (1, -2),
        (0, -4),
        (1, None),
        (0, None),
    ]


def test_volume_baseline_includes_days_before_country_first_appears(spark):
    day_offsets = [3] * 2 + [2] * 4 + [1] * 10
    events = [
        make_event(n, event_ts=time_ago(days)) for n, days in enumerate(day_offsets)
    ]
    events += [
        make_event(100 + days, country_code="BB", event_ts=time_ago(days))
        for days in (0, 4)
    ]
    scores_df = anomalies.compute_volume_scores(
        make_event_log_df(spark, events), baseline_days=4
    )
    assert collect_sorted_tuples(scores_df, *scores_df.columns) == [
        ("AA", REFERENCE_TIME.date(), 0, 3, 2, -1.5),
        ("BB", REFERENCE_TIME.date(), 1, 0, 0, None),
    ]


def test_count_change_treats_empty_previous_period_as_zero(spark):
    log_df = make_event_log_df(
        spark,
        (
            make_event(n, event_ts=time_ago(days))
            for n, days in enumerate([22, 8, 2, 1])
        ),
    )
    weekly_df = summarise_periods(log_df).filter(
        "summary_type = 'weekly' AND country_code = 'ALL'"
    )
    assert collect_sorted_tuples(
        weekly_df, "summary_date", "event_count", "count_change"
    ) == [
        (date(2024, 1, 8), 1, 1),
        (date(2024, 1, 22), 2, 2),
        (date(2024, 1, 29), 1, -1),
    ]


def test_correlation_detects_leading_series_and_is_null_for_constant_series(spark):
    rng = random.Random(5)
    tones = [rng.uniform(-9, 0) for _ in range(13)]
    log_df = make_daily_tone_log_df(
        spark, AA=tones[1:], BB=tones[:-1], CC=[-1000.1] * 12, DD=tones[:9]
    )
    rows = collect_sorted_tuples(
        compute_tone_correlations(log_df),
        "leader_code",
        "follower_code",
        "lag_days",
        "day_count",
        "correlation",
    )
    correlations = {row[:3]: row[3:] for row in rows}
    assert len(correlations) == 12
    assert correlations["AA", "BB", 1] == (11, pytest.approx(1))
    assert correlations["AA", "BB", 0] == correlations["BB", "AA", 0]
    assert correlations["AA", "CC", 0] == (12, None)
    assert compute_tone_correlations(log_df, min_days=50).isEmpty()


def test_find_gaps_counts_only_files_within_each_gap(spark):
    log_df = make_event_log_df(
        spark,
        (
            make_event(n, event_ts=time_ago(seconds=-offset))
            for n, offset in enumerate([899, 2700, 3600, 5400])
        ),
    )
    file_names = [
        *map(file_name, (0, 1, 1, 2, 3)),
        file_name(2, serial=1),
        "9" + file_name(),
    ]
    manifest_df = parse_manifest(
        make_df(
            spark,
            FEED_MANIFEST_SCHEMA,
            ({"manifest_line": name} for name in file_names),
        )
    )
    gaps_df = find_gaps(log_df, manifest_df, clock=time_ago(seconds=-8100))
    assert collect_sorted_tuples(gaps_df, *gaps_df.columns) == [
        (time_ago(seconds=-900), time_ago(seconds=-2700), 2, 3, "daily"),
        (time_ago(seconds=-4500), time_ago(seconds=-5400), 1, 0, "hourly"),
    ]


@pytest.mark.parametrize(
    ("lags", "percentile"),
    [([0] * 99 + [90000], 0), ([-5] * 98 + [3601, 3602, 90000], 3602)],
)
def test_arrival_lag_percentile_is_exact(spark, lags, percentile):
    report_df = compute_arrival_lags(
        make_pending_events_df(
            spark,
            (
                make_event(n, event_ts=time_ago(seconds=lag))
                for n, lag in enumerate(lags)
            ),
        )
    )
    late_count = sum(lag > 0 for lag in lags)
    assert collect_sorted_tuples(report_df, *report_df.columns) == [
        (REFERENCE_TIME.date(), len(lags), late_count, percentile, 90000, 1)
    ]
