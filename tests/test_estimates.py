"""Test sketches and models against exact results and held-out days."""

from bisect import bisect_left, bisect_right

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.builders import (
    time_ago,
    make_event,
    make_event_log_df,
    make_daily_tone_log_df,
)
from tests.expected import (
    assert_same_rows,
    run_reference_sql,
    collect_rows,
    collect_sorted_tuples,
)
from tremorline.functions.times import to_calendar_date
from tremorline.models.next_day import escalation_risks, forecast_tones
from tremorline.models.outlet_bias import outlet_biases
from tremorline.models.profiles import assign_profiles, monthly_root_code_shares
from tremorline.models.regimes import find_regimes
from tremorline.operators.sketches import (
    build_article_sketches,
    compute_monthly_tone_quantiles,
    estimate_trailing_article_counts,
)
from tremorline.queries import definitions, learned, news
from tremorline.queries.tone import tone_quantiles_approx
from tremorline.sources.tables import read_table


@pytest.fixture(scope="module")
def data_dir(samples):
    return str(samples / "sf0.01")


def test_approx_distinct_article_counts_are_within_tolerance(spark, data_dir):
    exact_counts = run_reference_sql(
        data_dir,
        f"""SELECT code, window_days, count(*) AS events, count(DISTINCT source_url) AS articles
        FROM (SELECT *, unnest([1, 7, 30, 365]) AS window_days
              FROM (SELECT *, unnest([country_code, 'ALL']) AS code FROM event_log WHERE source_url IS NOT NULL))
        WHERE {definitions.LAST_LOGGED_DAY} - {definitions.EVENT_DAY} < window_days GROUP BY 1, 2 ORDER BY 1, 2""",
    )
    estimates_df = news.distinct_articles_approx(spark, data_dir)
    assert collect_sorted_tuples(estimates_df, *estimates_df.columns) == [
        (
            row["code"],
            row["window_days"],
            row["events"],
            pytest.approx(row["articles"], rel=0.05, abs=3),
        )
        for row in exact_counts
    ]


def test_article_windows_end_at_latest_event_even_with_null_url(spark):
    events = [
        make_event(n, event_ts=time_ago(n), country_code=code, source_url="")
        for n, code in [(1, "AA"), (2, "BB")]
    ]
    counts_df = estimate_trailing_article_counts(
        build_article_sketches(
            make_event_log_df(spark, [*events, make_event(0, source_url=None)])
        ),
        (1, 7),
    )
    assert collect_sorted_tuples(counts_df, *counts_df.columns) == [
        ("AA", 7, 1, 1),
        ("ALL", 7, 2, 1),
        ("BB", 7, 1, 1),
    ]


def test_quantiles_are_observed_tones_within_rank_error(spark):
    rng = np.random.default_rng(1)
    tones_by_country = {
        f"A{size}": sorted(rng.normal(size=size).round(2).tolist())
        for size in (1, 2, 19, 21, 30_000)
    }
    events = [
        make_event(0, country_code=code, avg_tone=tone)
        for code, tones in tones_by_country.items()
        for tone in [*tones, None]
    ]
    quantile_rows = collect_rows(
        compute_monthly_tone_quantiles(make_event_log_df(spark, events).repartition(5))
    )
    assert len(quantile_rows) == len(tones_by_country)
    for row in quantile_rows:
        tones = tones_by_country[row["country_code"]]
        assert (row["tone_count"], row["tone_min"], row["tone_max"]) == (
            len(tones),
            tones[0],
            tones[-1],
        )
        for column, quantile in {
            "tone_p05": 0.05,
            "tone_p50": 0.5,
            "tone_p95": 0.95,
        }.items():
            assert row[column] in tones
            assert bisect_left(tones, row[column]) / len(tones) <= quantile + 0.01
            assert bisect_right(tones, row[column]) / len(tones) >= quantile - 0.01


def test_forecast_beats_baseline_on_held_out_days(spark, data_dir):
    forecast_df = learned.tone_forecast(spark, data_dir)
    reference_sql = f"""WITH {definitions.DAILY_SCORES_CTE}
        SELECT country_code, event_date, day_tone AS actual_tone, avg(day_tone) OVER (PARTITION BY country_code
               ORDER BY event_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS baseline_tone
        FROM day_tones QUALIFY baseline_tone IS NOT NULL AND {definitions.LAST_LOGGED_DAY} - event_date < 28"""
    assert_same_rows(
        forecast_df.drop("predicted_tone"), run_reference_sql(data_dir, reference_sql)
    )
    actual, baseline, predicted = np.array(
        collect_sorted_tuples(
            forecast_df, "actual_tone", "baseline_tone", "predicted_tone"
        )
    ).T
    assert np.linalg.norm(predicted - actual) < 0.9 * np.linalg.norm(baseline - actual)


def test_escalation_risk_exceeds_auc_threshold_on_held_out_days(spark, data_dir):
    risks_df = learned.escalation_risk(spark, data_dir)
    reference_sql = f"""WITH {definitions.DAILY_SCORES_CTE}
        SELECT country_code, event_date, z_score <= -2 AS was_escalated FROM day_scores
        WHERE z_score IS NOT NULL AND {definitions.LAST_LOGGED_DAY} - event_date < 60"""
    assert_same_rows(risks_df.drop("risk"), run_reference_sql(data_dir, reference_sql))
    escalated, risk = np.array(
        collect_sorted_tuples(risks_df, "was_escalated", "risk")
    ).T
    assert 0 <= risk.min() <= risk.max() <= 1
    assert (risk[escalated == 1, None] > risk[escalated == 0]).mean() > 0.75


@pytest.mark.parametrize(
    ("model", "output"),
    [(forecast_tones, "predicted_tone"), (escalation_risks, "risk")],
)
def test_predictions_have_no_lookahead_leakage(spark, samples, scratch, model, output):
    log_df = read_table(spark, str(samples / "sf0.001"), "event_log")
    cutoff_date = time_ago(10).date()
    future_events_df = log_df.where(
        to_calendar_date("event_ts") >= cutoff_date
    ).withColumn("avg_tone", col("avg_tone") * -3)
    original_df, perturbed_df = (
        model(events_df, scratch)
        .where(col("event_date") <= cutoff_date)
        .select("country_code", "event_date", output)
        for events_df in (log_df, log_df.unionByName(future_events_df))
    )
    assert_same_rows(perturbed_df, original_df)


@pytest.mark.parametrize("days", [28, 30, 31, 35, 60, 1000])
def test_forecast_and_risk_models_are_accurate_across_history_lengths(
    spark, samples, scratch, days
):
    log_df = read_table(spark, str(samples / "sf0.1"), "event_log").where(
        to_calendar_date("event_ts") > time_ago(days).date()
    )
    forecast_df = forecast_tones(log_df, scratch)
    actual, baseline, predicted = np.array(
        collect_sorted_tuples(
            forecast_df, "actual_tone", "baseline_tone", "predicted_tone"
        )
    ).T
    assert np.linalg.norm(predicted - actual) < 0.9 * np.linalg.norm(baseline - actual)
    escalated, risk = np.array(
        collect_sorted_tuples(
            escalation_risks(log_df, scratch), "was_escalated", "risk"
        )
    ).T
    assert (risk[escalated == 1, None] > risk[escalated == 0]).mean() > 0.72


def test_models_fall_back_to_prior_weights_without_training_data(spark, scratch):
    log_df = make_daily_tone_log_df(spark, AA=[-1.0, None, -3.0, -9.0])
    # On the last day the baseline is -2. Only the 1-day and 2-day lookback features deviate from it, by -2/3 each.
    forecast_df = forecast_tones(log_df, scratch)
    assert collect_sorted_tuples(forecast_df, "baseline_tone", "predicted_tone") == [
        (-2, pytest.approx(-2.4)),
        (-1, -1),
    ]
    ((was_escalated, risk),) = collect_sorted_tuples(
        escalation_risks(log_df, scratch), "was_escalated", "risk"
    )
    assert was_escalated and 0.05 < risk < 0.5
    assert (
        forecast_tones(log_df.limit(0), scratch).isEmpty()
        and escalation_risks(log_df.limit(0), scratch).isEmpty()
    )


def test_estimation_queries_cover_all_non_null_tones(spark, samples):
    data_dir = str(samples / "sf0.001")
    non_null_tones_sql = f"(SELECT *, {definitions.OUTLET} AS outlet FROM event_log WHERE avg_tone IS NOT NULL)"
    assert_same_rows(
        tone_quantiles_approx(spark, data_dir).drop("tone_p05", "tone_p50", "tone_p95"),
        run_reference_sql(
            data_dir,
            f"""SELECT country_code, {definitions.EVENT_MONTH} AS month_start, count(*) AS tone_count,
                       min(avg_tone) AS tone_min, max(avg_tone) AS tone_max FROM {non_null_tones_sql} GROUP BY ALL""",
        ),
    )
    outlets_sql = f"SELECT outlet, count(*) AS event_count, avg(avg_tone) AS raw_tone FROM {non_null_tones_sql} WHERE outlet > ''"
    biases_df = learned.outlet_tone_bias(spark, data_dir)
    assert_same_rows(
        biases_df.drop("tone_bias"),
        run_reference_sql(data_dir, f"{outlets_sql} GROUP BY 1"),
    )
    first_regimes_df = (
        learned.tone_regimes(spark, data_dir)
        .where("regime_no = 1")
        .select("country_code", "start_date")
    )
    first_days_sql = f"SELECT country_code, min({definitions.EVENT_DAY}) AS start_date FROM {non_null_tones_sql} GROUP BY 1"
    assert_same_rows(first_regimes_df, run_reference_sql(data_dir, first_days_sql))


def test_outlet_biases_match_closed_form_ridge_regression(spark, scratch):
    rng = np.random.default_rng(2)
    outlet = np.minimum(rng.geometric(0.1, 6000), 40)
    country = np.where(rng.random(6000) < 0.9, outlet % 6, rng.integers(6, size=6000))
    days = rng.choice([0, 40, 80], 6000)
    tone = rng.normal(size=41)[outlet] - country + days / 40 + rng.normal(size=6000)
    events = [
        make_event(
            0,
            country_code=f"A{c}",
            event_ts=time_ago(int(d)),
            avg_tone=t,
            source_url=f"http://WWW.n{o:02}.example/a",
        )
        for o, c, d, t in zip(outlet, country, days, tone)
    ]
    events += [
        make_event(0, avg_tone=None),
        make_event(0, source_url=None),
        make_event(0, source_url="Radio Digest"),
    ]

    design = np.hstack(
        [pd.get_dummies(outlet), pd.get_dummies(country * 100 + days)]
    ).astype(float)
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]),
        design.T @ (tone - tone.mean()),
    )
    biases_df = outlet_biases(make_event_log_df(spark, events), scratch)
    assert collect_sorted_tuples(biases_df, *biases_df.columns) == [
        (
            f"n{o:02}.example",
            sum(outlet == o),
            pytest.approx(tone[outlet == o].mean()),
            pytest.approx(expected_bias, abs=0.005),
        )
        for o, expected_bias in zip(np.unique(outlet), effects)
    ]


def test_profile_clustering_converges_with_low_inertia(spark, data_dir):
    shares_sql = ", ".join(
        f"avg(CAST(root_code = {code} AS INTEGER))" for code in range(10, 21)
    )
    monthly_rows = run_reference_sql(
        data_dir,
        f"""SELECT country_code, {definitions.EVENT_MONTH} AS month_start, count(*) AS event_count, [{shares_sql}] AS mix
        FROM event_log GROUP BY 1, 2 HAVING event_count >= 10 ORDER BY 1, 2""",
    )
    profiles_df = learned.conflict_profiles(spark, data_dir)
    actual = collect_sorted_tuples(profiles_df, *profiles_df.columns)
    assert [row[:3] for row in actual] == [
        tuple(monthly_row.values())[:3] for monthly_row in monthly_rows
    ]

    features = np.array([monthly_row["mix"] for monthly_row in monthly_rows])
    cluster_ids = np.array([row[3] for row in actual])
    assert set(cluster_ids) == {1, 2, 3, 4}
    centroids = np.array(
        [
            features[cluster_ids == cluster_id].mean(axis=0)
            for cluster_id in (1, 2, 3, 4)
        ]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assert list(distances.argmin(axis=1) + 1) == list(cluster_ids)
    assert [row[4] for row in actual] == pytest.approx(distances.min(axis=1))
    assert (distances.min(axis=1) ** 2).sum() < 0.6 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


def test_assigns_one_profile_per_distinct_vector_when_fewer_than_k(spark, scratch):
    root_codes = {"AA": 19, "BB": 11, "CC": 19}
    log_df = make_event_log_df(
        spark,
        [
            make_event(0, country_code=country, root_code=code)
            for country, code in root_codes.items()
        ]
        * 10,
    )
    actual = collect_sorted_tuples(
        assign_profiles(monthly_root_code_shares(log_df), scratch),
        "country_code",
        "profile_no",
        "centre_distance",
    )
    assert actual == [("AA", 2, 0), ("BB", 1, 0), ("CC", 2, 0)]


def test_regimes_detect_sustained_shifts_and_ignore_transient_spikes(spark):
    rng = np.random.default_rng(3)

    def generate_noisy_series(*segments):
        levels = np.concatenate([np.full(days, level) for days, level in segments])
        return (levels + rng.normal(size=len(levels))).tolist()

    log_df = make_daily_tone_log_df(
        spark,
        AA=generate_noisy_series((250, -2), (150, -6)),
        BB=generate_noisy_series((100, -2), (10, -12), (280, -2), (10, -12)),
        CC=generate_noisy_series((200, -5), (80, -2), (120, -5)),
        DD=generate_noisy_series((100, -7), (400, -3)),
        EE=[-3.0] * 100,
        FF=[None, -3.0],
    )
    regimes_df = find_regimes(log_df)
    assert regimes_df.where("is_current").count() == 6
    shifts = collect_sorted_tuples(
        regimes_df.where("regime_no > 1"),
        "country_code",
        "start_date",
        "tone_shift",
        "norm_is_stale",
    )
    assert [
        (code, (time_ago().date() - start).days + 1, *rest)
        for code, start, *rest in shifts
    ] == [
        (code, pytest.approx(days, abs=3), pytest.approx(shift, abs=0.5), is_stale)
        for code, days, shift, is_stale in [
            ("AA", 150, -4, True),
            ("CC", 200, 3, False),
            ("CC", 120, -3, True),
            ("DD", 400, 4, False),
        ]
    ]
