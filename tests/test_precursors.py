"""Tests for precursor events and subsequent violence. All actors and records, including invalid ones, are synthetic."""

import random
import re
from collections import defaultdict
from statistics import median_low

import pytest

from tests.builders import time_ago, file_name, make_feed_record, write_tables
from tremorline.functions.times import DAY_SECONDS
from tremorline.operators import precursors
from tremorline.queries.news import violence_precursors
from tremorline.session import configured

WEEK_SECONDS = 7 * DAY_SECONDS


def make_action_record(
    event_id, root_code, event_ts, actor1="UNION", actor2="POLICE", **overrides
):
    date_added = f"{event_ts:%Y%m%d%H%M%S}"
    return (
        make_feed_record(
            event_id,
            event_root_code=str(root_code),
            date_added=date_added,
            actor1_name=actor1,
            actor2_name=actor2,
        )
        | overrides
    )


@pytest.fixture(
    params=[{}, {"MAX_UNCUT_EVENTS": 0}, {"MAX_UNCUT_EVENTS": 0, "CROWDED_KEYS": 1}],
    ids=["no pair is cut", "every pair is cut", "one pair is cut"],
)
def outcomes(request, spark, tmp_path, monkeypatch):
    """Return a query runner whose sorted result must not depend on which actor pairs are treated as skewed."""
    for name, value in request.param.items():
        monkeypatch.setattr(precursors, name, value)

    def run_query(records):
        # With one shuffle partition no pair exceeds the per-partition share, so only the limits above determine skew.
        with configured(spark, {"spark.sql.shuffle.partitions": 1}):
            return sorted(
                map(
                    tuple,
                    violence_precursors(
                        spark, write_tables(tmp_path, feed_rows=records)
                    ).collect(),
                )
            )

    return run_query


def test_outcomes_match_brute_force_reference(outcomes):
    rng = random.Random(1)
    actors = ["UNION", "POLICE", "COURT", "ARMY", "PRESS", "CLERGY"]
    # Timestamps are within a second of noon or midnight, so many tie or fall on the horizon boundary.
    events = [
        (
            rng.randint(15, 18),
            -rng.randrange(60) * DAY_SECONDS // 2 + rng.randint(-1, 1),
            rng.sample(actor_pool, 2),
        )
        for actor_pool in (actors, actors[:2]) * 300
    ]
    max_offset = max(offset for _, offset, _ in events)
    delays_by_code = defaultdict(list)
    for code, offset, pair in events:
        if code < 18 and offset <= max_offset - WEEK_SECONDS:
            gaps = [
                other_offset - offset
                for other_code, other_offset, other_pair in events
                if other_code >= 18 and set(other_pair) == set(pair)
            ]
            delays_by_code[code].append(
                min((gap for gap in gaps if 0 < gap <= WEEK_SECONDS), default=None)
            )
    expected = []
    for code, delays in sorted(delays_by_code.items()):
        matched_delays = [delay for delay in delays if delay is not None]
        expected.append(
            (
                "AA",
                code,
                len(delays),
                len(matched_delays),
                len(matched_delays) / len(delays),
                median_low(matched_delays),
            )
        )
    records = [
        make_action_record(n, code, time_ago(seconds=-offset), *pair)
        for n, (code, offset, pair) in enumerate(events)
    ]
    assert outcomes(records) == expected


def test_deduplication_keeps_first_record_per_id_even_without_actor_pair(outcomes):
    records = [
        make_action_record(1, 10, time_ago(9), actor2=None),
        make_action_record(1, 10, time_ago(9), file_name=file_name(1)),
        # Same file and line number: the earlier timestamp breaks the tie.
        make_action_record(2, 11, time_ago(10)),
        make_action_record(2, 11, time_ago(9), actor1=None),
        make_action_record(3, 12, time_ago(9), "UNION", "UNION"),
        make_action_record(4, 13, time_ago(9), "", "POLICE"),
        make_action_record(5, 14, time_ago(9), global_event_id=None),
        make_action_record(6, 15, time_ago(9), date_added=None),
        make_action_record(7, 18, time_ago(8), "POLICE", "UNION", action_geo_long="15"),
        make_action_record(7, 18, time_ago(9), file_name=file_name(1)),
        make_action_record(8, 19, time_ago(2), "POLICE", ""),
    ]
    assert outcomes(records * 2) == [
        ("AA", 11, 1, 1, 1.0, 2 * DAY_SECONDS),
        ("AA", 13, 1, 1, 1.0, WEEK_SECONDS),
    ]


def test_empty_input_returns_no_rows(outcomes):
    assert outcomes([]) == []


def test_non_skewed_pairs_are_shuffled_once(spark, tmp_path, capsys):
    records = [
        make_action_record(n, 17 + n % 2, time_ago(40 - n), f"UNION {n // 2}")
        for n in range(40)
    ]
    result_df = violence_precursors(spark, write_tables(tmp_path, feed_rows=records))
    assert len(result_df.collect()) == 1
    result_df.explain()
    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert len(re.findall(r"Exchange hashpartitioning\(one_actor", final_plan)) == 1
    assert "explode" not in final_plan


@pytest.mark.parametrize(
    ("crowd", "others"),
    [(100, 400), (8_000, 80_000)],
    ids=["by its share", "by its size"],
)
def test_only_skewed_pairs_are_split_by_day_and_aggregated_by_second(
    spark, scratch, crowd, others
):
    events = scratch.keep(
        spark.range(crowd + others).selectExpr(
            f"if(id < {crowd}, 'POLICE', 'COURT ' || id) AS one_actor",
            "'UNION' AS other_actor",
            f"id % 2 * {DAY_SECONDS} AS second",
            "'AA' AS country_code",
            "14 AS root_code",
        )
    )
    timelines_df = precursors._build_timelines(
        events.rows, precursors._compute_skew_threshold(events), precursors.HORIZON_DAYS
    )
    split_df = timelines_df.filter("day IS NOT NULL").select(
        "one_actor", "day", "events"
    )
    assert sorted(split_df.collect()) == [
        ("POLICE", 0, crowd // 2),
        ("POLICE", 1, crowd // 2),
    ]
    assert timelines_df.filter("day IS NULL").count() == others
