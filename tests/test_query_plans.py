"""Tests for the physical plan properties that the library relies on at scale."""

import re

import pytest

from tests.builders import make_event, make_event_log_df, make_pending_events_df
from tremorline.operators import joins
from tremorline.operators.cleaning import extract_conflict_events
from tremorline.queries import escalation, log, news, places, tone
from tremorline.queries.workspace import read_countries
from tremorline.sources.tables import read_table
from tremorline.storage import event_log

# The JVM does not JIT-compile larger methods, so they run many times slower.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def data_dir(samples):
    return str(samples / "sf0.001")


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's plan with automatic broadcast joins and AQE disabled."""

    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield explain
    for key in settings:
        spark.conf.unset(key)


def test_cleaning_and_country_lookup_run_in_one_codegen_stage(spark, data_dir, plan_of):
    located_df = read_countries(spark, data_dir).locate(
        extract_conflict_events(read_table(spark, data_dir, "feed_rows"))
    )
    plan = plan_of(located_df)
    assert "BroadcastHashJoin" in plan
    assert not re.search(r"hashpartitioning|Python|InArrow|actor1_name", plan)
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(located_df, "codegen")
    )
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


@pytest.mark.parametrize(
    "broadcast_limit", [joins.MAX_BROADCAST_KEYS, 0], ids=["small batch", "large batch"]
)
def test_merge_filters_log_before_any_shuffle(
    spark, store, monkeypatch, plan_of, broadcast_limit
):
    batch_df = make_pending_events_df(spark, [make_event(1, num_sources=2)])
    store.log.replace(make_event_log_df(spark, [make_event(1)]))
    store.log.upsert(batch_df)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_limit)
    monkeypatch.setattr(event_log, "MAX_BROADCAST_REVISIONS", 0)
    plan = plan_of(store.log.read(ids=joins.KeyFilter(batch_df)), "simple")
    from_filter_to_scan = re.search(
        r"BroadcastHashJoin[^\n]*LeftSemi.*?FileScan[^\n]*source_url", plan, re.DOTALL
    )
    assert "Exchange" not in from_filter_to_scan[0]


def test_merge_pushes_id_ranges_down_to_scan(spark, store, plan_of):
    store.log.replace(make_event_log_df(spark, [make_event(1), make_event(1000)]))
    batch_df = make_pending_events_df(
        spark, [make_event(7), make_event(998), make_event(999)]
    )
    (pushed_filters,) = re.findall(
        "PushedFilters: (.*)", plan_of(store.log.read(ids=joins.KeyFilter(batch_df)))
    )
    assert re.findall(r"OrEqual\(event_id,(\d+)\)", pushed_filters) == [
        "7",
        "7",
        "998",
        "999",
    ]


def test_revisions_are_joined_only_when_count_columns_are_selected(
    spark, store, plan_of
):
    store.log.replace(make_event_log_df(spark, [make_event(1)]))
    store.log.upsert(make_pending_events_df(spark, [make_event(1, num_sources=2)]))
    assert "Join" in plan_of(store.log.read().select("num_sources"))
    assert "Join" not in plan_of(
        store.log.read().select("event_ts", "country_code", "avg_tone")
    )


def test_scan_uses_time_filter_pushdown_and_column_pruning(spark, data_dir, plan_of):
    plan = plan_of(log.event_log_extract(spark, data_dir, columns=["country_code"]))
    assert "GreaterThanOrEqual(event_ts" in plan
    assert (
        "ReadSchema: struct<event_id:bigint,event_ts:timestamp,country_code:string>"
        in plan
    )


def test_top_articles_limit_is_applied_before_shuffle(spark, data_dir, plan_of):
    assert "row_number(), 5, Partial" in plan_of(
        news.top_articles_history(spark, data_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        escalation.escalation_briefing,
        escalation.volume_anomalies,
        log.coverage_gaps,
        news.reputable_lookalikes,
        places.nearest_country,
        tone.country_tone_correlation,
        tone.rolling_tone_history,
    ],
)
def test_queries_avoid_cartesian_and_nested_loop_joins(spark, data_dir, plan_of, query):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin", plan_of(query(spark, data_dir))
    )
