"""Tests for reports on raw records, with hand-computed expected results."""

import pytest

from tests.builders import (
    REFERENCE_TIME,
    TWO_COUNTRIES,
    make_boundaries_df,
    make_box,
    make_event,
    file_name,
    make_geometry,
    make_event_log_df,
    make_feed_record,
    make_feed_records_df,
)
from tests.expected import collect_sorted_tuples
from tremorline.operators.actors import aggregate_cross_border_actions
from tremorline.operators.grids import (
    compute_cell_surge_scores,
    assign_events_to_grid,
    build_heat_map,
)
from tremorline.operators.locating import CountryIndex
from tremorline.operators.place_audits import (
    count_overlap_losses,
    find_swapped_coordinates,
)
from tremorline.operators.record_audits import (
    get_quarantine_records,
    compute_ingest_funnel,
    validate_records,
)


def make_record_at(event_id, lon, lat, **overrides):
    return make_feed_record(
        event_id, action_geo_long=str(lon), action_geo_lat=str(lat), **overrides
    )


@pytest.fixture
def countries(spark, scratch):
    overlapping_boundaries = [
        ("ZZ", make_geometry([make_box(8, 8, 12, 12)])),
        ("ZZ", make_geometry([make_box(8, 8, 10, 10)])),
    ]
    return CountryIndex(
        make_boundaries_df(spark, *TWO_COUNTRIES, *overlapping_boundaries), scratch
    )


def test_each_record_gets_one_outcome_and_quarantine_preserves_raw_fields(
    spark, countries
):
    next_day_file = file_name(96)
    records = [
        make_feed_record(1, event_root_code="x", global_event_id=None),
        make_feed_record(2, event_root_code="03", global_event_id=None),
        make_feed_record(3, global_event_id="--"),
        make_feed_record(4, date_added="soon"),
        make_record_at(5, "?", 5),
        make_record_at(6, -5, 5),
        make_feed_record(6, file_name=next_day_file),
        make_feed_record(7),
        make_feed_record(7, file_name=next_day_file),
        make_feed_record(8),
        make_feed_record(8, line_no=9),
        make_feed_record(8, file_name=next_day_file),
    ]
    validated_df = validate_records(make_feed_records_df(spark, records * 2), countries)
    counts = collect_sorted_tuples(
        compute_ingest_funnel(validated_df, make_event_log_df(spark, [make_event(7)])),
        "feed_date",
        "outcome",
        "record_count",
    )
    assert all(count == 1 for *_, count in counts)
    assert (
        len([outcome for day, outcome, _ in counts if day == REFERENCE_TIME.date()])
        == 9
    )
    assert [outcome for day, outcome, _ in counts if day > REFERENCE_TIME.date()] == [
        "known_id",
        "new_event",
        "repeated_id",
    ]
    assert collect_sorted_tuples(
        get_quarantine_records(validated_df), "line_no", "outcome", "action_geo_long"
    ) == [
        (1, "bad_root_code", "5"),
        (3, "no_id", "5"),
        (4, "no_time", "5"),
        (5, "no_point", "?"),
        (6, "no_country", "-5"),
    ]


def test_coordinates_are_flagged_only_if_swapping_yields_usual_country(
    spark, countries, scratch
):
    points = [(15, 5), (16, 5), (5, 15), (5, 5), (50, 50), (51, 50), (52, 50)]
    records = [
        make_record_at(n, *point, action_geo_country_code="N1")
        for n, point in enumerate(points)
    ]
    records += [
        make_record_at(10, 2, 3, action_geo_country_code="A1"),
        make_record_at(11, 5, 15),
    ]
    swapped_df = find_swapped_coordinates(
        make_feed_records_df(spark, records * 2), countries, scratch
    )
    assert collect_sorted_tuples(
        swapped_df, "event_id", "found_code", "country_code", "lon", "lat"
    ) == [(2, None, "NA", 15, 5)]


def test_overlaps_count_each_record_once_per_losing_country(spark, countries):
    records = [
        make_record_at(1, 9, 9),
        make_record_at(1, 9, 9),
        make_record_at(2, 9, 9),
        make_record_at(3, 9.5, 9),
        make_record_at(4, 11, 9),
        make_record_at(5, 11, 11),
        make_record_at(6, 5, 5),
    ]
    overlaps_df = count_overlap_losses(make_feed_records_df(spark, records), countries)
    assert collect_sorted_tuples(overlaps_df, *overlaps_df.columns) == [
        ("AA", "ZZ", 3, 2),
        ("NA", "ZZ", 1, 1),
    ]


def test_heat_map_floors_cell_indices_and_breaks_ties_by_lowest_root_code(spark):
    records = [
        make_record_at(1, -0.1, 7.9, event_root_code="19"),
        make_record_at(2, -0.5, 7.5, event_root_code="11", avg_tone=None),
    ]
    cells_df = build_heat_map(
        assign_events_to_grid(
            make_feed_records_df(spark, records), "root_code", "avg_tone"
        )
    )
    assert collect_sorted_tuples(cells_df, *cells_df.columns) == [
        (1, -1, 0, 2, -2, 11),
        (2, -1, 3, 2, -2, 11),
        (3, -1, 15, 2, -2, 11),
    ]


def test_cell_is_emerging_only_if_it_grows_faster_than_overall_feed(spark):
    event_counts = [
        (1, "20240129", 20),
        (3, "20240129", 30),
        (3, "20231201", 140),
        (5, "20231201", 10),
        (1, "20230101", 99),
    ]
    events = [(lon, day) for lon, day, count in event_counts for _ in range(count)]
    records = (
        make_record_at(n, lon, 1, date_added=f"{day}000000")
        for n, (lon, day) in enumerate(events)
    )
    cells_df = compute_cell_surge_scores(
        assign_events_to_grid(make_feed_records_df(spark, records), "event_ts"),
        REFERENCE_TIME,
    )
    actual = collect_sorted_tuples(
        cells_df, "cell_x", "baseline_events", "expected_events", "is_emerging"
    )
    assert actual == [(0, 0, 5, True), (1, 140, 42.5, False)]


def test_reciprocal_actions_are_counted_within_same_month(spark):
    pairs = [
        ("AAA", "BBB"),
        ("AAA", "BBB"),
        ("BBB", "AAA"),
        ("AAA", "AAA"),
        ("AAA", None),
    ]
    records = [
        make_feed_record(n, actor1_country_code=source, actor2_country_code=target)
        for n, (source, target) in enumerate(pairs)
    ]
    records.append(
        make_feed_record(
            9,
            actor1_country_code="BBB",
            actor2_country_code="AAA",
            date_added="20240201000000",
        )
    )
    actions_df = aggregate_cross_border_actions(
        make_feed_records_df(spark, records * 2)
    )
    actual = collect_sorted_tuples(
        actions_df, "month_start", "source_country", "event_count", "returned_events"
    )
    assert [row[1:] for row in actual] == [("AAA", 2, 1), ("BBB", 1, 2), ("BBB", 1, 0)]
