"""Tests for parsing numbers, timestamps, hosts and domains from valid and malformed strings."""

import math
import random
import re
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import struct

from tests.builders import make_df, make_feed_record, make_feed_records_df
from tests.expected import collect_rows, collect_sorted_tuples
from tremorline.functions.numbers import parse_number, parse_whole_number
from tremorline.functions.times import (
    to_calendar_date,
    epoch_millis,
    format_time,
    parse_feed_time,
)
from tremorline.operators import reputation
from tremorline.operators.cleaning import extract_conflict_events
from tremorline.operators.outlets import with_outlet
from tremorline.operators.reputation import TrustedDomains
from tremorline.schemas import STRING, schema
from tremorline.settings import RootCodeRange


def evaluate_expression(spark, expression, texts):
    df = make_df(spark, schema(text=STRING), ({"text": text} for text in texts))
    return {
        row["text"]: row["value"]
        for row in collect_rows(df.withColumn("value", expression))
    }


def make_urls_df(spark, urls):
    return make_df(
        spark, schema(source_url=STRING), ({"source_url": url} for url in urls)
    )


def test_parse_number(spark):
    valid = {
        " -3.25\t": -3.25,
        "+.5": 0.5,
        "5.": 5.0,
        "1E-2": 0.01,
        "1e308": 1e308,
        "\x0b7\r\n": 7.0,
    }
    malformed = [
        "inf",
        "-Infinity",
        "NaN",
        "1e999",
        "2f",
        "1d",
        "-3,25",
        "0x10",
        "",
        ".",
        "1 2",
        "٣",
        "\x001",
        None,
    ]
    expected = valid | dict.fromkeys(malformed)
    assert evaluate_expression(spark, parse_number("text"), expected) == expected


def test_parse_whole_number(spark):
    valid = dict.fromkeys(
        ["014", "+14", "14.0", "14e0", "1.4e1", "1400e-2", " 14 "], 14
    ) | {
        "-0.0": 0,
        "0e999999999999": 0,
        "9007199254740993.0": 9007199254740993,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "0" * 50 + "7": 7,
        "7." + "0" * 50: 7,
    }
    malformed = [
        "14.5",
        "9223372036854775808",
        "9007199254740993.5",
        "1e19",
        "1e-30",
        "1e999999999",
        "14d",
        "--",
        None,
    ]
    malformed += ["1e-400", "9.99999999999999999999", "7." + "0" * 50 + "1"]
    expected = valid | dict.fromkeys(malformed)
    assert evaluate_expression(spark, parse_whole_number("text"), expected) == expected


def test_number_parsing_matches_python_on_random_strings(spark):
    rng = random.Random(7)
    texts = {
        "".join(rng.choices("0011459..eE+- d", k=rng.randint(1, 7)))
        for _ in range(20_000)
    }
    numeric = {
        text
        for text in texts
        if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text)
    }
    finite = {text for text in numeric if math.isfinite(float(text))}
    integral = {
        text
        for text in finite
        if abs(float(text)) < 2**63 and Decimal(text) == int(Decimal(text))
    }
    all_null = dict.fromkeys(texts)
    assert evaluate_expression(spark, parse_number("text"), texts) == all_null | {
        text: float(text) for text in finite
    }
    assert evaluate_expression(spark, parse_whole_number("text"), texts) == all_null | {
        text: int(Decimal(text)) for text in integral
    }


def test_parse_feed_time(spark):
    valid = {
        "20240229234500": datetime(2024, 2, 29, 23, 45, tzinfo=UTC),
        # This hour falls in a DST gap in the session time zone.
        "20230312023000": datetime(2023, 3, 12, 2, 30, tzinfo=UTC),
        "15821010000000": datetime(1582, 10, 10, tzinfo=UTC),
    }
    out_of_range = [
        "20230229000000",
        "20240130240000",
        "20240130235960",
        "00000000000000",
        "00000101000000",
    ]
    malformed = [
        "20240130234500Z",
        " 20240130234500",
        "20240130234500\n",
        "2024013023450",
        "2024-01-30",
        None,
    ]
    expected = valid | dict.fromkeys(out_of_range + malformed)
    assert evaluate_expression(spark, parse_feed_time("text"), expected) == expected


def test_timestamp_output_formats_use_utc(spark):
    timestamp = parse_feed_time("text")
    formats = struct(
        format_time(timestamp),
        to_calendar_date(timestamp),
        epoch_millis(to_calendar_date(timestamp)),
    )
    actual = evaluate_expression(spark, formats, ["20240130000500", "19691231235959"])
    assert list(actual["20240130000500"].values()) == [
        "2024-01-30 00:05:00",
        date(2024, 1, 30),
        1706572800000,
    ]
    assert list(actual["19691231235959"].values()) == [
        "1969-12-31 23:59:59",
        date(1969, 12, 31),
        -86400000,
    ]


def test_cleaning_requires_id_timestamp_coordinates_and_root_code_in_range(spark):
    records_df = make_feed_records_df(
        spark,
        [
            make_feed_record(
                1, event_root_code="10", avg_tone="?", num_sources=None, source_url=None
            ),
            make_feed_record(2, event_root_code="20", action_geo_lat="999"),
            make_feed_record(2, event_root_code="20", action_geo_lat="999"),
            make_feed_record(3, event_root_code="09"),
            make_feed_record(4, event_root_code="99999999999"),
            make_feed_record(5, global_event_id="5.5"),
            make_feed_record(6, date_added=None, sql_date="20240130"),
            make_feed_record(7, action_geo_long="inf"),
        ],
    )
    assert collect_sorted_tuples(
        extract_conflict_events(records_df), "event_id", "avg_tone"
    ) == [(1, None), (2, -2.0), (2, -2.0)]
    assert collect_sorted_tuples(
        extract_conflict_events(records_df, RootCodeRange(9, 10)), "event_id"
    ) == [(1,), (3,)]


def test_with_outlet_extracts_normalized_host(spark):
    expected = {
        "HTTPS://WWW.News.EXAMPLE:8443/a": "news.example",
        "http://www.www.news.example?to=https://other.example": "www.news.example",
        "x://\u212aa.example#top": "\u212aa.example",
    }
    urls_without_host = ["Radio Digest", "http://", "http://www./a", "http:///a", None]
    assert (
        dict(
            collect_sorted_tuples(
                with_outlet(make_urls_df(spark, [*expected, *urls_without_host])),
                "source_url",
                "outlet",
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "inline_limit",
    [reputation.MAX_INLINE_DOMAINS, 0],
    ids=["as a pattern", "as a join"],
)
def test_trusted_domains_match_as_literal_substrings(spark, monkeypatch, inline_limit):
    monkeypatch.setattr(reputation, "MAX_INLINE_DOMAINS", inline_limit)
    trusted = TrustedDomains.of(
        spark, ["Wire.example", "wire.example", "", "kø-post", "a+b (c).co.test"]
    )
    matching = {
        "https://WIRE.EXAMPLE/a": ["wire.example"],
        "https://notwire.example.test/?via=wire.example": ["wire.example"],
        "https://Kø-POST.test/wire.example": ["kø-post", "wire.example"],
        "a+b (c).co.test": ["a+b (c).co.test"],
    }
    non_matching = [
        "https://wirexexample/",
        "https://\u212aø-post.test",
        "https://kØ-post.test",
        "aab c.co.test",
        "",
        None,
    ]
    urls_df = make_urls_df(spark, [*matching, *non_matching])
    flags = dict(
        collect_sorted_tuples(trusted.flag(urls_df), "source_url", "is_reputable")
    )
    assert flags == dict.fromkeys(matching, 1) | dict.fromkeys(non_matching, 0)
    expected_pairs = sorted(
        (url, domain) for url, domains in matching.items() for domain in domains
    )
    assert (
        collect_sorted_tuples(trusted.matches(urls_df), "source_url", "domain_name")
        == expected_pairs
    )


def test_empty_domain_list_matches_nothing(spark):
    trusted = TrustedDomains.of(spark, [])
    urls_df = make_urls_df(spark, ["https://wire.example/a"])
    assert collect_sorted_tuples(trusted.flag(urls_df), "is_reputable") == [(0,)]
    assert trusted.matches(urls_df).isEmpty()
