"""Tests for the feed manifest and archives. The damaged test files are intentionally corrupted."""

import hashlib
import tracemalloc
import zipfile
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import (
    make_feed_archive,
    file_name,
    make_df,
    make_feed_record,
    write_feed,
    make_zip,
)
from tests.expected import (
    assert_same_rows,
    run_reference_sql,
    parse_records_reference,
    collect_sorted_tuples,
)
from tremorline.errors import EmptyInputError
from tremorline.operators.file_audits import (
    audit_archives,
    audit_record_widths,
    verify_archives,
)
from tremorline.queries import definitions
from tremorline.queries.files import archive_audit
from tremorline.schemas import FEED_ARCHIVES_SCHEMA, FEED_FIELDS, FEED_MANIFEST_SCHEMA
from tremorline.sources import decoding
from tremorline.sources.archives import (
    fetch_and_unpack,
    is_status_row,
    select_data_records,
    unpack,
)
from tremorline.sources.decoding import FIELD_SEPARATOR, decode_archive, split_records
from tremorline.sources.manifest import (
    SlotRange,
    build_file_queue,
    parse_manifest,
    get_latest_slot_ranges,
)


def make_archives_df(spark, bytes_by_name):
    return make_df(
        spark,
        FEED_ARCHIVES_SCHEMA,
        (
            {"file_name": name, "zip_bytes": data}
            for name, data in bytes_by_name.items()
        ),
    )


def parse_manifest_lines(spark, lines):
    return parse_manifest(
        make_df(
            spark, FEED_MANIFEST_SCHEMA, ({"manifest_line": line} for line in lines)
        )
    )


def split_record_fields(records):
    return [
        [field.decode() for field in record.split(FIELD_SEPARATOR)]
        for record in records
    ]


def make_tsv_line(field_count):
    return "x" + "\t" * (field_count - 1) + "\n"


def test_feed_schema_has_61_distinct_fields():
    assert len(set(FEED_FIELDS)) == 61
    assert [
        FEED_FIELDS.index(name)
        for name in ("event_root_code", "action_geo_lat", "source_url")
    ] == [28, 56, 60]


def test_split_records_handles_quotes_and_line_endings():
    text = 'a\t"b\tc\r\n""d"""e\tf"g\\\r\n\n\r\nlone\rreturn\t\n""'
    assert split_record_fields(split_records(text.encode())) == [
        ["a", 'b\tc\r\n"d"e', 'f"g\\'],
        ["lone\rreturn", ""],
        [""],
    ]


@settings(max_examples=2000, deadline=None, database=None)
@given(st.text('aÿ\t\r\n"', max_size=16))
def test_split_records_matches_reference_parser(text):
    try:
        records = split_record_fields(split_records(text.encode()))
    except ValueError:
        records = None
    assert records == parse_records_reference(text)


@settings(max_examples=1000, deadline=None, database=None)
@given(st.text('aÿ\t\r\n"', max_size=24), st.integers(1, 6))
def test_decoding_is_independent_of_chunk_size(text, chunk_bytes):
    with patch.object(decoding, "CHUNK_BYTES", chunk_bytes):
        decoded = decode_archive(make_zip(text))
        assert (
            None
            if decoded.status == "damaged"
            else split_record_fields(decoded.records)
        ) == parse_records_reference(text)


def test_highly_compressed_archive_decodes_in_bounded_memory(monkeypatch):
    monkeypatch.setattr(decoding, "CHUNK_BYTES", 2**16)
    content = make_zip(("x" * 999 + "\n") * 50_000)
    tracemalloc.start()
    try:
        decoded = decode_archive(content)
        assert (decoded.status, decoded.widths, sum(1 for _ in decoded.records)) == (
            "ok",
            {1: 50_000},
            50_000,
        )
        assert tracemalloc.get_traced_memory()[1] < 2 * 2**20
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    "compression",
    [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA],
)
def test_corrupt_archive_is_marked_damaged_or_decodes_unchanged(compression):
    valid_zip = make_zip("a\tb\n" * 20, compression=compression)
    for offset in range(len(valid_zip)):
        bit_flipped = [
            valid_zip[:offset]
            + bytes([valid_zip[offset] ^ mask])
            + valid_zip[offset + 1 :]
            for mask in (1, 8, 255)
        ]
        for content in (valid_zip[:offset], *bit_flipped):
            decoded = decode_archive(content)
            assert (
                decoded.status == "damaged"
                or split_record_fields(decoded.records) == [["a", "b"]] * 20
            )


def test_unpack_pads_short_records_and_skips_malformed_files(spark):
    archives = {
        "good": make_zip('1\tNA\n\n2\t"null"\t NA\n', "9\tsecond member\n"),
        "wide": make_zip("3\n" + make_tsv_line(62)),
        "unclosed": make_zip('4\n5\t"open'),
    }
    records_df = select_data_records(unpack(make_archives_df(spark, archives)))
    assert collect_sorted_tuples(
        records_df, "file_name", "line_no", *FEED_FIELDS[:3], "source_url"
    ) == [
        ("good", 1, "1", None, None, None),
        ("good", 2, "2", None, " NA", None),
    ]


def test_fetch_reads_only_queued_files(spark, tmp_path):
    feed = write_feed(
        tmp_path,
        {
            "a.zip": make_feed_archive(make_feed_record(1)),
            "b.zip": b"",
            "unqueued.zip": make_feed_archive(make_feed_record(2)),
        },
    )
    missing_files = ["", "..", "c.zip", "n" * 300, "nul\0.zip"]
    queue_df = make_df(
        spark,
        FEED_ARCHIVES_SCHEMA,
        ({"file_name": name} for name in ["a.zip", "a.zip", "b.zip", *missing_files]),
    )
    unpacked_df = fetch_and_unpack(queue_df, 7, feed.landing, ["global_event_id"])
    statuses = dict(
        collect_sorted_tuples(
            unpacked_df.filter(is_status_row()), "file_name", "status"
        )
    )
    assert statuses == {"a.zip": "ok", "b.zip": "damaged"} | dict.fromkeys(
        missing_files, "absent"
    )
    assert collect_sorted_tuples(
        select_data_records(unpacked_df), "global_event_id"
    ) == [("1",)]


def test_audit_assigns_status_to_every_file(spark):
    contents = [
        make_zip(make_tsv_line(61) * 2),
        make_zip("\n"),
        make_zip(make_tsv_line(62)),
        make_zip(b"\xff"),
        make_zip(),
        b"",
    ]
    archives_df = make_archives_df(
        spark, {file_name(slot): content for slot, content in enumerate(contents)}
    )
    audit_df = audit_archives(
        parse_manifest_lines(spark, [file_name(0), file_name(0), file_name(6)]),
        archives_df,
    )
    audit_df = audit_df.selectExpr("*", "error_text IS NOT NULL AS has_error")
    assert collect_sorted_tuples(
        audit_df,
        "file_name",
        "times_listed",
        "status",
        "byte_count",
        "record_count",
        "has_error",
    ) == [
        (file_name(0), 2, "ok", len(contents[0]), 2, False),
        (file_name(1), 0, "empty", len(contents[1]), 0, False),
        (file_name(2), 0, "too_wide", len(contents[2]), 0, True),
        (file_name(3), 0, "damaged", len(contents[3]), 0, True),
        (file_name(4), 0, "damaged", len(contents[4]), 0, True),
        (file_name(5), 0, "damaged", 0, 0, True),
        (file_name(6), 1, "absent", None, 0, True),
    ]


def test_archive_audit_matches_reference_on_sample_data(spark, samples):
    data_dir = str(samples / "sf0.01")
    reference_sql = f"""WITH {definitions.MANIFEST_CTE}
        SELECT file_name, coalesce(listings, 0) AS times_listed, coalesce(archive_states.status, 'absent') AS status,
               octet_length(zip_bytes) AS byte_count, if(archive_states.status = 'ok', len(widths), 0) AS record_count
        FROM (SELECT file_name, count(*) AS listings FROM listed GROUP BY ALL)
        FULL JOIN (feed_archives JOIN archive_states USING (file_name)) USING (file_name)"""
    assert_same_rows(
        archive_audit(spark, data_dir).drop("error_text"),
        run_reference_sql(data_dir, reference_sql),
    )


def test_schema_drift_is_flagged_only_if_all_records_share_new_field_count(spark):
    archives = {
        "damaged": b"<html>",
        "empty": make_zip(""),
        "mixed": make_zip(make_tsv_line(60) + make_tsv_line(61) + make_tsv_line(63)),
        "narrow": make_zip(make_tsv_line(58) * 2),
        "quoted": make_zip('"a\tb"' + "\t" * 60),
    }
    widths_df = audit_record_widths(make_archives_df(spark, archives))
    assert collect_sorted_tuples(widths_df, *widths_df.columns) == [
        ("empty", 0, 0, 0, None, None, False),
        ("mixed", 3, 1, 1, 60, 63, False),
        ("narrow", 2, 2, 0, 58, 58, True),
        ("quoted", 1, 0, 0, 61, 61, False),
    ]


def test_verification_requires_one_manifest_entry_matching_size_and_checksum(spark):
    checksum = hashlib.md5(b"abc").hexdigest()
    entries_by_slot = [
        [],
        [""],
        ["9 00", f"3 {checksum.upper()}"],
        [f"03 {checksum}"],
        ["3 00", f"4 {checksum}"],
    ]
    lines = [
        f"{entry} http://feed.example/{file_name(slot)}"
        for slot, entries in enumerate(entries_by_slot)
        for entry in entries
    ]
    archives_df = make_archives_df(
        spark, {file_name(slot): b"abc" for slot in range(len(entries_by_slot))}
    )
    verdicts = dict(
        collect_sorted_tuples(
            verify_archives(archives_df, parse_manifest_lines(spark, lines)),
            "file_name",
            "verdict",
        )
    )
    assert list(verdicts.values()) == [
        "unlisted",
        "no_claim",
        "match",
        "wrong_size",
        "wrong_checksum",
    ]


def test_file_queue_sorts_by_file_name_and_keeps_duplicates(spark, scratch):
    lines = [
        f"1 00 http://a.example/{file_name(2)}",
        f" 1\t00  http://z.example/{file_name(1)} \r",
        f"http://a.example/{file_name(2)}",
        f"1 00 http://a.example/{file_name(0)}",
        f"1 00 http://a.example/{file_name(3).lower()}",
        "",
    ]
    assert collect_sorted_tuples(
        build_file_queue(parse_manifest_lines(spark, lines), 2, scratch),
        "queue_position",
        "url",
    ) == [
        (1, f"http://z.example/{file_name(1)}"),
        (2, f"http://a.example/{file_name(2)}"),
        (3, f"http://a.example/{file_name(2)}"),
    ]


def test_batches_are_sized_by_slot_count_not_file_count(spark):
    manifest_df = parse_manifest_lines(
        spark,
        [
            file_name(0),
            file_name(1, 1),
            file_name(1, 2),
            file_name(5),
            file_name(9),
            file_name(9),
        ],
    )
    first_slot, second_slot, third_slot = (file_name(slot)[:14] for slot in (1, 5, 9))
    assert get_latest_slot_ranges(manifest_df, 3, slots_per_batch=2) == [
        SlotRange(first_slot, second_slot, 3),
        SlotRange(third_slot, third_slot, 1),
    ]
    with pytest.raises(ValueError):
        get_latest_slot_ranges(manifest_df, 0)
    with pytest.raises(EmptyInputError):
        get_latest_slot_ranges(parse_manifest_lines(spark, ["# index rebuilt"]), 4)
