"""Reference implementations that compute expected results without Spark, and DataFrame comparison helpers."""

import io
import math
import zipfile
from collections import defaultdict
from collections.abc import Hashable, Iterable
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tremorline.schemas import FEED_FIELDS
from tremorline.sources.archives import MISSING_VALUES
from tremorline.sources.tables import TABLE_SCHEMAS


def parse_records_reference(text: str) -> list[list[str]] | None:
    """Parse TSV records one character at a time. Return None if a quoted field is unterminated."""
    records = []
    fields = []
    field = ""
    state = "line_start"
    position = 0
    while position < len(text):
        char = text[position]
        next_char = text[position + 1 : position + 2]
        position += 1
        if state == "quoted":
            if char == '"' and next_char != '"':
                state = "plain"
            else:
                field += char
                position += char == '"'
        elif char == '"' and state != "plain":
            state = "quoted"
        elif char == "\t":
            fields = [*fields, field]
            field = ""
            state = "field_start"
        elif char == "\n":
            records += [[*fields, field]] if state != "line_start" else []
            fields, field, state = [], "", "line_start"
        elif char + next_char != "\r\n":
            field, state = field + char, "plain"
    if state == "quoted":
        return None
    return records if state == "line_start" else [*records, [*fields, field]]


def read_archive_reference(content: bytes) -> tuple[str, list[list[str]]]:
    """Return an archive's status and records."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        records = parse_records_reference(archive.read(archive.infolist()[0]).decode())
    except Exception:
        records = None
    if records is None:
        return "damaged", []
    if any(len(record) > 61 for record in records):
        return "too_wide", records
    return ("ok" if records else "empty"), records


@cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view per table in `data_dir` and the archives parsed into two more tables."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )

    states, rows = [], []
    for name, content in connection.execute(
        "SELECT file_name, zip_bytes FROM feed_archives"
    ).fetchall():
        status, records = read_archive_reference(content)
        states.append(
            {
                "file_name": name,
                "status": status,
                "widths": [len(record) for record in records],
            }
        )
        for line_no, record in enumerate(records if status == "ok" else [], start=1):
            values = {
                field: value
                for field, value in zip(FEED_FIELDS, record)
                if value not in MISSING_VALUES
            }
            rows.append({"file_name": name, "line_no": line_no, **values})
    string_type = pa.string()
    for name, content, columns in [
        (
            "archive_states",
            states,
            {
                "file_name": string_type,
                "status": string_type,
                "widths": pa.list_(pa.int32()),
            },
        ),
        (
            "archive_rows",
            rows,
            {
                "file_name": string_type,
                "line_no": pa.int64(),
                **dict.fromkeys(FEED_FIELDS, string_type),
            },
        ),
    ]:
        connection.register(
            "unpacked", pa.Table.from_pylist(content, pa.schema(columns))
        )
        connection.execute(f"CREATE TABLE {name} AS FROM unpacked")
    return connection


def run_reference_sql(data_dir: str | Path, sql: str) -> list[dict]:
    """Run a DuckDB query against the tables in `data_dir` and return its rows."""
    return pa.table(database(str(data_dir)).sql(sql)).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that both inputs contain the same rows, ignoring row order and floating-point rounding error."""

    def sort_key(row: dict) -> list:
        cells = sorted(
            row.items(), key=lambda cell: (isinstance(cell[1], float), cell[0])
        )
        return [
            (
                name,
                value is None,
                round(value, 6) if isinstance(value, float) else value,
            )
            for name, value in cells
        ]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, int | float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=sort_key
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert (
            row.keys() == expected_row.keys()
        ), f"columns {list(row)}, expected {list(expected_row)}"
        assert all(
            values_match(row[name], expected_row[name]) for name in row
        ), f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns."""
    return [
        tuple(row.values())
        for row in collect_rows(
            df.select(*columns).coalesce(1).sortWithinPartitions(*columns)
        )
    ]


def connected_components_reference(
    edges: Iterable[tuple[Hashable, Hashable]],
) -> list[set]:
    """Find the connected components of a graph using breadth-first search."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    components = []
    while neighbours:
        component, frontier = set(), {next(iter(neighbours))}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours.pop(node)
            } - component
        components.append(component)
    return components
