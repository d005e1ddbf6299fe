"""Read zipped feed files into DataFrames.

Unpacking yields two kinds of row in one pass, so that a run reports on exactly the bytes it loaded:
one *status row* per file, with `status` and `error_text`, and one row per record of a readable file,
with `line_no` and the requested fields.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, isnotnull, xxhash64
from pyspark.sql.types import StructType

from tremorline.filesystem import Folder, resolve_arrow_path, list_file_names
from tremorline.schemas import BIGINT, FEED_FIELDS, STRING, schema
from tremorline.sources.decoding import FIELD_SEPARATOR, decode_archive

READABLE_STATUSES = ("ok", "empty")

# Field values that are parsed as null.
MISSING_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_ROWS_PER_BATCH = 10_000
_FILES_PER_TASK = 2_000
_MAX_FILE_NAME_LENGTH = 255


def is_status_row() -> Column:
    """Return a predicate that is true for status rows and false for data records."""
    return isnotnull("status")


def is_skipped() -> Column:
    """Return a predicate matching the status rows of files that are missing, corrupt or have extra fields."""
    return expr(f"status NOT IN {READABLE_STATUSES}")


def unpack(archives: DataFrame, fields: Sequence[str] = FEED_FIELDS) -> DataFrame:
    """Unpack the archives in a batch or streaming DataFrame of `file_name` and `zip_bytes`."""

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            (name.as_py(), content.as_py())
            for batch in batches
            for name, content in zip(*batch.columns)
        )
        return _iter_unpacked_batches(files, fields)

    return archives.select("file_name", "zip_bytes").mapInArrow(
        unpack_partition, _unpacked_schema(fields)
    )


def fetch_and_unpack(
    pending_files: DataFrame,
    file_count: int,
    landing_dir: str,
    fields: Sequence[str] = FEED_FIELDS,
) -> DataFrame:
    """Read the `file_count` distinct files in `pending_files` from `landing_dir` and unpack them.

    Tasks open their files by name. The directory is never listed, so the cost of a run does not grow
    as files from earlier runs accumulate, and only files in `pending_files` are read.
    """
    spark = pending_files.sparkSession
    landing_uri = Folder(spark, landing_dir).uri

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_arrow_path(landing_uri)
        names = (name for batch in batches for name in batch["file_name"].to_pylist())
        return _iter_unpacked_batches(
            ((name, _read_file(filesystem, root, name)) for name in names), fields
        )

    # File name rows are tiny but expensive to process, so size partitions by file count rather than bytes.
    num_partitions = max(
        min(file_count, spark.sparkContext.defaultParallelism),
        file_count // _FILES_PER_TASK,
        1,
    )
    file_names_df = (
        pending_files.select("file_name")
        .distinct()
        .repartition(num_partitions, xxhash64("file_name"))
    )
    return file_names_df.mapInArrow(fetch_partition, _unpacked_schema(fields))


def list_landed_archives(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List the ZIP files in `landing_dir` on an executor as `file_name` rows, skipping names starting with . or _."""
    landing_uri = Folder(spark, landing_dir).uri

    def list_zip_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = (
            name
            for name in list_file_names(landing_uri)
            if name.endswith(".zip") and not name.startswith((".", "_"))
        )
        while batch := list(islice(names, _ROWS_PER_BATCH)):
            yield pa.record_batch({"file_name": pa.array(batch, pa.string())})

    return spark.range(1, numPartitions=1).mapInArrow(
        list_zip_files, "file_name string"
    )


def select_data_records(unpacked_df: DataFrame) -> DataFrame:
    """Return the data records of readable files, with `file_name`, `line_no` and the unpacked fields."""
    return unpacked_df.filter(~is_status_row()).drop("status", "error_text")


def inspect_archive(zip_bytes: Column | str) -> Column:
    """Return a struct of an archive's `status`, `error_text` and `widths` (a map of field count to record count)."""

    @arrow_udf("status string, error_text string, widths map<int, bigint>")
    def inspect(contents: pa.Array) -> pa.Array:
        decoded = (decode_archive(content.as_py()) for content in contents)
        return pa.array(
            [
                (status, error_text, list(widths.items()))
                for status, error_text, _, widths in decoded
            ],
            pa.struct(
                {
                    "status": pa.string(),
                    "error_text": pa.string(),
                    "widths": pa.map_(pa.int32(), pa.int64()),
                }
            ),
        )

    return inspect(zip_bytes)


def _unpacked_schema(fields: Sequence[str]) -> StructType:
    return schema(
        file_name=STRING,
        line_no=BIGINT,
        status=STRING,
        error_text=STRING,
        **dict.fromkeys(fields, STRING),
    )


def _read_file(filesystem: arrow_fs.FileSystem, root: str, name: str) -> bytes | None:
    """Return a file's bytes, or None if it does not exist. Storage errors propagate so the task is retried."""
    path = f"{root}/{name}"
    is_valid_name = "\0" not in name and len(name.encode()) <= _MAX_FILE_NAME_LENGTH
    if not (is_valid_name and filesystem.get_file_info(path).is_file):
        return None
    with filesystem.open_input_file(path) as stream:
        return stream.read()


def _iter_unpacked_rows(files: Iterable[tuple[str, bytes | None]]) -> Iterator[tuple]:
    """Yield (file name, line number, status, error text, record) tuples, padding records to the full field count."""
    for name, content in files:
        status, error_text, records, widths = decode_archive(content)
        yield name, None, status, error_text, None
        if status == "ok":
            for line_no, record in enumerate(
                (
                    records
                    if min(widths) == len(FEED_FIELDS)
                    else map(_pad_record, records)
                ),
                1,
            ):
                yield name, line_no, None, None, record


def _pad_record(record: bytes) -> bytes:
    return record + FIELD_SEPARATOR * (
        len(FEED_FIELDS) - 1 - record.count(FIELD_SEPARATOR)
    )


def _iter_unpacked_batches(
    files: Iterable[tuple[str, bytes | None]], fields: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    rows = _iter_unpacked_rows(files)
    missing_values = pa.array(MISSING_VALUES)
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        names, line_numbers, statuses, error_texts, records = zip(*batch)
        columns = {
            "file_name": pa.array(names, pa.string()),
            "line_no": pa.array(line_numbers, pa.int64()),
            "status": pa.array(statuses, pa.string()),
            "error_text": pa.array(error_texts, pa.string()),
        }
        split_records = pc.split_pattern(
            pa.array(records, pa.large_binary()), FIELD_SEPARATOR
        )
        for field in fields:
            values = pc.list_element(split_records, FEED_FIELDS.index(field)).cast(
                pa.string()
            )
            columns[field] = pc.if_else(pc.is_in(values, missing_values), None, values)
        yield pa.record_batch(columns)
