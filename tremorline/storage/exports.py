"""JSON exports in the format expected by the map dashboard: arrays of `{"attributes": {...}}` records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    concat,
    format_string,
    lit,
    regexp_extract,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from tremorline.filesystem import Folder, write_files
from tremorline.operators.ordering import with_global_row_number
from tremorline.schemas import schema
from tremorline.scratch import ScratchSpace

RECORDS_PER_CHUNK = 200


def export_records(
    df: DataFrame,
    order_by: Sequence[str],
    export_dir: str,
    records_per_chunk: int = RECORDS_PER_CHUNK,
) -> None:
    """Write `df` to a new folder as `chunk-NNNNNN.json` files, each containing one request body.

    The `order_by` columns must uniquely identify each row. A `_SUCCESS` file marks the export as complete.
    """
    if records_per_chunk < 1:
        raise ValueError(
            f"a chunk must hold at least one record, got {records_per_chunk}"
        )
    target = Folder(df.sparkSession, export_dir)
    if target.glob("*"):
        raise FileExistsError(f"export folder {export_dir} is not empty")
    record_json = to_json(
        struct(struct(*df.columns).alias("attributes")), {"ignoreNullFields": "false"}
    )
    with ScratchSpace(df.sparkSession) as scratch:
        chunks = (
            with_global_row_number(df, order_by, "position", scratch)
            .groupBy(ceil(col("position") / records_per_chunk).alias("chunk_no"))
            .agg(
                sort_array(
                    collect_list(struct("position", record_json.alias("json")))
                ).alias("records")
            )
        )
        body = concat(lit("["), array_join("records.json", ","), lit("]\n"))
        write_files(
            chunks.select(
                format_string("chunk-%06d.json", "chunk_no"), body.cast("binary")
            ),
            export_dir,
        )
    target.create_text("_SUCCESS", "")


def read_export(
    spark: SparkSession, export_dir: str, attributes_schema: StructType
) -> DataFrame:
    """Read exported records, adding the `chunk_no` of each record's source file."""
    chunk_no = regexp_extract("_metadata.file_name", r"\d+", 0).cast("bigint")
    records = spark.read.schema(schema(attributes=attributes_schema)).json(
        export_dir, mode="FAILFAST"
    )
    return records.select("attributes.*", chunk_no.alias("chunk_no"))
