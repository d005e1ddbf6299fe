"""Sequence packing: fit document pieces into as few training sequences as possible without splitting them further.

`cutting_plan` computes the packing plan from the length histogram alone. The plan assigns a position to the n-th piece
of each length, so Spark only has to number the pieces within each length.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tremorline.llm.corpus import checkpoint_step
from tremorline.llm.cutting_plan import Pattern, plan_sequences
from tremorline.llm.pieces import SEQUENCE_TOKENS
from tremorline.scratch import ScratchSpace

_GROUPS_PER_TASK = 4
_SLOT_COLUMNS = [
    "slot_length",
    "first_number",
    "end_number",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def pack_pieces(
    pieces: DataFrame, scratch: ScratchSpace, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Assign each row from `cut_into_pieces` a 0-based `sequence_id` and an `offset`, packed contiguously from 0.

    Every row is assigned exactly once, including duplicates. Assignments do not depend on the input partitioning.
    Existing `sequence_id` and `offset` columns are overwritten and other columns are preserved. Empty input produces
    empty output.

    Raises:
        ValueError: A length is null, below 1 or above `capacity`.
    """
    spark = pieces.sparkSession
    checkpoint = checkpoint_step(
        scratch, pieces.select("length", struct("*").alias("row"))
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(checkpoint.rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # Safe to broadcast: the plan has at most one pattern per length and per configuration, regardless of row count.
    slots = broadcast(
        spark.createDataFrame(_build_slot_table(plan_sequences(histogram, capacity)))
    )
    assigned_pieces = _number_pieces_by_length(checkpoint.rows, histogram).join(
        slots,
        expr("length = slot_length AND number >= first_number AND number < end_number"),
    )
    row = (
        col("row")
        .withField(
            "sequence_id",
            expr("first_sequence + (number - first_number) DIV per_sequence"),
        )
        .withField(
            "offset",
            expr("first_offset + (number - first_number) % per_sequence * length"),
        )
    )
    return assigned_pieces.select(row.alias("row")).select("row.*")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its pieces' concatenated `ids` and the doc_id and offset of each piece."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _number_pieces_by_length(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add a 0-based row number within each length. Frequent lengths are numbered in separate groups to avoid skew."""
    spark = pieces.sparkSession
    rows_per_group = (
        sum(histogram.values())
        // (_GROUPS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions")))
        + 1
    )
    group_counts = _make_int64_table(
        ["length", "groups"],
        [(length, -(-n // rows_per_group)) for length, n in histogram.items()],
    )
    key_cols = ["row.doc_id", "row.piece", "row.ids_crc32"]
    # Groups are ranges of the hash used as the sort key, so row numbers do not depend on the number of groups.
    bucketed = (
        pieces.join(broadcast(spark.createDataFrame(group_counts)), "length")
        .withColumn("draw", shiftrightunsigned(xxhash64(*key_cols), 32))
        .withColumn("group", shiftright(col("draw") * col("groups"), 32))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("group")
    ) - col("count")
    group_offsets = (
        bucketed.groupBy("length", "group")
        .count()
        .select("length", "group", preceding_count.alias("earlier"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "group").orderBy("draw", *key_cols)
    )
    return bucketed.join(group_offsets, ["length", "group"]).withColumn(
        "number", col("earlier") + row_number - 1
    )


def _build_slot_table(patterns: list[Pattern]) -> pa.Table:
    """Build one row per pattern and length, with its range of piece numbers and the position of the first piece."""
    slots = []
    assigned_counts = Counter()
    first_sequence = 0
    for num_sequences, piece_counts in patterns:
        offset = 0
        for length, per_sequence in piece_counts.items():
            slots.append(
                (
                    length,
                    assigned_counts[length],
                    assigned_counts[length] + num_sequences * per_sequence,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            assigned_counts[length] += num_sequences * per_sequence
            offset += length * per_sequence
        first_sequence += num_sequences
    return _make_int64_table(_SLOT_COLUMNS, slots)


def _make_int64_table(column_names: list[str], rows: list[tuple[int, ...]]) -> pa.Table:
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], pa.int64())
            for i, name in enumerate(column_names)
        }
    )
