"""Select and number rows in an explicit order, without shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from tremorline.scratch import ScratchSpace


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` across all cores, for data that is small but expensive to process.

    Adaptive query execution sizes partitions by bytes and would coalesce such data into a few tasks.
    """
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, including nulls. Partial aggregation reduces the rows before the shuffle."""
    other_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    first_rows = rows.groupBy(*keys).agg(
        expr(f"min(struct({', '.join([*order_by, *other_cols])})) AS first")
    )
    return first_rows.selectExpr(
        *(name if name in keys else f"first.{name}" for name in rows.columns)
    )


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_col`.

    Spark applies the limit in every task before the shuffle, so hot keys stay cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[str], output_col: str, scratch: ScratchSpace
) -> DataFrame:
    """Add consecutive global row numbers, starting at 1, as `output_col`.

    Each sorted range partition is numbered locally, then offset by the sizes of the preceding partitions.
    Range boundaries are sampled, so the partitions are checkpointed to keep both reads consistent.
    """
    partitioned = scratch.keep(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS range_no",
            "monotonically_increasing_id() AS serial",
        )
    ).rows
    # One row per partition, which bounds both the unpartitioned window and the broadcast.
    offsets = (
        partitioned.groupBy("range_no")
        .agg(expr("count(*) AS size"), expr("min(serial) AS first_serial"))
        .selectExpr(
            "range_no",
            "sum(size) OVER (ORDER BY range_no) - size - first_serial + 1 AS shift",
        )
    )
    return partitioned.join(broadcast(offsets), "range_no").selectExpr(
        *rows.columns, f"serial + shift AS {output_col}"
    )
