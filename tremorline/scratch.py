"""Intermediate tables on shared storage.

Materialising a result truncates its lineage, protects it from executor loss and gives the planner
accurate size statistics, which drive broadcast joins and skew handling.
"""

import tempfile
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any, Protocol, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tremorline.filesystem import OwnedFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to the temp directory."""
    context = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.startswith("local"):
        return tempfile.gettempdir()
    raise ValueError(f"set {CHECKPOINT_DIR} to a folder that every executor can reach")


def _unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def write_measured(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    **metrics: Column,
) -> dict[str, Any]:
    """Write Parquet to a new directory and return `row_count` and `metrics`, observed in the same pass."""
    observation = Observation()
    metric_exprs = [
        expr("count(*) AS row_count"),
        *(metric.alias(name) for name, metric in metrics.items()),
    ]
    rows = rows.observe(observation, *metric_exprs)
    if sort_by:
        rows = rows.sortWithinPartitions(*partition_by, *sort_by)
    rows.write.partitionBy(*partition_by).parquet(path)
    return observation.get


@dataclass(frozen=True)
class Checkpoint:
    """A materialised intermediate result, stored in the `name` subdirectory of its scratch space."""

    rows: DataFrame
    row_count: int
    metrics: dict[str, Any]
    name: str

    @property
    def memory_bytes(self) -> int:
        """Estimated size of a hash table of the rows, assuming no array or struct columns."""
        return (
            self.row_count * 8 * (len(self.rows.columns) + 4)
            + self.metrics["text_bytes"]
        )

    def select(self, *expressions: str) -> Self:
        """Return a copy of this checkpoint that selects the given SQL expressions."""
        return replace(self, rows=self.rows.selectExpr(*expressions))


class Checkpointer(Protocol):
    """Interface for materialising intermediate results."""

    def keep(self, rows: DataFrame, **metrics: Column) -> Checkpoint: ...


class ScratchSpace:
    """A private folder under `spark.checkpoint.dir`.

    Use it in a `with` block for work that ends inside the block, and `Scratch.until_exit` for
    results that are handed to the caller unread.
    """

    def __init__(self, spark: SparkSession):
        self._folder = OwnedFolder(spark, get_checkpoint_dir(spark))

    @classmethod
    def until_exit(cls, spark: SparkSession) -> Self:
        """Create a scratch space that is removed when the application exits."""
        scratch = cls(spark)
        scratch._folder.remove_at_exit()
        return scratch

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def new_path(self, prefix: str) -> str:
        """Return a unique subdirectory path without creating it."""
        return self._folder / _unique_name(prefix)

    def keep(self, rows: DataFrame, **metrics: Column) -> Checkpoint:
        """Materialise `rows`, computing the aggregates in `metrics` in the same pass."""
        name = _unique_name("table")
        length_exprs = [
            f"coalesce(octet_length({column}), 0)"
            for column, dtype in rows.dtypes
            if dtype == "string"
        ]
        text_bytes = expr(f"coalesce(sum({' + '.join(['0L', *length_exprs])}), 0)")
        observed_metrics = write_measured(
            rows, self._folder / name, text_bytes=text_bytes, **metrics
        )
        checkpoint_df = rows.sparkSession.read.schema(rows.schema).parquet(
            self._folder / name
        )
        return Checkpoint(
            checkpoint_df, observed_metrics["row_count"], observed_metrics, name
        )

    def discard(self, checkpoint: Checkpoint) -> None:
        """Delete a checkpoint from this scratch space. It must not be read afterwards."""
        self._folder.remove(checkpoint.name)
