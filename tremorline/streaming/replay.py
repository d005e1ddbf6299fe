"""Replay stored rows through a streaming job in their original order, for backfills and testing."""

import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from tremorline.filesystem import Folder
from tremorline.functions.times import SLOT_NAME_LENGTH, extract_slot
from tremorline.session import run_concurrently
from tremorline.streaming.batches import read_parquet_stream

DEFAULT_NUM_DELIVERIES = 3

# A delivery may have few input splits. Cap the file size so that all cores can read it in parallel.
_ROWS_PER_FILE = 100_000


def split_by_file_name(
    df: DataFrame, num_deliveries: int = DEFAULT_NUM_DELIVERIES
) -> list[DataFrame]:
    """Split rows into similarly sized deliveries by `file_name` range. A slot never spans deliveries."""
    split_points = _compute_split_points(
        df, extract_slot("file_name").try_cast("bigint"), num_deliveries
    )
    return _split(
        df,
        col("file_name"),
        [lit(str(slot).zfill(SLOT_NAME_LENGTH)) for slot in split_points],
    )


def split_by_landing_time(
    df: DataFrame, num_deliveries: int = DEFAULT_NUM_DELIVERIES
) -> list[DataFrame]:
    """Split rows into similarly sized deliveries by `landed_at` range."""
    split_points = _compute_split_points(df, unix_seconds("landed_at"), num_deliveries)
    return _split(
        df,
        col("landed_at"),
        [timestamp_seconds(lit(seconds)) for seconds in split_points],
    )


def replay(
    deliveries: Sequence[DataFrame],
    input_path: str,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Publish deliveries to `input_path` one at a time, running the query from its checkpoint after each."""
    spark = deliveries[0].sparkSession
    schema = deliveries[0].schema
    folder = Folder(spark, input_path)
    names = [f"delivery-{uuid.uuid4().hex}" for _ in deliveries]

    def stage_delivery(df: DataFrame, name: str) -> None:
        # Spark ignores folders whose names start with an underscore.
        df.write.option("maxRecordsPerFile", _ROWS_PER_FILE).parquet(
            folder / f"_{name}"
        )

    run_concurrently(
        spark,
        *(partial(stage_delivery, df, name) for df, name in zip(deliveries, names)),
    )
    for name in names:
        folder.rename(f"_{name}", name)
        start_query(read_parquet_stream(spark, input_path, schema)).awaitTermination()


def _compute_split_points(
    df: DataFrame, sort_key: Column, num_deliveries: int
) -> list[int]:
    if num_deliveries < 2:
        return []
    (quantiles,) = df.agg(
        percentile_approx(
            sort_key, [i / num_deliveries for i in range(1, num_deliveries)]
        )
    ).first()
    return sorted(set(quantiles or ()))


def _split(
    df: DataFrame, sort_key: Column, split_points: Sequence[Column]
) -> list[DataFrame]:
    deliveries = []
    for split_point in split_points:
        deliveries.append(df.filter(sort_key < split_point))
        df = df.filter(sort_key >= split_point)
    return [*deliveries, df]
