"""Helpers for creating a Spark session and sharing it between concurrent jobs."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for every column expression takes longer than many of the jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(app_name: str = "tremorline") -> SparkSession:
    """Get or create a session with `SESSION_SETTINGS`, which speed up jobs without affecting results.

    The master, memory and shuffle partition count come from `spark-submit`.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


@contextmanager
def configured(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            spark.conf.set(key, value)


def tuned_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily configure Spark to list or read many small files per task.

    By default Spark starts one listing task per file in a micro-batch, and one read task per 32
    files. For feed files of a few kilobytes, this overhead dominates the run time.
    """
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
        "spark.sql.files.openCostInBytes": "64k",
    }
    return configured(spark, settings)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Submit independent steps to Spark concurrently and return their results in order.

    Every step runs to completion even if another fails. The first exception in step order is then raised.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
