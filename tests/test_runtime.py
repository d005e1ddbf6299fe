"""Tests for scratch space, file access and session helpers, including task failures."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.expected import collect_sorted_tuples
from tremorline.filesystem import write_files
from tremorline.operators.ordering import with_global_row_number
from tremorline.scratch import ScratchSpace, get_checkpoint_dir
from tremorline.session import run_concurrently, configured


@pytest.fixture
def flaky_numbers(spark):
    """Return a DataFrame of IDs 0-39 whose tasks each fail on the first attempt, after emitting their rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return spark.range(0, 40, 1, 4).mapInArrow(fail_first_attempt, "id bigint")


def test_scratch_space_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    with ScratchSpace(spark) as scratch:
        first = scratch.keep(spark.range(3))
        second = scratch.keep(spark.range(2))
        scratch.discard(first)
        (scratch_dir,) = set(checkpoint_dir.iterdir()) - existing_paths
        assert [table.name for table in scratch_dir.iterdir()] == [second.name]
    assert set(checkpoint_dir.iterdir()) == existing_paths


def test_materialized_table_size_accounts_for_long_strings(spark, scratch):
    materialized = scratch.keep(
        spark.range(4).selectExpr("if(id = 0, NULL, repeat('ø', 5000)) AS url")
    )
    assert 30_000 < materialized.memory_bytes < 31_000


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_task_retry_does_not_duplicate_rows_or_metrics(scratch, flaky_numbers):
    materialized = scratch.keep(flaky_numbers, total=F.sum("id"))
    assert (
        materialized.row_count,
        materialized.metrics["total"],
        materialized.rows.count(),
    ) == (40, 780, 40)


def test_task_retry_writes_each_file_once_without_overwriting(tmp_path, flaky_numbers):
    (tmp_path / "7").write_text("already here")
    write_files(
        flaky_numbers.selectExpr("string(id) AS name", "binary(string(id)) AS content"),
        str(tmp_path),
    )
    file_contents = {path.name: path.read_text() for path in tmp_path.glob("[0-9]*")}
    assert file_contents == {str(number): str(number) for number in range(40)} | {
        "7": "already here"
    }


def test_global_row_numbers_are_contiguous_across_range_partitions(spark, scratch):
    df = spark.range(0, 1000, 1, 3).selectExpr("if(id % 3 = 0, 500, id) AS key", "id")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = collect_sorted_tuples(
            with_global_row_number(df, ["key", "id"], "position", scratch),
            "key",
            "id",
            "position",
        )
    assert [position for *_, position in actual] == list(range(1, 1001))
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"


def test_failing_step_does_not_cancel_concurrent_steps(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
