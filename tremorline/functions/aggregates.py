"""Aggregates that handle nulls and empty groups differently from Spark's built-ins."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# A standard deviation below this is treated as floating-point error in a constant series.
MIN_DEVIATION = 1e-9


def strict_max(name: str) -> Column:
    """Return the maximum, or null if any value is null, aliased to the input column name."""
    return expr(f"CASE WHEN count({name}) = count(*) THEN max({name}) END AS {name}")


def partly_null(name: str) -> Column:
    """Return whether a group has both null and non-null values."""
    return expr(f"count({name}) NOT IN (0, count(*))")


def has_conflicting_values(name: str) -> Column:
    """Return whether a group has more than one distinct value, counting null as a value."""
    return partly_null(name) | expr(f"min({name}) IS DISTINCT FROM max({name})")


def sum_columns(*names: str) -> list[Column]:
    """Sum each column and keep its name, for rolling totals up to a coarser grain."""
    return [expr(f"sum({name}) AS {name}") for name in names]


def sum_where(condition: str, name: str) -> Column:
    """Sum a column over the rows matching a SQL condition, defaulting to 0."""
    return expr(f"coalesce(sum({name}) FILTER (WHERE {condition}), 0)")


def most_frequent(name: str, count_col: str) -> Column:
    """Return the value with the highest count in pre-aggregated rows, breaking ties by lowest value."""
    return expr(f"min_by({name}, struct(-{count_col}, {name}))")


def z_score(value: str, mean: str, stddev: str) -> Column:
    """Return the z-score, or null if the baseline standard deviation is below `MIN_DEVIATION`."""
    return expr(
        f"CASE WHEN {stddev} >= {MIN_DEVIATION} THEN try_divide({value} - {mean}, {stddev}) END"
    )
