"""Upsert logic for events that are received more than once, and reports on its effects.

The first version of an event is kept: the stored row if any, otherwise the earliest by file, line and country.
Later versions update only the two coverage counts. Each becomes the maximum seen, or null if null in any version.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    every,
    expr,
    isnotnull,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from tremorline.functions.aggregates import (
    has_conflicting_values,
    partly_null,
    strict_max,
)
from tremorline.operators.cleaning import RECORD_KEY, deduplicate_events
from tremorline.operators.joins import KeyFilter
from tremorline.operators.ordering import first_per_key
from tremorline.schemas import EVENT_LOG_SCHEMA
from tremorline.scratch import ScratchSpace

COUNT_COLUMNS = ("num_sources", "num_articles")
ARRIVAL_ORDER = (*RECORD_KEY, "country_code")

_INSERT_ONLY_COLUMNS = ("event_ts", "root_code", "avg_tone", "goldstein", "source_url")


def _any_count_matches(predicate: Callable[[str], Column]) -> Column:
    return reduce(or_, map(predicate, COUNT_COLUMNS))


def merge_event_versions(incoming: DataFrame) -> DataFrame:
    """Deduplicate located rows to one log row per event id, keeping the first version and merging the counts."""
    first_version = expr(
        f"min(struct({', '.join(ARRIVAL_ORDER + _INSERT_ONLY_COLUMNS)})) AS first"
    )
    merged = incoming.groupBy("event_id").agg(
        first_version, *map(strict_max, COUNT_COLUMNS)
    )
    return merged.selectExpr("event_id", "first.*", *COUNT_COLUMNS).selectExpr(
        *EVENT_LOG_SCHEMA.names
    )


def classify_changes(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Compare a deduplicated batch with the stored events and add `change_kind` to each batch row.

    A new id is 'inserted' and keeps all its values. An existing id is 'updated' or 'unchanged', and gets
    its stored timestamp and country along with the merged counts. Its other columns are null to avoid
    reading them from the log.
    """
    matched_exprs = {
        "event_id": "event_id",
        "event_ts": "old.event_ts",
        "country_code": "old.country_code",
        **{
            name: f"if(old.{name} IS NULL OR {name} IS NULL, NULL, greatest(old.{name}, {name}))"
            for name in COUNT_COLUMNS
        },
    }
    is_updated = " OR ".join(
        f"{matched_exprs[name]} IS DISTINCT FROM old.{name}" for name in COUNT_COLUMNS
    )
    existing = stored.selectExpr(
        "event_id", "struct(event_ts, country_code, num_sources, num_articles) AS old"
    )
    return batch.join(existing, "event_id", "left").selectExpr(
        *(
            f"if(old IS NULL, {name}, {matched_exprs.get(name, 'NULL')}) AS {name}"
            for name in EVENT_LOG_SCHEMA.names
        ),
        f"CASE WHEN old IS NULL THEN 'inserted' WHEN {is_updated} THEN 'updated' ELSE 'unchanged' END AS change_kind",
    )


def build_change_records(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Apply located rows in arrival order, emitting a change record for each insert or count update.

    Args:
        history: Previous counts per event id, each with its `change_no` (0 for a row from the log).
        incoming: Rows to apply, all of which arrived after `history`.
    """
    # A row that repeats an earlier pair of counts is a no-op. Deduplicating first bounds each id's
    # window by its distinct count pairs, regardless of how often the id is resent.
    candidates = first_per_key(
        incoming.select("event_id", *COUNT_COLUMNS, *ARRIVAL_ORDER),
        ["event_id", *COUNT_COLUMNS],
        ARRIVAL_ORDER,
    )
    latest = history.groupBy("event_id").agg(
        F.max(struct("change_no", *COUNT_COLUMNS)).alias("latest")
    )
    versions = latest.select("event_id", "latest.*").unionByName(
        candidates, allowMissingColumns=True
    )
    event_window = Window.partitionBy("event_id").orderBy(
        asc_nulls_last("change_no"), *ARRIVAL_ORDER
    )
    running_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_counts = [
        when(
            every(isnotnull(c)).over(running_window), F.max(c).over(running_window)
        ).alias(c)
        for c in COUNT_COLUMNS
    ]
    counts = col("counts")
    previous_counts = col("before")
    return (
        versions.withColumn("counts", struct(*running_counts))
        .withColumn(
            "earlier_changes", coalesce(F.max("change_no").over(running_window), lit(0))
        )
        .withColumn("before", lag(counts).over(event_window))
        .filter(col("change_no").isNull() & ~counts.eqNullSafe(previous_counts))
        .withColumn("new_no", col("earlier_changes") + row_number().over(event_window))
        .select(
            "event_id",
            col("new_no").alias("change_no"),
            when(previous_counts.isNull(), "insert")
            .otherwise("update")
            .alias("change_kind"),
            *RECORD_KEY,
            "counts.*",
        )
    )


def find_version_conflicts(log: DataFrame, pending: DataFrame) -> DataFrame:
    """Report what a merge would discard or set to null for each event id with multiple versions."""
    compared_cols = {
        "time": "event_ts",
        "country": "country_code",
        "tone": "avg_tone",
        "url": "source_url",
    }
    columns = ["event_id", *compared_cols.values(), *COUNT_COLUMNS]
    stored = (
        KeyFilter(pending).narrow(log).select(*columns, lit(True).alias("is_stored"))
    )
    incoming = (
        pending.select(*columns, *RECORD_KEY)
        .distinct()
        .select(*columns, lit(False).alias("is_stored"))
    )
    return (
        stored.unionByName(incoming)
        .groupBy("event_id")
        .agg(
            count("*").alias("version_count"),
            bool_or("is_stored").alias("is_stored"),
            *(
                has_conflicting_values(column).alias(f"{label}_differs")
                for label, column in compared_cols.items()
            ),
            F.max("num_sources").alias("best_sources"),
            F.max("num_articles").alias("best_articles"),
            _any_count_matches(partly_null).alias("count_erased"),
        )
        .filter(col("version_count") > 1)
    )


def reconcile_with_log(
    located: DataFrame, log: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Compare each event id's first located record with its log row, and count the findings per country."""
    deduplicated = scratch.keep(
        deduplicate_events(located, "event_ts", *COUNT_COLUMNS).drop(*RECORD_KEY)
    )
    filtered_log = KeyFilter(
        deduplicated.rows, batch_rows=deduplicated.row_count
    ).narrow(log)
    stored = filtered_log.select(
        "event_id", struct("country_code", "event_ts", *COUNT_COLUMNS).alias("logged")
    )
    logged = col("logged")
    finding = (
        when(logged.isNull(), "not_logged")
        .when(col("country_code") != logged.country_code, "other_country")
        .when(col("event_ts") != logged.event_ts, "other_time")
        .when(
            _any_count_matches(lambda name: col(name) > logged[name]), "counts_behind"
        )
        .otherwise("agrees")
    )
    return (
        deduplicated.rows.join(stored, "event_id", "left")
        .groupBy("country_code", finding.alias("finding"))
        .agg(count("*").alias("event_count"), F.min("event_id").alias("example_id"))
    )
