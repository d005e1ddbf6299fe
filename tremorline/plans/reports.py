"""Reports that query a store to show the changes made by a job."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, min_by

from tremorline.functions.aggregates import sum_columns
from tremorline.functions.times import to_calendar_date, truncate_to_month
from tremorline.operators.tone import MAP_TONE_COLUMNS
from tremorline.storage.event_log import EventLog, MergeResult
from tremorline.storage.store import Store
from tremorline.storage.versioned import StorageUsage, VersionedTable

_COUNT_COLUMNS = ["summary_days", "event_count", "article_count", "reputable_count"]


def _get_published_metrics(store: Store) -> DataFrame:
    summary_metrics = (
        store.summary.read()
        .groupBy("country_code")
        .agg(count("*").alias("summary_days"), *sum_columns("event_count"))
    )
    article_metrics = (
        store.top_articles.read()
        .groupBy("country_code")
        .agg(
            count("*").alias("article_count"),
            F.sum("is_reputable").alias("reputable_count"),
            min_by("sourceurl", "article_rank").alias("lead_url"),
        )
    )
    return summary_metrics.join(article_metrics, "country_code", "left")


def build_country_overview(store: Store) -> DataFrame:
    """Summarize the three published tables per country. Tones are null for countries missing from the map."""
    tones = (
        store.map_layer.read()
        .selectExpr("iso AS country_code", *MAP_TONE_COLUMNS)
        .dropDuplicates(["country_code"])
    )
    return (
        _get_published_metrics(store)
        .join(tones, "country_code", "left")
        .fillna(0, _COUNT_COLUMNS)
    )


def build_feature_overview(store: Store) -> DataFrame:
    """Summarize the three published tables per map feature."""
    metrics = _get_published_metrics(store).withColumnRenamed("country_code", "iso")
    return store.map_layer.read().join(metrics, "iso", "left").fillna(0, _COUNT_COLUMNS)


def find_days_with_new_events(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the daily summary rows whose event count increased between two snapshots."""
    join_keys = ["country_code", "summary_date"]
    return (
        after.join(
            before.select(*join_keys, col("event_count").alias("events_before")),
            join_keys,
            "left",
        )
        .fillna({"events_before": 0})
        .filter(col("event_count") > col("events_before"))
        .select(*join_keys, "events_before", "event_count", "avg_tone", "avg_goldstein")
    )


def build_pruning_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare the event log's row counts per country before and after pruning."""
    counts_before = before.groupBy("country_code").agg(count("*").alias("rows_before"))
    counts_after = after.groupBy("country_code").agg(
        count("*").alias("rows_kept"), F.min("event_ts").alias("oldest_kept")
    )
    rows_pruned = (col("rows_before") - col("rows_kept")).alias("rows_pruned")
    return (
        counts_before.join(counts_after, "country_code", "left")
        .fillna({"rows_kept": 0})
        .select("country_code", "rows_before", "rows_kept", rows_pruned, "oldest_kept")
    )


def reconcile_monthly_counts(log: EventLog, merge_result: MergeResult) -> DataFrame:
    """Count a merge's existing, inserted, pruned and retained events per month."""

    def tag_events(
        events: DataFrame, tag: str, num_sources: Column | None = None
    ) -> DataFrame:
        return events.select(
            truncate_to_month("event_ts").alias("month_start"),
            lit(tag).alias("part"),
            lit(num_sources).alias("sources"),
        )

    stored_count, added_count, kept_count = (
        count_if(col("part") == tag) for tag in ("stored", "added", "kept")
    )
    return (
        tag_events(log.read(merge_result.before), "stored")
        .unionByName(tag_events(log.insertions(merge_result), "added"))
        .unionByName(
            tag_events(log.read(merge_result.after), "kept", col("num_sources"))
        )
        .groupBy("month_start")
        .agg(
            stored_count.alias("events_stored"),
            added_count.alias("events_added"),
            (stored_count + added_count - kept_count).alias("events_pruned"),
            kept_count.alias("events_kept"),
            coalesce(F.sum("sources"), lit(0)).alias("sources_kept"),
        )
    )


def build_storage_report(
    store: Store, vacuum_result: Mapping[str, tuple[StorageUsage, StorageUsage]]
) -> DataFrame:
    """Report row counts, date ranges and storage usage of the log and summary, given the result of `Store.vacuum`."""

    def compute_table_stats(
        name: str, table: VersionedTable, event_counts: DataFrame
    ) -> DataFrame:
        before, after = vacuum_result[name]
        storage_metrics = {
            "rows_in_storage": table.rows_in_storage(),
            "files_before": before.file_count,
            "bytes_before": before.byte_count,
            "files_after": after.file_count,
            "bytes_after": after.byte_count,
        }
        return event_counts.toDF("day", "events").agg(
            lit(name).alias("table_name"),
            expr("count(*) AS row_count"),
            expr("coalesce(sum(events), 0) AS event_count"),
            expr("min(day) AS first_date"),
            expr("max(day) AS last_date"),
            *(
                lit(value).cast("bigint").alias(column)
                for column, value in storage_metrics.items()
            ),
        )

    log_stats = compute_table_stats(
        "event_log",
        store.log.table,
        store.log.read().select(to_calendar_date("event_ts"), lit(1)),
    )
    daily_counts = store.summary.read().select("summary_date", "event_count")
    return log_stats.union(
        compute_table_stats("daily_summary", store.summary.table, daily_counts)
    )
