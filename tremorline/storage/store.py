"""Access to all the tables of a deployment."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tremorline import schemas
from tremorline.operators.labels import missing_labels, standard_labels
from tremorline.session import run_concurrently
from tremorline.storage.event_log import EventLog, Grain
from tremorline.storage.summary import SummaryTable
from tremorline.storage.versioned import StorageUsage, VersionedTable

TABLES = (
    "event_log",
    "daily_summary",
    "root_codes",
    "map_layer",
    "top_articles",
    "tone_alerts",
    "skipped_files",
)
OUTPUTS = (*TABLES, "country_index", "exports")

_STORED_MAP_LAYER_SCHEMA = schemas.schema(
    schemas.MAP_LAYER_SCHEMA, was_updated=schemas.BOOLEAN
)


class Store:
    """The event log and its downstream outputs.

    Each of `OUTPUTS` is stored at `<root>/<name>`, unless `locations` overrides its path.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        locations: Mapping[str, str] | None = None,
        log_grain: Grain = "month",
    ):
        if unknown_outputs := set(locations or ()) - set(OUTPUTS):
            raise ValueError(
                f"unknown outputs {sorted(unknown_outputs)}; choose from {OUTPUTS}"
            )
        paths = {name: f"{root}/{name}" for name in OUTPUTS} | dict(locations or {})
        self.spark = spark
        self.log = EventLog(spark, paths["event_log"], log_grain)
        self.summary = SummaryTable(spark, paths["daily_summary"])
        self.labels = VersionedTable(
            spark, paths["root_codes"], schemas.ROOT_CODES_SCHEMA
        )
        self.map_layer = VersionedTable(
            spark, paths["map_layer"], _STORED_MAP_LAYER_SCHEMA
        )
        self.top_articles = VersionedTable(
            spark, paths["top_articles"], schemas.TOP_ARTICLES_SCHEMA
        )
        self.alerts = VersionedTable(
            spark, paths["tone_alerts"], schemas.TONE_ALERTS_SCHEMA
        )
        self.skipped_files = VersionedTable(
            spark, paths["skipped_files"], schemas.SKIPPED_FILES_SCHEMA
        )
        self.country_index = paths["country_index"]
        self.exports = paths["exports"]

    @property
    def tables(self) -> list[VersionedTable]:
        """The tables in the order of `TABLES`."""
        return [
            self.log.table,
            self.summary.table,
            self.labels,
            self.map_layer,
            self.top_articles,
            self.alerts,
            self.skipped_files,
        ]

    def set_up(self) -> None:
        """Create any missing tables and insert any missing standard labels. Existing rows are preserved."""
        for table in self.tables:
            table.create()
        missing_df = missing_labels(self.labels.read())
        if not missing_df.isEmpty():
            self.labels.append(missing_df)

    def rebuild(self, events: DataFrame, retention_days: int | None = None) -> None:
        """Rebuild the log and summary from `events`, which must have one row per id, and reset the labels.

        The new log is written first, so a failure while loading leaves the store unchanged.
        """
        self.log.replace(events, rebalance=True)
        if retention_days:
            self.log.prune(retention_days)
        self.labels.replace(standard_labels(self.spark))
        if not self.summary.follow(self.log):
            self.summary.table.clear()

    def vacuum(self) -> dict[str, tuple[StorageUsage, StorageUsage]]:
        """Delete files that this instance wrote and has since superseded. Must not run while a job is using the store.

        Revisions are first applied to their events, so that each event is stored once. Returns the total
        storage usage of each of `TABLES`, immediately before and after vacuuming.
        """

        def vacuum_table(table: VersionedTable) -> tuple[StorageUsage, StorageUsage]:
            usage_before = table.footprint()
            table.vacuum()
            return usage_before, table.footprint()

        self.log.fold_revisions()
        return dict(
            zip(
                TABLES,
                run_concurrently(
                    self.spark, *(partial(vacuum_table, table) for table in self.tables)
                ),
            )
        )

    def load_map_features(self, features: DataFrame) -> None:
        """Overwrite the map layer with `features`, whose tones are updated by subsequent runs."""
        self.map_layer.replace(features.withColumn("was_updated", lit(False)))
