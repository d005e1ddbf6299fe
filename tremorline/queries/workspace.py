"""Readers for query inputs, and working copies for jobs that modify a store."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tremorline.filesystem import Folder
from tremorline.operators.locating import CountryIndex
from tremorline.operators.reputation import TrustedDomains
from tremorline.operators.timeline import filter_since
from tremorline.schemas import EVENT_LOG_SCHEMA
from tremorline.scratch import ScratchSpace
from tremorline.session import run_concurrently
from tremorline.sources.boundaries import parse_valid_boundaries
from tremorline.sources.feed import Feed, restore_feed
from tremorline.sources.tables import read_table, table_path
from tremorline.storage.store import Store
from tremorline.storage.versioned import VersionedTable

# A directory of tables is a snapshot, so its reports default to a fixed reference time.
SNAPSHOT_CLOCK = datetime(2024, 1, 31, tzinfo=UTC)


def _is_store(spark: SparkSession, data_dir: str) -> bool:
    return VersionedTable(spark, f"{data_dir}/event_log", EVENT_LOG_SCHEMA).exists()


def read_log(
    spark: SparkSession, data_dir: str, start: datetime | None = None
) -> DataFrame:
    """Read the current log if `data_dir` is a store, else its `event_log` table, optionally from `start` onward."""
    if _is_store(spark, data_dir):
        return Store(spark, data_dir).log.read(since=start)
    events = read_table(spark, data_dir, "event_log")
    return filter_since(events, start) if start else events


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored labels if `data_dir` is a store, else its `root_codes` table."""
    if _is_store(spark, data_dir):
        return Store(spark, data_dir).labels.read()
    return read_table(spark, data_dir, "root_codes")


def read_map_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored map features if `data_dir` is a store, else its `map_layer` table."""
    if _is_store(spark, data_dir):
        return Store(spark, data_dir).map_layer.read()
    return read_table(spark, data_dir, "map_layer")


def read_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid boundaries from the `country_shapes` table."""
    return parse_valid_boundaries(read_table(spark, data_dir, "country_shapes"))


def read_countries(spark: SparkSession, data_dir: str) -> CountryIndex:
    """Load the country boundaries into a spatial index for point lookups."""
    return CountryIndex(
        read_boundaries(spark, data_dir), ScratchSpace.until_exit(spark)
    )


def read_trusted(spark: SparkSession, data_dir: str) -> TrustedDomains:
    """Read the `reputable_domains` table, falling back to the default list if it does not exist."""
    if not Folder(spark, table_path(data_dir, "reputable_domains")).exists():
        return TrustedDomains.of(spark)
    return TrustedDomains(read_table(spark, data_dir, "reputable_domains"))


def create_working_store(spark: SparkSession, data_dir: str, *tables: str) -> Store:
    """Create a temporary store with copies of `tables` (any of 'event_log', 'root_codes' and 'map_layer')."""
    store = Store(spark, ScratchSpace.until_exit(spark).new_path("store"))

    def copy_log() -> None:
        if _is_store(spark, data_dir):
            store.log.replace(read_log(spark, data_dir))
        else:
            store.log.import_table(table_path(data_dir, "event_log"))

    copy_steps = {
        "event_log": copy_log,
        "root_codes": lambda: store.labels.replace(read_labels(spark, data_dir)),
        "map_layer": lambda: store.load_map_features(
            read_map_features(spark, data_dir)
        ),
    }
    run_concurrently(spark, *(copy_steps[name] for name in tables))
    return store


def create_partitioned_working_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a temporary store with the log partitioned by month, so pruning and lookups can skip partitions."""
    store = create_working_store(spark, data_dir)
    store.log.replace(read_log(spark, data_dir))
    return store


def create_working_store_and_feed(
    spark: SparkSession, data_dir: str, slot_count: int, *tables: str
) -> tuple[Store, Feed]:
    """Create a working store and restore the feed files needed for a run of `slot_count` slots."""
    source_dfs = [
        read_table(spark, data_dir, name)
        for name in ("feed_manifest", "feed_archives", "country_shapes")
    ]
    store, feed = run_concurrently(
        spark,
        lambda: create_working_store(spark, data_dir, *tables),
        lambda: restore_feed(
            *source_dfs, ScratchSpace.until_exit(spark).new_path("feed"), slot_count
        ),
    )
    return store, feed
