"""Read source tables from a folder of Parquet tables, each stored as `NAME.parquet`.

country_shapes     boundary features with their GeoJSON geometry
event_log          conflict events from previous runs, one row per id
feed_archives      downloaded ZIP files, one row per file name, with their arrival time
feed_manifest      raw lines of the feed manifest
feed_rows          records delivered uncompressed; a redelivered file produces duplicate rows
map_layer          dashboard map features with their last published tones
pending_events     cleaned and geolocated rows awaiting merge, one per record and shape
publish_receipts   the dashboard's JSON responses to previous uploads
report_rows        additional uncompressed records, in which many articles report the same incidents
reputable_domains  allowlist of trusted domains
root_codes         label lookup table, which may have been edited manually
"""

from pyspark.sql import DataFrame, SparkSession

from tremorline import schemas

TABLE_SCHEMAS = {
    "country_shapes": schemas.COUNTRY_SHAPES_SCHEMA,
    "event_log": schemas.EVENT_LOG_SCHEMA,
    "feed_archives": schemas.FEED_ARCHIVES_SCHEMA,
    "feed_manifest": schemas.FEED_MANIFEST_SCHEMA,
    "feed_rows": schemas.FEED_ROWS_SCHEMA,
    "map_layer": schemas.MAP_LAYER_SCHEMA,
    "pending_events": schemas.PENDING_EVENTS_SCHEMA,
    "publish_receipts": schemas.PUBLISH_RECEIPTS_SCHEMA,
    "report_rows": schemas.FEED_ROWS_SCHEMA,
    "reputable_domains": schemas.REPUTABLE_DOMAINS_SCHEMA,
    "root_codes": schemas.ROOT_CODES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from `TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
