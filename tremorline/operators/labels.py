"""Labels for the twenty action root codes."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tremorline.schemas import ROOT_CODES_SCHEMA

# The standard label of each root code.
STANDARD_LABELS = {
    1: "MAKE PUBLIC STATEMENT",
    2: "APPEAL",
    3: "EXPRESS INTENT TO COOPERATE",
    4: "CONSULT",
    5: "ENGAGE IN DIPLOMATIC COOPERATION",
    6: "ENGAGE IN MATERIAL COOPERATION",
    7: "PROVIDE AID",
    8: "YIELD",
    9: "INVESTIGATE",
    10: "DEMAND",
    11: "DISAPPROVE",
    12: "REJECT",
    13: "THREATEN",
    14: "PROTEST",
    15: "EXHIBIT FORCE POSTURE",
    16: "REDUCE RELATIONS",
    17: "COERCE",
    18: "ASSAULT",
    19: "FIGHT",
    20: "MASS VIOLENCE",
}


def standard_labels(spark: SparkSession) -> DataFrame:
    """Return `STANDARD_LABELS` as a DataFrame."""
    columns = [list(STANDARD_LABELS), list(STANDARD_LABELS.values())]
    return spark.createDataFrame(
        pa.table(columns, names=ROOT_CODES_SCHEMA.names), ROOT_CODES_SCHEMA
    ).coalesce(1)


def missing_labels(labels: DataFrame) -> DataFrame:
    """Return the standard labels for codes missing from `labels`. Stored labels take precedence, even if null."""
    return standard_labels(labels.sparkSession).join(labels, "root_code", "left_anti")


def compute_action_breakdown(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Count events per country and root code, adding the code's label and its share of the country's total."""
    counts = events.groupBy("country_code", "root_code").agg(
        count("*").alias("event_count")
    )
    share = col("event_count") / F.sum("event_count").over(
        Window.partitionBy("country_code")
    )
    return (
        counts.withColumn("country_share", share)
        .join(labels.unionByName(missing_labels(labels)), "root_code", "left")
        .select(
            "country_code", "root_code", "code_label", "event_count", "country_share"
        )
    )
