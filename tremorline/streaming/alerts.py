"""Escalation alerts that are raised and retracted as new events stream in."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tremorline.functions.aggregates import z_score
from tremorline.functions.times import to_calendar_date
from tremorline.operators.anomalies import (
    Z_SCORE_THRESHOLD,
    compute_country_baselines,
    is_escalated,
)
from tremorline.operators.cleaning import deduplicate_events
from tremorline.operators.merging import ARRIVAL_ORDER
from tremorline.operators.summaries import tone_aggregates
from tremorline.schemas import BIGINT, DATE, DOUBLE, STRING, schema
from tremorline.storage.keyed import KeyedTable
from tremorline.storage.versioned import VersionedTable
from tremorline.streaming.batches import (
    SEEN_EVENTS,
    TONE_TOTALS,
    add_tone_totals,
    insert_new_events,
    start_stream,
)

_BASELINE_SCHEMA = schema(country_code=STRING, norm_mean=DOUBLE, norm_stddev=DOUBLE)
_DAILY_TOTALS_SCHEMA = schema(country_code=STRING, event_date=DATE, **TONE_TOTALS)
_ALERTS_SCHEMA = schema(
    country_code=STRING,
    event_date=DATE,
    event_count=BIGINT,
    new_tone=DOUBLE,
    z_score=DOUBLE,
)


class EscalationAlerts:
    """Maintains a table of escalation alerts by country and day, with its state, under one folder.

    Events already in `log` are not counted as new. Country baselines are computed from `log` on the first
    batch and stay fixed, even across restarts, so an alert changes only when its own events do.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        log: DataFrame,
        threshold: float = Z_SCORE_THRESHOLD,
    ):
        self._log, self._threshold = log, threshold
        self._checkpoint = f"{path}/checkpoint"
        self.norms = VersionedTable(spark, f"{path}/norms", _BASELINE_SCHEMA)
        self.seen = KeyedTable(spark, f"{path}/seen_events", SEEN_EVENTS)
        self.days = VersionedTable(spark, f"{path}/day_totals", _DAILY_TOTALS_SCHEMA)
        self.alerts = VersionedTable(spark, f"{path}/alerts", _ALERTS_SCHEMA)

    def start(self, events_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream matching `PENDING_EVENTS_SCHEMA`."""
        projected_df = events_df.select(
            "event_id", *ARRIVAL_ORDER, "event_ts", "avg_tone"
        )
        return start_stream(projected_df, self.apply_batch, self._checkpoint, every)

    def apply_batch(self, batch_df: DataFrame, batch_key: str) -> None:
        """Merge a batch into the daily totals and rescore all days, retracting alerts that no longer apply."""
        if not self.norms.exists():
            self.norms.replace(compute_country_baselines(self._log))
        deduplicated_df = deduplicate_events(batch_df, "event_ts", "avg_tone")
        new_events_df = insert_new_events(
            self.seen, deduplicated_df, batch_key, also_known=self._log
        )
        totals_df = new_events_df.groupBy(
            "country_code", to_calendar_date("event_ts").alias("event_date")
        ).agg(*tone_aggregates())
        add_tone_totals(
            self.days,
            totals_df,
            ["country_code", "event_date"],
            col("event_date"),
            batch_key,
        )
        scored_df = (
            self.days.read()
            .join(self.norms.read(), "country_code")
            .withColumns(
                {
                    "new_tone": col("avg_tone"),
                    "z_score": z_score("avg_tone", "norm_mean", "norm_stddev"),
                }
            )
        )
        self.alerts.replace(scored_df.filter(is_escalated(self._threshold)))

    def read(self) -> DataFrame:
        """Return the active alerts."""
        return self.alerts.read()
