"""Alerts for new sales that are voided soon afterwards, a common sign of error or fraud.

A stream-stream join without a watermark would keep every sale in executor state indefinitely.
Instead, past events are stored in weekly partitions, and a batch joins only with nearby weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.operators.changes import is_void
from salesmart.operators.joins import skew_join
from salesmart.schema import NEW, SALE_FEED, VOID
from salesmart.streaming.job import SaleFeedJob, partition_by_week
from salesmart.streaming.replay import replay_stored_feed

_VOID_WINDOW = "INTERVAL 24 HOURS"
_EVENT_COLUMNS = [
    "event_id",
    "changed_at",
    "event_kind",
    "sale_id",
    "seller_id",
    "revenue",
]
_ALERT_SCHEMA = (
    "new_event_id bigint, void_event_id bigint, sale_id bigint, seller_id bigint, "
    "revenue decimal(10,2), seconds_to_void bigint"
)


def quick_voids(sale_events: DataFrame, void_events: DataFrame) -> DataFrame:
    """Join new sales to the void events that follow them within 24 hours.

    The date is part of the join key, so only nearby events are compared when a sale has many.
    """
    event_date = F.col("changed_at").cast("date")
    same_day_key = F.struct("sale_id", event_date.alias("day"))
    previous_day_key = F.struct("sale_id", F.date_sub(event_date, 1).alias("day"))
    sales = sale_events.filter(F.col("event_kind") == NEW).withColumn(
        "sale_day", same_day_key
    )
    voids = void_events.filter(is_void()).select(
        F.explode(F.array(same_day_key, previous_day_key)).alias("sale_day"),
        F.col("event_id").alias("void_event_id"),
        F.col("changed_at").alias("voided_at"),
    )
    sold_at = F.col("changed_at")
    voided_at = F.col("voided_at")
    return (
        skew_join(sales, voids, "sale_day", "event_id", "void_event_id")
        .filter(voided_at.between(sold_at, sold_at + F.expr(_VOID_WINDOW)))
        .select(
            F.col("event_id").alias("new_event_id"),
            "void_event_id",
            "sale_id",
            "seller_id",
            "revenue",
            (voided_at - sold_at).cast("bigint").alias("seconds_to_void"),
        )
    )


class QuickVoids(SaleFeedJob):
    """Emits each alert once, when both the sale and its void have arrived, in either order."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        event_schema = StructType([SALE_FEED[name] for name in _EVENT_COLUMNS])
        self.seen = self._table("events", event_schema, partition_by_week("changed_at"))
        self.alerts = self._table("alerts", _ALERT_SCHEMA)

    def select_events(self, feed: DataFrame) -> DataFrame:
        sales_and_voids = feed.filter(F.col("event_kind").isin(NEW, VOID))
        return sales_and_voids.select(*_EVENT_COLUMNS).dropDuplicates(["event_id"])

    def absorb(self, events: DataFrame, batch_id: int) -> None:
        # Write the alerts first: they need the event history without this batch.
        if not self.alerts.has_batch(batch_id):
            event_ts = F.col("changed_at")
            window = F.expr(_VOID_WINDOW)
            bounds = F.explode(F.array(event_ts - window, event_ts + window)).alias(
                "changed_at"
            )
            history = self.seen.read(self.seen.partitions_of(events.select(bounds)))
            alerts = quick_voids(events, history.union(events)).union(
                quick_voids(history, events)
            )
            self.alerts.append_batch(alerts, batch_id)
        self.seen.append_batch(events, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


def query_stream_quick_voids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sale feed and return alerts for sales voided within 24 hours."""
    return replay_stored_feed(spark, data_dir, QuickVoids)
