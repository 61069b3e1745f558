"""Sessionize new sales into customer visits to derive basket totals from individual sales.

Spark's session windows would send all of the walk-in customer's events to one task and emit a
visit only once a watermark has closed it. Instead, each batch is pre-aggregated by customer and
window (30 minutes by default), and these partial visits are merged with nearby stored visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.labels import all_not_null
from salesmart.functions.measures import measures, subtotals
from salesmart.operators.changes import new_sales
from salesmart.sources.scratch import materialize, allocate_scratch_folder
from salesmart.streaming.job import SaleFeedJob, partition_by_week
from salesmart.streaming.replay import replay_stored_feed

# Visits are partitioned by the week they end in, so the longest visit bounds the lookahead.
_MAX_VISIT_DAYS_METADATA_KEY = "longest_days"
_METRIC_COLUMNS = ("transactions", "total_revenue")
_SCHEMA = (
    "customer_id bigint, visit_start timestamp_ntz, visit_end timestamp_ntz, "
    "transactions bigint, total_revenue decimal(20,2)"
)


class CustomerVisits(SaleFeedJob):
    """Splits visits on inactivity longer than ``gap_minutes``. Late events can merge visits."""

    def __init__(self, spark: SparkSession, output_dir: str, gap_minutes: int = 30):
        super().__init__(spark, output_dir)
        self.gap = f"{gap_minutes} minutes"
        self.visits = self._table("visits", _SCHEMA, partition_by_week("visit_end"))

    def select_events(self, feed: DataFrame) -> DataFrame:
        customer_events = feed.filter(all_not_null("customer_id"))
        return new_sales(customer_events, "customer_id", "changed_at", "revenue")

    def absorb(self, events: DataFrame, batch_id: int) -> None:
        """Merge visits for the batch's customers and rewrite only affected weekly partitions."""
        if self.visits.has_batch(batch_id):
            return
        with allocate_scratch_folder(self.spark, "visits") as scratch_dir:
            merged = materialize(self._grown_visits(events), scratch_dir)
            replaced = merged.select(
                "customer_id", F.explode("absorbed").alias("visit_end")
            )
            weeks = self.visits.partitions_of(
                replaced.unionByName(merged.select(*replaced.columns))
            )
            if not weeks:
                return
            unchanged = self.visits.read(weeks).join(
                replaced, replaced.columns, "left_anti"
            )
            (max_visit_days,) = merged.agg(
                F.max(F.datediff("visit_end", "visit_start"))
            ).first()
            if max_visit_days > self._longest_days():
                self.visits.annotate({_MAX_VISIT_DAYS_METADATA_KEY: max_visit_days})
            self.visits.rewrite_batch(
                unchanged.unionByName(merged.drop("absorbed")), weeks, batch_id
            )

    def _longest_days(self) -> int:
        return self.visits.note(_MAX_VISIT_DAYS_METADATA_KEY) or 0

    def _within_reach(self, events: DataFrame) -> DataFrame:
        """Read stored visits for the batch's customers from the weeks its events could affect."""
        gap = F.expr(f"INTERVAL {self.gap}")
        event_ts = F.col("changed_at")
        max_end = F.date_add((event_ts + gap).cast("date"), self._longest_days())
        end_dates = F.explode(F.sequence((event_ts - gap).cast("date"), max_end)).alias(
            "visit_end"
        )
        candidates = self.visits.read(
            self.visits.partitions_of(events.select(end_dates))
        )
        return candidates.join(
            events.select("customer_id").distinct(), "customer_id", "left_semi"
        )

    def _grown_visits(self, events: DataFrame) -> DataFrame:
        """Return new and updated visits. ``absorbed`` lists the end times of replaced visits."""
        gap = F.expr(f"INTERVAL {self.gap}")
        stored_visits = self._within_reach(events).withColumn(
            "stored_end", F.col("visit_end")
        )
        partial_visits = (
            events.groupBy("customer_id", F.window("changed_at", self.gap))
            .agg(
                F.min("changed_at").alias("visit_start"),
                F.max("changed_at").alias("visit_end"),
                *measures(*_METRIC_COLUMNS),
            )
            .drop("window")
            .unionByName(stored_visits, allowMissingColumns=True)
        )
        window = Window.partitionBy("customer_id").orderBy("visit_start")
        previous_end = F.max("visit_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            partial_visits.withColumn(
                "after_pause", F.col("visit_start") > previous_end + gap
            )
            .withColumn("visit", F.count_if("after_pause").over(window))
            .groupBy("customer_id", "visit")
            .agg(
                F.min("visit_start").alias("visit_start"),
                F.max("visit_end").alias("visit_end"),
                *subtotals(partial_visits, *_METRIC_COLUMNS),
                F.collect_list("stored_end").alias("absorbed"),
                F.bool_or(F.isnull("stored_end")).alias("has_grown"),
            )
            .filter("has_grown")
            .drop("visit", "has_grown")
        )

    def result(self) -> DataFrame:
        return self.visits.read()


def query_stream_customer_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sale feed and return customer visits with transaction counts and revenue."""
    return replay_stored_feed(spark, data_dir, CustomerVisits)
