"""A streaming weekly leaderboard of products ranked by revenue from new sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import week_start
from salesmart.functions.labels import all_not_null
from salesmart.functions.measures import measures
from salesmart.operators.changes import new_sales
from salesmart.streaming.job import SaleFeedJob, partition_by_week
from salesmart.streaming.replay import replay_stored_feed

_METRIC_COLUMNS = ("total_revenue", "units")
_PRODUCT_TOTALS_SCHEMA = "product_id bigint, total_revenue decimal(20,2), units bigint"
_TOTALS_SCHEMA = f"week_start date, {_PRODUCT_TOTALS_SCHEMA}"
_LEADERS_SCHEMA = f"week_start date, position int, {_PRODUCT_TOTALS_SCHEMA}"


class WeeklyLeaderboard(SaleFeedJob):
    """Re-ranks affected weeks. Keeps totals for all products, since any may reach the top N."""

    def __init__(self, spark: SparkSession, output_dir: str, n: int = 10):
        super().__init__(spark, output_dir)
        self.n = n
        self.totals = self._table(
            "weekly_totals", _TOTALS_SCHEMA, partition_by_week("week_start")
        )
        self.leaders = self._table("leaderboard", _LEADERS_SCHEMA)

    def select_events(self, feed: DataFrame) -> DataFrame:
        product_events = feed.filter(all_not_null("product_id"))
        events_with_week = product_events.withColumn(
            "week_start", week_start("changed_at")
        )
        return new_sales(
            events_with_week, "week_start", "product_id", "revenue", "quantity"
        )

    def absorb(self, events: DataFrame, batch_id: int) -> None:
        keys = ["week_start", "product_id"]
        weeks = self.totals.partitions_of(events)
        increments = events.groupBy(*keys).agg(*measures(*_METRIC_COLUMNS))
        self.totals.add_batch(increments, keys, batch_id, weeks)
        # Spark limits each task to its top n rows per week before the ranking shuffle.
        window = Window.partitionBy("week_start").orderBy(
            F.desc("total_revenue"), "product_id"
        )
        ranked = self.totals.read(weeks).withColumn(
            "position", F.row_number().over(window)
        )
        unchanged = self.leaders.read().filter(
            ~partition_by_week("week_start").isin(sorted(weeks))
        )
        leaderboard = unchanged.unionByName(ranked.filter(F.col("position") <= self.n))
        self.leaders.rewrite_batch(leaderboard.hint("rebalance"), None, batch_id)

    def result(self) -> DataFrame:
        return self.leaders.read()


def query_stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sale feed and return each week's top ten products by revenue from new sales."""
    return replay_stored_feed(spark, data_dir, WeeklyLeaderboard)
