"""Aggregate new sales by event-time hour and seller region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.functions.dates import hour_start
from salesmart.functions.labels import select_complete_labels
from salesmart.functions.measures import measures
from salesmart.operators.changes import new_sales
from salesmart.sources.tables import StarSchemaSource, TableFolder
from salesmart.streaming.job import SaleFeedJob
from salesmart.streaming.replay import replay_stored_feed

_SCHEMA = (
    "hour_start timestamp_ntz, seller_region string, "
    "transactions bigint, total_revenue decimal(20,2), units bigint"
)


class HourlyRevenue(SaleFeedJob):
    """Aggregates new sales by the hour of ``changed_at``, so late events update past hours."""

    def __init__(
        self, spark: SparkSession, output_dir: str, warehouse: StarSchemaSource
    ):
        super().__init__(spark, output_dir)
        self.warehouse = warehouse
        self.hours = self._table("hourly_revenue", _SCHEMA)

    def select_events(self, feed: DataFrame) -> DataFrame:
        return new_sales(feed, "changed_at", "seller_id", "revenue", "quantity")

    def absorb(self, events: DataFrame, batch_id: int) -> None:
        regions = select_complete_labels(
            self.warehouse.extract().sellers, "seller_id", "seller_region"
        )
        increments = (
            events.groupBy(hour_start("changed_at").alias("hour_start"), "seller_id")
            .agg(*measures("transactions", "total_revenue", "units"))
            .join(regions, "seller_id")
            .drop("seller_id")
        )
        self.hours.add_batch(increments, ["hour_start", "seller_region"], batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()


def query_stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sale feed and return hourly metrics per seller region."""
    return replay_stored_feed(
        spark, data_dir, HourlyRevenue, TableFolder(spark, data_dir)
    )
