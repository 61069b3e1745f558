"""Denormalize new sales and append them to the wide table as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesmart.operators.changes import new_sales
from salesmart.operators.wide import denormalize
from salesmart.schema import SALE_FEED, SALES, WIDE_FIELDS, to_struct_type
from salesmart.sources.tables import StarSchemaSource, TableFolder
from salesmart.streaming.job import SaleFeedJob
from salesmart.streaming.replay import replay_stored_feed

_SCHEMA = StructType([SALE_FEED["event_id"], *to_struct_type(WIDE_FIELDS)])


class WideAppend(SaleFeedJob):
    """Appends ``event_id`` and the 31 wide columns per new sale, with dimensions as of arrival."""

    def __init__(
        self, spark: SparkSession, output_dir: str, warehouse: StarSchemaSource
    ):
        super().__init__(spark, output_dir)
        self.warehouse = warehouse
        self.wide = self._table("sales_wide", _SCHEMA)

    def select_events(self, feed: DataFrame) -> DataFrame:
        return new_sales(feed, *SALES.columns)

    def absorb(self, events: DataFrame, batch_id: int) -> None:
        self.wide.append_batch(
            denormalize(events, self.warehouse.extract(), "event_id"), batch_id
        )

    def result(self) -> DataFrame:
        return self.wide.read()


def query_stream_wide_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sale feed and return the main columns of the resulting wide table."""
    wide_df = replay_stored_feed(
        spark, data_dir, WideAppend, TableFolder(spark, data_dir)
    )
    return wide_df.select(
        "event_id",
        "sale_id",
        "revenue",
        "customer_region",
        "category",
        "seller_name",
        "year_month",
        "margin_pct",
        "had_discount",
    )
