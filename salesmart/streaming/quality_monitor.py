"""Count duplicate, late, implausible and unmatched events per day without failing the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.joins import lookup_join, prune_dimension
from salesmart.operators.quality import IMPLAUSIBLE_AMOUNTS
from salesmart.schema import CUSTOMERS, PRODUCTS
from salesmart.sources.tables import StarSchemaSource, TableFolder
from salesmart.streaming.job import SaleFeedJob
from salesmart.streaming.replay import replay_stored_feed

_LATE_EVENT_THRESHOLD = "INTERVAL 1 HOUR"
_FOREIGN_KEY_CHECKS = {"unknown_customer": CUSTOMERS, "unknown_product": PRODUCTS}
_COUNT_COLUMNS = [
    "deliveries",
    "distinct_events",
    "late_events",
    *IMPLAUSIBLE_AMOUNTS,
    *_FOREIGN_KEY_CHECKS,
]


class QualityMonitor(SaleFeedJob):
    """Tracks data quality counts by arrival date. Only ``deliveries`` includes duplicates."""

    def __init__(
        self, spark: SparkSession, output_dir: str, warehouse: StarSchemaSource
    ):
        super().__init__(spark, output_dir)
        self.warehouse = warehouse
        counts_ddl = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
        self.days = self._table("daily_quality", f"received_date date, {counts_ddl}")

    def select_events(self, feed: DataFrame) -> DataFrame:
        """Return one row per delivery plus one per distinct event, with the flags to count."""
        received_date = F.col("received_at").cast("date").alias("received_date")
        deliveries = feed.select(
            received_date, "event_id", F.lit(True).alias("deliveries")
        )
        distinct_events = feed.select(
            received_date,
            "event_id",
            *(spec.key for spec in _FOREIGN_KEY_CHECKS.values()),
            F.lit(True).alias("distinct_events"),
            (
                F.col("received_at")
                > F.col("changed_at") + F.expr(_LATE_EVENT_THRESHOLD)
            ).alias("late_events"),
            *(
                F.expr(condition).alias(name)
                for name, condition in IMPLAUSIBLE_AMOUNTS.items()
            ),
        ).dropDuplicates(["event_id"])
        return deliveries.unionByName(distinct_events, allowMissingColumns=True)

    def absorb(self, events: DataFrame, batch_id: int) -> None:
        star, flagged = self.warehouse.extract(), events
        for name, spec in _FOREIGN_KEY_CHECKS.items():
            dim_keys = prune_dimension(events, star[spec].select(spec.key), spec.key)
            dim_keys = dim_keys.withColumn(name, F.lit(False))
            flagged = lookup_join(
                flagged, dim_keys, spec.key, spread_by="event_id", profile=events
            )
            flagged = flagged.withColumn(
                name, F.coalesce(name, F.col(spec.key).isNotNull())
            )
        count_exprs = (F.count_if(name).alias(name) for name in _COUNT_COLUMNS)
        increments = flagged.groupBy("received_date").agg(*count_exprs)
        self.days.add_batch(increments, ["received_date"], batch_id)

    def result(self) -> DataFrame:
        return self.days.read()


def query_stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sale feed and return data quality counts per arrival date."""
    return replay_stored_feed(
        spark, data_dir, QualityMonitor, TableFolder(spark, data_dir)
    )
