"""Incrementally update the monthly trend as sales are added, amended and voided."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.measures import roll_up, measures
from salesmart.operators.changes import event_order, is_void, latest_events
from salesmart.operators.kpis import PERIOD_MEASURES, sales_by_month
from salesmart.operators.wide import totals_by, wide_attributes
from salesmart.schema import DATES, ID, INSTANT
from salesmart.sources.keyed import KeyedTable
from salesmart.sources.tables import StarSchemaSource, TableFolder
from salesmart.streaming.job import SaleFeedJob, StreamTable
from salesmart.streaming.replay import replay_stored_feed

_STATE_COLUMNS = ["is_void", "date_id", "revenue", "profit", "quantity"]
_LEDGER_COLUMNS = ["sale_id", "changed_at", "event_id", *_STATE_COLUMNS]


class MonthlyTrend(SaleFeedJob):
    """Initializes monthly totals from the warehouse and applies each batch's deltas.

    A ledger, seeded from the warehouse, holds the latest state of each sale. It is partitioned by
    id range, and a batch reads and rewrites only affected ranges. A batch retracts each affected
    sale's previous state and adds its latest. For a duplicate or stale event, the two cancel out.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, warehouse: StarSchemaSource
    ):
        super().__init__(spark, output_dir)
        self.ledger = KeyedTable(spark, f"{output_dir}/ledger", "sale_id")
        self.calendar = StreamTable(spark, f"{output_dir}/calendar")
        self.months = StreamTable(spark, f"{output_dir}/sales_by_month")
        if not self.months.exists():
            star = warehouse.extract()
            event_defaults = {
                "changed_at": F.lit(None).cast(INSTANT),
                "event_id": F.lit(None).cast(ID),
                "is_void": F.lit(False),
            }
            initial_states = star.sales.withColumns(event_defaults).select(
                *_LEDGER_COLUMNS
            )
            self.ledger.replace_in_ranges(initial_states)
            self.calendar.replace(
                wide_attributes(star, DATES).select("date_id", "year_month")
            )
            self.months.replace(
                sales_by_month(totals_by(star, DATES, *PERIOD_MEASURES))
            )

    def select_events(self, feed: DataFrame) -> DataFrame:
        return feed.withColumn("is_void", is_void()).select(*_LEDGER_COLUMNS)

    def absorb(self, events: DataFrame, batch_id: int) -> None:
        # Update the monthly totals first: the deltas depend on the ledger's pre-batch state.
        if not self.months.has_batch(batch_id):
            deltas = (
                self._moves(events)
                .join(self.calendar.read(), "date_id")
                .drop("date_id")
            )
            totals = roll_up(
                self.months.read().unionByName(deltas), ["year_month"], *PERIOD_MEASURES
            )
            self.months.rewrite_batch(totals.filter("transactions > 0"), None, batch_id)
        self.ledger.merge(latest_events(events, "sale_id"))

    def result(self) -> DataFrame:
        return self.months.read().orderBy("year_month")

    def _moves(self, events: DataFrame) -> DataFrame:
        """Return signed deltas to the totals for each ``date_id``."""
        stored_states = self.ledger.states_of(events.select("sale_id").distinct())
        stored_states = stored_states.withColumn("is_known", F.lit(True))
        state = F.struct(*_STATE_COLUMNS)
        order_key = event_order()
        transitions = (
            stored_states.unionByName(events, allowMissingColumns=True)
            .groupBy("sale_id")
            .agg(
                F.max_by(state, F.when(F.col("is_known"), order_key)).alias("before"),
                F.max_by(state, order_key).alias("now"),
            )
        )
        before_after_map = F.create_map(F.lit(False), "before", F.lit(True), "now")
        totals = (
            transitions.select(F.explode(before_after_map).alias("is_now", "state"))
            .select("is_now", "state.*")
            .filter("NOT is_void")
            .groupBy("date_id", "is_now")
            .agg(*measures(*PERIOD_MEASURES))
        )
        delta_exprs = (
            f"if(is_now, {name}, -{name}) AS {name}" for name in PERIOD_MEASURES
        )
        return totals.selectExpr("date_id", *delta_exprs)


def query_stream_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly trend after applying the entire sale feed to the stored sales."""
    return replay_stored_feed(
        spark, data_dir, MonthlyTrend, TableFolder(spark, data_dir)
    )
