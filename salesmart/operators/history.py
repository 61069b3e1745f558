"""Reconstruct point-in-time customer attributes from the dimension and its change feed.

Timelines are processed in slices to mitigate skew, so a customer with a large share of the events
is distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.labels import null_if_empty
from salesmart.functions.measures import roll_up, measures, money_total, total
from salesmart.operators.changes import new_sales
from salesmart.operators.ordering import Ordering
from salesmart.schema import INSTANT
from salesmart.sources.scratch import materialize
from salesmart.sources.tables import (
    read_customer_feed,
    read_sale_feed,
    read_star_schema,
)

TRACKED_ATTRIBUTES = ("customer_region", "customer_segment")


def customer_states(
    customers: DataFrame, feed: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return one ``state`` per customer and ``changed_at``. Dimension rows get a null timestamp."""
    state = F.struct(*attributes)
    initial_df = customers.select(
        "customer_id",
        F.lit(None).cast(INSTANT).alias("changed_at"),
        state.alias("state"),
    )
    latest_state = F.max_by(state, "event_id").alias("state")
    return initial_df.unionByName(
        feed.groupBy("customer_id", "changed_at").agg(latest_state)
    )


def customer_history(
    customers: DataFrame,
    feed: DataFrame,
    attributes: Sequence[str] = TRACKED_ATTRIBUTES,
) -> DataFrame:
    """Build an SCD Type 2 history, with a new numbered version whenever the attributes change.

    ``valid_from`` is null for the initial dimension row. ``valid_to`` is exclusive, and null for
    the current version.
    """
    timeline = Ordering(["changed_at"], group=["customer_id"])
    states = timeline.sliced(customer_states(customers, feed, attributes))
    state_changes = materialize(
        timeline.with_previous(states, "state", "previous")
        .filter(~F.col("state").eqNullSafe(F.col("previous")))
        .drop("previous")
    )
    versions = timeline.with_next(state_changes, "changed_at", "valid_to")
    return timeline.with_position(versions, "version_no").select(
        "customer_id",
        F.col("version_no").cast("int"),
        "state.*",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def sales_by_region_as_of(
    sale_feed: DataFrame, customers: DataFrame, customer_feed: DataFrame
) -> DataFrame:
    """Aggregate new sales by the customer's region at the time of sale and by their latest region.

    The as-of join unions sales and customer states into one timeline, which finds the state in
    effect at each sale without joining every sale to all of that customer's states.
    """
    measure_cols = ("transactions", "total_revenue")
    states = customer_states(customers, customer_feed, ["customer_region"])
    sales = (
        new_sales(sale_feed, "customer_id", "changed_at", "revenue")
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "changed_at")
        .agg(*measures(*measure_cols))
    )
    timeline = Ordering(["changed_at", "is_sale"], group=["customer_id"])
    events = timeline.sliced(
        states.unionByName(sales, allowMissingColumns=True).withColumn(
            "is_sale", F.isnull("state")
        )
    )
    as_of_df = timeline.with_previous(events, "state", "then").filter("is_sale")
    latest_df = (
        events.filter("NOT is_sale")
        .groupBy("customer_id")
        .agg(F.max_by("state", F.struct("changed_at")).alias("now"))
    )
    customer_totals = roll_up(as_of_df, ["customer_id", "then"], *measure_cols).join(
        latest_df, "customer_id"
    )

    def build_attribution(state_col: str) -> Column:
        region = null_if_empty(f"{state_col}.customer_region").alias("customer_region")
        return F.struct(F.lit(state_col).alias("side"), region)

    def build_aggregates(state_col: str) -> list[Column]:
        is_attributed = F.col("side") == state_col
        return [
            total(F.when(is_attributed, F.col("transactions"))).alias(
                f"transactions_{state_col}"
            ),
            money_total(F.when(is_attributed, F.col("total_revenue"))).alias(
                f"revenue_{state_col}"
            ),
        ]

    return (
        customer_totals.select(
            *measure_cols,
            F.inline(F.array(build_attribution("then"), build_attribution("now"))),
        )
        .filter(F.col("customer_region").isNotNull())
        .groupBy("customer_region")
        .agg(*build_aggregates("then"), *build_aggregates("now"))
    )


def query_sales_by_region_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute new sales to both the customer's point-in-time region and their latest region."""
    return sales_by_region_as_of(
        read_sale_feed(spark, data_dir),
        read_star_schema(spark, data_dir).customers,
        read_customer_feed(spark, data_dir),
    )
