"""Apply change feeds to tables and compare snapshots.

Events can be late, out of order or duplicated. Only the latest event per key is applied: the one
with the greatest ``changed_at``, with ties broken by the greatest ``event_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.labels import select_labels
from salesmart.operators.conform import first_valid_rows
from salesmart.operators.members import MEMBER_KEY, all_members, members_involved
from salesmart.schema import CUSTOMERS, NEW, VOID, TableSpec
from salesmart.sources.tables import StarSchema, read_raw_tables, read_star_schema

PLACEHOLDER_NAME = "unknown"


def event_order() -> Column:
    return F.struct("changed_at", "event_id")


def is_void() -> Column:
    return F.col("event_kind") == VOID


def new_sales(feed: DataFrame, *columns: str) -> DataFrame:
    """Return ``event_id`` and ``columns`` for deduplicated new sales. Supports streaming input."""
    new_events = feed.filter(F.col("event_kind") == NEW)
    return new_events.select("event_id", *columns).dropDuplicates(["event_id"])


def latest_events(feed: DataFrame, key: str) -> DataFrame:
    """Return the latest event per key. Partial aggregation reduces hot keys before the shuffle."""
    event = F.struct(*(name for name in feed.columns if name != key))
    return (
        feed.groupBy(key)
        .agg(F.max_by(event, event_order()).alias("last"))
        .select(key, "last.*")
    )


def compare_snapshots(
    before: DataFrame, after: DataFrame, spec: TableSpec
) -> DataFrame:
    """Full outer join two snapshots by key into ``before`` and ``after`` structs, null if absent."""

    def pack_attributes(df: DataFrame, alias: str) -> DataFrame:
        return df.select(spec.key, F.struct(*spec.attributes).alias(alias))

    return pack_attributes(before, "before").join(
        pack_attributes(after, "after"), spec.key, "full"
    )


def merge_outcomes(before: DataFrame, after: DataFrame, spec: TableSpec) -> DataFrame:
    """Label each row of a merge result as ``inserted``, ``updated`` or ``unchanged``."""
    outcome = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before").eqNullSafe(F.col("after")), "unchanged")
        .otherwise("updated")
    )
    merged_df = compare_snapshots(before, after, spec).filter(
        F.col("after").isNotNull()
    )
    return merged_df.select(spec.key, "after.*", outcome.alias("outcome"))


def snapshot_diff(
    existing_df: DataFrame, snapshot: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the keys that a new snapshot would add, remove or change, with the changed columns."""
    snapshots = (select_labels(df, *spec.columns) for df in (existing_df, snapshot))
    before, after = F.col("before"), F.col("after")
    kind = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    changed_cols = (
        F.when(~before[name].eqNullSafe(after[name]), name) for name in spec.attributes
    )
    return (
        compare_snapshots(*snapshots, spec)
        .filter(~before.eqNullSafe(after))
        .select(
            spec.key,
            kind.alias("change_kind"),
            F.when(kind == "changed", F.concat_ws(",", *changed_cols)).alias(
                "changed_columns"
            ),
        )
    )


def unknown_members(sale_feed: DataFrame, star: StarSchema) -> DataFrame:
    """Find late-arriving customers, products and sellers: in sale events but not in a dimension."""
    keys = ["customer_id", "product_id", "seller_id"]
    events = (
        sale_feed.filter(~is_void()).select("event_id", "changed_at", *keys).distinct()
    )
    return (
        events.select("changed_at", members_involved())
        .filter(F.col("member_id").isNotNull())
        .groupBy(*MEMBER_KEY)
        .agg(
            F.count("*").alias("event_count"),
            F.min("changed_at").alias("first_seen_at"),
        )
        .join(all_members(star), MEMBER_KEY, "left_anti")
    )


def placeholder_rows(unknown_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Build rows for one dimension's unknown members, with an id, a placeholder name and nulls."""
    attributes = (
        F.lit(PLACEHOLDER_NAME if field.required else None)
        .cast(field.dtype)
        .alias(field.name)
        for field in spec.fields[1:]
    )
    dimension_members = unknown_df.filter(F.col("table_name") == spec.name)
    return dimension_members.select(F.col("member_id").alias(spec.key), *attributes)


def query_customer_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers that a full refresh from raw data would add, remove or change."""
    snapshot = first_valid_rows(read_raw_tables(spark, data_dir).customers, CUSTOMERS)
    return snapshot_diff(
        read_star_schema(spark, data_dir).customers, snapshot, CUSTOMERS
    )
