"""Product recommendations based on the purchases of customers with similar preferences.

Customers and products are co-clustered. Each of the most popular products seeds a preference group.
Customers are then assigned to the group whose products they buy more often than expected, and
products to the group whose customers buy them more often than expected. Each customer is
recommended their group's best sellers, followed by the global best sellers.

There is no customer-product or product-product cross join, so the cost is linear in the number of
purchases, and every product remains a possible candidate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.labels import all_not_null
from salesmart.operators.joins import lookup_join
from salesmart.operators.ordering import with_row_number
from salesmart.operators.wide import dated_sales
from salesmart.sizing import partitions_for
from salesmart.sources.scratch import IterationCheckpointer, materialize
from salesmart.sources.tables import StarSchema, read_star_schema

_GLOBAL_GROUP = -1
_SLOTS_PER_ROW = 4096


def purchases_before(star: StarSchema, held_out_days: int) -> DataFrame:
    """Return distinct customer-product pairs, ignoring the last ``held_out_days`` days of sales."""
    purchases_df = materialize(
        dated_sales(star)
        .filter(all_not_null("customer_id", "product_id"))
        .groupBy("customer_id", "product_id")
        .agg(F.min("cal_date").alias("first_day"), F.max("cal_date").alias("last_day"))
    )
    cutoff = purchases_df.agg(F.date_sub(F.max("last_day"), held_out_days)).first()[0]
    return purchases_df.filter(F.col("first_day") <= F.lit(cutoff)).select(
        "customer_id", "product_id"
    )


def assign_preference_groups(
    purchases_df: DataFrame, num_groups: int, num_iterations: int
) -> DataFrame:
    """Assign a preference group (``taste``) to each customer who bought a product in any group."""
    popularity_order = [F.desc("count"), "product_id"]
    seeds_df = (
        purchases_df.groupBy("product_id")
        .count()
        .orderBy(*popularity_order)
        .limit(num_groups)
    )
    group_id = F.row_number().over(Window.orderBy(*popularity_order)).alias("taste")
    checkpointer = IterationCheckpointer()
    assignments_df = checkpointer.advance(seeds_df.select("product_id", group_id))
    source_key = "product_id"
    target_key = "customer_id"
    for _ in range(2 * num_iterations + 1):
        group_purchases_df = lookup_join(
            purchases_df, assignments_df, source_key, "inner", spread_by=target_key
        )
        votes_df = group_purchases_df.groupBy(target_key, "taste").count()
        assignments_df = checkpointer.advance(
            _dominant_preference_group(votes_df, target_key)
        )
        source_key, target_key = target_key, source_key
    return assignments_df


def _dominant_preference_group(votes_df: DataFrame, key_col: str) -> DataFrame:
    """For each key, pick the group whose votes most exceed those expected from its overall share."""
    share = F.sum("count") / F.sum(F.sum("count")).over(Window.partitionBy())
    group_shares_df = votes_df.groupBy("taste").agg(share.alias("share"))
    expected = F.col("share") * F.sum("count").over(Window.partitionBy(key_col))
    return (
        votes_df.join(F.broadcast(group_shares_df), "taste")
        .withColumn("excess", F.col("count") - expected)
        .groupBy(key_col)
        .agg(F.max(F.struct("excess", "taste"))["taste"].alias("taste"))
    )


def recommend(
    purchases_df: DataFrame, n: int = 10, num_groups: int = 64, num_iterations: int = 2
) -> DataFrame:
    """Return the top ``n`` unpurchased products per customer in the materialized ``purchases_df``."""
    assignments_df = assign_preference_groups(purchases_df, num_groups, num_iterations)
    group_purchases_df = materialize(
        lookup_join(purchases_df, assignments_df, "customer_id", spread_by="product_id")
    )

    # Concatenate each group's best-seller ranking ("chart") into numbered slots, global ranking last.
    exploded_df = group_purchases_df.withColumn(
        "chart", F.explode(F.array("taste", F.lit(_GLOBAL_GROUP)))
    )
    counts_df = (
        exploded_df.filter(all_not_null("chart")).groupBy("chart", "product_id").count()
    )
    rankings_df = with_row_number(
        counts_df, [F.desc("chart"), F.desc("count"), "product_id"], "slot"
    )

    candidate_slots_df = _generate_candidates(group_purchases_df, rankings_df, n)
    candidates_df = lookup_join(
        candidate_slots_df,
        rankings_df.select("slot", "product_id"),
        "slot",
        spread_by="customer_id",
    )
    rank_window = Window.partitionBy("customer_id").orderBy("slot")
    return (
        candidates_df.groupBy("customer_id", "product_id")
        .agg(F.min("slot").alias("slot"))
        .join(group_purchases_df, ["customer_id", "product_id"], "left_anti")
        .select(
            "customer_id",
            F.row_number().over(rank_window).alias("position"),
            "product_id",
        )
        .filter(F.col("position") <= n)
    )


def _generate_candidates(
    group_purchases_df: DataFrame, rankings_df: DataFrame, n: int
) -> DataFrame:
    """Return candidate slots guaranteed to contain each customer's top ``n`` unpurchased products.

    For a customer who bought m products, these are the first m + n slots of their group's ranking.
    If that ranking is shorter, the first m + n slots of the global ranking are included too.
    """
    group_spans_df = rankings_df.groupBy("chart").agg(
        F.struct(F.min("slot").alias("first"), F.count("*").alias("length")).alias(
            "span"
        )
    )
    global_span = (
        group_spans_df.filter(F.col("chart") == _GLOBAL_GROUP).select("span").scalar()
    )
    num_candidates = F.col("count") + n
    has_enough_candidates = F.col("span.length") >= num_candidates
    spans = F.when(has_enough_candidates, F.array("span")).otherwise(
        F.array("span", global_span)
    )
    # Chunk long candidate ranges to spread skewed keys, such as the walk-in customer, across tasks.
    chunks_df = materialize(
        group_purchases_df.groupBy("customer_id", F.col("taste").alias("chart"))
        .count()
        .join(F.broadcast(group_spans_df), "chart", "left")
        .withColumn("spans", spans)
        .select("customer_id", num_candidates.alias("reach"), F.inline("spans"))
        .withColumn("last", F.expr("first + least(length, reach) - 1"))
        .withColumn(
            "first", F.explode(F.sequence("first", "last", F.lit(_SLOTS_PER_ROW)))
        )
        .withColumn("last", F.least("last", F.col("first") + _SLOTS_PER_ROW - 1))
        .repartition(partitions_for(group_purchases_df), "customer_id", "first")
    )
    return chunks_df.select(
        "customer_id", F.explode(F.sequence("first", "last")).alias("slot")
    )


def query_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per customer, holding out the last 90 days for evaluation."""
    return recommend(
        purchases_before(read_star_schema(spark, data_dir), held_out_days=90)
    )
