"""Seller performance and discount analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.labels import all_not_null
from salesmart.functions.measures import in_money, measures, ratio, subtotals, total
from salesmart.operators.joins import repeated_lookup
from salesmart.operators.wide import join_required_attributes, wide_attributes
from salesmart.schema import CUSTOMERS, DATES, SELLERS
from salesmart.sources.scratch import IterationCheckpointer, materialize
from salesmart.sources.tables import StarSchema, read_star_schema


def seller_scorecard(star: StarSchema) -> DataFrame:
    """Compute each seller's yearly totals, distinct customers, out-of-region sales and region rank."""
    measure_names = ("revenue_cents", "profit_cents", "transactions")
    group_cols = ["cal_year", "seller_id", "seller_region"]
    sales_df = join_required_attributes(
        join_required_attributes(star.sales, star, DATES, "cal_year"),
        star,
        SELLERS,
        "seller_region",
    )
    # Pre-aggregate by customer to get exact distinct counts and avoid skew in the customer join.
    seller_customer_df = sales_df.groupBy(*group_cols, "customer_id").agg(
        *measures(*measure_names)
    )
    is_outside_region = F.col("customer_region") != F.col("seller_region")
    rank_window = Window.partitionBy("cal_year", "seller_region").orderBy(
        F.desc("total_revenue")
    )
    return (
        seller_customer_df.join(wide_attributes(star, CUSTOMERS), "customer_id", "left")
        .groupBy(*group_cols)
        .agg(
            *subtotals(seller_customer_df, *measure_names),
            F.count("customer_id").alias("unique_customers"),
            total(F.when(is_outside_region, F.col("transactions"))).alias(
                "outside_region_sales"
            ),
        )
        .transform(in_money)
        .withColumn("region_rank", F.rank().over(rank_window))
    )


def seller_discount_effects(sales_df: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each seller's mean discount, both raw and adjusted for customer mix.

    The discount is modelled as a customer effect plus a seller effect (two-way fixed effects),
    fitted alternately. Each iteration is one pass over the seller-customer aggregates, so even the
    walk-in customer has at most one row per seller.
    """
    seller_customer_df = materialize(
        sales_df.filter(all_not_null("seller_id", "customer_id", "discount"))
        .groupBy("seller_id", "customer_id")
        .agg(*measures("transactions", "discount_sum"))
        .withColumn("discount_sum", F.col("discount_sum").cast("double"))
    )
    mean_discount = ratio(F.sum("discount_sum"), F.sum("transactions"))
    global_mean, seller_count = seller_customer_df.agg(
        mean_discount, F.count_distinct("seller_id")
    ).first()

    customer_window = Window.partitionBy("customer_id")
    residual_after_sellers = F.sum(
        F.expr("discount_sum - transactions * adjusted_discount")
    )
    customer_effect = residual_after_sellers.over(customer_window) / F.sum(
        "transactions"
    ).over(customer_window)
    residual_after_customers = F.sum(
        F.expr("discount_sum - transactions * customer_effect")
    )
    seller_aggs = (
        F.sum("transactions").alias("transactions"),
        mean_discount.alias("raw_discount"),
        (residual_after_customers / F.sum("transactions")).alias("adjusted_discount"),
    )
    sellers_df = seller_customer_df.groupBy("seller_id").agg(
        F.lit(global_mean or 0.0).alias("adjusted_discount")
    )
    checkpointer = IterationCheckpointer()
    with repeated_lookup(
        seller_customer_df, "seller_id", "customer_id", seller_count
    ) as join_lookup:
        for _ in range(iterations):
            sellers_df = checkpointer.advance(
                join_lookup(sellers_df.select("seller_id", "adjusted_discount"))
                .withColumn("customer_effect", customer_effect)
                .groupBy("seller_id")
                .agg(*seller_aggs)
            )
    return sellers_df


def query_seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly scorecard for each seller."""
    return seller_scorecard(read_star_schema(spark, data_dir))


def query_seller_discount_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's mean discount, adjusted for customer mix."""
    return seller_discount_effects(read_star_schema(spark, data_dir).sales)
