"""Approximate aggregations that use mergeable sketches to avoid large shuffles."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import month_start, year_month
from salesmart.functions.labels import all_not_null
from salesmart.functions.measures import measures
from salesmart.operators.summaries import two_stage_aggregate, approx_quantiles
from salesmart.operators.wide import dated_sales, join_required_attributes
from salesmart.schema import CUSTOMERS, DATES, MEMBER_DIMENSIONS, PRODUCTS
from salesmart.sources.scratch import allocate_scratch_folder
from salesmart.sources.tables import StarSchema, read_star_schema
from salesmart.sources.versioned import VersionedTable

# HyperLogLog sketches with 2^14 registers use at most 16 KB and have about 0.8% relative error.
_REGISTER_BITS = 14
# Tracking this many IDs keeps the count error below 0.03% of the row count.
_MAX_TRACKED_IDS = 10_000

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _build_distinct_sketches(
    sales_df: DataFrame, group_cols: list[str], **id_cols: str
) -> DataFrame:
    """Count transactions and build a HyperLogLog sketch of each given ID column per group."""
    sketch_aggs = (
        F.hll_sketch_agg(key, _REGISTER_BITS).alias(name)
        for name, key in id_cols.items()
    )
    union_aggs = (F.hll_union_agg(name).alias(name) for name in id_cols)
    grouped_partials = two_stage_aggregate(
        sales_df, group_cols, *measures("transactions"), *sketch_aggs
    )
    return grouped_partials.agg(
        F.sum("transactions").alias("transactions"), *union_aggs
    )


def monthly_reach_summaries(star: StarSchema) -> DataFrame:
    """Count transactions and build distinct customer and product sketches per month."""
    sales_df = dated_sales(star).withColumn("month", month_start("cal_date"))
    return _build_distinct_sketches(
        sales_df, ["month"], customers="customer_id", products="product_id"
    )


def reach_rollup(sketches_df: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers and products per month, per year and overall."""
    periods = F.array(year_month("month"), F.date_format("month", "yyyy"), F.lit("all"))
    return (
        sketches_df.withColumn("period_label", F.explode(periods))
        .groupBy("period_label")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("products")).alias("approx_products"),
        )
    )


def active_customers(star: StarSchema, window_days: int = 90) -> DataFrame:
    """Compute rolling transaction and approximate customer counts per region and day with sales."""
    sales_df = join_required_attributes(
        dated_sales(star), star, CUSTOMERS, "customer_region"
    )
    daily_df = _build_distinct_sketches(
        sales_df, ["customer_region", "cal_date"], customers="customer_id"
    )
    region_window = Window.partitionBy("customer_region").orderBy(
        F.unix_date("cal_date")
    )
    rolling_window = region_window.rangeBetween(1 - window_days, 0)
    approx_customers = F.hll_sketch_estimate(
        F.hll_union_agg("customers").over(rolling_window)
    )
    return daily_df.select(
        "customer_region",
        "cal_date",
        F.sum("transactions")
        .over(rolling_window)
        .alias(f"transactions_{window_days}d"),
        approx_customers.alias(f"approx_customers_{window_days}d"),
    )


def ticket_quantiles(star: StarSchema) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of revenue per sale, by year and category."""
    sales_df = star.sales.filter(all_not_null("revenue"))
    sales_df = join_required_attributes(
        join_required_attributes(sales_df, star, DATES, "cal_year"),
        star,
        PRODUCTS,
        "category",
    )
    group_cols = ["cal_year", "category"]
    revenue_cents = F.col("revenue") * 100
    quantile_amounts = F.transform(
        "quantiles", lambda cents: cents * F.lit(Decimal("0.01"))
    )
    revenue_type = sales_df.schema["revenue"].dataType
    quantile_cols = (
        quantile_amounts[i].cast(revenue_type).alias(name)
        for i, name in enumerate(_QUANTILES)
    )
    quantiles_df = approx_quantiles(
        sales_df, group_cols, revenue_cents, list(_QUANTILES.values())
    )
    return quantiles_df.select(
        *group_cols, F.col("rows").alias("transactions"), *quantile_cols
    )


def frequent_members(sales_df: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Find customers, products and sellers in at least ``min_support`` of sales with a non-null key.

    Uses a single pass with one frequent-items sketch per column. The threshold is 10% below
    ``min_support`` so that sketch error cannot cause false negatives.
    """
    threshold = 0.9 * min_support
    # Upper bound on the number of IDs that can reach the threshold, plus one for null.
    max_candidates = int(1 / threshold) + 2
    max_tracked = max(_MAX_TRACKED_IDS, 50 * max_candidates)

    keys = [spec.key for spec in MEMBER_DIMENSIONS]
    count_aggs = (F.count(key).alias(f"counted_{key}") for key in keys)
    sketch_aggs = (
        F.expr(f"approx_top_k_accumulate({key}, {max_tracked})").alias(key)
        for key in keys
    )

    def build_top_k_summary(key: str) -> Column:
        merged_sketch_sql = f"approx_top_k_combine({key}, {max_tracked})"
        return F.struct(
            F.lit(key).alias("column_name"),
            F.sum(f"counted_{key}").alias("counted_sales"),
            F.expr(
                f"approx_top_k_estimate({merged_sketch_sql}, {max_candidates})"
            ).alias("top"),
        )

    estimates = F.inline("top").alias("member_id", "approx_transactions")
    return (
        two_stage_aggregate(
            sales_df.withColumn("all", F.lit(0)), ["all"], *count_aggs, *sketch_aggs
        )
        .agg(F.array(*map(build_top_k_summary, keys)).alias("summaries"))
        .select(F.inline("summaries"))
        .select("column_name", estimates, "counted_sales")
        .filter(all_not_null("member_id"))
        .filter(F.col("approx_transactions") >= threshold * F.col("counted_sales"))
    )


def query_approx_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches and roll them up into monthly, yearly and overall distinct counts."""
    sketch_table = VersionedTable(spark, allocate_scratch_folder(spark, "reach").path)
    sketch_table.replace(monthly_reach_summaries(read_star_schema(spark, data_dir)))
    return reach_rollup(sketch_table.read())


def query_approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers over a rolling 90-day window, per day and region."""
    return active_customers(read_star_schema(spark, data_dir))


def query_approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of revenue per sale, by year and category."""
    return ticket_quantiles(read_star_schema(spark, data_dir))


def query_approx_frequent_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers, products and sellers with at least 1% of the transactions."""
    return frequent_members(read_star_schema(spark, data_dir).sales)
