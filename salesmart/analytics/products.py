"""Product analytics: revenue shares, rankings, ABC classification and price-volume analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.labels import all_of, all_not_null, select_complete_labels
from salesmart.functions.measures import (
    roll_up,
    measures,
    money_total,
    prorated,
    ratio,
    subtotals,
    total,
)
from salesmart.operators.ordering import Ordering
from salesmart.operators.wide import dated_sales, join_required_attributes, totals_by
from salesmart.schema import DATES, MONEY_TOTAL, PRODUCTS
from salesmart.sources.tables import StarSchema, read_star_schema

HIERARCHY = ["category", "subcategory", "brand"]

# Cumulative revenue thresholds for classes A and B, as percentages of total revenue.
ABC_LIMITS = (80, 95)


def product_hierarchy_shares(star: StarSchema) -> DataFrame:
    """Compute revenue, profit and share of parent revenue per category, subcategory and brand.

    Sales with a null label at some level count toward the parent total but get no row at that level.
    """
    measure_names = ("total_revenue", "total_profit")
    leaf_df = roll_up(
        totals_by(star, PRODUCTS, *measure_names), HIERARCHY, *measure_names
    )
    grouping_sets = [HIERARCHY[:depth] for depth in range(1, len(HIERARCHY) + 1)]
    rollup_df = leaf_df.groupingSets(grouping_sets, *HIERARCHY).agg(
        (len(HIERARCHY) - F.bit_count(F.grouping_id())).alias("depth"),
        *subtotals(leaf_df, *measure_names),
    )
    depth = F.col("depth")
    labels = list(enumerate(map(F.col, HIERARCHY), start=1))
    parent_window = Window.partitionBy(
        depth, *(F.when(depth > level, label) for level, label in labels)
    )
    share = ratio("total_revenue", F.sum("total_revenue").over(parent_window))
    return rollup_df.select(
        "depth", *HIERARCHY, *measure_names, share.alias("share_of_parent")
    ).filter(all_of((depth < level) | label.isNotNull() for level, label in labels))


def top_products_per_category(star: StarSchema, n: int = 5) -> DataFrame:
    """Return the top ``n`` products by revenue for each category and year.

    Spark limits each group to ``n`` rows per task before the ranking shuffle.
    """
    measure_names = ("total_revenue", "units")
    category_window = Window.partitionBy("cal_year", "category")
    rank_window = category_window.orderBy(F.desc("total_revenue"), "product_id")
    return (
        join_required_attributes(star.sales, star, DATES, "cal_year")
        .groupBy("product_id", "cal_year")
        .agg(*measures(*measure_names))
        .join(
            select_complete_labels(
                star.products, "product_id", "product_name", "category"
            ),
            "product_id",
        )
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= n)
        .select(
            "cal_year",
            "category",
            "position",
            "product_id",
            "product_name",
            *measure_names,
        )
    )


def product_abc(
    sales_df: DataFrame, thresholds: tuple[int, int] = ABC_LIMITS
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by preceding cumulative revenue."""
    product_revenue_df = (
        sales_df.filter(all_not_null("product_id"))
        .groupBy("product_id")
        .agg(*measures("total_revenue"))
        .filter("total_revenue > 0")
    )
    revenue = F.col("total_revenue")
    revenue_desc = Ordering(["negated_revenue", "product_id"])
    sliced_df = revenue_desc.sliced(
        product_revenue_df.withColumn("negated_revenue", -revenue)
    )
    ranked_df = revenue_desc.with_running_totals(
        sliced_df, position=F.lit(1), running_revenue=revenue
    )
    grand_total = sliced_df.select(money_total(revenue)).scalar()
    running_revenue = F.col("running_revenue").cast(MONEY_TOTAL)
    is_a, is_b = (
        (running_revenue - revenue) * 100 < grand_total * threshold
        for threshold in thresholds
    )
    return ranked_df.select(
        "product_id",
        "position",
        "total_revenue",
        running_revenue,
        F.when(is_a, "A").when(is_b, "B").otherwise("C").alias("abc_class"),
    )


def price_volume_bridge(star: StarSchema) -> DataFrame:
    """Decompose each quarter's year-over-year revenue change.

    A product sold in both quarters contributes a volume effect (its change in units at the
    prior-year average price) and a price effect (the remainder). Products sold in only one of the
    quarters count as gained or lost revenue.
    """
    quarter_cols = ["sale_year", "sale_quarter"]
    quarterly_df = (
        dated_sales(star)
        .filter(all_not_null("product_id", "revenue") & (F.col("quantity") > 0))
        .withColumns(
            {"year": F.year("cal_date"), "sale_quarter": F.quarter("cal_date")}
        )
        .groupBy("product_id", "year", "sale_quarter")
        .agg(*measures("total_revenue", "units"))
    )

    def get_period_value(measure_name: str, years_back: int) -> Column:
        return F.max(
            F.when(
                F.col("sale_year") == F.col("year") + years_back, F.col(measure_name)
            )
        )

    # Each quarter is the current period ("now") in its own year and the baseline ("before") in the next.
    units_delta = F.col("units_now") - F.col("units_before")
    product_yoy_df = (
        quarterly_df.withColumn(
            "sale_year", F.explode(F.array("year", F.col("year") + 1))
        )
        .groupBy("product_id", *quarter_cols)
        .agg(
            get_period_value("total_revenue", 1).alias("before"),
            get_period_value("total_revenue", 0).alias("now"),
            get_period_value("units", 1).alias("units_before"),
            get_period_value("units", 0).alias("units_now"),
        )
        .withColumn("volume", prorated("before", units_delta, "units_before"))
    )
    prior_revenue = F.col("before")
    current_revenue = F.col("now")
    return (
        product_yoy_df.groupBy(*quarter_cols)
        .agg(
            F.sum(prior_revenue).cast(MONEY_TOTAL).alias("revenue_before"),
            total("volume").cast("decimal(30,2)").alias("volume_effect"),
            total(current_revenue - prior_revenue - F.col("volume"))
            .cast("decimal(30,2)")
            .alias("price_effect"),
            money_total(F.when(prior_revenue.isNull(), current_revenue)).alias(
                "gained_revenue"
            ),
            money_total(F.when(current_revenue.isNull(), prior_revenue)).alias(
                "lost_revenue"
            ),
            F.sum(current_revenue).cast(MONEY_TOTAL).alias("revenue_now"),
        )
        .filter(all_not_null("revenue_before", "revenue_now"))
    )


def query_product_hierarchy_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue drill-down from category to subcategory to brand."""
    return product_hierarchy_shares(read_star_schema(spark, data_dir))


def query_top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue for each category and year."""
    return top_products_per_category(read_star_schema(spark, data_dir))


def query_product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue."""
    return product_abc(read_star_schema(spark, data_dir).sales)


def query_price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each quarter's year-over-year change into volume, price, gained and lost revenue."""
    return price_volume_bridge(read_star_schema(spark, data_dir))
