"""Discount analytics: margin impact, policy compliance and effect on quantity sold."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.labels import all_not_null, select_complete_labels
from salesmart.functions.measures import (
    roll_up,
    had_discount,
    to_hundredths,
    measures,
    ratio,
    total,
)
from salesmart.functions.pricing import DISCOUNT_BANDS, discount_band
from salesmart.operators.joins import lookup_join
from salesmart.operators.wide import join_required_attributes
from salesmart.schema import CUSTOMERS, PRODUCTS
from salesmart.sources.tables import StarSchema, read_star_schema

# Inclusive upper bound of each reporting band. Larger discounts fall into over_20.
DEPTH_BANDS = {
    "to_5": Decimal("0.05"),
    "to_10": Decimal("0.10"),
    "to_20": Decimal("0.20"),
}

MAX_ALLOWED_DISCOUNT = max(high for _, high in DISCOUNT_BANDS.values())


def discount_band_margins(star: StarSchema) -> DataFrame:
    """Compute margins and loss-making sales counts per category and discount band."""
    band = F.when(~had_discount(), "none")
    for name, upper_bound in DEPTH_BANDS.items():
        band = band.when(F.col("discount") <= upper_bound, name)
    margin_cols = ("margin_sum", "margin_count")
    measure_names = (
        "transactions",
        "loss_sales",
        "total_revenue",
        "total_profit",
        *margin_cols,
    )
    product_totals = (
        star.sales.groupBy("product_id", band.otherwise("over_20").alias("band"))
        .agg(*measures(*measure_names))
        .join(
            select_complete_labels(star.products, "product_id", "category"),
            "product_id",
        )
    )
    band_totals = roll_up(product_totals, ["category", "band"], *measure_names)
    return band_totals.withColumn("avg_margin_pct", ratio(*margin_cols)).drop(
        *margin_cols
    )


def discount_policy_audit(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Count each seller's discounts outside the customer's band and sum the excess above it."""
    auditable_sales = sales.filter(all_not_null("seller_id", "discount"))
    sales_with_segment = lookup_join(
        auditable_sales,
        customers.select("customer_id", "customer_segment"),
        "customer_id",
    )
    discount = F.col("discount")
    is_above_band = discount > F.col("band_high")
    excess = F.col("quantity") * F.col("unit_price") * (discount - F.col("band_high"))
    return (
        sales_with_segment.withColumns(discount_band("customer_segment"))
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("checked_sales"),
            F.count_if(discount < F.col("band_low")).alias("below_band"),
            F.count_if(is_above_band).alias("above_band"),
            total(F.when(is_above_band, excess))
            .cast("decimal(34,4)")
            .alias("excess_amount"),
        )
    )


def discount_response(star: StarSchema) -> DataFrame:
    """Fit a least-squares regression of quantity on discount for each category and segment.

    The fit uses exact integer sums, so a constant discount or quantity has exactly zero variance
    and rounding error cannot produce a spurious slope.
    """
    is_allowed = F.col("discount").between(0, MAX_ALLOWED_DISCOUNT)
    sales = star.sales.filter(is_allowed & (F.col("quantity") > 0))
    sales = join_required_attributes(
        join_required_attributes(sales, star, PRODUCTS, "category"),
        star,
        CUSTOMERS,
        "customer_segment",
    )
    group_cols = ["category", "customer_segment"]
    point_counts = sales.groupBy(*group_cols, "discount", "quantity").count()
    x = to_hundredths("discount")
    y = F.col("quantity").cast("bigint")

    def weighted_sum(value: Column) -> Column:
        return F.sum(F.col("count").cast("decimal(18,0)") * value)

    def scaled_covariance(a: Column, b: Column) -> Column:
        return F.sum("count") * weighted_sum(a * b) - weighted_sum(a) * weighted_sum(b)

    slope_per_pct_point = ratio(scaled_covariance(x, y), scaled_covariance(x, x))
    intercept = ratio(
        weighted_sum(y) * weighted_sum(x * x) - weighted_sum(x) * weighted_sum(x * y),
        scaled_covariance(x, x),
    )
    return point_counts.groupBy(*group_cols).agg(
        F.sum("count").alias("transactions"),
        intercept.alias("intercept"),
        (slope_per_pct_point * 100).alias("slope"),
        (
            slope_per_pct_point
            * ratio(scaled_covariance(x, y), scaled_covariance(y, y))
        ).alias("r_squared"),
    )


def query_discount_band_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return margins and loss-making sales counts per category and discount band."""
    return discount_band_margins(read_star_schema(spark, data_dir))


def query_discount_policy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's discount policy violations and their cost."""
    star = read_star_schema(spark, data_dir)
    return discount_policy_audit(star.sales, star.customers)


def query_discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regression of quantity on discount per category and segment."""
    return discount_response(read_star_schema(spark, data_dir))
