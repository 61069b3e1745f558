"""Data quality checks for booked sales and reconciliation of report totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.frames import union_all
from salesmart.functions.labels import all_not_null
from salesmart.functions.measures import booked_total, money_total, ratio, total
from salesmart.functions.pricing import LINE_AMOUNT_TYPE, line_revenue
from salesmart.operators.joins import lookup_join
from salesmart.operators.members import MEMBER_KEY, members_involved
from salesmart.operators.wide import totals_by
from salesmart.schema import CUSTOMERS, DATES, PRODUCTS, SALES, SELLERS, TableSpec
from salesmart.sources.scratch import materialize
from salesmart.sources.tables import StarSchema, read_star_schema

# Report breakdowns by dimension, with the columns that must be non-null for a sale to be included.
BREAKDOWNS = {
    DATES: {"month": ["cal_date"], "year": ["cal_year"]},
    PRODUCTS: {"product": ["product_name", "category"], "category": ["category"]},
    SELLERS: {"seller": ["seller_name", "seller_region"]},
    CUSTOMERS: {
        "customer": ["customer_name", "customer_segment"],
        "region": ["customer_region"],
        "segment": ["customer_segment"],
    },
}


def check_amounts(sales: DataFrame) -> DataFrame:
    """Return one row per sale and pricing rule that its booked revenue or profit violates.

    Amounts must match to the cent. A rule is skipped if any of its inputs is null.
    """
    expected = {
        "revenue": line_revenue("unit_price"),
        "profit": (F.col("revenue") - F.col("cost")).cast(LINE_AMOUNT_TYPE),
    }
    rules = (
        F.struct(
            F.lit(name).alias("rule_name"),
            F.col(name).alias("booked"),
            value.alias("expected"),
        )
        for name, value in expected.items()
    )
    return sales.select("sale_id", F.inline(F.array(*rules))).filter(
        "booked <> expected"
    )


def duplicate_sales(sales: DataFrame) -> DataFrame:
    """Return sales that match a lower-id sale on all non-key columns, treating nulls as equal.

    Rows are first grouped by hash to find a small set of candidates. These are then compared in
    full, so hash collisions cannot produce false positives.
    """
    hashed = sales.withColumn("digest", F.xxhash64(*SALES.attributes))
    duplicate_hashes = materialize(
        hashed.groupBy("digest").count().filter("count > 1").select("digest")
    )
    candidates = materialize(lookup_join(hashed, duplicate_hashes, "digest", "inner"))
    keyed_candidates = candidates.select(
        "sale_id", F.struct(*SALES.attributes).alias("content")
    )
    duplicate_groups = materialize(
        candidates.groupBy(*SALES.attributes)
        .agg(
            F.min("sale_id").alias("original_sale_id"), F.count("*").alias("group_size")
        )
        .filter("group_size > 1")
        .select(
            F.struct(*SALES.attributes).alias("content"),
            "original_sale_id",
            "group_size",
        )
    )
    return (
        lookup_join(keyed_candidates, duplicate_groups, "content", "inner")
        .filter("sale_id <> original_sale_id")
        .select("sale_id", "original_sale_id", "group_size", "content.revenue")
    )


def return_rates(sales: DataFrame) -> DataFrame:
    """Compute the return rate for each customer, product and seller with at least one return.

    A return is a sale with a negative quantity. Reports net these out, which hides faulty products
    and refund abuse. The rate is null if nothing was sold, and may exceed 1.
    """
    quantity = F.col("quantity").cast("bigint")
    return (
        sales.select("quantity", "revenue", members_involved())
        .filter(all_not_null("member_id"))
        .groupBy(*MEMBER_KEY)
        .agg(
            total(F.when(quantity > 0, quantity)).alias("units_sold"),
            total(F.when(quantity < 0, -quantity)).alias("units_returned"),
            booked_total("if(quantity < 0, -revenue, NULL)").alias("refunded"),
        )
        .filter("units_returned > 0")
        .withColumn("return_rate", ratio("units_returned", "units_sold"))
    )


def report_reconciliation(star: StarSchema) -> DataFrame:
    """Return the row counts and revenue covered and omitted by each report breakdown."""
    return union_all(_compute_coverage(star, dimension) for dimension in BREAKDOWNS)


def _compute_coverage(star: StarSchema, dimension: TableSpec) -> DataFrame:
    def build_coverage_struct(name: str, required_cols: list[str]) -> Column:
        is_covered = all_not_null(*required_cols)
        row_count = F.col("transactions")
        revenue = F.col("total_revenue")
        return F.struct(
            F.lit(name).alias("breakdown"),
            total(F.when(is_covered, row_count)).alias("covered_rows"),
            total(F.when(~is_covered, row_count)).alias("omitted_rows"),
            money_total(F.when(is_covered, revenue)).alias("covered_revenue"),
            money_total(F.when(~is_covered, revenue)).alias("omitted_revenue"),
        )

    coverage = F.array(
        *(
            build_coverage_struct(name, required_cols)
            for name, required_cols in BREAKDOWNS[dimension].items()
        )
    )
    member_totals = totals_by(star, dimension, "transactions", "total_revenue")
    return member_totals.agg(coverage.alias("lines")).select(F.inline("lines"))


def query_check_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose booked revenue or profit differs from the recomputed amount."""
    return check_amounts(read_star_schema(spark, data_dir).sales)


def query_duplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return potential duplicate sales recorded under different ids."""
    return duplicate_sales(read_star_schema(spark, data_dir).sales)


def query_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returned units, refunds and return rates per customer, product and seller."""
    return return_rates(read_star_schema(spark, data_dir).sales)


def query_report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each report breakdown with the grand total."""
    return report_reconciliation(read_star_schema(spark, data_dir))
