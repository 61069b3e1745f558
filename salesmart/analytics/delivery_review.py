"""Pre-load checks for manually reviewing how an incoming delivery would affect reported metrics.

These issues violate no constraints, so neither load mode would reject them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import date_key
from salesmart.functions.fields import parse_field_sql
from salesmart.functions.measures import measures, ratio, total
from salesmart.operators.calendar import day_attributes
from salesmart.operators.conform import first_valid_rows
from salesmart.operators.wide import dated_sales
from salesmart.schema import DATES, PRODUCTS, SALES
from salesmart.sources.scratch import materialize
from salesmart.sources.tables import StarSchema, read_raw_tables, read_star_schema

MISSING_DAYS = "missing_days"


def check_calendar(raw: StarSchema) -> DataFrame:
    """Find gaps in the raw date dimension and attributes that are inconsistent with their date.

    A wrong year assigns sales to the wrong report row, and sales on a missing date are quarantined.
    ``finding`` is the name of the mismatched column, or ``missing_days`` for a gap of ``days`` days
    starting at ``cal_date``. ``sales_affected`` counts the incoming sales on those dates.
    """
    calendar = materialize(first_valid_rows(raw.dates, DATES))
    findings = _find_attribute_mismatches(calendar).unionByName(
        _find_missing_days(calendar), allowMissingColumns=True
    )
    sales_counts = raw.sales.groupBy(
        F.expr(parse_field_sql(SALES.field("date_id"))).alias("date_id")
    ).count()
    return (
        findings.join(sales_counts, "date_id", "left")
        .groupBy("cal_date", "finding", "delivered", "expected")
        .agg(F.count("*").alias("days"), total("count").alias("sales_affected"))
    )


def _find_attribute_mismatches(calendar: DataFrame) -> DataFrame:
    comparisons = (
        F.struct(
            F.lit(name).alias("finding"),
            F.col(name).cast("string").alias("delivered"),
            expected.cast("string").alias("expected"),
        )
        for name, expected in day_attributes().items()
    )
    compared = calendar.select("date_id", "cal_date", F.inline(F.array(*comparisons)))
    return compared.filter("delivered <> expected")


def _find_missing_days(calendar: DataFrame) -> DataFrame:
    """Return the ``date_id`` of each missing date, with the start date of its gap."""
    next_date = F.lead("cal_date").over(Window.orderBy("cal_date"))
    gaps = calendar.withColumn("next_day", next_date).filter("next_day > cal_date + 1")
    missing_dates = gaps.selectExpr(
        "cal_date + 1 AS first", "explode(sequence(cal_date + 1, next_day - 1))"
    )
    return missing_dates.toDF("cal_date", "day").select(
        date_key("day").alias("date_id"),
        "cal_date",
        F.lit(MISSING_DAYS).alias("finding"),
    )


def price_change_impact(
    star: StarSchema, new_products: DataFrame, lookback_days: int = 365
) -> DataFrame:
    """Estimate the revenue impact of each list price change in a new catalog from recent sales.

    ``revenue_impact`` is the revenue the change would have added over the last ``lookback_days``
    days at the same quantities and discounts. This highlights mistyped prices on best sellers.
    """
    old_prices = star.products.selectExpr("product_id", "list_price AS old_price")
    new_prices = new_products.selectExpr("product_id", "list_price AS new_price")
    dates_with_sales = star.dates.join(
        star.sales.select("date_id").distinct(), "date_id"
    )
    (cutoff,) = dates_with_sales.agg(
        F.date_sub(F.max("cal_date"), lookback_days)
    ).first()
    paid_units = F.col("quantity") * (1 - F.zeroifnull("discount"))
    recent_totals = (
        dated_sales(star)
        .filter(F.col("cal_date") > F.lit(cutoff))
        .groupBy("product_id")
        .agg(
            *measures("units"),
            total(paid_units).cast("decimal(20,2)").alias("paid_units"),
        )
    )
    price_delta = F.col("new_price") - F.col("old_price")
    impact = F.bround(price_delta * F.zeroifnull("paid_units"), 2).cast("decimal(30,2)")
    return (
        old_prices.join(new_prices, "product_id")
        .filter("old_price <> new_price")
        .join(recent_totals, "product_id", "left")
        .select(
            "product_id",
            "old_price",
            "new_price",
            ratio(price_delta, "old_price").alias("price_growth"),
            F.zeroifnull("units").alias("recent_units"),
            impact.alias("revenue_impact"),
        )
    )


def query_check_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps and incorrect attributes in the raw calendar, with affected sales counts."""
    return check_calendar(read_raw_tables(spark, data_dir))


def query_price_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price changes in the raw product file and their estimated annual revenue impact."""
    new_products = first_valid_rows(read_raw_tables(spark, data_dir).products, PRODUCTS)
    return price_change_impact(read_star_schema(spark, data_dir), new_products)
