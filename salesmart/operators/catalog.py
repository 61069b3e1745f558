"""Derive prices and labels from the product catalog."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.labels import null_if_empty
from salesmart.functions.pricing import (
    LINE_AMOUNT_TYPE,
    MARKUP_RANGE,
    line_cost,
    line_revenue,
    apply_markup,
)
from salesmart.operators.joins import lookup_join
from salesmart.sources.tables import read_star_schema

# A model code is two letters, a hyphen and three digits, such as KX-204.
MODEL_CODE = r"[A-Za-z]{2}-[0-9]{3}"


def price_lines(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Reprice each sale at the current catalog price and cost, and compare with booked revenue.

    This shows what past sales would earn today. An amount is null if any of its inputs is null.
    """
    prices = products.select("product_id", "list_price", "unit_cost")
    repriced_df = lookup_join(sales, prices, "product_id").withColumns(
        {"new_revenue": line_revenue("list_price"), "new_cost": line_cost("unit_cost")}
    )
    return repriced_df.select(
        "sale_id",
        "new_revenue",
        "new_cost",
        (F.col("new_revenue") - F.col("new_cost"))
        .cast(LINE_AMOUNT_TYPE)
        .alias("new_profit"),
        (F.col("new_revenue") - F.col("revenue"))
        .cast(LINE_AMOUNT_TYPE)
        .alias("revenue_change"),
    )


def markup_price(
    products: DataFrame, markups: tuple[Decimal, Decimal] = MARKUP_RANGE
) -> DataFrame:
    """Compute each product's allowed price range and classify its list price against it."""
    floor, ceiling = (apply_markup("unit_cost", markup) for markup in markups)
    price = F.col("list_price")
    price_status = (
        F.when(price.between(floor, ceiling), "within")
        .when(price < floor, "below")
        .when(price > ceiling, "above")
        .otherwise("unknown")
    )
    return products.select(
        "product_id",
        floor.alias("floor_price"),
        ceiling.alias("ceiling_price"),
        price_status.alias("verdict"),
    )


def product_label(products: DataFrame) -> DataFrame:
    """Build each product's label from its brand, subcategory and the model code in its name."""
    model_code = F.regexp_substr("product_name", F.lit(MODEL_CODE))
    label = F.concat_ws(
        " ", null_if_empty("brand"), null_if_empty("subcategory"), model_code
    )
    return products.select(
        "product_id",
        model_code.alias("model_code"),
        null_if_empty(label).alias("label"),
    )


def query_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice all sales at the current catalog price and cost."""
    star = read_star_schema(spark, data_dir)
    return price_lines(star.sales, star.products)


def query_markup_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each list price against the allowed markup of 20% to 60% on cost."""
    return markup_price(read_star_schema(spark, data_dir).products)


def query_product_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's model code and standard label."""
    return product_label(read_star_schema(spark, data_dir).products)
