"""Join sales to their dimensions and build the denormalized 31-column wide table.

Unless stated otherwise, all sales are kept: a null or unmatched foreign key yields null attributes.
Empty strings in a dimension also become null, as they would after a CSV round trip.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import year_month
from salesmart.functions.labels import select_complete_labels, select_labels
from salesmart.functions.measures import had_discount, margin_pct, measures
from salesmart.operators.joins import lookup_join, lookup_join_all, prune_dimension
from salesmart.schema import (
    CUSTOMERS,
    DATES,
    DIMENSIONS,
    PRODUCTS,
    SALES,
    SELLERS,
    WIDE_ATTRIBUTES,
    WIDE_COLUMNS,
    TableSpec,
)
from salesmart.sources.tables import StarSchema, read_star_schema


def wide_attributes(star: StarSchema, dimension: TableSpec) -> DataFrame:
    """Select a dimension's key and the attributes it contributes to the wide table."""
    attribute_cols = [field.name for field in WIDE_ATTRIBUTES[dimension]]
    dim_df = select_labels(star[dimension], dimension.key, *attribute_cols)
    if dimension == DATES:
        # Format before the join so it runs once per date rather than once per sale.
        return dim_df.withColumn("year_month", year_month("cal_date"))
    return dim_df


def join_dimensions(
    sales_df: DataFrame,
    star: StarSchema,
    dimensions: Iterable[TableSpec] = DIMENSIONS,
    spread_by: str = "sale_id",
    profile: DataFrame | None = None,
) -> DataFrame:
    """Add the given dimensions' attributes. Spark runs every join, even if its columns are unused.

    ``profile`` is a table used for hot key detection that is cheaper to scan than ``sales_df``.
    """
    lookups = {
        spec.key: prune_dimension(sales_df, wide_attributes(star, spec), spec.key)
        for spec in dimensions
    }
    return lookup_join_all(sales_df, lookups, spread_by=spread_by, profile=profile)


def with_derived_columns(sales_df: DataFrame) -> DataFrame:
    """Add the wide table columns that are derived from fact columns only."""
    return sales_df.withColumns(
        {"margin_pct": margin_pct(), "had_discount": had_discount()}
    )


def denormalize(
    sales_df: DataFrame, star: StarSchema, spread_by: str = "sale_id"
) -> DataFrame:
    """Build the wide table for ``sales_df``. Input columns outside the fact schema come first."""
    extra_cols = [name for name in sales_df.columns if name not in WIDE_COLUMNS]
    joined_df = join_dimensions(sales_df, star, spread_by=spread_by)
    return with_derived_columns(joined_df).select(*extra_cols, *WIDE_COLUMNS)


def star_from_wide(wide_df: DataFrame) -> StarSchema:
    """Rebuild the star schema from a wide table, deduplicating each dimension by key.

    If a key has conflicting values for an attribute, the maximum is used.
    """

    def extract_table(spec: TableSpec) -> DataFrame:
        if spec == SALES:
            return wide_df.select(*SALES.columns)
        available_cols = {field.name for field in WIDE_ATTRIBUTES[spec]}
        attribute_aggs = (
            F.max(
                field.name
                if field.name in available_cols
                else F.lit(None).cast(field.dtype)
            )
            for field in spec.fields[1:]
        )
        grouped = wide_df.filter(F.col(spec.key).isNotNull()).groupBy(spec.key)
        return grouped.agg(*attribute_aggs).toDF(*spec.columns)

    return StarSchema(extract_table)


def join_required_attributes(
    sales_df: DataFrame, star: StarSchema, dimension: TableSpec, *attribute_cols: str
) -> DataFrame:
    """Inner-join the given dimension attributes, dropping sales where any of them is missing."""
    dim_df = select_complete_labels(star[dimension], dimension.key, *attribute_cols)
    return lookup_join(sales_df, dim_df, dimension.key, "inner", profile=star.sales)


def dated_sales(star: StarSchema) -> DataFrame:
    """Return the sales that have a date in the date dimension, with ``cal_date`` added."""
    return join_required_attributes(star.sales, star, DATES, "cal_date")


def totals_by(star: StarSchema, dimension: TableSpec, *measure_cols: str) -> DataFrame:
    """Aggregate the given sales measures by dimension key, then join the dimension's attributes.

    Aggregating first prevents hot keys from skewing the join.
    """
    totals_df = star.sales.groupBy(dimension.key).agg(*measures(*measure_cols))
    return totals_df.join(wide_attributes(star, dimension), dimension.key, "left")


def daily_totals(
    sales_df: DataFrame, star: StarSchema, group_cols: list[str], *measure_cols: str
) -> DataFrame:
    """Aggregate measures by ``group_cols`` and ``cal_date``, dropping sales with unknown dates."""
    return (
        join_required_attributes(sales_df, star, DATES, "cal_date")
        .groupBy(*group_cols, "cal_date")
        .agg(*measures(*measure_cols))
    )


def query_sales_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with its four dimensions, margin, discount flag and month."""
    star = read_star_schema(spark, data_dir)
    return denormalize(star.sales, star)


def query_join_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sale with the customer's name, region and segment."""
    star = read_star_schema(spark, data_dir)
    return join_dimensions(star.sales, star, [CUSTOMERS])


def query_join_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sale with the product's name, category, subcategory and brand."""
    star = read_star_schema(spark, data_dir)
    return join_dimensions(star.sales, star, [PRODUCTS])


def query_join_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sale with the seller's name, region and zone."""
    star = read_star_schema(spark, data_dir)
    return join_dimensions(star.sales, star, [SELLERS])


def query_join_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sale with its date dimension attributes."""
    star = read_star_schema(spark, data_dir)
    return join_dimensions(star.sales, star, [DATES]).drop("year_month")


def query_margin_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sale's profit as a percentage of its revenue."""
    sales_df = read_star_schema(spark, data_dir).sales
    return sales_df.select(
        "sale_id", "revenue", "profit", margin_pct().alias("margin_pct")
    )


def query_discount_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each sale was discounted."""
    sales_df = read_star_schema(spark, data_dir).sales
    return sales_df.select("sale_id", "discount", had_discount().alias("had_discount"))


def query_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's date and reporting month."""
    star = read_star_schema(spark, data_dir)
    return join_dimensions(star.sales, star, [DATES]).select(
        "sale_id", "cal_date", "year_month"
    )
