"""Headline KPIs, trends, rankings and breakdowns for the executive report.

Each table is derived from aggregates by customer, product, seller or period, computed either from
the star schema or from a single scan of the wide table. Sales with a null, empty or unknown
grouping key are excluded from that table only, so a breakdown may not add up to the headline total.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.labels import all_not_null
from salesmart.functions.measures import (
    roll_up,
    measures,
    ratio,
    rounded_mean,
    subtotals,
)
from salesmart.operators.wide import totals_by
from salesmart.schema import CUSTOMERS, DATES, PRODUCTS, SELLERS
from salesmart.sources.scratch import materialize
from salesmart.sources.tables import read_star_schema

# Headline KPIs in report order, mapped to their Spanish labels.
HEADLINE_LABELS = {
    "total_revenue": "Ventas Totales",
    "total_profit": "Ganancia Total",
    "total_cost": "Costo Total",
    "avg_margin_pct": "Margen Promedio (%)",
    "avg_ticket": "Ticket Promedio",
    "units": "Unidades Vendidas",
    "transactions": "Total Transacciones",
    "unique_customers": "Clientes Únicos",
    "products_sold": "Productos Vendidos",
}

PERIOD_MEASURES = ("total_revenue", "total_profit", "units", "transactions")
_REGION_MEASURES = ("total_revenue", "total_profit", "transactions")
_CATEGORY_MEASURES = (
    "total_revenue",
    "total_profit",
    "margin_sum",
    "margin_count",
    "units",
)
_SEGMENT_MEASURES = (*_REGION_MEASURES, "discount_sum", "discount_count")
_PRODUCT_MEASURES = ("total_revenue", "total_profit", "units")
_SELLER_MEASURES = ("total_revenue", "total_profit", "transactions")
_CUSTOMER_MEASURES = ("total_revenue", "transactions")
_HEADLINE_MEASURES = (
    *PERIOD_MEASURES,
    "total_cost",
    "revenue_count",
    "margin_sum",
    "margin_count",
)
_ALL_MEASURES = (*_HEADLINE_MEASURES, "discount_sum", "discount_count")

_GRAINS = {
    "customers": [
        "customer_id",
        "customer_name",
        "customer_region",
        "customer_segment",
    ],
    "products": ["product_id", "product_name", "category"],
    "sellers": ["seller_id", "seller_name", "seller_region"],
    "periods": ["year_month", "cal_year"],
}


@dataclass(frozen=True)
class Totals:
    """All measures, aggregated at the four grains used to build the report."""

    customers: DataFrame
    products: DataFrame
    sellers: DataFrame
    periods: DataFrame

    @classmethod
    def of_wide(cls, wide_df: DataFrame) -> Totals:
        """Aggregate every grain in a single scan of the wide table and materialize the result."""
        group_cols = [name for grain in _GRAINS.values() for name in grain]
        flags = [
            (F.grouping(grain[0]) == 0).alias(f"is_{name}")
            for name, grain in _GRAINS.items()
        ]
        grouped = wide_df.groupingSets(list(_GRAINS.values()), *group_cols)
        totals_df = materialize(grouped.agg(*flags, *measures(*_ALL_MEASURES)))
        return cls(
            **{
                name: totals_df.filter(f"is_{name}").select(*grain, *_ALL_MEASURES)
                for name, grain in _GRAINS.items()
            }
        )

    def overview(self) -> DataFrame:
        """Return the same row as ``kpi_overview`` without rescanning the sales."""
        customer_count = self.customers.select(F.count_distinct("customer_id")).scalar()
        product_count = F.count_distinct("product_id").alias("products_sold")
        totals_df = self.products.agg(
            *subtotals(self.products, *_HEADLINE_MEASURES), product_count
        )
        return _headline_kpis(totals_df.withColumn("unique_customers", customer_count))


def kpi_overview(sales_df: DataFrame) -> DataFrame:
    """Return the nine headline KPIs as one row. Margin is the unweighted mean across sales."""
    return _headline_kpis(
        sales_df.agg(
            *measures(*_HEADLINE_MEASURES),
            F.count_distinct("customer_id").alias("unique_customers"),
            F.count_distinct("product_id").alias("products_sold"),
        )
    )


def _headline_kpis(totals_df: DataFrame) -> DataFrame:
    means = {
        "avg_margin_pct": rounded_mean("margin_sum", "margin_count"),
        "avg_ticket": rounded_mean("total_revenue", "revenue_count"),
    }
    return totals_df.withColumns(means).select(*HEADLINE_LABELS)


def executive_summary(overview_df: DataFrame) -> DataFrame:
    """Unpivot the overview into nine labelled rows, one per KPI."""
    kpi_structs = (
        F.struct(
            F.lit(position).alias("position"),
            F.lit(label).alias("kpi"),
            F.col(kpi_col).cast("decimal(22,2)").alias("value"),
        )
        for position, (kpi_col, label) in enumerate(HEADLINE_LABELS.items(), start=1)
    )
    return overview_df.select(F.inline(F.array(*kpi_structs)))


def _breakdown(
    df: DataFrame, group_cols: list[str], measure_cols: tuple[str, ...]
) -> DataFrame:
    return roll_up(df.filter(all_not_null(*group_cols)), group_cols, *measure_cols)


def _revenue_order(df: DataFrame) -> list[Column]:
    return [F.desc("total_revenue"), F.asc(df.columns[0])]


def _rank_by_revenue(df: DataFrame) -> DataFrame:
    """Rank aggregated report rows by descending revenue, breaking ties by the first column."""
    position = (
        F.row_number().over(Window.orderBy(*_revenue_order(df))).alias("position")
    )
    return df.select(position, "*").orderBy("position")


def _top_n(
    df: DataFrame, label_cols: list[str], measure_cols: tuple[str, ...], n: int
) -> DataFrame:
    """Return the top ``n`` rows by revenue. Only each task's top ``n`` reach the final sort."""
    valid_df = df.filter(all_not_null(*label_cols)).select(*label_cols, *measure_cols)
    return _rank_by_revenue(valid_df.orderBy(*_revenue_order(valid_df)).limit(n))


def sales_by_month(period_totals: DataFrame) -> DataFrame:
    """Aggregate revenue, profit, units and transactions for each month with sales."""
    return _breakdown(period_totals, ["year_month"], PERIOD_MEASURES).orderBy(
        "year_month"
    )


def sales_by_year(period_totals: DataFrame) -> DataFrame:
    """Aggregate revenue, profit, units and transactions by the date dimension's ``cal_year``."""
    return _breakdown(period_totals, ["cal_year"], PERIOD_MEASURES).orderBy("cal_year")


def sales_by_region(customer_totals: DataFrame) -> DataFrame:
    """Rank customer regions by revenue."""
    return _rank_by_revenue(
        _breakdown(customer_totals, ["customer_region"], _REGION_MEASURES)
    )


def sales_by_category(product_totals: DataFrame) -> DataFrame:
    """Rank product categories by revenue, including the unrounded mean margin per sale."""
    df = _breakdown(product_totals, ["category"], _CATEGORY_MEASURES)
    margin = ratio("margin_sum", "margin_count").alias("avg_margin_pct")
    return _rank_by_revenue(
        df.select("category", "total_revenue", "total_profit", margin, "units")
    )


def sales_by_segment(customer_totals: DataFrame) -> DataFrame:
    """Rank customer segments by revenue, including the unrounded mean discount."""
    df = _breakdown(customer_totals, ["customer_segment"], _SEGMENT_MEASURES)
    discount = ratio("discount_sum", "discount_count").alias("avg_discount")
    return _rank_by_revenue(df.select("customer_segment", *_REGION_MEASURES, discount))


def top_products(product_totals: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by revenue, excluding those missing a name or category."""
    label_cols = ["product_id", "product_name", "category"]
    return _top_n(product_totals, label_cols, _PRODUCT_MEASURES, n)


def top_sellers(seller_totals: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` sellers by revenue, excluding those missing a name or region."""
    label_cols = ["seller_id", "seller_name", "seller_region"]
    return _top_n(seller_totals, label_cols, _SELLER_MEASURES, n)


def top_customers(customer_totals: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` customers by revenue, excluding those missing a name or segment."""
    label_cols = ["customer_id", "customer_name", "customer_segment"]
    return _top_n(customer_totals, label_cols, _CUSTOMER_MEASURES, n)


def query_kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine headline KPIs as one row."""
    return kpi_overview(read_star_schema(spark, data_dir).sales)


def query_executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs as nine labelled report rows."""
    return executive_summary(query_kpi_overview(spark, data_dir))


def query_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month."""
    return sales_by_month(
        totals_by(read_star_schema(spark, data_dir), DATES, *PERIOD_MEASURES)
    )


def query_sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by year."""
    return sales_by_year(
        totals_by(read_star_schema(spark, data_dir), DATES, *PERIOD_MEASURES)
    )


def query_sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by customer region."""
    return sales_by_region(
        totals_by(read_star_schema(spark, data_dir), CUSTOMERS, *_REGION_MEASURES)
    )


def query_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by product category."""
    return sales_by_category(
        totals_by(read_star_schema(spark, data_dir), PRODUCTS, *_CATEGORY_MEASURES)
    )


def query_sales_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by customer segment."""
    return sales_by_segment(
        totals_by(read_star_schema(spark, data_dir), CUSTOMERS, *_SEGMENT_MEASURES)
    )


def query_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return top_products(
        totals_by(read_star_schema(spark, data_dir), PRODUCTS, *_PRODUCT_MEASURES)
    )


def query_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sellers by revenue."""
    return top_sellers(
        totals_by(read_star_schema(spark, data_dir), SELLERS, *_SELLER_MEASURES)
    )


def query_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue."""
    return top_customers(
        totals_by(read_star_schema(spark, data_dir), CUSTOMERS, *_CUSTOMER_MEASURES)
    )
