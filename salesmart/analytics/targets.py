"""Monthly revenue targets per product that follow the seasonal plan."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import MONTH_WEIGHTS
from salesmart.functions.labels import all_not_null
from salesmart.functions.measures import booked_total
from salesmart.operators.wide import dated_sales
from salesmart.sources.scratch import materialize
from salesmart.sources.tables import StarSchema, read_star_schema

# Days in each month of a planning year, starting with January.
MONTH_DAYS = (31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)

_MONTHS = range(1, len(MONTH_DAYS) + 1)


def seasonal_target_fit(star: StarSchema, iterations: int = 10) -> DataFrame:
    """Rescale historical revenue to match the seasonal plan while preserving each product's total.

    Returns ``base_revenue`` and ``target_revenue`` for each product and month of the year with
    positive revenue. Uses iterative proportional fitting. Product factors are derived from the
    twelve month factors, so those are the only state, and each iteration is a single aggregation
    over a table with one row per product.
    """
    product_month_df = (
        dated_sales(star)
        .filter(all_not_null("product_id") & (F.col("revenue") > 0))
        .groupBy("product_id", F.month("cal_date").alias("month_no"))
        .agg(booked_total("revenue").alias("base_revenue"))
    )
    pivot_template = "sum(if(month_no = {0}, double(base_revenue), 0)) AS base_{0}"
    products_df = materialize(
        product_month_df.groupBy("product_id").agg(
            F.collect_list(F.struct("month_no", "base_revenue")).alias("cells"),
            *(F.expr(pivot_template.format(month)) for month in _MONTHS),
        )
    )

    factors = dict.fromkeys(_MONTHS, 1.0)
    month_total_aggs = [
        F.expr(f"sum({_scaled_revenue_sql(month)} * product_factor)")
        for month in _MONTHS
    ]
    for _ in range(iterations):
        fitted_totals = (
            _with_factors(products_df, factors).agg(*month_total_aggs).first()
        )
        factors = _rescale_month_factors(factors, dict(zip(_MONTHS, fitted_totals)))
    target_sql = "base_revenue * element_at(factors, month_no) * product_factor AS target_revenue"
    return (
        _with_factors(products_df, factors)
        .select("product_id", "factors", "product_factor", F.inline("cells"))
        .selectExpr("product_id", "month_no", "base_revenue", target_sql)
    )


def _scaled_revenue_sql(month: int) -> str:
    return f"base_{month} * element_at(factors, {month})"


def _with_factors(products_df: DataFrame, factors: Mapping[int, float]) -> DataFrame:
    """Add the month factors and a normalization factor that preserves each product's total."""
    base_total_sql = " + ".join(f"base_{month}" for month in _MONTHS)
    scaled_total_sql = " + ".join(map(_scaled_revenue_sql, _MONTHS))
    products_df = products_df.withColumn("factors", F.lit(list(factors.values())))
    return products_df.withColumn(
        "product_factor", F.expr(f"({base_total_sql}) / ({scaled_total_sql})")
    )


def _rescale_month_factors(
    factors: Mapping[int, float], fitted_totals: Mapping[int, float]
) -> dict[int, float]:
    """Rescale the factors so that each month with revenue gets its planned share of the total."""
    nonzero_totals = {
        month: revenue for month, revenue in fitted_totals.items() if revenue
    }
    weights = {
        month: MONTH_DAYS[month - 1] * MONTH_WEIGHTS[month - 1]
        for month in nonzero_totals
    }
    rescaled = dict(factors)
    for month, weight in weights.items():
        planned_total = sum(nonzero_totals.values()) * weight / sum(weights.values())
        rescaled[month] *= planned_total / nonzero_totals[month]
    return rescaled


def query_seasonal_target_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's revenue target for each month of the year."""
    return seasonal_target_fit(read_star_schema(spark, data_dir))
