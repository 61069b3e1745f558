"""Build the date dimension and compute daily weights from the seasonal plan."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import (
    DAY_NAMES,
    MONTH_NAMES,
    date_key,
    lookup_by_position,
    plan_weight,
)
from salesmart.functions.measures import ratio
from salesmart.sources.tables import read_star_schema

_SATURDAY = 5


def day_attributes() -> dict[str, Column]:
    """Return the date dimension's column expressions, derived from ``cal_date``.

    Uses the calendar year with the ISO week number, so 2023-01-01 has year 2023 and week 52.
    """
    day = F.col("cal_date")
    return {
        "date_id": date_key(day),
        "cal_date": day,
        "cal_year": F.year(day),
        "cal_quarter": F.quarter(day),
        "cal_month": F.month(day),
        "month_name": lookup_by_position(MONTH_NAMES, F.month(day)),
        "iso_week": F.weekofyear(day),
        "day_name": lookup_by_position(DAY_NAMES, F.weekday(day) + 1),
        "is_weekend": F.weekday(day) >= _SATURDAY,
    }


def with_calendar_attributes(dates: DataFrame) -> DataFrame:
    """Return a date dimension row for each ``cal_date``."""
    return dates.select(*(expr.alias(name) for name, expr in day_attributes().items()))


def build_calendar(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Build the date dimension for an inclusive date range. A reversed range yields no rows."""
    offsets = spark.range((end_date - start_date).days + 1)
    day = F.date_add(F.lit(start_date), F.col("id").cast("int"))
    return with_calendar_attributes(offsets.select(day.alias("cal_date")))


def next_calendar_years(dates: DataFrame, years: int = 2) -> DataFrame:
    """Build date dimension rows for the full years following the last year in ``dates``."""
    last_year = dates.agg(F.year(F.max("cal_date")).alias("year"))
    start = F.make_date(F.col("year") + 1, F.lit(1), F.lit(1))
    end = F.make_date(F.col("year") + years, F.lit(12), F.lit(31))
    return with_calendar_attributes(
        last_year.select(F.explode(F.sequence(start, end)).alias("cal_date"))
    )


def seasonal_weights(dates: DataFrame) -> DataFrame:
    """Return each day's plan weight, from its stored ``cal_month``, and its share of the total."""
    weight = plan_weight("cal_month")
    return dates.select(
        "date_id",
        (weight / 100).cast("decimal(3,2)").alias("month_weight"),
        ratio(weight, dates.select(F.sum(weight)).scalar()).alias("day_share"),
    )


def query_calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the two calendar years that follow the existing date dimension."""
    return next_calendar_years(read_star_schema(spark, data_dir).dates)


def query_seasonal_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's expected share of sales under the seasonal plan."""
    return seasonal_weights(read_star_schema(spark, data_dir).dates)
