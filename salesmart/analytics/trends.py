"""Revenue time series: growth, rolling totals, weekday profiles, seasonality and outliers.

Sales are aggregated to daily totals first, so every window partition has at most one row per
calendar day, regardless of sales volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import month_start, plan_weight, year_month
from salesmart.functions.labels import all_not_null, select_complete_labels
from salesmart.functions.measures import roll_up, to_hundredths, measures, ratio, total
from salesmart.operators.wide import (
    daily_totals,
    join_required_attributes,
    join_dimensions,
    totals_by,
    wide_attributes,
)
from salesmart.schema import CUSTOMERS, DATES, MONEY_TOTAL, PRODUCTS
from salesmart.sources.scratch import materialize
from salesmart.sources.tables import StarSchema, read_star_schema

_MEDIAN_TYPE = "decimal(24,4)"


def _get_date_bounds(df: DataFrame) -> tuple[Column, Column]:
    """Return the min and max ``cal_date`` of a materialized DataFrame as scalar subqueries."""
    return df.select(F.min("cal_date")).scalar(), df.select(F.max("cal_date")).scalar()


def monthly_growth(star: StarSchema) -> DataFrame:
    """Compute revenue, year-to-date revenue and growth for every month in the sales date range.

    Month-over-month and year-over-year growth are null unless the baseline revenue is positive.
    """
    daily_df = totals_by(star, DATES, "total_revenue").filter(all_not_null("cal_date"))
    monthly_df = roll_up(
        daily_df, [month_start("cal_date").alias("sold_in")], "total_revenue"
    )
    # Fill gaps by exploding each month with sales into itself and the empty months that follow.
    next_sales_month = F.lead("sold_in").over(Window.orderBy("sold_in"))
    range_end = F.coalesce(F.date_sub(next_sales_month, 1), "sold_in")
    gap_filled_df = monthly_df.withColumn("last_covered", range_end).withColumn(
        "month",
        F.explode(F.sequence("sold_in", "last_covered", F.expr("INTERVAL 1 MONTH"))),
    )
    revenue = F.when(
        F.col("month") == F.col("sold_in"), F.col("total_revenue")
    ).otherwise(0)

    def compute_growth(months_back: int) -> Column:
        prior_revenue = F.lag(revenue, months_back).over(Window.orderBy("month"))
        return F.when(prior_revenue > 0, ratio(revenue - prior_revenue, prior_revenue))

    year_to_date = F.sum(revenue).over(
        Window.partitionBy(F.year("month")).orderBy("month")
    )
    return gap_filled_df.select(
        year_month("month").alias("year_month"),
        revenue.alias("total_revenue"),
        year_to_date.cast(MONEY_TOTAL).alias("ytd_revenue"),
        compute_growth(1).alias("mom_growth"),
        compute_growth(12).alias("yoy_growth"),
    ).orderBy("year_month")


def daily_revenue_trend(star: StarSchema) -> DataFrame:
    """Compute daily, rolling and running revenue per category for every day in the sales range."""
    sales_df = join_required_attributes(star.sales, star, PRODUCTS, "category")
    daily_df = materialize(daily_totals(sales_df, star, ["category"], "total_revenue"))
    date_spine_df = (
        daily_df.select("category")
        .distinct()
        .withColumn("days", F.sequence(*_get_date_bounds(daily_df)))
        .select("category", F.explode("days").alias("cal_date"))
    )
    padded_df = daily_df.unionByName(date_spine_df, allowMissingColumns=True)
    gap_filled_df = roll_up(padded_df, ["category", "cal_date"], "total_revenue")

    def sum_revenue_from(frame_start: int) -> Column:
        window = (
            Window.partitionBy("category")
            .orderBy("cal_date")
            .rowsBetween(frame_start, 0)
        )
        return F.sum("total_revenue").over(window).cast(MONEY_TOTAL)

    return gap_filled_df.select(
        "category",
        "cal_date",
        F.col("total_revenue").alias("day_revenue"),
        sum_revenue_from(-6).alias("revenue_7d"),
        sum_revenue_from(-29).alias("revenue_30d"),
        sum_revenue_from(Window.unboundedPreceding).alias("running_revenue"),
    )


def weekday_profile(star: StarSchema) -> DataFrame:
    """Compute average daily revenue per segment and weekday, including days without sales."""
    measure_names = ("transactions", "total_revenue")
    daily_df = materialize(
        join_dimensions(star.sales, star, [CUSTOMERS])
        .groupBy("customer_segment", "date_id")
        .agg(*measures(*measure_names))
        .join(
            wide_attributes(star, DATES).select("date_id", "cal_date", "day_name"),
            "date_id",
        )
    )
    weekday_counts_df = (
        select_complete_labels(star.dates, "cal_date", "day_name")
        .filter(F.col("cal_date").between(*_get_date_bounds(daily_df)))
        .groupBy("day_name")
        .agg(F.count("*").alias("calendar_days"))
    )
    group_cols = ["customer_segment", "day_name"]
    return (
        roll_up(daily_df.filter(all_not_null(*group_cols)), group_cols, *measure_names)
        .join(weekday_counts_df, "day_name")
        .select(*group_cols, *measure_names, "calendar_days")
        .withColumn("revenue_per_day", ratio("total_revenue", "calendar_days"))
    )


def seasonality_vs_plan(star: StarSchema) -> DataFrame:
    """Compare actual transactions with the seasonal plan for each month of the year."""
    global_window = Window.partitionBy()
    daily_df = star.sales.groupBy("date_id").agg(*measures("transactions"))
    day_with_sales = F.when(F.col("transactions").isNotNull(), F.col("cal_date"))
    first_day = F.min(day_with_sales).over(global_window)
    last_day = F.max(day_with_sales).over(global_window)
    monthly_df = (
        star.dates.join(daily_df, "date_id", "left")
        .withColumn("in_span", F.col("cal_date").between(first_day, last_day))
        .filter("in_span")
        .groupBy(F.month("cal_date").alias("month_no"))
        .agg(
            F.count("*").alias("calendar_days"),
            total("transactions").alias("transactions"),
        )
    )
    weight = F.col("calendar_days") * plan_weight("month_no")
    planned = F.sum("transactions").over(global_window) * ratio(
        weight, F.sum(weight).over(global_window)
    )
    return (
        monthly_df.withColumn("planned_transactions", planned)
        .withColumn("attainment", ratio("transactions", "planned_transactions"))
        .orderBy("month_no")
    )


def daily_revenue_outliers(star: StarSchema, mad_threshold: int = 5) -> DataFrame:
    """Find daily revenue outliers relative to the region's median for that weekday.

    An outlier deviates by more than ``mad_threshold`` times the median absolute deviation (MAD),
    which is robust to outliers. Medians are computed on whole cents so that midpoints are exact.
    """
    sales_df = join_required_attributes(
        star.sales.filter(all_not_null("revenue")), star, CUSTOMERS, "customer_region"
    )
    daily_df = daily_totals(sales_df, star, ["customer_region"], "total_revenue")
    region_weekday_window = Window.partitionBy("customer_region", "weekday")
    revenue_cents = to_hundredths("total_revenue")

    def cents_to_amount(col_name: str) -> Column:
        return (F.col(col_name).cast("decimal(24,2)") / 100).cast(_MEDIAN_TYPE)

    return (
        daily_df.withColumn("weekday", F.weekday("cal_date"))
        .withColumn("median", F.median(revenue_cents).over(region_weekday_window))
        .withColumn("distance", F.abs(revenue_cents - F.col("median")))
        .withColumn("deviation", F.median("distance").over(region_weekday_window))
        .filter(
            (F.col("deviation") > 0)
            & (F.col("distance") > mad_threshold * F.col("deviation"))
        )
        .select(
            "customer_region",
            "cal_date",
            F.col("total_revenue").alias("day_revenue"),
            cents_to_amount("median").alias("median_revenue"),
            cents_to_amount("deviation").alias("median_deviation"),
        )
    )


def query_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly and year-to-date revenue with month-over-month and year-over-year growth."""
    return monthly_growth(read_star_schema(spark, data_dir))


def query_daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per category with 7-day, 30-day and running totals."""
    return daily_revenue_trend(read_star_schema(spark, data_dir))


def query_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales across weekdays for each customer segment."""
    return weekday_profile(read_star_schema(spark, data_dir))


def query_seasonality_vs_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and planned transactions for each month of the year."""
    return seasonality_vs_plan(read_star_schema(spark, data_dir))


def query_daily_revenue_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily revenue outliers for each region."""
    return daily_revenue_outliers(read_star_schema(spark, data_dir))
