"""Customer analytics: RFM scores, cohort retention, repurchase intervals and inactivity.

Only sales with a customer and a matching calendar date are included. Sales are aggregated by
customer and day or month before any window function, so even the walk-in customer has at most one
row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import month_index, month_start, year_month
from salesmart.functions.labels import all_not_null
from salesmart.functions.measures import in_money, measures, ratio
from salesmart.operators.members import MEMBER_KEY, all_members, members_involved
from salesmart.operators.ordering import Ordering
from salesmart.operators.wide import dated_sales
from salesmart.schema import MONEY_TOTAL
from salesmart.sources.scratch import materialize
from salesmart.sources.tables import StarSchema, read_star_schema

_SCORE_LEVELS = 5


def customer_sales(star: StarSchema) -> DataFrame:
    """Return sales with a non-null ``customer_id`` and a known ``cal_date``."""
    return dated_sales(star).filter(all_not_null("customer_id"))


def _days_since_last_sale(materialized_df: DataFrame) -> Column:
    """Return the days between each row's ``last_sale_date`` and the latest one in the table."""
    return F.datediff(
        materialized_df.select(F.max("last_sale_date")).scalar(), "last_sale_date"
    )


def customer_activity(star: StarSchema) -> DataFrame:
    """Compute ``recency_days``, ``transactions`` and ``total_revenue`` per customer."""
    measure_names = ("transactions", "total_revenue")
    activity = materialize(
        customer_sales(star)
        .groupBy("customer_id")
        .agg(F.max("cal_date").alias("last_sale_date"), *measures(*measure_names))
    )
    recency = _days_since_last_sale(activity).alias("recency_days")
    return activity.select("customer_id", recency, *measure_names)


def customer_rfm(star: StarSchema) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value by exact quintile.

    A score is 1 plus one point for each full 20% of customers who rank strictly lower, so ties get
    the same score. Sorting is only used to find the four quintile boundaries of each metric.
    """
    activity = customer_activity(star)
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("transactions"),
        "monetary_score": F.col("total_revenue"),
    }
    boundaries = _compute_quantile_boundaries(activity, list(metrics.values()))
    return activity.withColumns(
        {
            score_col: sum(
                ((metric > boundary).cast("int") for boundary in metric_boundaries),
                F.lit(1),
            )
            for (score_col, metric), metric_boundaries in zip(
                metrics.items(), boundaries
            )
        }
    )


def _compute_quantile_boundaries(df: DataFrame, metrics: list[Column]) -> list[list]:
    """Return the nearest-rank 20th, 40th, 60th and 80th percentiles of each metric."""
    row_count = df.count()
    ranks = [
        -(-level * row_count // _SCORE_LEVELS) for level in range(1, _SCORE_LEVELS)
    ]
    stacked = F.posexplode(F.array(*(metric.cast(MONEY_TOTAL) for metric in metrics)))
    frequencies = (
        df.select(stacked.alias("which", "value")).groupBy("which", "value").count()
    )
    ordering = Ordering(["value"], group=["which"])
    boundary_rows = (
        ordering.with_running_totals(
            ordering.sliced(frequencies), reached=F.col("count")
        )
        .withColumn("rank", F.explode(F.lit(ranks)))
        .filter("reached - count < rank AND rank <= reached")
        .collect()
    )
    return [
        [row.value for row in boundary_rows if row.which == index]
        for index in range(len(metrics))
    ]


def cohort_retention(star: StarSchema) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    cohort_activity = (
        customer_sales(star)
        .groupBy("customer_id", month_start("cal_date").alias("month"))
        .agg(*measures("revenue_cents"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", "month")
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("revenue_cents").alias("revenue_cents"),
        )
        .withColumn(
            "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort"))
        )
    )
    return in_money(cohort_activity).select(
        year_month("cohort").alias("cohort_month"),
        (month_index("month") - month_index("cohort")).alias("months_since"),
        "cohort_size",
        "active_customers",
        ratio("active_customers", "cohort_size").alias("retention"),
        "total_revenue",
    )


def repurchase_gaps(star: StarSchema) -> DataFrame:
    """Summarize the gaps between purchase dates per repeat customer and flag overdue customers."""
    previous_date = F.lag("cal_date").over(
        Window.partitionBy("customer_id").orderBy("cal_date")
    )
    gap_stats = materialize(
        customer_sales(star)
        .select("customer_id", "cal_date")
        .distinct()
        .withColumn("gap", F.datediff("cal_date", previous_date))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("purchase_days"),
            F.median("gap").alias("median_gap"),
            F.max("gap").alias("longest_gap"),
            F.max("cal_date").alias("last_sale_date"),
        )
    )
    return (
        gap_stats.filter("purchase_days > 1")
        .withColumn("silent_days", _days_since_last_sale(gap_stats))
        .withColumn("is_overdue", F.col("silent_days") > F.col("longest_gap"))
        .drop("last_sale_date")
    )


def inactive_members(star: StarSchema, lookback_days: int = 180) -> DataFrame:
    """Return customers, products and sellers with no sales in the last ``lookback_days`` days.

    The lookback window ends at the latest sale date.
    """
    last_sales = materialize(
        dated_sales(star)
        .select("cal_date", members_involved())
        .groupBy(*MEMBER_KEY)
        .agg(F.max("cal_date").alias("last_sale_date"))
    )
    return (
        all_members(star)
        .join(last_sales, MEMBER_KEY, "left")
        .withColumn("idle_days", _days_since_last_sale(last_sales))
        .filter(
            F.col("last_sale_date").isNull() | (F.col("idle_days") >= lookback_days)
        )
    )


def query_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary scores for each customer."""
    return customer_rfm(read_star_schema(spark, data_dir))


def query_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for each first-purchase cohort."""
    return cohort_retention(read_star_schema(spark, data_dir))


def query_repurchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repurchase interval statistics for each repeat customer."""
    return repurchase_gaps(read_star_schema(spark, data_dir))


def query_idle_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers, products and sellers with no sales in the last 180 days."""
    return inactive_members(read_star_schema(spark, data_dir))
