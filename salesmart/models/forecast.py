"""Forecasting daily revenue per category.

Daily revenue is modelled as the category's level times a seasonal factor shared by all categories,
made up of month and weekday effects. Both are fitted on the full history with time-decayed weights,
using robust estimation so that peak days and closed days don't distort them.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import DAY_NAMES, MONTH_WEIGHTS
from salesmart.functions.labels import all_not_null
from salesmart.operators.wide import daily_totals, join_required_attributes
from salesmart.schema import PRODUCTS
from salesmart.sources.scratch import materialize
from salesmart.sources.tables import StarSchema, read_star_schema

# Age in days at which a day's weight falls to 1/4, for the category level and the seasonal shape.
# The decay is inverse-square, so weights never reach zero.
LEVEL_DECAY_DAYS = 28
SHAPE_DECAY_DAYS = 730

# Huber threshold: days with a larger absolute log residual are downweighted proportionally.
_RESIDUAL_SCALE = 0.1
_IRLS_ITERATIONS = 20


def daily_category_revenue(star: StarSchema) -> DataFrame:
    """Materialize the forecast training data: ``total_revenue`` per category and day."""
    sales_df = join_required_attributes(
        star.sales.filter(all_not_null("revenue")), star, PRODUCTS, "category"
    )
    return materialize(daily_totals(sales_df, star, ["category"], "total_revenue"))


def forecast(daily_df: DataFrame, start_date: date, horizon: int) -> DataFrame:
    """Forecast each category's revenue for ``horizon`` days, training on data before ``start_date``."""
    history_df = daily_df.withColumn(
        "age", F.datediff(F.lit(start_date), "cal_date")
    ).filter("age > 0")
    daily_rows = (
        history_df.groupBy("age").agg(F.sum("total_revenue").cast("double")).collect()
    )
    totals = np.zeros(max((age for age, _ in daily_rows), default=1))
    for age, total in daily_rows:
        totals[age - 1] = total
    future_factors, past_factors, robust_weights = _fit_shape(
        totals, start_date, horizon
    )

    weights = robust_weights * _decay_weights(np.arange(len(totals)), LEVEL_DECAY_DAYS)
    weighted_revenue = F.get(F.lit(weights), F.col("age") - 1) * F.col("total_revenue")
    # Decimal sums are order-independent. A category's level is estimated from its first sale on.
    actual = F.sum(weighted_revenue.cast("decimal(28,8)")).cast("double")
    expected = F.get(F.lit(np.cumsum(weights * past_factors)), F.max("age") - 1)
    return (
        history_df.groupBy("category")
        .agg(F.greatest(F.try_divide(actual, expected), F.lit(0.0)).alias("level"))
        .select("*", F.posexplode(F.lit(future_factors)).alias("ahead", "shape"))
        .select(
            "category",
            F.date_add(F.lit(start_date), "ahead").alias("cal_date"),
            (F.col("level") * F.col("shape")).alias("forecast_revenue"),
        )
    )


def _decay_weights(ages: np.ndarray, decay_days: int) -> np.ndarray:
    return (1 + ages / decay_days) ** -2.0


def _fit_shape(
    totals: np.ndarray, start_date: date, horizon: int
) -> tuple[np.ndarray, ...]:
    """Regress the log of the daily totals (newest first) on month, weekday and a trend.

    Returns the seasonal factors for future and past days, and each past day's robustness weight
    from 0 to 1. Months with little history are shrunk towards their planning weights.
    """
    offsets = np.append(np.arange(horizon), -1 - np.arange(len(totals)))
    dates = [start_date + timedelta(days=offset) for offset in offsets.tolist()]
    months, weekdays = np.array([(day.month - 1, day.weekday()) for day in dates]).T
    month_prior = np.log(MONTH_WEIGHTS)[months]
    effects = [np.eye(len(MONTH_WEIGHTS))[months], np.eye(len(DAY_NAMES))[weekdays]]
    design = np.column_stack([*effects, offsets / 365, np.ones(len(dates))])
    ridge_penalty = np.diag([*np.full(design.shape[1] - 1, 0.1), 1e-9])

    past_design = design[horizon:]
    has_revenue = totals > 0
    observed = np.log(np.where(has_revenue, totals, 1)) - month_prior[horizon:]
    robust_weights = has_revenue.astype(float)
    for _ in range(_IRLS_ITERATIONS):
        weighted = (
            past_design.T
            * robust_weights
            * _decay_weights(np.arange(len(totals)), SHAPE_DECAY_DAYS)
        )
        fitted = design @ np.linalg.solve(
            weighted @ past_design + ridge_penalty, weighted @ observed
        )
        robust_weights = has_revenue / np.maximum(
            1, abs(observed - fitted[horizon:]) / _RESIDUAL_SCALE
        )
    return *np.split(np.exp(month_prior + fitted), [horizon]), robust_weights


def backtest(daily_df: DataFrame, horizon: int = 28) -> DataFrame:
    """Forecast the last ``horizon`` days from earlier data, returning forecasts and actuals."""
    last_date = daily_df.agg(F.max("cal_date")).first()[0] or date.today()
    return (
        forecast(daily_df, last_date - timedelta(days=horizon - 1), horizon)
        .join(daily_df, ["category", "cal_date"], "left")
        .withColumn("actual_revenue", F.zeroifnull("total_revenue"))
        .select("category", "cal_date", "actual_revenue", "forecast_revenue")
    )


def query_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily revenue per category for the last four weeks."""
    return backtest(daily_category_revenue(read_star_schema(spark, data_dir)))
