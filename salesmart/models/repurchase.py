"""Predicting whether a customer will buy again soon.

A logistic regression is trained on customer features as of one horizon before the cutoff, labelled
by whether the customer bought again by the cutoff. It then scores the features as of the cutoff.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.analytics.customers import customer_sales
from salesmart.functions.labels import all_not_null
from salesmart.sources.scratch import materialize
from salesmart.sources.tables import StarSchema, read_star_schema

_DAYS_PER_YEAR = 365
_RIDGE_PENALTY = 1e-4
# Further digits would only reflect the floating-point summation order across tasks.
_PROBABILITY_PLACES = 6


def _purchase_features(age: Column, horizon: int) -> Column:
    """Aggregate a customer's features from purchase days with ``age >= 0``; null if there are none."""
    observed_age = F.when(age >= 0, age)
    recency = F.min(observed_age)
    tenure = F.max(observed_age)
    frequency = F.count(observed_age)
    missed_purchases = recency * frequency / (tenure - recency + horizon)
    recent_counts = (
        F.count_if(observed_age < lookback) for lookback in (horizon, _DAYS_PER_YEAR)
    )
    features = (recency, tenure, frequency, missed_purchases, *recent_counts)
    return F.when(frequency > 0, F.array(*map(F.log1p, features)))


def predict_repurchase(
    purchase_days_df: DataFrame, cutoff: date, horizon: int = 90
) -> DataFrame:
    """Predict the ``probability`` that each customer seen by ``cutoff`` buys within ``horizon`` days.

    ``purchase_days_df`` has one row per ``customer_id`` and ``cal_date``. Dates after the cutoff
    only populate ``bought_again`` and never leak into the model.
    """
    age = F.datediff(F.lit(cutoff), "cal_date")
    customers_df = materialize(
        purchase_days_df.groupBy("customer_id")
        .agg(
            _purchase_features(age - horizon, horizon).alias("earlier_habits"),
            F.bool_or(age.between(0, horizon - 1)).cast("double").alias("label"),
            _purchase_features(age, horizon).alias("habits"),
            F.bool_or(age.between(-horizon, -1)).alias("bought_again"),
        )
        .filter(all_not_null("habits"))
    )
    train_df = customers_df.filter(all_not_null("earlier_habits"))
    num_examples, num_positives = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if 0 < num_positives < num_examples:
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=_RIDGE_PENALTY
        )
        model = regression.fit(
            train_df.withColumn("features", array_to_vector("earlier_habits"))
        )
        scored_df = model.transform(
            customers_df.withColumn("features", array_to_vector("habits"))
        )
    else:
        # Training needs both classes, so fall back to the Laplace-smoothed base rate.
        scored_df = customers_df.withColumn(
            "prediction", F.lit((num_positives + 1) / (num_examples + 2))
        )
    probability = F.round("prediction", _PROBABILITY_PLACES).alias("probability")
    return scored_df.select("customer_id", "bought_again", probability)


def backtest(star: StarSchema, horizon: int = 90) -> DataFrame:
    """Predict repurchases in the last ``horizon`` days from earlier sales, alongside the actuals."""
    purchase_days_df = materialize(
        customer_sales(star).select("customer_id", "cal_date").distinct()
    )
    last_date = purchase_days_df.agg(F.max("cal_date")).first()[0] or date.today()
    return predict_repurchase(
        purchase_days_df, last_date - timedelta(days=horizon), horizon
    )


def query_repurchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's 90-day repurchase probability and the actual outcome."""
    return backtest(read_star_schema(spark, data_dir))
