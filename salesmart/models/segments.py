"""Predict customer segments from discount and quantity distributions."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.labels import all_not_null, null_if_empty
from salesmart.functions.measures import to_hundredths
from salesmart.sources.scratch import materialize
from salesmart.sources.tables import read_star_schema

# Inclusive lower bin edges for the per-customer histograms: discount percent and units per sale.
_DISCOUNT_EDGES = (1, 2, 3, 5, 6, 8, 10, 11, 15, 21)
_QUANTITY_EDGES = (1, 2, 3, 4, 5, 6, 7, 9, 12, 20)


def _histogram(col_name: str, edges: tuple[int, ...]) -> list[Column]:
    """Return a count per bin, including underflow and overflow bins. Nulls are ignored."""
    cumulative = [
        F.lit(0),
        *(F.count_if(F.col(col_name) < edge) for edge in edges),
        F.count(col_name),
    ]
    return [upper - lower for lower, upper in zip(cumulative, cumulative[1:])]


def segment_imputation(
    sales: DataFrame, customers: DataFrame, registered_before: date = date(2021, 1, 1)
) -> DataFrame:
    """Return a ``predicted_segment`` for each customer who has sales and is not used for training.

    The training set is the customers with sales and a segment who registered before the cutoff.
    The model is multinomial naive Bayes, so the class priors dominate for customers with few sales
    and the likelihood dominates for those with many.
    """
    counts = F.array(
        *_histogram("percent", _DISCOUNT_EDGES), *_histogram("units", _QUANTITY_EDGES)
    )
    input_cols = {
        "percent": to_hundredths("discount"),
        "units": F.abs(F.col("quantity").cast("bigint")),
    }
    histograms = (
        sales.withColumns(input_cols)
        .groupBy("customer_id")
        .agg(counts.cast("array<double>").alias("counts"))
    )
    is_before_cutoff = F.col("registered_on") < registered_before
    is_training = all_not_null("stated_segment", "registered_on") & is_before_cutoff
    features_df = materialize(
        customers.withColumn("stated_segment", null_if_empty("customer_segment"))
        .select("customer_id", "stated_segment", is_training.alias("is_training"))
        .join(histograms, "customer_id")
    ).withColumn("features", array_to_vector("counts"))
    training_df = features_df.filter("is_training")
    scoring_df = features_df.filter("NOT is_training")

    label_indexer = StringIndexer(inputCol="stated_segment", outputCol="label").fit(
        training_df
    )
    if label_indexer.labels:
        model = NaiveBayes().fit(label_indexer.transform(training_df))
        label_decoder = IndexToString(
            inputCol="prediction",
            outputCol="predicted_segment",
            labels=label_indexer.labels,
        )
        predictions = label_decoder.transform(model.transform(scoring_df))
    else:
        predictions = scoring_df.withColumn(
            "predicted_segment", F.lit(None).cast("string")
        )
    return predictions.select("customer_id", "stated_segment", "predicted_segment")


def query_segment_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the segment of each recent or unlabelled customer."""
    star = read_star_schema(spark, data_dir)
    return segment_imputation(star.sales, star.customers)
