"""Customer clustering by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.analytics.customers import customer_activity
from salesmart.functions.draws import DEFAULT_SEED
from salesmart.sources.tables import StarSchema, read_star_schema

_FEATURE_COLUMNS = ("recency_days", "transactions", "total_revenue")
_MAX_ITERATIONS = 50
# Convergence threshold for centroid movement, in standard deviations.
_TOLERANCE = 0.01


def customer_clusters(
    star: StarSchema, num_clusters: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each customer's activity and ``cluster_no`` from k-means on standardised log features.

    The log transform stops a few very large customers from forming their own clusters.
    """
    activity_df = customer_activity(star)
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in _FEATURE_COLUMNS
    ]
    num_customers, *stats = activity_df.agg(
        F.count("*"), *map(_mean_and_stddev, log_features)
    ).first()
    if num_customers == 0:
        return activity_df.withColumn("cluster_no", F.lit(0))
    scaled_features = (
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, (mean, stddev) in zip(log_features, stats)
    )
    features_df = activity_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    k_means = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
        predictionCol="cluster_no",
    )
    return k_means.fit(features_df).transform(features_df).drop("features")


def _mean_and_stddev(value: Column) -> Column:
    """Return a (mean, stddev) struct. A constant column gets a null stddev, not rounding noise."""
    return F.struct(
        F.mean(value), F.when(F.min(value) < F.max(value), F.stddev_pop(value))
    )


def query_customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every customer to one of five clusters of similar buyers."""
    return customer_clusters(read_star_schema(spark, data_dir))
