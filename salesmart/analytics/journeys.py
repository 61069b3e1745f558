"""Product ranking by PageRank over customer purchase sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.labels import all_not_null
from salesmart.operators.graph import page_rank
from salesmart.operators.ordering import Ordering
from salesmart.operators.wide import dated_sales
from salesmart.sources.scratch import allocate_scratch_folder
from salesmart.sources.tables import StarSchema, read_star_schema


def product_journey_rank(
    star: StarSchema, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank on the graph of transitions between consecutive purchases.

    Purchase sequences are split into slices to spread the skewed walk-in customer across tasks.
    """
    purchase_ordering = Ordering(["cal_date", "sale_id"], group=["customer_id"])
    purchases = (
        dated_sales(star)
        .filter(all_not_null("customer_id", "product_id"))
        .select(
            "customer_id", "cal_date", "sale_id", F.col("product_id").alias("target")
        )
    )
    with allocate_scratch_folder(purchases.sparkSession, "journeys") as scratch_dir:
        purchases = purchase_ordering.sliced(purchases, scratch_dir)
        transitions = (
            purchase_ordering.with_previous(purchases, "target", "source")
            .filter("source <> target")
            .groupBy("source", "target")
            .agg(F.count("*").alias("weight"))
        )
        products = purchases.select(F.col("target").alias("node")).distinct()
        scores = page_rank(products, transitions, iterations, damping)
    return scores.withColumnRenamed("node", "product_id")


def query_product_journey_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's PageRank score over customer purchase sequences."""
    return product_journey_rank(read_star_schema(spark, data_dir))
