"""Distribution drift between incoming sales and the stored sales they would replace."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from salesmart.frames import create_small_df
from salesmart.functions.measures import to_hundredths, ratio, total
from salesmart.operators.conform import first_valid_rows
from salesmart.operators.ordering import Ordering
from salesmart.schema import DIMENSIONS, SALES, Field
from salesmart.sources.scratch import materialize
from salesmart.sources.tables import read_raw_tables, read_star_schema

_SIDES = ("stored", "delivered")


def distribution_drift(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return both datasets' non-null and null counts per column, with a ``distance`` from 0 to 1.

    Foreign keys use total variation distance and numeric columns the Kolmogorov-Smirnov statistic.
    Both are exact. The distance is null if either dataset has no non-null values in the column.
    """
    value_counts = materialize(
        _unpivot_values(stored, "stored")
        .unionByName(_unpivot_values(delivered, "delivered"))
        .groupBy("column_name", "value")
        .agg(*(F.count_if(F.col("side") == side).alias(side) for side in _SIDES))
    )
    conditions = {"values": F.isnotnull("value"), "nulls": F.isnull("value")}
    count_exprs = (
        total(F.when(condition, F.col(side))).alias(f"{side}_{suffix}")
        for suffix, condition in conditions.items()
        for side in _SIDES
    )
    column_stats = value_counts.groupBy("column_name").agg(*count_exprs)
    distances = _compute_distances(
        value_counts.filter(conditions["values"]), F.broadcast(column_stats)
    )
    column_names = create_small_df(
        stored.sparkSession, zip(SALES.attributes), "column_name string"
    )
    all_column_stats = column_names.join(column_stats, "column_name", "left").fillna(0)
    return all_column_stats.join(distances, "column_name", "left")


def _unpivot_values(sales: DataFrame, side: str) -> DataFrame:
    def to_bigint(field: Field) -> Column:
        is_decimal = isinstance(field.dtype, DecimalType)
        return (
            to_hundredths(field.name)
            if is_decimal
            else F.col(field.name).cast("bigint")
        )

    integer_values = sales.select(*map(to_bigint, SALES.fields[1:])).toDF(
        *SALES.attributes
    )
    return integer_values.unpivot([], None, "column_name", "value").withColumn(
        "side", F.lit(side)
    )


def _compute_distances(value_counts: DataFrame, column_stats: DataFrame) -> DataFrame:
    is_id = F.col("column_name").isin([spec.key for spec in DIMENSIONS])
    ordering = Ordering(["value"], group=["column_name"])
    running_total_cols = {f"{side}_so_far": F.col(side) for side in _SIDES}
    cumulative_counts = ordering.with_running_totals(
        ordering.sliced(value_counts.filter(~is_id)), **running_total_cols
    )
    id_counts = value_counts.filter(is_id).select("column_name", *_SIDES)
    abs_diff = F.abs(
        ratio("stored", "stored_values") - ratio("delivered", "delivered_values")
    )
    distance = (
        F.when(~is_id, F.max(abs_diff))
        .when(F.sum(abs_diff) > 2, 1.0)
        .otherwise(F.sum(abs_diff) / 2)
    )
    distributions = id_counts.union(
        cumulative_counts.select("column_name", *running_total_cols)
    ).join(column_stats, "column_name")
    return distributions.groupBy("column_name").agg(distance.alias("distance"))


def query_delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-column distribution drift between the raw and stored sales."""
    delivered = first_valid_rows(read_raw_tables(spark, data_dir).sales, SALES)
    return distribution_drift(read_star_schema(spark, data_dir).sales, delivered)
