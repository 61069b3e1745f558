"""Sketch-based aggregations that scale to any number of tasks.

Each task produces one sketch per group. Sketches are merged by a two-level tree aggregation, so no
single task has to merge them all and the scan keeps its input partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

_TASKS_PER_BUNDLE = 1000
# The smallest KLL sketch uses about 200 KB and has a normalized rank error of 0.04%.
# Sketch size grows with the number of quantiles to keep the error well below their spacing.
_SMALLEST_SKETCH = 8192
_LARGEST_SKETCH = 65535
_SKETCH_PER_QUANTILE = 32


def two_stage_aggregate(
    df: DataFrame, by: Sequence[str], *partial_aggs: Column
) -> GroupedData:
    """Compute ``partial_aggs`` per group and partition bucket, then regroup for the final merge."""
    bucket_id = F.floor(F.spark_partition_id() / _TASKS_PER_BUNDLE)
    return (
        df.withColumn("bundle", bucket_id)
        .groupBy(*by, "bundle")
        .agg(*partial_aggs)
        .groupBy(*by)
    )


def approx_quantiles(
    df: DataFrame, by: Sequence[str], number: Column, probabilities: Sequence[float]
) -> DataFrame:
    """Return an integer column's non-null count (``rows``) and approximate ``quantiles`` per group.

    Each quantile is a value present in the group. Groups with only nulls are excluded.
    """
    values_df = df.select(*by, number.cast("long").alias("number")).filter(
        "number IS NOT NULL"
    )
    sketch_size = min(
        max(_SKETCH_PER_QUANTILE * len(probabilities), _SMALLEST_SKETCH),
        _LARGEST_SKETCH,
    )
    partial_sketch = F.kll_sketch_agg_bigint("number", sketch_size).alias("sketch")
    merged_sketch = F.kll_merge_agg_bigint("sketch", sketch_size).alias("sketch")
    quantiles = F.kll_sketch_get_quantile_bigint("sketch", F.lit(list(probabilities)))
    return (
        two_stage_aggregate(values_df, by, F.count("*").alias("rows"), partial_sketch)
        .agg(F.sum("rows").alias("rows"), merged_sketch)
        .filter("rows > 0")
        .select(*by, "rows", quantiles.alias("quantiles"))
    )
