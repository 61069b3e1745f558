"""Join and partitioning heuristics based on Spark's DataFrame size statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# All sizes refer to compressed data on disk.
_TASK_BYTES = 64 << 20
_MIN_TASK_BYTES = 256 << 10
_SMALL_ROW_GROUP_BYTES = 16 << 20
_LARGE_ROW_GROUP_BYTES = 128 << 20
_HASH_TABLE_BYTES = 16 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: file size for scans, an overestimate after joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_limit(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if turned off."""
    return spark._jconf.autoBroadcastJoinThreshold()


def split_size(spark: SparkSession) -> int:
    """The session's ``spark.sql.files.maxPartitionBytes``: how much of a file one task reads."""
    return spark._jconf.filesMaxPartitionBytes()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame is small enough to broadcast."""
    return estimated_bytes(df) <= broadcast_limit(df.sparkSession)


def fits_hash_tables(df: DataFrame) -> bool:
    """Return whether each shuffle partition is expected to fit in an in-memory hash table."""
    return estimated_bytes(df) <= _HASH_TABLE_BYTES * shuffle_partitions(
        df.sparkSession
    )


def partitions_for(df: DataFrame) -> int:
    """Return the target partition count for a file-backed DataFrame.

    Uses one partition per core, fewer for small inputs and more for large ones.
    """
    size_bytes = estimated_bytes(df)
    return max(
        1,
        min(_default_parallelism(df), size_bytes // _MIN_TASK_BYTES),
        size_bytes // _TASK_BYTES,
    )


def ensure_parallelism(df: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
    """Repartition a table stored in too few row groups before expensive per-row processing.

    With ``order_by``, which must have no ties, range partitioning keeps adjacent rows together.
    Tables already large enough to use every core are not shuffled.
    """
    size_bytes = estimated_bytes(df)
    target_partitions = partitions_for(df)
    if (
        target_partitions == 1
        or size_bytes >= _default_parallelism(df) * _LARGE_ROW_GROUP_BYTES
    ):
        return df
    if size_bytes < _SMALL_ROW_GROUP_BYTES:
        nonempty_partitions = len(df.inputFiles())
    else:
        nonempty_partitions = df.select(F.spark_partition_id()).distinct().count()
    if 2 * nonempty_partitions > target_partitions:
        return df
    return (
        df.repartitionByRange(target_partitions, *order_by)
        if order_by
        else df.repartition(target_partitions)
    )


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism
