"""Helpers for running this package's array code in Spark tasks and materializing the results."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from salesmart import sizing
from salesmart.session import overridden
from salesmart.sources.files import ManagedFolder
from salesmart.sources.scratch import materialize, allocate_scratch_folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ARROW_TYPES = {
    "array<int>": pa.list_(pa.int32()),
    "array<long>": pa.list_(pa.int64()),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "int": pa.int32(),
    "long": pa.int64(),
    "string": pa.string(),
}

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow form of plain columns such as ``"doc_id long, text string"``, without a session."""
    fields = map(str.split, ddl.split(","))
    return pa.schema((name, _ARROW_TYPES[sql_type]) for name, sql_type in fields)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``func`` as Arrow batches."""
    _ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_buckets(
    df: DataFrame, bucket: Column, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group rows by ``bucket`` and apply ``func`` to each group. Callers must keep buckets small."""
    _ship_package(df.sparkSession)
    grouped = df.withColumn("bucket", bucket).groupBy("bucket")
    return grouped.applyInArrow(lambda table: func(table), schema)


def map_bucket_pairs(
    left: DataFrame,
    right: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``bucket`` and apply ``func``. Callers must keep buckets small."""
    _ship_package(left.sparkSession)
    # Fix the partition count: Spark sizes tasks by bytes, which greatly understates pairwise work.
    num_partitions = sizing.shuffle_partitions(left.sparkSession)
    left, right = (
        df.repartition(num_partitions, "bucket").groupBy("bucket")
        for df in (left, right)
    )
    return left.cogroup(right).applyInArrow(lambda lhs, rhs: func(lhs, rhs), schema)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which each query's shuffle files are deleted as soon as it finishes."""
    return overridden(spark, _SHUFFLE_CLEANUP_SETTINGS)


def settle(df: DataFrame, scratch: ManagedFolder | None = None) -> DataFrame:
    """Materialize ``df`` in the shared scratch folder and delete its upstream shuffle files."""
    with shuffle_cleanup(df.sparkSession):
        return materialize(df, scratch)


def _ship_package(spark: SparkSession) -> None:
    """Ship the package source once per application, so executors do not need it installed."""
    context = spark.sparkContext
    with _lock:
        if context.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        folder = allocate_scratch_folder(spark, "source")
        zip_path = folder / f"{folder.name}.zip"
        zip_path.publish_bytes(buffer.getvalue())
        context.addPyFile(zip_path.uri)
        _shipped_app_ids.add(context.applicationId)
