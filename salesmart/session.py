"""Spark session setup and concurrent job execution."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")

# In local mode, planning, codegen and memory allocation take longer than processing the data.
_SINGLE_MACHINE_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_PARTITIONS_PER_CLUSTER_CORE = 10
_MIN_CLUSTER_PARTITIONS = 1000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the web UI disabled.

    The recommended settings apply only where neither ``settings`` nor the deployment sets a value.
    """
    builder = SparkSession.builder.appName("salesmart").config(
        "spark.ui.enabled", "false"
    )
    if master:
        builder = builder.master(master)
        if is_single_process(master):
            builder = builder.config(map=_SINGLE_MACHINE_SETTINGS)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in _recommended_settings(spark).items():
        if not spark_conf.contains(name) and name not in (settings or {}):
            spark.conf.set(name, value)
    return spark


def _recommended_settings(spark: SparkSession) -> dict[str, str]:
    num_partitions = spark.sparkContext.defaultParallelism
    if not is_single_process(spark.sparkContext.master):
        # Adaptive query execution coalesces small partitions but never adds any, so start high.
        num_partitions = max(
            _PARTITIONS_PER_CLUSTER_CORE * num_partitions, _MIN_CLUSTER_PARTITIONS
        )
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.autoBroadcastJoinThreshold": "32m",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }


def is_single_process(master: str) -> bool:
    """Return whether this master runs all tasks in the driver JVM."""
    return master == "local" or master.startswith("local[")


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one independent Spark job per item concurrently, so small tables don't leave cores idle.

    Returns results keyed by item, in input order. Waits for all jobs before raising any failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
