"""Shared source, checkpointing and exactly-once sinks for the sale feed jobs.

Events must be counted however late they arrive, so the jobs set no watermark. Spark's state store
holds only the ids of seen events, on disk in RocksDB. All other state is kept in tables. Tables
that grow with sales are partitioned by week or id, and a batch rewrites only affected partitions.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from salesmart.functions.dates import week_start
from salesmart.functions.measures import roll_up
from salesmart.schema import SALE_FEED
from salesmart.session import overridden
from salesmart.sources.scratch import allocate_scratch_folder
from salesmart.sources.versioned import VersionedTable

_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost an extra lookup per event.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_BATCH_ID_METADATA_KEY = "batch_id"


def read_sale_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the sale feed from Parquet files in a directory and its subdirectories."""
    reader = spark.readStream.schema(SALE_FEED).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def partition_by_week(time_col: str | Column) -> Column:
    """Return the weekly partition key for a date or timestamp. Values sort chronologically."""
    return week_start(time_col).cast("string")


class StreamTable(VersionedTable):
    """An idempotent sink that commits each batch id atomically with the batch's data.

    After a restart, Spark retries the unfinished batch with the same id and rows.
    """

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this batch has already been committed."""
        last_batch_id = self.note(_BATCH_ID_METADATA_KEY)
        if last_batch_id is not None and last_batch_id > batch_id:
            raise RuntimeError(
                f"{self.location.path} is ahead of the stream's checkpoint"
            )
        return last_batch_id == batch_id

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        self.rewrite_batch(df, (), batch_id)

    def rewrite_batch(
        self, df: DataFrame, partitions: Collection[str] | None, batch_id: int
    ) -> None:
        """Overwrite ``partitions``, or the whole table if None. An empty collection appends."""
        if self.has_batch(batch_id):
            return
        metadata = {_BATCH_ID_METADATA_KEY: batch_id}
        if partitions is None:
            self.replace(df, metadata)
        elif partitions:
            self.replace_partitions(partitions, df, metadata)
        else:
            self.append(df, metadata)

    def add_batch(
        self,
        increments: DataFrame,
        keys: list[str],
        batch_id: int,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Add increments to the stored totals by key. If set, ``partitions`` must cover them."""
        combined = self.read(partitions).unionByName(increments)
        metric_columns = (name for name in combined.columns if name not in keys)
        self.rewrite_batch(
            roll_up(combined, keys, *metric_columns), partitions, batch_id
        )


class SaleFeedJob(ABC):
    """Base class for sale feed jobs, which keep their checkpoint and tables in ``output_dir``.

    A job restarted with the same directory resumes without losing or duplicating events.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir

    @abstractmethod
    def select_events(self, feed: DataFrame) -> DataFrame:
        """Return the stream of events that the job processes."""

    @abstractmethod
    def absorb(self, events: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables. The call may be retried or interrupted."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""

    def start(
        self,
        feed: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``1 minute``, or else ``availableNow``.

        ``state_partitions`` defaults to the cluster's core count and is fixed after the first run.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.select_events(feed)
            .writeStream.foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.output_dir}/checkpoint")
            .trigger(**trigger)
        )
        num_partitions = state_partitions or self.spark.sparkContext.defaultParallelism
        config = {
            **_STATE_STORE_CONFIG,
            "spark.sql.shuffle.partitions": str(num_partitions),
        }
        with overridden(self.spark, config):
            return writer.start()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch runs the stateful operators once and in full, even on a retry,
        # and lets downstream steps use the batch planner's size checks and skew handling.
        with allocate_scratch_folder(self.spark, "batch") as scratch_dir:
            self.absorb(scratch_dir.store(batch_df), batch_id)

    def _table(
        self, name: str, schema: StructType | str, partition_by: Column | None = None
    ) -> StreamTable:
        table = StreamTable(self.spark, f"{self.output_dir}/{name}", partition_by)
        table.create(StructType.fromDDL(schema) if isinstance(schema, str) else schema)
        return table
