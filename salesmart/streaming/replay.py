"""Replay an archived sale feed through a streaming job, e.g. for a backfill or test run."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.summaries import approx_quantiles
from salesmart.sizing import partitions_for
from salesmart.sources.scratch import allocate_scratch_folder
from salesmart.sources.tables import read_sale_feed
from salesmart.streaming.job import SaleFeedJob, read_sale_stream


def replay(job: SaleFeedJob, events: DataFrame, num_batches: int = 3) -> DataFrame:
    """Replay archived events through a new job in arrival order and return its final result.

    The job stops after each batch and resumes from its checkpoint for the next, just as
    it does when a scheduler starts it periodically.
    """
    arrival_seconds = F.expr("bigint(received_at - TIMESTAMP_NTZ '1970-01-01')")
    probabilities = [index / num_batches for index in range(1, num_batches + 1)]
    _, bounds = approx_quantiles(
        events, [], arrival_seconds, probabilities
    ).first() or (0, [])
    batch_col = sum(
        ((arrival_seconds > bound).cast("int") for bound in bounds[:-1]), F.lit(0)
    )
    state_partitions = min(
        partitions_for(events), job.spark.sparkContext.defaultParallelism
    )
    with allocate_scratch_folder(job.spark, "replay") as scratch_dir:
        staging_dir = scratch_dir / "waiting"
        input_dir = scratch_dir / "inbox"
        events.withColumn("number", batch_col).write.partitionBy("number").parquet(
            staging_dir.path
        )
        input_dir.make_folder()
        for index in range(num_batches):
            batch_dir = staging_dir / f"number={index}"
            if batch_dir.exists():
                batch_dir.rename(input_dir / str(index))
                feed = read_sale_stream(job.spark, input_dir.path)
                job.start(feed, state_partitions=state_partitions).awaitTermination()
    return job.result()


def replay_stored_feed(
    spark: SparkSession,
    data_dir: str,
    job_factory: Callable[..., SaleFeedJob],
    *job_args,
) -> DataFrame:
    """Replay ``sale_feed`` from ``data_dir``. The output lasts only until the application exits."""
    job = job_factory(spark, allocate_scratch_folder(spark, "stream").path, *job_args)
    return replay(job, read_sale_feed(spark, data_dir))
