"""Tests that results are unchanged after shuffle output is lost, as in an executor failure."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from salesmart.llm import (
    decontamination,
    neighbours,
    packing,
    passages,
    simhash,
    suffixes,
)


@contextmanager
def losing_map_output(spark) -> Iterator[set[int]]:
    """Unregister each new shuffle's first map output once. Yields the affected shuffle IDs."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    statuses = tracker.shuffleStatuses()
    baseline_id = spark._jsc.sc().newShuffleId()
    affected_ids = set()
    stop_event = threading.Event()

    def remove_map_outputs() -> None:
        while not stop_event.wait(0.02):
            registered_ids = set(map(int, statuses.keys().mkString(" ").split()))
            for shuffle_id in (
                shuffle_id
                for shuffle_id in registered_ids - affected_ids
                if shuffle_id > baseline_id
            ):
                status = statuses.get(shuffle_id)
                if (
                    status.isDefined()
                    and not status.get().findMissingPartitions().contains(0)
                ):
                    if status.get().numAvailableMapOutputs():
                        status.get().removeMapOutput(0, shuffle_server_id)
                        tracker.incrementEpoch()
                        affected_ids.add(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(remove_map_outputs)
        try:
            yield affected_ids
        finally:
            stop_event.set()
    future.result()


@pytest.mark.parametrize(
    "query",
    [
        decontamination.query_contamination,
        neighbours.query_nearest_neighbours,
        packing.query_packed_pieces,
        passages.query_near_duplicate_passages,
        simhash.query_near_duplicate_groups,
        suffixes.query_repeated_bytes,
    ],
)
def test_results_are_unchanged_after_task_recomputation(spark, sample_dir, query):
    expected = sorted(query(spark, sample_dir).collect())
    with losing_map_output(spark) as affected_shuffle_ids:
        actual = sorted(query(spark, sample_dir).collect())
    assert affected_shuffle_ids and expected and actual == expected
