"""Test helpers for comparing DataFrames with DuckDB results and inspecting query execution."""

from __future__ import annotations

import contextlib
import io
import math
import re
from collections.abc import Iterator
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from salesmart.definitions import sql_definition

# Disable auto-broadcast joins and partition coalescing so small tables get large-table plans.
# The time zone observes daylight saving time, which must not affect TIMESTAMP_NTZ values.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.session.timeZone": "America/New_York",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = f"{table}/*.parquet" if table.is_dir() else table
        connection.sql(
            f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _row_sort_key(row: tuple) -> tuple:
    return tuple(
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    )


def _values_match(first, second) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-12)
    return first == second


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order: floats within a tolerance, other values exactly."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    connection = connect_duckdb(data_dir)
    expected = connection.sql(sql)
    assert df.columns == list(expected.columns), f"{df.columns} != {expected.columns}"
    assert_same_rows(collect_rows(df), expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffled_rows(df: DataFrame) -> float:
    """Execute the query and return the total number of rows shuffled in its final plan."""
    df.collect()
    row_count_pattern = r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([\d.E+]+)"
    return sum(map(float, re.findall(row_count_pattern, get_physical_plan(df))))


def get_bytes_read(spark: SparkSession) -> int:
    """Return the cumulative bytes read from local files by a local-mode session."""
    file_system = getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem")
    return sum(stats.getBytesRead() for stats in file_system.getAllStatistics())


@contextlib.contextmanager
def rows_read_by_stage(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the input row count of each stage in the block."""
    context, counts = spark.sparkContext._jsc.sc(), []
    first_job_id = context.dagScheduler().numTotalJobs()
    yield counts
    context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, context.dagScheduler().numTotalJobs())
    tracker = spark.sparkContext.statusTracker()
    stages = {
        stage for job_id in job_ids for stage in tracker.getJobInfo(job_id).stageIds
    }
    counts.extend(
        context.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query with the ``dated_sales`` and ``sales_wide`` views also registered."""
    connection = connect_duckdb(data_dir)
    for view in ("dated_sales", "sales_wide"):
        connection.sql(f"CREATE VIEW {view} AS {sql_definition(view)}")
    return connection.sql(sql).fetchall()
