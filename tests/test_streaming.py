"""Tests that streaming results are independent of arrival order, batching and restarts."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from salesmart.schema import SALE_FEED, WIDE_COLUMNS
from salesmart.streaming.hourly_revenue import HourlyRevenue
from salesmart.streaming.job import StreamTable, read_sale_stream
from salesmart.streaming.leaderboard import WeeklyLeaderboard
from salesmart.streaming.monthly_trend import MonthlyTrend
from salesmart.streaming.quality_monitor import QualityMonitor
from salesmart.streaming.quick_voids import QuickVoids
from salesmart.streaming.visits import CustomerVisits
from salesmart.streaming.wide_append import WideAppend
from tests.examples import format_rows, build_example_star, table

JOBS = {
    "stream_wide_append": WideAppend,
    "stream_sales_by_month": MonthlyTrend,
    "stream_hourly_revenue": HourlyRevenue,
    "stream_quality_monitor": QualityMonitor,
    "stream_top_products": lambda spark, output, star: WeeklyLeaderboard(spark, output),
    "stream_customer_visits": lambda spark, output, star: CustomerVisits(spark, output),
    "stream_quick_voids": lambda spark, output, star: QuickVoids(spark, output),
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that runs a job on a new CSV batch and returns its cumulative result."""

    def run_batch(job, events_csv: str) -> list[str]:
        input_dir = str(tmp_path / "inbox")
        table(spark, SALE_FEED, events_csv).write.mode("append").parquet(input_dir)
        job.start(read_sale_stream(spark, input_dir)).awaitTermination()
        return sorted(format_rows(job.result()))

    return run_batch


def test_late_event_merges_visits_across_week_boundary(spark, deliver, tmp_path):
    job = CustomerVisits(spark, str(tmp_path / "output"))
    header = "event_id,changed_at,event_kind,customer_id,revenue\n"
    visits = deliver(
        job, header + "1,2024-01-07 23:30:00,new,5,1\n2,2024-01-08 00:30:00,new,5,2"
    )
    assert len(visits) == 2
    assert deliver(job, header + "3,2024-01-08 00:00:00,new,5,4") == [
        "5,2024-01-07 23:30:00,2024-01-08 00:30:00,3,7.00"
    ]


def test_late_event_rewrites_only_affected_week_partition(spark, deliver, tmp_path):
    job = CustomerVisits(spark, str(tmp_path / "output"), gap_minutes=4 * 24 * 60)
    header = "event_id,changed_at,event_kind,customer_id\n"
    weekly_events = [f"{day},2024-01-{day:02},new,5" for day in (1, 8, 15, 22, 29)]
    long_visit_events = [
        f"{100 + day},2024-01-{day:02},new,6" for day in range(3, 30, 4)
    ]
    deliver(job, header + "\n".join(weekly_events + long_visit_events))
    week_by_event = {
        "200,2024-01-09,new,7": "2024-01-08",
        "201,2024-01-01,new,6": "2024-01-22",
    }
    for late_event, week in week_by_event.items():
        paths_before = set(job.visits.data_paths())
        visits = deliver(job, header + late_event)
        assert [path[-10:] for path in paths_before - set(job.visits.data_paths())] == [
            week
        ]
    assert (
        len(visits) == 7
        and "6,2024-01-01 00:00:00,2024-01-27 00:00:00,8,0.00" in visits
    )


def test_batch_reads_only_affected_sale_id_ranges(
    spark, deliver, warehouse, tmp_path, small_ranges
):
    sale = build_example_star(spark).sales.filter("sale_id = 4")
    sales = sale.withColumn("sale_id", F.expr("explode(sequence(1, 100))"))
    warehouse.store(build_example_star(spark).with_sales(sales))
    job = MonthlyTrend(spark, str(tmp_path / "output"), warehouse)
    unaffected_partitions = sorted(job.ledger.partitions(), key=int)[1:-1]
    # Deliberately corrupt the unaffected partitions so the job fails if it reads them.
    for file in job.ledger.read(unaffected_partitions).inputFiles():
        Path(urlparse(file).path).write_text("not Parquet")
    header = "event_id,changed_at,event_kind,sale_id,date_id,revenue\n"
    monthly_rows = deliver(
        job, header + "1,2025-01-01,void,1,,\n2,2025-01-01,new,999,20240229,1.00"
    )
    assert len(unaffected_partitions) == 8 and monthly_rows == [
        "2024-02,14851.00,4950.00,99,100"
    ]


def test_quick_voids_matches_void_arriving_before_sale(spark, deliver, tmp_path):
    job = QuickVoids(spark, str(tmp_path / "output"))
    header = "event_id,changed_at,event_kind,sale_id\n"
    assert (
        deliver(
            job, header + "1,2024-01-08 10:00:00,void,7\n2,2024-01-08 10:00:01,void,7"
        )
        == []
    )
    assert deliver(job, header + "3,2024-01-07 10:00:00,new,7") == ["3,1,7,,,86400"]


def test_monthly_trend_is_up_to_date_after_each_batch(
    spark, deliver, warehouse, tmp_path
):
    warehouse.store(build_example_star(spark))
    job = MonthlyTrend(spark, str(tmp_path / "output"), warehouse)
    header = "event_id,changed_at,event_kind,sale_id,date_id,revenue\n"
    amended_trend = deliver(job, header + "2,2025-01-02 00:00:00,amend,3,20240229,1.00")
    assert amended_trend == [
        "2023-01,510.00,60.00,7,2",
        "2024-02,151.00,50.00,1,2",
        "2024-12,230.00,40.00,7,2",
    ]
    assert deliver(job, header + "9,2025-01-01 00:00:00,void,3,,") == amended_trend


def test_wide_append_stores_all_columns(spark, deliver, warehouse, tmp_path):
    job = WideAppend(spark, str(tmp_path / "output"), warehouse)
    assert (
        len(deliver(job, "event_id,event_kind,sale_id\n1,new,7\n1,new,7\n2,amend,7"))
        == 1
    )
    assert job.result().columns == ["event_id", *WIDE_COLUMNS]


def test_append_batch_fails_when_table_is_ahead_of_checkpoint(spark, tmp_path):
    stream_table = StreamTable(spark, str(tmp_path))
    stream_table.rewrite_batch(spark.range(1), None, batch_id=5)
    with pytest.raises(RuntimeError, match="ahead of"):
        stream_table.append_batch(spark.range(1), batch_id=0)


def test_starting_job_preserves_session_config(spark, deliver, tmp_path):
    conf_before = spark.conf.getAll
    deliver(
        WeeklyLeaderboard(spark, str(tmp_path / "output")),
        "event_id,event_kind\n1,void",
    )
    assert spark.conf.getAll == conf_before
