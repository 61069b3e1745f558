"""End-to-end CLI tests, from loading a delivery to exporting the report."""

import uuid

import pytest

from salesmart.cli import main
from salesmart.sources.tables import read_sale_feed
from salesmart.streaming.leaderboard import WeeklyLeaderboard
from tests.examples import write_spanish_delivery


def run(*words, **options) -> int:
    flags = (f"--{name.replace('_', '-')}={value}" for name, value in options.items())
    return main([*words, *flags])


@pytest.fixture
def target(spark, tmp_path) -> dict:
    return {"name": f"cli_{uuid.uuid4().hex}", "warehouse": tmp_path / "warehouse"}


def test_full_pipeline_can_be_rerun(target, tmp_path, capsys):
    delivery = write_spanish_delivery(tmp_path / "delivery")
    for _ in range(2):
        assert (
            run("all", name=target["name"], delivery=delivery, output=tmp_path / "root")
            == 0
        )
    reports = [
        file.read_text() for file in (tmp_path / "root").glob("exports/*/2_month/*.csv")
    ]
    assert len(reports) == 2 and all(
        report.endswith("2023-01,62.12,12.12,5,2\n") for report in reports
    )
    capsys.readouterr()
    assert run("obsolete", str(tmp_path / "root" / "consolidated")) == 0
    assert len(capsys.readouterr().out.splitlines()) == 1


def test_load_fails_on_invalid_rows_unless_quarantine_is_enabled(target, tmp_path):
    # A synthetic record with a non-numeric ID.
    delivery = write_spanish_delivery(tmp_path / "delivery", ventas=["x,,,,,,,,,,"])
    assert run("load", delivery=delivery, **target) == 1
    assert run("load", "--quarantine", delivery=delivery, **target) == 0


def test_stream_processes_available_data_and_exits(spark, odd_dir, tmp_path):
    read_sale_feed(spark, odd_dir).write.parquet(str(tmp_path / "inbox"))
    assert (
        run(
            "stream",
            "leaderboard",
            inbox=tmp_path / "inbox",
            output=tmp_path / "output",
        )
        == 0
    )
    assert not WeeklyLeaderboard(spark, str(tmp_path / "output")).result().isEmpty()


def test_lists_and_runs_queries(spark, odd_dir, tmp_path, capsys):
    assert run("list") == 0
    assert "top_products" in capsys.readouterr().out
    assert run("query", "top_products", tables=odd_dir, output=tmp_path / "top") == 0
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10
