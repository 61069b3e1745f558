"""Tests that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from salesmart.analytics import sketches
from salesmart.operators import summaries
from tests.comparing import query_duckdb, collect_rows


@pytest.fixture(params=["odd_dir", "large_sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def approx_estimate(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2 if exact else 0)


def test_approx_reach_by_month_year_and_overall(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        """SELECT period, count(*), count(DISTINCT customer_id), count(DISTINCT product_id)
           FROM (SELECT *, unnest([strftime(cal_date, '%Y-%m'), strftime(cal_date, '%Y'), 'all'])
                               AS period
                 FROM dated_sales)
           GROUP BY period ORDER BY period""",
    )
    estimated = sorted(
        collect_rows(sketches.query_approx_reach_rollup(spark, data_dir))
    )
    assert estimated == [
        (*row[:2], approx_estimate(row[2]), approx_estimate(row[3])) for row in exact
    ]


def test_approx_active_customers_in_trailing_90_days(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        """SELECT customer_region, cal_date + later::INT AS last_day,
                  count(*), count(DISTINCT customer_id)
           FROM (SELECT *, unnest(range(90)) AS later FROM sales_wide)
           WHERE customer_region IS NOT NULL AND cal_date IS NOT NULL
           GROUP BY customer_region, last_day HAVING min(later) = 0""",
    )
    estimated = sorted(
        collect_rows(sketches.query_approx_active_customers(spark, data_dir))
    )
    assert estimated == [(*row[:3], approx_estimate(row[3])) for row in sorted(exact)]


def test_approx_ticket_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    groups = query_duckdb(
        data_dir,
        """SELECT cal_year, category, list(revenue ORDER BY revenue) FROM sales_wide
           WHERE cal_year IS NOT NULL AND category IS NOT NULL AND revenue IS NOT NULL
           GROUP BY ALL""",
    )
    estimated = sorted(
        collect_rows(sketches.query_approx_ticket_quantiles(spark, data_dir))
    )
    for row, (year, category, revenues) in zip(estimated, sorted(groups), strict=True):
        count = len(revenues)
        assert row[:3] == (year, category, count)
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            assert value in revenues
            assert bisect_left(revenues, value) <= (quantile + 0.002) * count + 1
            assert bisect_right(revenues, value) >= (quantile - 0.002) * count - 1


def test_approx_frequent_members_within_error_bounds(spark, data_dir):
    result_rows = collect_rows(sketches.query_approx_frequent_members(spark, data_dir))
    for column in ("customer_id", "product_id", "seller_id"):
        count_sql = f"SELECT {column}, count({column}) FROM fact_sales GROUP BY ALL"
        exact = dict(query_duckdb(data_dir, count_sql))
        total = sum(exact.values())
        estimates = {row[1]: row[2:] for row in result_rows if row[0] == column}
        frequent_ids = {
            member for member, count in exact.items() if count >= 0.01 * total
        }
        assert frequent_ids <= estimates.keys()
        for member, estimate in estimates.items():
            assert exact[member] >= 0.008 * total
            assert estimate == (pytest.approx(exact[member], abs=0.002 * total), total)


def test_frequent_members_includes_value_at_threshold_with_high_cardinality(spark):
    customer_id_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 130 = 1 THEN -2 ELSE id END"
    )
    sales = spark.range(1_000_000).selectExpr(
        f"{customer_id_expr} AS customer_id",
        "id AS product_id",
        "bigint(NULL) AS seller_id",
    )
    assert [row[:2] for row in collect_rows(sketches.frequent_members(sales))] == [
        ("customer_id", -1)
    ]


def test_partial_sketches_merge_across_task_groups(spark, monkeypatch):
    monkeypatch.setattr(summaries, "_TASKS_PER_BUNDLE", 3)
    df = spark.range(0, 600_000, numPartitions=12)
    (summary,) = summaries.approx_quantiles(
        df, [], F.col("id"), [0.1, 0.5, 0.99]
    ).collect()
    assert summary.rows == 600_000
    assert summary.quantiles == pytest.approx([60_000, 300_000, 594_000], abs=1200)
    assert summaries.approx_quantiles(
        df.filter("id < 0"), [], F.col("id"), [0.5]
    ).isEmpty()

    # One customer is frequent only across all task groups; the seller appears only in the first.
    sales = df.selectExpr(
        "if(id % 100 = 0, -1, id) AS customer_id",
        "id AS product_id",
        "if(id < 10, 7L, NULL) AS seller_id",
    )
    frequent_members = [
        row[:2] for row in collect_rows(sketches.frequent_members(sales))
    ]
    assert frequent_members == [("customer_id", -1), ("seller_id", 7)]
    assert sketches.frequent_members(sales.filter("product_id < 0")).isEmpty()
