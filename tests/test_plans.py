"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from salesmart.analytics import sketches
from salesmart.analytics.audits import query_report_reconciliation
from salesmart.analytics.discounts import query_discount_band_margins
from salesmart.analytics.products import query_top_products_per_category
from salesmart.operators import kpis
from salesmart.operators.joins import Salting
from salesmart.operators.wide import query_sales_wide
from salesmart.session import overridden
from tests.comparing import get_physical_plan


def test_wide_table_broadcasts_small_dimensions_without_shuffle(spark, sample_dir):
    plan = get_physical_plan(query_sales_wide(spark, sample_dir))
    assert len(re.findall(r"\) BroadcastHashJoin", plan)) == 4
    assert not re.search(r"\) Exchange", plan)


def test_wide_table_supports_predicate_pushdown(spark, sample_dir):
    filtered_df = query_sales_wide(spark, sample_dir).filter("quantity > 5")
    assert "GreaterThan(quantity,5)" in get_physical_plan(filtered_df)


def test_top_customers_prunes_columns_and_avoids_global_sort(spark, sample_dir):
    plan = get_physical_plan(kpis.query_top_customers(spark, sample_dir))
    assert "ReadSchema: struct<customer_id:bigint,revenue:decimal(10,2)>" in plan
    assert "TakeOrderedAndProject" in plan


def test_top_n_per_group_applies_window_limit_before_shuffle(spark, sample_dir):
    assert "row_number(), 5, Partial" in get_physical_plan(
        query_top_products_per_category(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        kpis.query_sales_by_region,
        kpis.query_top_customers,
        query_discount_band_margins,
        query_report_reconciliation,
    ],
)
def test_sales_are_aggregated_before_large_dimension_join(spark, sample_dir, query):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        nodes = re.findall(
            r"^\(\d+\) (\w+)", get_physical_plan(query(spark, sample_dir)), re.MULTILINE
        )
    assert (
        nodes.index("HashAggregate")
        < nodes.index("Exchange")
        < nodes.index("SortMergeJoin")
    )


def test_skew_is_measured_for_all_join_keys_in_one_call(
    spark, sample_dir, as_if_large, monkeypatch
):
    calls = []
    original_measure_all = Salting.measure_all

    def measure_all_spy(df, keys):
        calls.append(keys)
        return original_measure_all(df, keys)

    monkeypatch.setattr(Salting, "measure_all", measure_all_spy)
    query_sales_wide(spark, sample_dir)
    assert calls == [["customer_id", "product_id", "seller_id", "date_id"]]


@pytest.mark.parametrize(
    ("query", "merge"),
    [
        (sketches.query_approx_active_customers, "hll_union_agg"),
        (sketches.query_approx_ticket_quantiles, "kll_merge_agg_bigint"),
        (sketches.query_approx_frequent_members, "approx_top_k_combine"),
    ],
)
def test_sketches_use_two_stage_merge_without_coalesce(spark, sample_dir, query, merge):
    plan = get_physical_plan(query(spark, sample_dir))
    assert "Coalesce" not in plan and f"partial_{merge}" in plan
