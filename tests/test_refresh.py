"""Tests that incremental jobs process only affected data and are idempotent."""

import pytest
from salesmart.operators.history import customer_history
from salesmart.schema import CUSTOMER_FEED, CUSTOMERS, SALE_FEED, SALES
from salesmart.sources.versioned import VersionedTable
from tests.comparing import (
    count_shuffled_rows,
)
from tests.examples import format_rows, build_example_star, table


def build_star_with_extra_sales(spark, sale_id: int):
    """Build the example star schema plus 1,000 copies of a sale with new IDs and null customers."""
    star = build_example_star(spark)
    ids_df = spark.range(100, 1100).selectExpr(
        "id AS sale_id", "bigint(NULL) AS customer_id"
    )
    extra_sales_df = (
        star.sales.filter(f"sale_id = {sale_id}")
        .drop(*ids_df.columns)
        .crossJoin(ids_df.coalesce(1))
    )
    return star.with_sales(star.sales.unionByName(extra_sales_df).coalesce(1))


def track_shuffled_rows_per_write(monkeypatch) -> list:
    shuffled_row_counts = []
    original_draft = VersionedTable.draft

    def draft_spy(self, df):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return original_draft(self, df)

    monkeypatch.setattr(VersionedTable, "draft", draft_spy)
    return shuffled_row_counts


def test_customer_history_creates_scd2_version_per_effective_change(spark):
    feed_df = table(
        spark,
        CUSTOMER_FEED,
        """
        event_id,changed_at,customer_id,customer_region,customer_segment
        9,2025-01-01 00:00:00,2,Sur,PYME
        1,2025-01-02 00:00:00,2,Este,PYME
        2,2025-01-02 00:00:00,2,,PYME
        3,2025-01-03 00:00:00,2,Sur,PYME
        """,
    )
    history_df = customer_history(build_example_star(spark).customers, feed_df).filter(
        "customer_id = 2"
    )
    assert format_rows(history_df.orderBy("version_no")) == [
        "2,1,Sur,PYME,,2025-01-02 00:00:00,False",
        "2,2,,PYME,2025-01-02 00:00:00,2025-01-03 00:00:00,False",
        "2,3,Sur,PYME,2025-01-03 00:00:00,,True",
    ]
