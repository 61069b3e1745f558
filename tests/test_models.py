"""Tests for model performance against baselines on held-out data, data leakage and edge cases."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from salesmart.analytics.customers import customer_sales
from salesmart.definitions import sql_definition
from salesmart.frames import create_small_df
from salesmart.models import (
    anomalies,
    clusters,
    forecast,
    recommendations,
    repurchase,
    segments,
)
from salesmart.schema import SALES
from salesmart.sources.tables import read_star_schema
from tests.comparing import assert_same_rows, query_duckdb, collect_rows
from tests.examples import build_example_star


def test_forecast_outperforms_trailing_mean_baseline(spark, large_sample_dir):
    rows = forecast.query_revenue_forecast(spark, large_sample_dir).collect()
    first_day = min(row.cal_date for row in rows)
    lookback_filter = (
        f"cal_date BETWEEN DATE '{first_day}' - 28 AND DATE '{first_day}' - 1"
    )
    means = dict(
        query_duckdb(
            large_sample_dir,
            f"SELECT category, sum(revenue) / 28 FROM sales_wide WHERE {lookback_filter} GROUP BY ALL",
        )
    )
    forecast_error = sum(
        abs(float(row.actual_revenue) - row.forecast_revenue) for row in rows
    )
    baseline_error = sum(
        abs(float(row.actual_revenue) - means.get(row.category, 0)) for row in rows
    )
    assert forecast_error <= 0.85 * baseline_error
    assert set(Counter(row.category for row in rows).values()) == {28}


def test_forecast_does_not_leak_holdout_data(spark, odd_dir):
    daily_df = forecast.daily_category_revenue(read_star_schema(spark, odd_dir))
    expected_df = forecast.backtest(daily_df).drop("actual_revenue")
    first_day = expected_df.agg(F.min("cal_date")).first()[0]
    masked_revenue = F.expr(f"if(cal_date >= '{first_day}', 7, total_revenue)")
    masked_df = daily_df.withColumn("total_revenue", masked_revenue)
    assert set(
        collect_rows(forecast.backtest(masked_df).drop("actual_revenue"))
    ) == set(collect_rows(expected_df))
    assert all(
        math.isfinite(value) and value >= 0 for _, _, value in collect_rows(expected_df)
    )


def test_forecast_trains_on_full_history(spark):
    first_day = date(2024, 3, 1)

    def run_forecast(march_2022_revenue: int) -> dict:
        days = [first_day - timedelta(days=offset) for offset in range(1, 900)]
        rows = [
            ("a", day, march_2022_revenue if str(day).startswith("2022-03") else 100)
            for day in days
        ]
        rows += [("silent", day, 1) for day in days[400:]]
        daily_df = create_small_df(
            spark, rows, "category string, cal_date date, total_revenue long"
        )
        return dict(
            collect_rows(forecast.forecast(daily_df, first_day, 1).drop("cal_date"))
        )

    baseline = run_forecast(100)
    with_peak = run_forecast(130)
    assert baseline["a"] == pytest.approx(100, rel=0.02) and baseline["silent"] > 0
    assert with_peak["a"] > 1.03 * baseline["a"]


def test_repurchase_model_meets_auc_and_calibration_thresholds(spark, sample_dir):
    scored_pdf = repurchase.query_repurchase_model(spark, sample_dir).toPandas()
    expected_labels = query_duckdb(
        sample_dir,
        """SELECT customer_id, max(cal_date) > cutoff
           FROM (SELECT *, max(cal_date) OVER () - 90 AS cutoff FROM dated_sales
                 WHERE customer_id IS NOT NULL)
           GROUP BY customer_id, cutoff HAVING min(cal_date) <= cutoff""",
    )
    assert sorted(zip(scored_pdf.customer_id, scored_pdf.bought_again)) == sorted(
        expected_labels
    )
    num_positives = scored_pdf.bought_again.sum()
    mean_rank = scored_pdf.probability.rank()[scored_pdf.bought_again].mean()
    assert (mean_rank - (num_positives + 1) / 2) / (
        len(scored_pdf) - num_positives
    ) >= 0.8
    assert abs(scored_pdf.probability.mean() - scored_pdf.bought_again.mean()) <= 0.05


@pytest.mark.parametrize("days_known", [10, 100, 300])
def test_repurchase_probabilities_ignore_sales_after_cutoff(spark, odd_dir, days_known):
    purchase_days_df = (
        customer_sales(read_star_schema(spark, odd_dir))
        .select("customer_id", "cal_date")
        .distinct()
    )
    cutoff = purchase_days_df.agg(F.min("cal_date")).first()[0] + timedelta(
        days=days_known
    )
    with_future, without_future = (
        collect_rows(repurchase.predict_repurchase(df, cutoff).drop("bought_again"))
        for df in (
            purchase_days_df,
            purchase_days_df.where(F.col("cal_date") <= cutoff),
        )
    )
    assert_same_rows(with_future, without_future)
    assert all(0 <= probability <= 1 for _, probability in without_future)


def test_segment_imputation_meets_accuracy_threshold(spark, sample_dir):
    rows = collect_rows(segments.query_segment_imputation(spark, sample_dir))
    matches = [actual == predicted for _, actual, predicted in rows if actual]
    assert len(matches) > 300 and sum(matches) >= 0.9 * len(matches)


def test_segment_imputation_does_not_leak_holdout_labels(spark, odd_dir):
    star = read_star_schema(spark, odd_dir)
    predictions_df = segments.segment_imputation(star.sales, star.customers)
    expected = query_duckdb(
        odd_dir,
        """SELECT customer_id, nullif(customer_segment, '') FROM dim_customer
           SEMI JOIN fact_sales USING (customer_id)
           WHERE (registered_on < '2021-01-01' AND customer_segment <> '') IS NOT TRUE""",
    )
    assert_same_rows(collect_rows(predictions_df.drop("predicted_segment")), expected)
    masked_segment = F.expr(
        "if(registered_on < '2021-01-01', customer_segment, 'other')"
    )
    masked_df = star.customers.withColumn("customer_segment", masked_segment)
    masked_predictions_df = segments.segment_imputation(star.sales, masked_df).drop(
        "stated_segment"
    )
    assert_same_rows(
        collect_rows(masked_predictions_df),
        collect_rows(predictions_df.drop("stated_segment")),
    )


@pytest.mark.parametrize(("trained_on", "expected"), [(0, None), (2, "PYME")])
def test_segment_imputation_with_zero_or_one_training_example(
    spark, trained_on, expected
):
    star = build_example_star(spark)
    registered_on = F.expr(f"if(customer_id = {trained_on}, DATE '2020-01-01', NULL)")
    customers_df = star.customers.withColumn("registered_on", registered_on)
    predictions_df = segments.segment_imputation(star.sales, customers_df)
    assert {row.predicted_segment for row in predictions_df.collect()} == {expected}


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_clusters_have_low_within_cluster_variance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = collect_rows(clusters.query_customer_clusters(spark, data_dir))
    activity = query_duckdb(data_dir, sql_definition("customer_activity"))
    assert_same_rows([row[:4] for row in rows], activity)
    log_features = np.log1p(np.array([row[1:4] for row in rows], dtype=float).clip(0))
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    labels = np.array([row[4] for row in rows])
    assert set(labels) == set(range(5))
    centroids = pd.DataFrame(points).groupby(labels).mean().to_numpy()
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.35 * (points**2).sum()


def test_customers_with_identical_features_share_a_cluster(spark):
    star = build_example_star(spark)
    uniform_sales_df = star.sales.withColumns(
        {"date_id": F.lit(20230101), "revenue": F.lit(-1)}
    )
    clusters_df = clusters.customer_clusters(star.with_sales(uniform_sales_df))
    cluster_by_customer = {
        row.customer_id: row.cluster_no for row in clusters_df.collect()
    }
    assert cluster_by_customer[1] == cluster_by_customer[3] != cluster_by_customer[2]


def split_purchases_at_cutoff(data_dir: str) -> tuple[dict, dict]:
    train = defaultdict(set)
    holdout = defaultdict(set)
    for customer, product, is_holdout in query_duckdb(
        data_dir,
        """SELECT customer_id, product_id, cal_date > max(cal_date) OVER () - 90 FROM dated_sales
           WHERE customer_id IS NOT NULL AND product_id IS NOT NULL""",
    ):
        (holdout if is_holdout else train)[customer].add(product)
    return train, holdout


def assert_valid_recommendations(rows: list[tuple], purchases: dict) -> None:
    catalog = set().union(*purchases.values())
    recs_by_customer = {customer: {} for customer in purchases}
    for customer, rank, product in rows:
        recs_by_customer[customer][rank] = product
    for customer, recs in recs_by_customer.items():
        expected_count = min(10, len(catalog) - len(purchases[customer]))
        assert sorted(recs) == list(range(1, expected_count + 1))
        assert len(set(recs.values()) & catalog - purchases[customer]) == expected_count


def test_recommendations_outperform_popularity_baseline(spark, large_sample_dir):
    rows = collect_rows(
        recommendations.query_product_recommendations(spark, large_sample_dir)
    )
    train, holdout = split_purchases_at_cutoff(large_sample_dir)
    assert_valid_recommendations(rows, train)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        product in holdout[customer]
        for customer, purchased in train.items()
        for product in islice(
            (item for item in best_sellers if item not in purchased), 10
        )
    )
    assert (
        sum(product in holdout[customer] for customer, _, product in rows)
        > 1.5 * baseline_hits
    )


def test_recommendations_are_valid_on_edge_case_data(spark, odd_dir, as_if_large):
    rows = collect_rows(recommendations.query_product_recommendations(spark, odd_dir))
    assert_valid_recommendations(rows, split_purchases_at_cutoff(odd_dir)[0])


def test_recommends_remaining_products_when_customer_bought_nearly_all(spark):
    purchases = {1: set(range(9000)), 2: set(range(9003)), 3: {5}}
    pairs = [
        (customer, product)
        for customer, products in purchases.items()
        for product in products
    ]
    purchases_df = create_small_df(spark, pairs, "customer_id long, product_id long")
    recommendations_df = recommendations.recommend(purchases_df)
    assert_valid_recommendations(collect_rows(recommendations_df), purchases)


def test_injected_anomalies_score_higher_than_normal_sales_with_nulls(spark):
    normal_sale = {"customer_id": 1, "product_id": 1, "seller_id": 1, "quantity": 2}
    normal_sale |= {"unit_price": Decimal("150.00"), "discount": Decimal("0.10")}
    south_region_sale = normal_sale | {"customer_id": 2, "seller_id": 2}
    high_discount_sale = normal_sale | {"seller_id": 2, "discount": Decimal("0.20")}
    anomalous_sales = {
        "quantity": normal_sale | {"quantity": 500},
        "price": normal_sale | {"unit_price": Decimal("1.50")},
        "discount": normal_sale | {"seller_id": 3, "discount": Decimal("0.90")},
        "customer": normal_sale | {"customer_id": 2},
        "seller": normal_sale | {"discount": Decimal("0.20")},
    }
    sales_with_nulls = [normal_sale | {name: None} for name in normal_sale]
    sales = [
        *anomalous_sales.values(),
        *sales_with_nulls,
        *[normal_sale, south_region_sale, high_discount_sale] * 300,
    ]
    rows = [
        (sale_id, *map(sale.get, SALES.attributes))
        for sale_id, sale in enumerate(sales)
    ]
    star = build_example_star(spark).with_sales(
        create_small_df(spark, rows, SALES.struct)
    )
    scores = anomalies.sale_anomaly_scores(star).orderBy("sale_id").collect()
    assert [row.main_reason for row in scores[:5]] == list(anomalous_sales)
    assert min(row.anomaly_score for row in scores[:5]) > 3
    assert max(row.anomaly_score for row in scores[5:]) < 0.1
    # The new seller has only one sale, so it is scored against the other sellers' distribution.
    assert scores[2].seller_surprise > 2


def test_every_sale_gets_a_finite_anomaly_score(spark, odd_dir, any_size):
    rows = collect_rows(anomalies.query_sale_anomaly_scores(spark, odd_dir))
    assert_same_rows(
        [row[:1] for row in rows],
        query_duckdb(odd_dir, "SELECT sale_id FROM fact_sales"),
    )
    assert all(math.isfinite(row[1]) and row[1] >= 0 for row in rows)
