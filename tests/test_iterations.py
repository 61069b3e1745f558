"""Tests comparing iterative and pairwise analytics with brute-force Python implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from statistics import fmean

import pytest

from salesmart.analytics.affinity import product_affinity
from salesmart.analytics.journeys import query_product_journey_rank
from salesmart.analytics.sellers import query_seller_discount_effects
from salesmart.analytics.targets import query_seasonal_target_fit
from salesmart.frames import create_small_df
from tests.comparing import assert_same_rows, query_duckdb, collect_rows

BASKET_SCHEMA = (
    "customer_id long, seller_id long, date_id long, product_id long, quantity int"
)


def aggregate_by_key(pairs, agg_func) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return {key: agg_func(values) for key, values in groups.items()}


def test_product_journey_rank(spark, odd_dir, any_size):
    sales = query_duckdb(
        odd_dir,
        """SELECT customer_id, product_id FROM dated_sales
           WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
           ORDER BY customer_id, cal_date, sale_id""",
    )
    edges = (
        (a, b)
        for (buyer, a), (next_buyer, b) in pairwise(sales)
        if buyer == next_buyer and a != b
    )
    adjacency = aggregate_by_key(edges, list)
    products = {product for _, product in sales}
    scores = dict.fromkeys(products, 1 / len(products))
    for _ in range(20):
        contribs = Counter()
        for product, score in scores.items():
            for target in adjacency.get(product, products):
                contribs[target] += score / len(adjacency.get(product, products))
        scores = {
            product: 0.15 / len(products) + 0.85 * contribs[product]
            for product in products
        }
    assert products - set(
        adjacency
    ), "the example should have a product without outgoing links"
    assert_same_rows(
        collect_rows(query_product_journey_rank(spark, odd_dir)), list(scores.items())
    )


def test_seasonal_target_fit(spark, odd_dir, any_size):
    cells = query_duckdb(
        odd_dir,
        """SELECT product_id, month(cal_date), sum(revenue) FROM dated_sales
           WHERE revenue > 0 AND product_id IS NOT NULL GROUP BY ALL""",
    )
    weights = dict(
        enumerate([186, 140, 217, 210, 248, 210, 217, 248, 240, 279, 330, 372], start=1)
    )
    values = {(product, month): float(revenue) for product, month, revenue in cells}

    def sum_by_axis(axis):
        return aggregate_by_key(
            ((cell[axis], value) for cell, value in values.items()), sum
        )

    scale = sum(values.values()) / sum(weights[month] for month in sum_by_axis(1))
    target_totals = {
        1: {month: weights[month] * scale for month in sum_by_axis(1)},
        0: sum_by_axis(0),
    }
    for axis in [1, 0] * 10:
        current_totals = sum_by_axis(axis)
        factors = {
            key: target_totals[axis][key] / current_totals[key]
            for key in current_totals
        }
        values = {cell: value * factors[cell[axis]] for cell, value in values.items()}
    expected = [(*cell, values[cell[:2]]) for cell in cells]
    assert_same_rows(collect_rows(query_seasonal_target_fit(spark, odd_dir)), expected)


def test_seller_discount_effects(spark, odd_dir, any_size):
    sales = query_duckdb(
        odd_dir, "SELECT seller_id, customer_id, discount::DOUBLE FROM fact_sales"
    )
    sales = [sale for sale in sales if None not in sale]
    mean = fmean(discount for _, _, discount in sales)
    seller_effects = defaultdict(float)
    for _ in range(10):
        customer_effects = aggregate_by_key(
            ((c, discount - mean - seller_effects[s]) for s, c, discount in sales),
            fmean,
        )
        seller_effects = aggregate_by_key(
            ((s, discount - mean - customer_effects[c]) for s, c, discount in sales),
            fmean,
        )
    discounts_by_seller = aggregate_by_key(
        ((seller, discount) for seller, _, discount in sales), list
    )
    expected = [
        (seller, len(discounts), fmean(discounts), mean + seller_effects[seller])
        for seller, discounts in discounts_by_seller.items()
    ]
    assert_same_rows(
        collect_rows(query_seller_discount_effects(spark, odd_dir)), expected
    )


@pytest.mark.parametrize(
    ("min_baskets", "ordinary"), [(3, 1), (3, 4), (1, 4), (5, 2), (3, 1000)]
)
def test_product_affinity_is_exact_for_oversized_baskets(
    spark, any_size, min_baskets, ordinary
):
    rng = random.Random(5)
    sizes = [70, 50, 50, 30, 12, *(rng.randint(1, 7) for _ in range(150))]
    baskets = [sorted(rng.sample(range(80), size)) for size in sizes]
    rows = [
        (buyer, 1, 1, item, 1)
        for buyer, basket in enumerate(baskets)
        for item in basket
    ]
    edge_case_rows = [*rows[::9], (0, 1, 1, None, 1), (0, 1, 1, 99, 0)]
    sales_df = create_small_df(spark, rows + edge_case_rows, BASKET_SCHEMA)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    item_counts = Counter(product for basket in baskets for product in basket)
    expected = [
        (
            a,
            b,
            count,
            item_counts[a],
            item_counts[b],
            count * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    ]
    assert_same_rows(
        collect_rows(product_affinity(sales_df, min_baskets, ordinary)), expected
    )


def test_product_affinity_avoids_pair_explosion_for_two_full_catalog_baskets(spark):
    full_baskets_df = spark.range(400_000).selectExpr(
        "id % 2", "1L", "1L", "id div 2", "1"
    )
    sales_df = create_small_df(
        spark, [(2, 1, 1, 10, 1), (2, 1, 1, 20, 1)], BASKET_SCHEMA
    )
    assert collect_rows(product_affinity(sales_df.union(full_baskets_df))) == [
        (10, 20, 3, 3, 3, 1.0)
    ]
