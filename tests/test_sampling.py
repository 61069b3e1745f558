"""Tests that seeded samples match their distributions regardless of partitioning and row order."""

import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from salesmart.frames import create_small_df
from salesmart.functions.draws import UniformSampler
from salesmart.functions.measures import to_hundredths
from salesmart.operators import sampling
from salesmart.sources.tables import StarSchema, read_star_schema
from tests.comparing import assert_same_rows, query_duckdb, collect_rows

BANDS = {"Corporativo": (5, 20), "PYME": (2, 10)}


def assert_matches_distribution(outcomes, weights: dict) -> None:
    """Assert that each outcome's count is within about five standard deviations of expected."""
    counts = Counter(outcomes)
    assert counts.keys() <= weights.keys()
    scale = counts.total() / float(sum(weights.values()))
    for outcome, weight in weights.items():
        expected = float(weight) * scale
        assert abs(counts[outcome] - expected) <= 5 + 5 * math.sqrt(expected), outcome


def make_uniform_weights(values) -> dict:
    return dict.fromkeys(values, 1)


SAMPLERS = {
    "weighted": lambda star, seed: sampling.weighted_sample(
        star.sales, "sale_id", to_hundredths("revenue"), 500, seed
    ),
    "assigned": sampling.assign_dimensions,
    "discount": lambda star, seed: sampling.tiered_discount(
        star.sales, star.customers, seed
    ),
    "choice": lambda star, seed: sampling.dependent_choice(
        star.sales,
        star.products.select("category", "subcategory").dropna(),
        UniformSampler("sale_id", seed),
    ),
    "stand_ins": lambda star, seed: sampling.stand_ins(star.sales, seed),
}


@pytest.mark.parametrize("name", SAMPLERS)
def test_samples_depend_on_seed_but_not_partitioning(spark, odd_dir, request, name):
    star = read_star_schema(spark, odd_dir)
    samples = collect_rows(SAMPLERS[name](star, 42))
    assert set(samples) != set(collect_rows(SAMPLERS[name](star, 43)))
    request.getfixturevalue("as_if_large")
    repartitioned_star = StarSchema(
        lambda spec: star[spec].repartition(7).sortWithinPartitions(F.desc(spec.key))
    )
    assert_same_rows(collect_rows(SAMPLERS[name](repartitioned_star, 42)), samples)


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_weighted_sample_is_proportional_to_revenue(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    revenue_by_sale = dict(
        query_duckdb(
            data_dir, "SELECT sale_id, revenue FROM fact_sales WHERE revenue > 0"
        )
    )
    draw_numbers, sampled_ids, amounts = zip(
        *collect_rows(sampling.query_weighted_sample(spark, data_dir))
    )
    assert sorted(draw_numbers) == list(range(1, 50_001))
    assert list(amounts) == [revenue_by_sale[sale_id] for sale_id in sampled_ids]
    assert_matches_distribution(sampled_ids, revenue_by_sale)


def test_weighted_sample_handles_small_null_and_non_positive_weights(spark):
    weights = {1: 1, 2: 0, 3: 2, 4: None, 5000: 1, 6: -4}
    df = create_small_df(spark, weights.items(), "id long, w int")
    sampled_df = sampling.weighted_sample(df, "id", F.col("w"), 8000)
    assert sampled_df.count() == 8000
    assert_matches_distribution(
        (row.id for row in sampled_df.collect()), {1: 1, 3: 2, 5000: 1}
    )


def test_assigned_dimension_keys_are_uniform_and_independent(spark, sample_dir):
    _, *sampled_ids = zip(
        *collect_rows(sampling.query_assign_dimension(spark, sample_dir))
    )
    below_median = []
    for dimension, ids in zip(("customer", "product", "seller"), sampled_ids):
        valid_ids = sorted(
            row[0]
            for row in query_duckdb(
                sample_dir, f"SELECT {dimension}_id FROM dim_{dimension}"
            )
        )
        assert_matches_distribution(ids, make_uniform_weights(valid_ids))
        below_median.append([key < valid_ids[len(valid_ids) // 2] for key in ids])
    assert_matches_distribution(
        (4 * a + 2 * b + c for a, b, c in zip(*below_median)),
        make_uniform_weights(range(8)),
    )


def test_sampling_from_empty_population_returns_nulls(spark):
    sampler = sampling.Urn(create_small_df(spark, [], "member bigint"), "member")
    sampled_df = sampler.draw(spark.range(2), UniformSampler("id"), "member")
    assert sorted(sampled_df.collect()) == [(0, None), (1, None)]


def test_discounts_are_rounded_uniform_samples_within_segment_band(spark, sample_dir):
    segment_by_sale = dict(
        query_duckdb(sample_dir, "SELECT sale_id, customer_segment FROM sales_wide")
    )
    samples_by_band = {band: [] for band in (*BANDS.values(), (0, 5))}
    for sale_id, low, high, discount in collect_rows(
        sampling.query_tiered_discount(spark, sample_dir)
    ):
        band = BANDS.get(segment_by_sale.pop(sale_id), (0, 5))
        assert (low * 100, high * 100) == band
        samples_by_band[band].append(int(discount * 100))
    assert not segment_by_sale
    for (low, high), percents in samples_by_band.items():
        assert_matches_distribution(
            percents, dict.fromkeys(range(low, high), 2) | {low: 1, high: 1}
        )


def test_dependent_choice_is_uniform_over_categories_then_subcategories(spark):
    pairs = [("a", "x")] * 9 + [
        ("a", "y"),
        ("a", "z"),
        ("A", "x"),
        ("b", "y"),
        ("b", "w"),
    ]
    choices_df = create_small_df(spark, pairs, "parent string, child string")
    sampled_df = sampling.dependent_choice(
        spark.range(18_000), choices_df, UniformSampler("id")
    )
    weights = {"ax": 2, "ay": 2, "az": 2, "Ax": 6, "by": 3, "bw": 3}
    assert_matches_distribution(
        (parent + child for _, parent, child in collect_rows(sampled_df)), weights
    )


def test_seeded_choice_assigns_valid_category_pair_to_every_customer(spark, odd_dir):
    samples = collect_rows(sampling.query_seeded_choice(spark, odd_dir))
    pairs = query_duckdb(odd_dir, "SELECT category, subcategory FROM dim_product")
    customers = query_duckdb(odd_dir, "SELECT customer_id FROM dim_customer")
    assert_same_rows([row[:1] for row in samples], customers)
    assert {row[1:] for row in samples} <= {pair for pair in pairs if all(pair)}


def test_choice_from_list_is_uniform(spark):
    sampled_df = spark.range(4000).select(
        UniformSampler("id").choice("zone", ["A", "B", "C"])
    )
    assert_matches_distribution(
        (row[0] for row in collect_rows(sampled_df)), make_uniform_weights("ABC")
    )


def test_synthetic_values_are_uniform_over_their_ranges(spark, sample_dir):
    samples = collect_rows(sampling.query_seeded_range(spark, sample_dir))
    _, quantities, costs, markups, days = zip(*samples)
    assert_matches_distribution(quantities, make_uniform_weights(range(1, 21)))
    assert_matches_distribution(
        (min(int((cost - 10) // 79), 9) for cost in costs),
        make_uniform_weights(range(10)),
    )
    assert_matches_distribution(
        (math.floor(markup * 20) for markup in markups),
        make_uniform_weights(range(4, 12)),
    )
    assert_matches_distribution(
        ((day - date(2020, 1, 1)).days for day in days),
        make_uniform_weights(range(1097)),
    )
    assert max(days) == date(2023, 1, 1) and 10 <= min(costs) and max(costs) <= 800
    quadrants = (
        2 * (units > 10) + (markup > 0.4) for units, markup in zip(quantities, markups)
    )
    assert_matches_distribution(quadrants, make_uniform_weights(range(4)))
