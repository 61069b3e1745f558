"""Tests comparing salted joins, distributed ordering and connected components to naive versions."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesmart.frames import create_small_df
from salesmart.operators.graph import connected_components
from salesmart.operators.joins import Salting, lookup_join, skew_join, prune_dimension
from salesmart.operators.ordering import SLICE, Ordering, with_row_number
from salesmart.session import overridden
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the keys are 7, a sixth are null and the rest unique."""
    key = F.expr("CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 <> 1 THEN id END")
    return spark.range(6000).select(F.col("id").alias("sale_id"), key.alias("key"))


@pytest.fixture
def members(spark):
    return spark.range(0, 6000, 7).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_plain_join(skewed, members, any_size, how):
    expected_df = skewed.join(members, "key", how).select("sale_id", "key", "value")
    assert_same_rows(
        collect_rows(lookup_join(skewed, members, "key", how)),
        collect_rows(expected_df),
    )


def test_hot_keys_match_across_integer_widths(skewed, members, as_if_large):
    int_key_df = skewed.withColumn("key", F.col("key").cast("int"))
    expected_df = skewed.join(members, "key", "left").select("sale_id", "key", "value")
    assert_same_rows(
        collect_rows(lookup_join(int_key_df, members, "key")), collect_rows(expected_df)
    )


def test_small_dimension_is_broadcast(skewed, members):
    assert "BroadcastHashJoin" in get_physical_plan(lookup_join(skewed, members, "key"))


def test_large_dimension_is_not_broadcast(skewed, members, as_if_large):
    assert "Broadcast" not in get_physical_plan(lookup_join(skewed, members, "key"))


def test_skew_join_is_correct_and_balanced_when_both_sides_are_skewed(
    spark, skewed, as_if_large
):
    right_df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id < 9 THEN 7L ELSE 2L END AS key"
    )
    joined_df = skew_join(skewed, right_df, "key", "sale_id", "id")
    assert_same_rows(
        collect_rows(joined_df), collect_rows(skewed.join(right_df, "key"))
    )
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).count()
    max_partition_rows, total_rows = partition_counts_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert max_partition_rows < total_rows / 2


def test_dimension_is_pruned_to_keys_in_small_batch(spark, members):
    batch_df = create_small_df(spark, [(7,), (7,), (8,), (None,)], "key bigint")
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert collect_rows(prune_dimension(batch_df, members, "key")) == [(7, -7)]


def test_salting_splits_hot_keys_and_replicates_only_their_dimension_rows(
    skewed, members
):
    salting = Salting.measure(skewed, "key")
    salted_df = salting.scatter(skewed, "sale_id").drop("sale_id")
    max_bucket_rows = (
        salted_df.groupBy(salted_df.columns).count().agg(F.max("count")).first()[0]
    )
    assert max_bucket_rows < 1.5 * 2000 / salting.ways
    assert salting.replicate(members).count() == members.count() + salting.ways - 1


@pytest.mark.parametrize(("partitions", "hot_rows"), [(4, 0), (2000, 50)])
def test_hot_key_threshold_depends_on_partition_size(spark, partitions, hot_rows):
    df = spark.range(100_000).selectExpr("if(id < 50, -1, id) AS key")
    with overridden(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        salting = Salting.measure(df, "key")
    assert df.filter(salting.is_hot).count() == hot_rows


def test_row_numbers_follow_global_order_across_partitions(skewed, as_if_large):
    order_by = [F.desc("key"), "sale_id"]
    expected_df = skewed.withColumn(
        "place", F.row_number().over(Window.orderBy(*order_by))
    )
    assert_same_rows(
        collect_rows(with_row_number(skewed, order_by, "place")),
        collect_rows(expected_df),
    )


@pytest.mark.parametrize("group", [[], ["key"]])
def test_distributed_ordering_matches_window_functions(skewed, as_if_large, group):
    df = skewed.select(
        "sale_id",
        F.coalesce(F.col("key") % 50, F.lit(7)).alias("key"),
        F.when(F.col("sale_id") % 4000 == 3, F.col("sale_id")).alias("rare"),
    )
    ordering = Ordering(["sale_id"], group)
    sliced_df = ordering.sliced(df)
    assert sliced_df.groupBy(SLICE).count().agg(F.max("count")).first()[0] < 2000

    actual_df = ordering.with_running_totals(sliced_df, running=F.col("sale_id"))
    actual_df = ordering.with_previous(actual_df, "rare", "previous")
    actual_df = ordering.with_next(actual_df, "sale_id", "next")
    window = Window.partitionBy(*group).orderBy("sale_id")
    expected_df = df.select(
        "*",
        F.sum("sale_id").over(window),
        F.last("rare", True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lead("sale_id").over(window),
    )
    assert_same_rows(collect_rows(actual_df.drop(SLICE)), collect_rows(expected_df))


def test_connected_components_handles_long_chains_hubs_and_cycles(spark, any_size):
    rng = random.Random(3)
    node_ids = rng.sample(range(-5000, 5000), 1400)
    chain = node_ids[:1000]
    hub = node_ids[1000:1390]
    cycle = node_ids[1390:]
    hub_edges = [(max(hub), leaf) for leaf in hub]
    edges = [*pairwise(chain), *hub_edges, *pairwise([*cycle, cycle[0]])]
    oriented_edges = [
        (max(edge), min(edge)) for edge in edges * 2 if edge[0] != edge[1]
    ]
    components_df = connected_components(
        create_small_df(spark, oriented_edges, "high bigint, low bigint")
    )
    expected_components = map(sorted, (chain, hub, cycle))
    expected = [
        (node_id, min_id)
        for min_id, *other_ids in expected_components
        for node_id in other_ids
    ]
    assert_same_rows(collect_rows(components_df), expected)
