"""Market basket analysis: find products that are frequently bought together.

A basket is the set of distinct products that one customer bought from one seller on one day. Most
baskets are small, so their pairs are counted directly. The walk-in customer's baskets can contain
much of the catalog. Two optimizations handle these oversized baskets while keeping results exact:

* The 63 largest baskets are encoded as a bitmask per product (the ``giants`` column). The popcount
  of two masks ANDed together is the number of these baskets that contain both products. Bitmask
  baskets only need to generate candidate pairs that occur in no other basket. At the default
  minimum support, such a pair must share at least three of them, so each product can skip its two
  largest (prefix filtering).
* The other oversized baskets are split into blocks by product hash. Each pair of blocks, a tile,
  goes to the same task for all baskets and is aggregated there, so the exploded product pairs are
  never shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.labels import all_not_null
from salesmart.functions.measures import total
from salesmart.operators.joins import lookup_join
from salesmart.sizing import shuffle_partitions
from salesmart.sources.files import ManagedFolder
from salesmart.sources.scratch import materialize, allocate_scratch_folder
from salesmart.sources.tables import read_star_schema

_BASKET_KEYS = ["customer_id", "seller_id", "date_id"]
_MAX_BITMASK_BASKETS = 63
_PAIRS_PER_TASK = 1_000_000
_PRODUCTS_PER_SALT = 2048


def product_affinity(
    sales: DataFrame, min_baskets: int = 3, skew_threshold: int = 64
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with their lift.

    Lift is the ratio of observed co-occurrence to that expected under independence. Baskets with
    more than ``skew_threshold`` products are treated as oversized, which only affects performance.
    """
    purchases = sales.filter(all_not_null(*_BASKET_KEYS, "product_id")).filter(
        "quantity > 0"
    )
    with allocate_scratch_folder(sales.sparkSession, "baskets") as scratch_dir:
        items = materialize(
            purchases.select(*_BASKET_KEYS, "product_id").distinct(), scratch_dir
        )
        pairs, basket_count = _count_pairs(
            items, min_baskets, skew_threshold, scratch_dir
        )
        frequent_pairs = materialize(pairs.filter(F.col("pair_baskets") >= min_baskets))
        product_counts = materialize(items.groupBy("product_id").count())
    result = frequent_pairs
    for side, other_side in ("ab", "ba"):
        join_key = f"product_{side}"
        other_key = f"product_{other_side}"
        counts = product_counts.toDF(join_key, f"baskets_{side}")
        result = lookup_join(
            result, counts, join_key, spread_by=other_key, profile=frequent_pairs
        )
    support_product = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return result.withColumn(
        "lift", F.col("pair_baskets") * float(basket_count) / support_product
    )


def _count_pairs(
    items: DataFrame, min_baskets: int, skew_threshold: int, scratch_dir: ManagedFolder
) -> tuple[DataFrame, int]:
    """Return counts for all pairs that could reach ``min_baskets``, and the total basket count."""
    # Regular baskets are aggregated under a null key; each oversized basket gets its own row.
    basket_stats = materialize(
        items.groupBy(*_BASKET_KEYS)
        .agg(F.count("*").alias("size"))
        .groupBy(
            F.when(F.col("size") > skew_threshold, F.struct(*_BASKET_KEYS)).alias(
                "basket"
            )
        )
        .agg(F.max("size").alias("size"), F.count("*").alias("baskets")),
        scratch_dir,
    )
    basket_count, oversized_count = basket_stats.agg(
        total("baskets"), F.count("basket")
    ).first()
    if oversized_count:
        oversized = basket_stats.filter(all_not_null("basket")).drop("baskets")
        pairs = _count_pairs_with_oversized(
            _build_pairing_entries(items, oversized, min_baskets, scratch_dir),
            scratch_dir,
        )
    else:
        pairs = _count_regular_basket_pairs(
            items.withColumnRenamed("product_id", "item")
        )
    return pairs.toDF("product_a", "product_b", "pair_baskets"), basket_count


def _count_regular_basket_pairs(items: DataFrame) -> DataFrame:
    """Count baskets per item pair (``a``, ``b``). The input must not contain oversized baskets."""
    baskets = items.groupBy(*_BASKET_KEYS).agg(F.collect_list("item").alias("left"))
    return (
        _explode_pairs(baskets.selectExpr("left", "left AS right"), "a < b")
        .groupBy("a", "b")
        .count()
    )


def _explode_pairs(tiles: DataFrame, predicate: str) -> DataFrame:
    """Explode ``left`` and ``right`` into all (``a``, ``b``) pairs that satisfy ``predicate``."""
    left_exploded = tiles.withColumn("a", F.explode("left")).drop("left")
    return (
        left_exploded.withColumn("b", F.explode("right"))
        .drop("right")
        .filter(predicate)
    )


def _count_pairs_with_oversized(
    entries: DataFrame, scratch_dir: ManagedFolder
) -> DataFrame:
    """Return the exact co-occurrence count for each pair of entries that share a basket."""
    oversized_entries = materialize(entries.filter(all_not_null("size")), scratch_dir)
    basket_sizes = oversized_entries.groupBy(*_BASKET_KEYS).count()
    (pair_count,) = basket_sizes.agg(total(F.pow("count", 2) / 2)).first()
    num_partitions = max(
        shuffle_partitions(entries.sparkSession), int(pair_count / _PAIRS_PER_TASK)
    )
    num_blocks = math.isqrt(8 * num_partitions)

    def hash_to_block(item_col: str) -> Column:
        return F.pmod(F.hash(f"{item_col}.product_id"), F.lit(num_blocks))

    regular_tiles = _count_regular_basket_pairs(entries.filter("size IS NULL")).select(
        hash_to_block("a").alias("left_block"),
        hash_to_block("b").alias("right_block"),
        F.array("a").alias("left"),
        F.array("b").alias("right"),
        F.col("count").alias("weight"),
    )
    tiles = regular_tiles.unionByName(
        _build_oversized_tiles(oversized_entries, hash_to_block("item"))
    )
    bitmask_overlap = F.expr("bit_count(a.giants & b.giants)")
    return (
        _explode_pairs(
            tiles.repartition(num_partitions, "left_block", "right_block"),
            "a.product_id < b.product_id",
        )
        .withColumns(
            {"product_a": F.col("a.product_id"), "product_b": F.col("b.product_id")}
        )
        .groupBy("left_block", "right_block", "product_a", "product_b")
        .agg(F.sum("weight") + F.max(bitmask_overlap))
        .drop("left_block", "right_block")
    )


def _build_pairing_entries(
    items: DataFrame, oversized: DataFrame, min_baskets: int, scratch_dir: ManagedFolder
) -> DataFrame:
    """Return the basket items to pair, each a struct of ``product_id`` and its ``giants`` bitmask.

    ``size`` is set only for oversized baskets. Items in bitmask baskets have a ``weight`` of 0.
    """
    largest_first = [F.desc("size"), "basket"]
    size_rank = F.row_number().over(Window.orderBy(*largest_first))
    bitmask_baskets = (
        oversized.orderBy(*largest_first)
        .limit(_MAX_BITMASK_BASKETS)
        .withColumn("place", size_rank)
    )
    basket_bits = bitmask_baskets.selectExpr(
        "basket", "shiftleft(1L, place - 1) AS bit"
    )
    baskets = materialize(oversized.join(basket_bits, "basket", "left"), scratch_dir)
    items = items.withColumn("basket", F.struct(*_BASKET_KEYS))
    items = lookup_join(items, baskets, "basket", spread_by="product_id")
    items = materialize(items.drop("basket"), scratch_dir)
    frequent_products = materialize(
        items.groupBy("product_id")
        .agg(
            F.zeroifnull(F.bit_or("bit")).alias("giants"), F.count("*").alias("baskets")
        )
        .filter(F.col("baskets") >= min_baskets),
        scratch_dir,
    )
    larger_basket_count = F.expr("bit_count(giants & (bit - 1))")
    return (
        lookup_join(
            items, frequent_products, "product_id", "inner", spread_by="date_id"
        )
        .filter(F.col("bit").isNull() | (larger_basket_count >= min_baskets - 1))
        .selectExpr(
            *_BASKET_KEYS,
            "size",
            "bigint(bit IS NULL) AS weight",
            "struct(product_id, giants) AS item",
        )
    )


def _build_oversized_tiles(entries: DataFrame, block_id: Column) -> DataFrame:
    """Return one row per pair of blocks in a basket, salting the join for very large baskets."""
    salted_blocks = (
        entries.withColumns(
            {"block": block_id, "lanes": F.ceil(F.col("size") / _PRODUCTS_PER_SALT)}
        )
        .groupBy(*_BASKET_KEYS, "weight", "lanes", "block")
        .agg(F.collect_list("item").alias("run"))
        .selectExpr(
            *_BASKET_KEYS,
            "weight",
            "block % lanes",
            "explode(sequence(0, lanes - 1))",
            "block",
            "run",
        )
    )
    left = salted_blocks.toDF(
        *_BASKET_KEYS, "weight", "left_lane", "right_lane", "left_block", "left"
    )
    right = salted_blocks.toDF(
        *_BASKET_KEYS, "weight", "right_lane", "left_lane", "right_block", "right"
    )
    tiles = left.join(
        right.hint("merge"), [*_BASKET_KEYS, "weight", "left_lane", "right_lane"]
    )
    return tiles.select("left_block", "right_block", "left", "right", "weight")


def query_product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three baskets, with their lift."""
    return product_affinity(read_star_schema(spark, data_dir).sales)
