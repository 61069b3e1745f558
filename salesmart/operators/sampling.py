"""Seeded sampling and random assignment for audit samples, data masking and random baselines.

Results are deterministic for a given seed and input, regardless of row order or partitioning.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.draws import DEFAULT_SEED, UniformSampler
from salesmart.functions.labels import select_complete_labels
from salesmart.functions.measures import to_hundredths, total
from salesmart.functions.pricing import MARKUP_RANGE, discount_band
from salesmart.operators.joins import lookup_join
from salesmart.operators.ordering import Ordering, with_row_number
from salesmart.schema import FRACTION, MEMBER_DIMENSIONS, MONEY, TableSpec
from salesmart.session import run_concurrently
from salesmart.sizing import shuffle_partitions
from salesmart.sources.scratch import materialize
from salesmart.sources.tables import StarSchema, read_star_schema

# Inclusive bounds for the uniformly sampled synthetic values.
QUANTITY_RANGE = (1, 20)
COST_RANGE = (10, 800)
DATE_RANGE = (date(2020, 1, 1), date(2023, 1, 1))

_POSITION = "_place"
_BLOCKS_PER_DRAW = 4


def weighted_sample(
    df: DataFrame, key_col: str, weight: Column, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``size`` rows with replacement, in proportion to an integer weight.

    ``key_col`` must be a unique integer column. The result contains ``draw_no`` and the sampled
    row's columns, and is empty if no weight is positive.

    Uses inverse transform sampling: each draw picks a point in the cumulative weight range, with
    rows ordered by key hash. Weights are first aggregated into blocks by hash prefix, several per
    draw, so only rows in the selected blocks are sorted. Block size does not affect the sample.
    """
    prefix_bits = (
        _BLOCKS_PER_DRAW * max(size, shuffle_partitions(df.sparkSession))
    ).bit_length()
    key_hash = F.xxhash64(F.col(key_col).cast("bigint"))
    weighted_df = df.withColumns(
        {
            "_weight": weight.cast("bigint"),
            "_block": F.shiftright(key_hash, 64 - prefix_bits),
        }
    ).filter("_weight > 0")
    block_aggs = F.sum("_weight").alias("_weight"), F.count("*").alias("rows")
    block_ordering = Ordering(["_block"])
    blocks_df = block_ordering.sliced(weighted_df.groupBy("_block").agg(*block_aggs))
    total_weight, row_count = blocks_df.agg(total("_weight"), total("rows")).first()
    draws_df = (
        df.sparkSession.range(1, size + 1 if total_weight else 1)
        .toDF("draw_no")
        .withColumn(
            "_point",
            UniformSampler("draw_no", seed).below("weighted_sample", total_weight),
        )
    )
    bin_width = max(1, total_weight // max(1, min(size, row_count)))

    block_spans_df = block_ordering.with_running_totals(
        blocks_df, _end=F.col("_weight")
    )
    matched_df = _join_draws_to_spans(block_spans_df, draws_df, bin_width)
    sampled_blocks_df = materialize(
        matched_df.selectExpr("_block", "_end - _weight AS _start").distinct()
    )
    block_window = Window.partitionBy("_block").orderBy(key_hash, key_col)
    cumulative_weight = F.col("_start") + F.sum("_weight").over(block_window)
    row_spans_df = weighted_df.join(sampled_blocks_df, "_block").withColumn(
        "_end", cumulative_weight
    )
    return _join_draws_to_spans(row_spans_df, draws_df, bin_width).select(
        "draw_no", *df.columns
    )


def _join_draws_to_spans(
    spans_df: DataFrame, draws_df: DataFrame, bin_width: int
) -> DataFrame:
    """Range-join each draw to the weight interval containing its point, via a binned equi-join."""
    bins = F.expr(
        f"sequence((_end - _weight) div {bin_width}, (_end - 1) div {bin_width})"
    )
    return (
        spans_df.withColumn("_bin", F.explode(bins))
        .join(draws_df.withColumn("_bin", F.expr(f"_point div {bin_width}")), "_bin")
        .filter("_point >= _end - _weight AND _point < _end")
    )


class Urn:
    """A population of rows, indexed consecutively for uniform sampling with replacement."""

    def __init__(self, population_df: DataFrame, *key_cols: str):
        self.members = with_row_number(population_df, key_cols, _POSITION)
        self.size = self.members.count()

    def draw(
        self, df: DataFrame, sampler: UniformSampler, stream_name: str
    ) -> DataFrame:
        """Add the columns of one sampled record to each row, or nulls for an empty population."""
        # Uniformly sampled join keys have no skew, so a plain join is balanced at any scale.
        indexed_df = df.withColumn(_POSITION, sampler.below(stream_name, self.size) + 1)
        return indexed_df.join(self.members, _POSITION, "left").drop(_POSITION)


def assign_dimensions(star: StarSchema, seed: int = DEFAULT_SEED) -> DataFrame:
    """Uniformly sample a customer, product and seller for each sale, ignoring its existing keys."""

    def build_key_population(spec: TableSpec) -> Urn:
        output_col = f"drawn_{spec.key}"
        return Urn(star[spec].select(spec.key).toDF(output_col), output_col)

    assigned_df = star.sales.select("sale_id")
    for spec, population in run_concurrently(
        assigned_df.sparkSession, build_key_population, MEMBER_DIMENSIONS
    ).items():
        assigned_df = population.draw(
            assigned_df, UniformSampler("sale_id", seed), spec.name
        )
    return assigned_df


def with_tiered_discount(df: DataFrame, sampler: UniformSampler) -> DataFrame:
    """Add the discount band for ``customer_segment`` and a ``drawn_discount`` sampled from it."""
    low, high = (F.col(bound).cast("double") for bound in ("band_low", "band_high"))
    banded_df = df.withColumns(discount_band("customer_segment"))
    return banded_df.withColumn(
        "drawn_discount", sampler.real("discount", low, high).cast(FRACTION)
    )


def tiered_discount(
    sales_df: DataFrame, customers_df: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a discount offer for each sale from its customer segment's discount band."""
    joined_df = lookup_join(
        sales_df, customers_df.select("customer_id", "customer_segment"), "customer_id"
    )
    offers_df = with_tiered_discount(joined_df, UniformSampler("sale_id", seed))
    return offers_df.select("sale_id", "band_low", "band_high", "drawn_discount")


def dependent_choice(
    df: DataFrame, choices_df: DataFrame, sampler: UniformSampler
) -> DataFrame:
    """Uniformly sample a parent label for each row, then one of that parent's child labels.

    ``choices_df`` has two columns, parent and child. Duplicate pairs do not affect probabilities.
    """
    parent_col, child_col = choices_df.columns
    pairs = Urn(choices_df.distinct(), parent_col, child_col)
    child_ranges_df = pairs.members.groupBy(parent_col).agg(
        F.min(_POSITION).alias("_first_child"), F.count("*").alias("_children")
    )
    with_range_df = Urn(child_ranges_df.drop(parent_col), "_first_child").draw(
        df, sampler, parent_col
    )
    pair_index = F.col("_first_child") + sampler.below(child_col, F.col("_children"))
    indexed_df = with_range_df.withColumn(_POSITION, pair_index)
    sampled_df = lookup_join(
        indexed_df, pairs.members, _POSITION, spread_by=sampler.key
    )
    return sampled_df.select(*df.columns, parent_col, child_col)


def stand_ins(sales_df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Uniformly sample a synthetic quantity, cost, markup and date for each sale."""
    sampler = UniformSampler("sale_id", seed)
    return sales_df.select(
        "sale_id",
        sampler.integer("quantity", *QUANTITY_RANGE).alias("drawn_quantity"),
        sampler.real("cost", *COST_RANGE).cast(MONEY).alias("drawn_cost"),
        sampler.real("markup", *map(float, MARKUP_RANGE)).alias("drawn_markup"),
        sampler.day("date", *DATE_RANGE).alias("drawn_date"),
    )


def query_weighted_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a revenue-weighted audit sample of 50,000 sales, drawn with replacement."""
    sales_df = read_star_schema(spark, data_dir).sales.select("sale_id", "revenue")
    return weighted_sample(sales_df, "sale_id", to_hundredths("revenue"), size=50_000)


def query_assign_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a random customer, product and seller to each sale."""
    return assign_dimensions(read_star_schema(spark, data_dir))


def query_tiered_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a random discount offer for each sale, within its customer segment's band."""
    star = read_star_schema(spark, data_dir)
    return tiered_discount(star.sales, star.customers)


def query_seeded_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a random campaign category and one of its subcategories to each customer."""
    star = read_star_schema(spark, data_dir)
    choices_df = select_complete_labels(star.products, "category", "subcategory")
    return dependent_choice(
        star.customers.select("customer_id"),
        choices_df.toDF("drawn_category", "drawn_subcategory"),
        UniformSampler("customer_id"),
    )


def query_seeded_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a random quantity, cost, markup and date for each sale."""
    return stand_ins(read_star_schema(spark, data_dir).sales)
