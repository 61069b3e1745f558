"""Joins for skewed data, where a hot key such as the walk-in customer has most of the rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart import sizing

_SALT = "_salt"
_LEFT_SALT = "_left_salt"
# A key is salted once it exceeds this fraction of an average partition's rows. Many-to-many joins
# use a lower threshold because fan-out lets far fewer input rows overload a task.
_HOT_SHARE, _HOT_SHARE_IN_PAIRS = 0.25, 0.01
_SAMPLED_PER_HOT_KEY = 100
_ID_AND_NUMBER_BYTES = 24


@dataclass(frozen=True)
class Salting:
    """Distributes the rows of each hot key, including null, across ``ways`` salt buckets."""

    is_hot: Column
    ways: int

    @classmethod
    def measure(cls, df: DataFrame, key: str, threshold: float = _HOT_SHARE) -> Salting:
        return cls.measure_all(df, [key], threshold)[key]

    @classmethod
    def measure_all(
        cls, df: DataFrame, keys: Sequence[str], threshold: float = _HOT_SHARE
    ) -> dict[str, Salting]:
        """Detect keys above the ``threshold`` fraction of a partition, in one pass for all columns.

        The sample size and the maximum number of hot keys both scale with the partition count.
        Sampling error affects performance but never correctness.
        """
        if not keys:
            return {}
        num_salts = sizing.shuffle_partitions(df.sparkSession)
        row_count = df.count()
        sample_size = min(row_count, _SAMPLED_PER_HOT_KEY * num_salts / threshold)
        dtypes = dict(df.dtypes)
        # Equal numbers of different widths hash differently, so cast both sides to the same type.
        hash_exprs = [f"xxhash64(try_cast({key} AS {dtypes[key]}))" for key in keys]
        hot_keys = (
            df.selectExpr(f"array({', '.join(hash_exprs)}) AS digests")
            .sample(sample_size / max(row_count, 1), seed=0)
            .selectExpr("posexplode(digests) AS (place, digest)")
            .groupBy("place", "digest")
            .count()
            .filter(F.col("count") > max(1, threshold * sample_size / num_salts))
            .collect()
        )
        saltings = {}
        for index, (key, hash_sql) in enumerate(zip(keys, hash_exprs)):
            hot_hashes = ", ".join(
                f"{row.digest}L" for row in hot_keys if row.place == index
            )
            saltings[key] = cls(
                F.expr(f"{hash_sql} IN ({hot_hashes})" if hot_hashes else "false"),
                num_salts,
            )
        return saltings

    def scatter(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Salt hot keys by hashing ``spread_by``, so task retries partition rows identically."""
        salt = F.pmod(F.hash(spread_by), F.lit(self.ways))
        return df.withColumn(_SALT, F.when(self.is_hot, salt).otherwise(0))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate hot-key rows once per salt value. Other rows appear once, with salt 0."""
        max_salt = F.when(self.is_hot, self.ways - 1).otherwise(0)
        return df.withColumn(_SALT, F.explode(F.sequence(F.lit(0), max_salt)))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    spread_by: str = "sale_id",
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join a lookup table to ``df`` on ``key``, preserving column order.

    The lookup table is broadcast if it is small enough. Otherwise both sides are shuffled and hot
    keys are salted by the ``spread_by`` column. ``profile`` is an optional, cheaper DataFrame to
    sample for hot keys, such as the sales before any other join.
    """
    return lookup_join_all(df, {key: lookup_df}, how, spread_by, profile)


def lookup_join_all(
    df: DataFrame,
    lookups_by_key: Mapping[str, DataFrame],
    how: str = "left",
    spread_by: str = "sale_id",
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join each lookup table as in `lookup_join`, detecting all hot keys in a single pass."""
    shuffle_keys = [
        key
        for key, lookup_df in lookups_by_key.items()
        if not sizing.fits_broadcast(lookup_df)
    ]
    saltings = Salting.measure_all(df if profile is None else profile, shuffle_keys)
    for key, lookup_df in lookups_by_key.items():
        if key in saltings:
            salted_df = saltings[key].replicate(lookup_df)
            if sizing.fits_hash_tables(lookup_df):
                # A shuffle hash join avoids the sort that a sort-merge join requires.
                salted_df = salted_df.hint("shuffle_hash")
            joined_df = (
                saltings[key].scatter(df, spread_by).join(salted_df, [key, _SALT], how)
            )
        else:
            joined_df = df.join(F.broadcast(lookup_df), key, how)
        output_cols = dict.fromkeys([*df.columns, *lookup_df.columns])
        df = joined_df.selectExpr(*(f"`{name}`" for name in output_cols))
    return df


def skew_join(
    left: DataFrame, right: DataFrame, key: str, left_id: str, right_id: str
) -> DataFrame:
    """Inner join two DataFrames whose join key may be skewed on either or both sides.

    Unless one side is small enough for Spark to broadcast, each side is salted by its id column.
    """
    if sizing.fits_broadcast(left) or sizing.fits_broadcast(right):
        return left.join(right, key)
    left_salting = Salting.measure(left, key, _HOT_SHARE_IN_PAIRS)
    right_salting = Salting.measure(right, key, _HOT_SHARE_IN_PAIRS)
    left = left_salting.scatter(left, left_id).withColumnRenamed(_SALT, _LEFT_SALT)
    right = left_salting.replicate(right).withColumnRenamed(_SALT, _LEFT_SALT)
    left = right_salting.replicate(left)
    right = right_salting.scatter(right, right_id)
    return left.join(right, [key, _LEFT_SALT, _SALT]).drop(_LEFT_SALT, _SALT)


def prune_dimension(
    batch_df: DataFrame, dimension_df: DataFrame, key: str
) -> DataFrame:
    """Filter a large dimension to the keys in a small materialized batch before a lookup join."""
    if sizing.fits_broadcast(dimension_df) or not sizing.fits_broadcast(batch_df):
        return dimension_df
    return dimension_df.join(F.broadcast(batch_df.select(key)), key, "left_semi")


@contextmanager
def repeated_lookup(
    pairs: DataFrame, key: str, other_key: str, key_count: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Cache materialized, distinct id pairs that are joined to new values on every iteration.

    Yields a function that left-joins one numeric value per ``key`` onto the pairs. The pairs are
    shuffled only once. If ``key_count`` values can be broadcast, the pairs are partitioned by
    ``other_key``, so grouping by it needs no shuffle and no group can exceed ``key_count`` rows.
    Otherwise they are salted and partitioned by ``key``, and each join shuffles only the values.
    """
    if key_count * _ID_AND_NUMBER_BYTES <= sizing.broadcast_limit(pairs.sparkSession):
        partition_cols, join_keys, prepare_lookup = [other_key], [key], F.broadcast
        partitioned_df = pairs
    else:
        salting = Salting.measure(pairs, key)
        partition_cols, join_keys, prepare_lookup = (
            [key, _SALT],
            [key, _SALT],
            salting.replicate,
        )
        partitioned_df = salting.scatter(pairs, other_key)
    partitioned_df = partitioned_df.repartition(
        sizing.partitions_for(pairs), *partition_cols
    )
    cached_df = partitioned_df.sortWithinPartitions(*partition_cols).persist()
    try:
        cached_df.count()
        yield lambda lookup_df: cached_df.join(
            prepare_lookup(lookup_df), join_keys, "left"
        ).drop(_SALT)
    finally:
        cached_df.unpersist()
