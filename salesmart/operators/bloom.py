"""Pre-filter join inputs with a Bloom filter built from DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart import sizing

# Maximum number of 64-bit words in the filter, which bounds the broadcast size. The low bits of a
# hash select a word, and three 6-bit fields at the probe offsets select bits within that word.
_NUM_WORDS = 1 << 20
_PROBE_SHIFTS = (46, 52, 58)


def apply_bloom_filter(df: DataFrame, build_df: DataFrame, hash_sql: str) -> DataFrame:
    """Keep the rows whose 64-bit hash occurs in ``build_df``, plus possible false positives.

    False positives are rare up to a few million hashes. Far beyond that, every row passes.
    """
    bloom_df, word_index, bit_mask = _build_bloom_filter(build_df, hash_sql)
    return (
        df.withColumn("_word", word_index)
        .join(F.broadcast(bloom_df), "_word")
        .filter(F.col("_bits").bitwiseAND(bit_mask) == bit_mask)
        .select(*df.columns)
    )


def split_by_keys(
    df: DataFrame, existing_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose integer ``key`` may be in ``existing_df`` and all other rows.

    ``df`` is not shuffled, so a selective join only has to shuffle the candidate matches.
    """
    lookup_df = existing_df.select(F.col(key).alias("_known"))
    condition = F.col(key) == F.col("_known")
    if not sizing.fits_broadcast(lookup_df):
        lookup_df, word_index, bit_mask = _build_bloom_filter(
            existing_df, f"xxhash64(bigint({key}))"
        )
        condition = (word_index == F.col("_word")) & (
            F.col("_bits").bitwiseAND(bit_mask) == bit_mask
        )
    lookup_df = F.broadcast(lookup_df)
    return df.join(lookup_df, condition, "left_semi"), df.join(
        lookup_df, condition, "left_anti"
    )


def bloom_anti_join(df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Anti-join on ``key``, shuffling only the rows of ``df`` that may have a match."""
    candidates_df, unmatched_df = split_by_keys(df, existing_df, key)
    if sizing.fits_broadcast(existing_df.select(key)):
        return unmatched_df
    return unmatched_df.unionByName(candidates_df.join(existing_df, key, "left_anti"))


def _build_bloom_filter(
    build_df: DataFrame, hash_sql: str
) -> tuple[DataFrame, Column, Column]:
    """Return the filter (``_word``, ``_bits``) and the word index and bit mask used to probe it."""
    word_index = F.expr(f"{hash_sql} & {_NUM_WORDS - 1}")
    probes = (
        f"shiftleft(1L, int({hash_sql} >> {shift} & 63))" for shift in _PROBE_SHIFTS
    )
    bit_mask = F.expr(" | ".join(probes))
    bloom_df = build_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return bloom_df, word_index, bit_mask
