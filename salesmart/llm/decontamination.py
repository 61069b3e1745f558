"""Detect benchmark text in training documents using spaced seeds and only built-in functions.

A document overlaps a benchmark item where a window of words matches in both, up to a few
substitutions. A seed is the hash of the words under a fixed mask, which skips the positions in its
gap. The masks are chosen so that matching windows always share a seed. Documents and items are
joined on their seeds, and the words around each hit are compared position by position.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.corpus import (
    select_id_and_text,
    join_by_id,
    deduplicate_by_id,
    read_table,
    repartition_if_small,
    sanitize_text,
    exclude_ids,
)
from salesmart.llm.spans import covered_length, merge_spans
from salesmart.llm.tasks import settle
from salesmart.operators.bloom import apply_bloom_filter
from salesmart.operators.joins import skew_join
from salesmart.sources.scratch import allocate_scratch_folder

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class OverlapConfig:
    """Match criteria: ``words`` consecutive words with at most ``substitutions`` mismatches.

    Shorter items must match exactly and in full. Items with fewer than ``fewest_words`` words could
    match by chance and are skipped.
    """

    words: int = 13
    substitutions: int = 2
    fewest_words: int = 8

    def __post_init__(self) -> None:
        if (
            self.substitutions < 0
            or not 0 < self.seed_words <= self.fewest_words <= self.words
        ):
            raise ValueError(
                "The window and the shortest item must have room for a seed"
            )

    @property
    def seed_words(self) -> int:
        return 2 * (self.words // (self.substitutions + 2))

    @property
    def lead(self) -> int:
        """Maximum number of words by which a window can start before its seed."""
        return self.words - self.seed_words

    @property
    def masks(self) -> list[list[int]]:
        """Word offsets for each mask: two blocks of words separated by up to s blocks.

        A window contains s + 2 blocks, so s substitutions always leave two blocks unchanged.
        """
        block_size = self.seed_words // 2
        return [
            [*range(block_size), *range((gap + 1) * block_size, (gap + 2) * block_size)]
            for gap in range(self.substitutions + 1)
        ]


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return every overlapping window: ``doc_id``, ``item_id`` and word offsets ``start``, ``end``.

    ``benchmark`` has ``item_id`` and ``text``. Words are lowercased runs of letters and digits,
    indexed from 0. Documents are read once and never shuffled: only the context of seeds that pass
    a fixed-size Bloom filter reaches the join, regardless of the benchmark's size.
    """
    items = benchmark.select("item_id", _word_hashes()).withColumn(
        "size", F.size("words")
    )
    with allocate_scratch_folder(docs.sparkSession, "decontamination") as scratch:
        item_seeds = _generate_seeds(
            items.distinct().filter(F.col("size") >= config.fewest_words), config
        )
        item_seeds = item_seeds.select(
            "seed", "item_id", "size", _context_words(config).alias("theirs")
        )
        item_seeds = settle(item_seeds, scratch)
        doc_seeds = _generate_seeds(
            repartition_if_small(select_id_and_text(docs)).select(
                "doc_id", _word_hashes()
            ),
            config,
        )
        doc_seeds = apply_bloom_filter(doc_seeds, item_seeds, "seed")
        doc_seeds = doc_seeds.select(
            "seed", "doc_id", "place", _context_words(config).alias("ours")
        )
        hits = skew_join(
            settle(doc_seeds, scratch), item_seeds, "seed", "doc_id", "item_id"
        )
        return settle(_verify_windows(hits, config).distinct())


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return a ``contaminated`` flag and overlap counts ``n_items`` and ``n_words`` per ``doc_id``.

    Null or empty text on either side never matches, and items with a null ID still count. Rows with
    a null ``doc_id`` are dropped, duplicate IDs are deduplicated by keeping the maximum text, and
    other columns are ignored. An empty benchmark leaves all documents clean.
    """
    docs = deduplicate_by_id(select_id_and_text(docs))
    windows = find_benchmark_overlaps(docs, benchmark, config)
    item_counts = windows.groupBy("doc_id").agg(
        F.count_distinct(F.struct("item_id")).alias("n_items")
    )
    contaminated = settle(item_counts.join(merge_spans(windows), "doc_id"))
    return join_by_id(docs.select("doc_id"), contaminated, "left").select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        covered_length(F.col("spans")).alias("n_words"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the documents not flagged by `detect_contamination`, with all their columns."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(docs, find_benchmark_overlaps(docs, benchmark, config))


def _word_hashes() -> Column:
    words = F.regexp_extract_all(F.lower(sanitize_text()), F.lit(_WORD_PATTERN), 0)
    return F.transform(words, lambda word: F.xxhash64(word)).alias("words")


def _word_at(shift: int) -> Column:
    """Return the word at offset ``shift`` from ``place``, or null if out of bounds."""
    return F.get("words", F.col("place") + shift)


def _context_words(config: OverlapConfig) -> Column:
    return F.array(*map(_word_at, range(-config.lead, config.words)))


def _generate_seeds(texts: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return one row per word position (``place``) and mask that fits at that position."""
    last_position = F.greatest(F.size("words") - config.seed_words, F.lit(0))
    seeds = (
        F.when(
            _word_at(mask[-1]).isNotNull(),
            F.xxhash64(F.lit(mask_idx), *map(_word_at, mask)),
        )
        for mask_idx, mask in enumerate(config.masks)
    )
    return (
        texts.withColumn("place", F.explode(F.sequence(F.lit(0), last_position)))
        .withColumn("seed", F.explode(F.array(*seeds)))
        .filter(F.col("seed").isNotNull())
    )


def _verify_windows(hits: DataFrame, config: OverlapConfig) -> DataFrame:
    """Check each window around a hit for mismatches, rejecting any that extend past either text."""
    window_size = F.least("size", F.lit(config.words))
    max_mismatches = F.when(
        F.col("size") >= config.words, config.substitutions
    ).otherwise(0)
    costs = F.zip_with(
        "ours",
        "theirs",
        lambda doc_word, item_word: F.coalesce(
            (doc_word != item_word).cast("int"), window_size
        ),
    )
    mismatches = F.aggregate(
        F.slice("costs", F.col("shift") + 1, window_size),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    start = F.col("place") - config.lead + F.col("shift")
    return (
        hits.select("doc_id", "item_id", "place", "size", costs.alias("costs"))
        .withColumn("shift", F.explode(F.sequence(F.lit(0), F.lit(config.lead))))
        .filter(mismatches <= max_mismatches)
        .select(
            "doc_id",
            "item_id",
            start.alias("start"),
            (start + window_size).alias("end"),
        )
    )


def query_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which documents contain benchmark text, and how much."""
    docs = read_table(spark, data_dir, "documents")
    return detect_contamination(docs, read_table(spark, data_dir, "benchmark"))
