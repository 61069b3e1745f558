"""Exact substring deduplication using a depth-limited radix sort of suffixes.

A *window* is the first ``length`` bytes of a suffix. Suffixes are sorted only to that depth, most
significant digit first, so the groups remaining at the end are exactly the duplicate windows.

The leading digit, which partitions the sort across the cluster, is the window's *anchor* (its
minimizer): the minimum hash of its n-grams. Equal windows have the same anchor, as do most adjacent
windows, so a run of them is shuffled as a single excerpt. As with any other digit, singleton groups
are pruned. Hashes are used only for partitioning; equality is checked on the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import sizing
from salesmart.llm.arrays import (
    columns,
    is_run_start,
    sizes_to_segment_ids,
    concat_ranges,
    sliding_reduce,
    window_hashes,
)
from salesmart.llm.corpus import (
    select_id_and_text,
    join_by_id,
    deduplicate_by_id,
    read_table,
)
from salesmart.llm.shared_keys import record_dtype, records_with_shared_key
from salesmart.llm.spans import (
    bytes_outside,
    covered_length,
    remove_spans,
    merge_spans,
    with_excerpts,
)
from salesmart.llm.tasks import map_buckets, settle
from salesmart.llm.texts import Texts
from salesmart.operators.joins import lookup_join
from salesmart.sources.files import ManagedFolder
from salesmart.sources.scratch import allocate_scratch_folder

WINDOW_BYTES = 100

_RUN_DTYPE = record_dtype("start", "windows")
_ANCHOR_FRACTION = 0.4
_HASH_BATCH_SIZE = 1 << 15
_DIGIT_BYTES = 4


def find_repeated_spans(
    docs: DataFrame, length: int = WINDOW_BYTES, bucket_windows: int = 100_000
) -> DataFrame:
    """Return ``doc_id`` and the merged ``spans`` of all windows that have an earlier occurrence.

    Earlier means in a document with a smaller id, or at a lower offset in the same document.
    Windows never cross documents, so null, empty and short texts have none. Documents without
    duplicates are omitted. ``doc_id`` must be a unique key. Each task sorts about
    ``bucket_windows`` suffixes at a time; this does not affect the result.
    """
    if length < 1:
        raise ValueError("A window needs at least one byte")
    spark = docs.sparkSession
    with allocate_scratch_folder(spark, "suffixes") as scratch:
        runs = _runs_with_shared_anchor(docs, length, scratch)
        excerpts = settle(_first_occurrences(runs), scratch)
        duplicate_runs = _exclude_first_occurrences(runs, excerpts)

        excerpts = excerpts.withColumn(
            "windows", F.octet_length("excerpt") - (length - 1)
        )
        key_loads = settle(
            excerpts.groupBy("key").agg(F.sum("windows").alias("load")), scratch
        )
        total_windows, max_load = key_loads.agg(
            F.zeroifnull(F.sum("load")), F.max("load")
        ).first()
        if total_windows and max_load > bucket_windows:
            hot_keys = settle(key_loads.filter(F.col("load") > bucket_windows), scratch)
            flagged = lookup_join(excerpts, hot_keys, "key", spread_by="excerpt")
            duplicate_runs = duplicate_runs.union(
                _find_hot_anchor_repeats(flagged.filter("load IS NOT NULL"), length)
            )
            excerpts = flagged.filter("load IS NULL")

        num_buckets = max(
            total_windows // bucket_windows, 4 * sizing.shuffle_partitions(spark)
        )
        duplicate_windows = map_buckets(
            excerpts.select("key", "doc_id", "start", "excerpt"),
            F.pmod(F.xxhash64("key"), F.lit(num_buckets)),
            partial(_find_bucket_repeats, length=length),
            "doc_id long, start int, end int",
        )
        return settle(merge_spans(duplicate_runs.union(duplicate_windows)))


def remove_repeated_bytes(docs: DataFrame, length: int = WINDOW_BYTES) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes per document.

    Null text is treated as empty. Rows with a null id are dropped, duplicate ids keep the greatest
    text, and other columns are ignored. Empty input returns an empty result.
    """
    docs = deduplicate_by_id(select_id_and_text(docs))
    binary_docs = docs.withColumn("text", F.col("text").cast("binary"))
    return join_by_id(binary_docs, find_repeated_spans(docs, length), "left").select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        bytes_outside(F.col("text"), F.col("spans")).alias("kept"),
    )


def remove_repeated_text(docs: DataFrame, length: int = WINDOW_BYTES) -> DataFrame:
    """Remove duplicate substrings from ``text``, preserving all other columns.

    A text may become empty; null text stays null. Ids are handled as in `remove_repeated_bytes`.
    """
    docs = deduplicate_by_id(docs)
    return remove_spans(docs, find_repeated_spans(docs, length))


def find_duplicate_windows(
    data: np.ndarray, starts: np.ndarray, groups: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Radix-sort suffixes by their first ``length`` bytes. The input must be ordered by ``groups``.

    Return the indices of suffixes whose window is duplicated within its group, with equal windows
    adjacent and in input order, and a mask marking the first occurrence of each window.
    """
    padded = np.concatenate([data, np.zeros(_DIGIT_BYTES, np.uint8)])
    digits = np.ndarray(len(data), f">u{_DIGIT_BYTES}", padded, strides=1)
    suffixes, is_first = _drop_singletons(np.arange(len(starts)), is_run_start(groups))
    for depth in range(0, length, _DIGIT_BYTES):
        excess_bits = np.uint64(8 * max(0, depth + _DIGIT_BYTES - length))
        digit = digits[starts[suffixes] + depth].astype(np.uint64) >> excess_bits
        keys = (
            np.cumsum(is_first, dtype=np.uint64) << np.uint64(8 * _DIGIT_BYTES) | digit
        )
        order = np.argsort(keys, kind="stable")
        suffixes, is_first = _drop_singletons(
            suffixes[order], is_run_start(keys[order])
        )
    return suffixes, is_first


def _drop_singletons(
    suffixes: np.ndarray, is_first: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    not_singleton = ~(is_first & np.roll(is_first, -1))
    return suffixes[not_singleton], is_first[not_singleton]


def _runs_with_shared_anchor(
    docs: DataFrame, length: int, output_folder: ManagedFolder
) -> DataFrame:
    """Return the runs that may contain a duplicate, with their bytes as ``excerpt``.

    Runs are materialized so that the shuffle files of the texts can be freed before the excerpts
    are shuffled. They are written grouped by document, so their overlaps compress well.
    """
    runs = records_with_shared_key(
        docs, partial(_anchored_runs, length=length), _RUN_DTYPE
    )
    runs = runs.selectExpr(
        "key", "doc_id", "start", f"start + windows + {length - 1} AS end"
    )
    with allocate_scratch_folder(docs.sparkSession, "runs") as scratch:
        return settle(with_excerpts(runs, docs, scratch), output_folder)


def _anchored_runs(
    doc_ids: np.ndarray, texts: Texts, length: int
) -> Iterator[np.ndarray]:
    """Yield runs of consecutive windows that share the same occurrence of their anchor.

    That occurrence is at a different offset in each window, so no two windows in a run are equal.
    """
    ngram_size = max(1, int(_ANCHOR_FRACTION * length))
    boundaries = np.concatenate([texts.offsets, texts.offsets - length + 1])
    for base in range(0, len(texts.data) - length + 1, _HASH_BATCH_SIZE):
        hashes = window_hashes(
            texts.data[base : base + _HASH_BATCH_SIZE + length - 1], ngram_size
        )
        anchors = sliding_reduce(hashes, length - ngram_size + 1, np.minimum)
        is_first = is_run_start(anchors)
        is_first[1:] |= hashes[: len(anchors) - 1] == anchors[:-1]
        is_first[
            boundaries[(boundaries >= base) & (boundaries < base + len(is_first))]
            - base
        ] = True
        run_starts = np.flatnonzero(is_first)
        text_idx = texts.text_at(base + run_starts)
        runs = np.empty(len(run_starts), _RUN_DTYPE)
        runs["key"], runs["doc_id"] = (
            anchors[run_starts].view(np.int64),
            doc_ids[text_idx],
        )
        runs["start"] = base + run_starts - texts.offsets[text_idx]
        runs["windows"] = np.diff(run_starts, append=len(anchors))
        yield runs[base + run_starts + length <= texts.offsets[text_idx + 1]]


def _first_occurrences(excerpts: DataFrame) -> DataFrame:
    earliest = F.min(F.struct("doc_id", "start")).alias("earliest")
    return (
        excerpts.groupBy("key", "excerpt")
        .agg(earliest)
        .select("key", "excerpt", "earliest.*")
    )


def _exclude_first_occurrences(spans: DataFrame, earliest: DataFrame) -> DataFrame:
    return spans.join(earliest, ["doc_id", "start"], "left_anti").select(
        "doc_id", "start", "end"
    )


def _find_hot_anchor_repeats(excerpts: DataFrame, length: int) -> DataFrame:
    """Find duplicate windows for anchors too large for one task by grouping on the full window."""
    windows = (
        excerpts.withColumn(
            "shift", F.explode(F.sequence(F.lit(0), F.col("windows") - 1))
        )
        .withColumn("excerpt", F.substring("excerpt", F.col("shift") + 1, length))
        .withColumn("start", F.col("start") + F.col("shift"))
        .withColumn("end", F.col("start") + length)
    )
    return _exclude_first_occurrences(windows, _first_occurrences(windows))


def _find_bucket_repeats(bucket: pa.Table, length: int) -> pa.Table:
    """Return the spans of the windows in a bucket that duplicate an earlier window."""
    bucket = bucket.sort_by(
        [(name, "ascending") for name in ("key", "doc_id", "start")]
    )
    keys, doc_ids, starts = columns(bucket, "key", "doc_id", "start")
    excerpts = Texts.of(bucket.column("excerpt"))
    window_counts = excerpts.sizes - (length - 1)
    excerpt_idx = sizes_to_segment_ids(window_counts)
    shift = concat_ranges(0, window_counts)
    offsets = excerpts.offsets[excerpt_idx] + shift
    suffixes, is_first = find_duplicate_windows(
        excerpts.data, offsets, keys[excerpt_idx], length
    )
    duplicates = np.sort(suffixes[~is_first])
    is_span_start = is_run_start(
        excerpt_idx[duplicates], duplicates - np.arange(len(duplicates))
    )
    first_idx = duplicates[is_span_start]
    last_idx = duplicates[np.roll(is_span_start, -1)]
    return pa.table(
        {
            "doc_id": doc_ids[excerpt_idx[first_idx]],
            "start": (starts[excerpt_idx[first_idx]] + shift[first_idx]).astype(
                np.int32
            ),
            "end": (starts[excerpt_idx[last_idx]] + shift[last_idx] + length).astype(
                np.int32
            ),
        }
    )


def query_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing duplicate substrings of 100 bytes or more."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        covered_length(F.col("spans")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
