"""SimHash near-duplicate detection, blocking on the bit counts of fingerprint segments.

Flipping a bit changes one segment's count by one, so the Manhattan distance between two count
vectors is a lower bound on the Hamming distance. Vectors within distance d also differ along at
most d axes. The axes are therefore split into groups, with one grid for each combination of all but
d groups, so any two vectors within distance d share a cell in some grid. Within a cell, candidate
pairs are selected by the lower bound and verified by exact Hamming distance. There are no false
negatives.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from salesmart.llm.corpus import (
    select_id_and_text,
    map_texts,
    deduplicate_by_id,
    read_table,
    exclude_ids,
)
from salesmart.llm.tasks import map_batches, settle
from salesmart.llm.texts import Texts
from salesmart.operators.graph import connected_components
from salesmart.operators.joins import lookup_join
from salesmart.sources.files import ManagedFolder
from salesmart.sources.scratch import allocate_scratch_folder

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_BITS = 64
_SEED = 42
_COUNT_BATCH_SIZE = (1 << 16) - 1
_TARGET_CELL_SIZE = 256
_MAX_GRIDS = 128


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash: the bits set in over half the XXH64 shingle hashes, duplicates included.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one
    shingle forms a single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shifts = range(min(shingle_words, len(words)))
    shingles = zip(*(itertools.islice(words, shift, None) for shift in shifts))
    digests = map(xxh64_intdigest, map(b" ".join, shingles), itertools.repeat(_SEED))
    hashes = np.fromiter(digests, "<u8")
    votes = np.zeros(_BITS, np.int64)
    for offset in range(0, len(hashes), _COUNT_BATCH_SIZE):
        bits = np.unpackbits(hashes[offset : offset + _COUNT_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * votes > len(hashes)).tobytes(), "little", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the signed ``fingerprint`` and ``component_id`` for each document.

    Documents are connected if their Hamming distance is at most ``max_distance``, and each
    component is labelled with its smallest id. Null and blank texts have fingerprint 0 and are
    matched like any other. Rows with a null id are dropped, duplicate ids keep the greatest text,
    and other columns are ignored. Empty input returns an empty result.
    """
    docs = deduplicate_by_id(select_id_and_text(docs))
    return fingerprint_components(
        _materialize_fingerprints(docs, shingle_words), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each of the `near_duplicate_groups`, with all columns."""
    docs = deduplicate_by_id(docs)
    groups = fingerprint_components(
        _materialize_fingerprints(docs, shingle_words), max_distance
    )
    return exclude_ids(docs, groups.filter("doc_id <> component_id"))


def _materialize_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def compute_fingerprints(texts: Texts) -> dict[str, np.ndarray]:
        return {
            "fingerprint": np.array(
                [fingerprint(text, shingle_words) for text in texts]
            )
        }

    return settle(map_texts(docs, compute_fingerprints, "fingerprint long"))


def fingerprint_components(
    fingerprints: DataFrame,
    max_distance: int,
    segment_bits: int = 2,
    tile_points: int = 512,
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``.

    Identical fingerprints are collapsed into one point. ``tile_points`` is the chunk size used to
    split oversized cells. It and ``segment_bits`` affect performance but not the result.
    """
    if (_BITS // 2) % segment_bits or not 0 <= max_distance < _BITS // segment_bits:
        raise ValueError(
            "Segments must divide 64 bits evenly and outnumber the distance"
        )
    with allocate_scratch_folder(fingerprints.sparkSession, "simhash") as scratch:
        points = settle(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("member")),
            scratch,
        )
        grids = grid_masks(points.count(), max_distance, segment_bits)
        tiles = _build_tiles(points, grids, segment_bits, tile_points, scratch)
        find_edges = partial(_find_edges, max_distance=max_distance)
        edges = map_batches(tiles, find_edges, "high long, low long")
        components = points.join(connected_components(edges), "member", "left").select(
            "fingerprint", F.coalesce("root", "member").alias("component_id")
        )
        return lookup_join(
            fingerprints, settle(components), "fingerprint", spread_by="doc_id"
        )


def segment_counts(bits: Column, segment_bits: int) -> Column:
    """Replace each segment with the unary encoding of its bit count.

    In this encoding, the Manhattan distance between two count vectors is the popcount of their XOR.
    """

    def encode_unary(shift: int) -> Column:
        count = F.bit_count(
            F.shiftrightunsigned(bits, shift).bitwiseAND((1 << segment_bits) - 1)
        )
        return F.shiftleft(
            F.call_function("shiftleft", F.lit(1).cast("long"), count) - 1, shift
        )

    segments = map(encode_unary, range(0, _BITS, segment_bits))
    return reduce(lambda left, right: left.bitwiseOR(right), segments)


def grid_masks(num_points: int, max_distance: int, segment_bits: int) -> np.ndarray:
    """Return a bit mask of the axes of each grid. Larger inputs use more and finer grids."""
    num_axes = _BITS // segment_bits
    collision_prob = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits
    num_groups = max_distance + 1
    while (
        num_groups < num_axes
        and num_points * collision_prob ** (num_axes * (1 - max_distance / num_groups))
        > _TARGET_CELL_SIZE
        and math.comb(num_groups + 1, max_distance) <= _MAX_GRIDS
    ):
        num_groups += 1
    segment_masks = [
        ((1 << segment_bits) - 1) << (axis * segment_bits) for axis in range(num_axes)
    ]
    group_masks = [sum(segment_masks[group::num_groups]) for group in range(num_groups)]
    grids = map(sum, itertools.combinations(group_masks, num_groups - max_distance))
    return np.fromiter(grids, np.uint64).view(np.int64)


def _build_tiles(
    points: DataFrame,
    grids: np.ndarray,
    segment_bits: int,
    tile_points: int,
    scratch: ManagedFolder,
) -> DataFrame:
    """Group points by cell. Oversized cells are split into chunks, with one row per chunk pair."""
    cell_points = (
        points.withColumn("counts", segment_counts(F.col("fingerprint"), segment_bits))
        .withColumn("grid", F.explode(F.lit(grids)))
        .withColumn(
            "cell", F.xxhash64("grid", F.col("counts").bitwiseAND(F.col("grid")))
        )
    )
    splits = cell_points.groupBy("cell").agg(
        F.ceil(F.count("*") / tile_points).alias("parts")
    )
    cell_points = lookup_join(
        cell_points,
        settle(splits.filter("parts > 2"), scratch),
        "cell",
        spread_by="member",
    )
    num_parts = F.coalesce("parts", F.lit(1))
    return (
        cell_points.withColumn("own", F.pmod(F.xxhash64("member"), num_parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_parts - 1)))
        .filter("parts IS NULL OR own <> other")
        .withColumns(
            {"first": F.least("own", "other"), "second": F.greatest("own", "other")}
        )
        .repartition("cell", "first", "second")
        .groupBy("cell", "first", "second")
        .agg(
            F.collect_list(F.struct("member", "counts", "fingerprint")).alias("points")
        )
        .filter(F.size("points") > 1)
        .select("points")
    )


def _find_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield at most one edge per point in each tile, to the smallest id reachable in that tile."""
    for batch in batches:
        tiles = batch.column("points")
        members, counts, fingerprints = (
            field.to_numpy() for field in tiles.values.flatten()
        )
        roots = members.copy()
        for start, end in itertools.pairwise(tiles.offsets.to_numpy()):
            tile = slice(start, end)
            manhattan = np.bitwise_count(
                (counts[tile] ^ counts[tile, None]).view(np.uint64)
            )
            left, right = np.nonzero(manhattan <= max_distance)
            diff_bits = (fingerprints[tile][left] ^ fingerprints[tile][right]).view(
                np.uint64
            )
            is_edge = (np.bitwise_count(diff_bits) <= max_distance) & (left != right)
            if is_edge.any():
                roots[tile] = _min_reachable(
                    members[tile], left[is_edge], right[is_edge]
                )
        yield pa.record_batch(
            {"high": members[roots < members], "low": roots[roots < members]}
        )


def _min_reachable(
    members: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    min_ids = members.copy()
    while (min_ids[left] != min_ids[right]).any():
        np.minimum.at(min_ids, left, min_ids[right])
    return min_ids


def query_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )
