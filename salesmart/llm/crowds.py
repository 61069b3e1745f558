"""Sharded search for the sources of copied passages in large groups of similar texts.

Text regions are partitioned into *shards*, with related regions co-located. Each shard counts its
shingles and extracts *pieces*: spans with enough shared shingles to reach the similarity threshold.
A piece with copied text not yet covered by a passage is a *query piece*. It is sent to the shards
that contain one of its *routing shingles*, a small set of which every source has at least one, and
is compared with all earlier pieces there in bulk. Only pairs that pass an upper bound on their
similarity are materialized as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import sizing
from salesmart.llm.arrays import (
    columns,
    sizes_to_offsets,
    is_run_start,
    sizes_to_segment_ids,
    concat_ranges,
    mix64,
    sliding_reduce,
    window_hashes,
)
from salesmart.llm.corpus import join_by_id
from salesmart.llm.spans import with_excerpts
from salesmart.llm.tasks import arrow_schema, map_bucket_pairs, map_buckets, settle
from salesmart.llm.texts import Texts
from salesmart.llm.words import Words
from salesmart.operators.bloom import apply_bloom_filter
from salesmart.operators.joins import lookup_join
from salesmart.sources.files import ManagedFolder
from salesmart.sources.scratch import allocate_scratch_folder

if TYPE_CHECKING:
    from salesmart.llm.passages import SimilarityConfig

# Well above the rounding error of a score, so that matches exactly at the threshold are not pruned.
TOLERANCE = 1e-3

_SPAN_SCHEMA = "doc_id long, start int, end int"
_SPAN_COLUMNS = arrow_schema(_SPAN_SCHEMA).names
# ``offered`` marks a candidate source: a piece with no earlier equivalent in its shard. ``wanted``
# (byte offsets of target shingles), ``probes`` and ``guides`` (routing shingles) are populated only
# for query pieces.
_PIECE_SCHEMA = (
    f"{_SPAN_SCHEMA}, shard long, excerpt binary, offered boolean,"
    " wanted array<int>, probes array<long>, guides array<long>"
)
_PAIR_SCHEMA = (
    f"{_SPAN_SCHEMA}, source_id long, source_start int, source_end int,"
    " wanted array<int>, wanted_ends array<int>"
)
# Per-shard shingle stats: ``earliest`` document, ``count``, and a hash of its regions (``holders``).
_SHARD_COUNT_DTYPE = np.dtype(
    [(name, "<i8") for name in ("key", "earliest", "count", "holders")]
)
# Global stats add the number of ``shards`` containing the shingle and a hash of them (``route``).
_GLOBAL_COUNT_DTYPE = np.dtype(
    [*_SHARD_COUNT_DTYPE.descr, ("shards", "<i8"), ("route", "<i8")]
)
_PACK_SCHEMA = "shard long, slice long, pack binary"
_ROUTE_SCHEMA = "key long, shards array<long>"
# Text size of an average shard, and of one side of a tile (a single family, or the query pieces).
_SHARD_BYTES, _TILE_BYTES = 1 << 20, 512 << 10
# A shingle is rare within a piece if one of the piece's query shingles is this many times as frequent.
_RARITY_FACTOR = 4
# Routing shingles are selected together if their shard counts are within this factor.
_SIMILAR_COUNT_RATIO = 1.25
# Computing the bound for one pair costs about as much as reading this many inverted index entries.
_LINKS_PER_PAIR = 50
_CELLS_AT_ONCE = 60_000
# Finding runs takes one pass per occurrence of a shingle in a piece, so it is skipped above this limit.
_FEW_REPEATS = 6


@dataclass(frozen=True)
class ShardedPieceIndex:
    """Materialized ``pieces``, and ``visits`` with one row per query piece and target ``shard``."""

    pieces: DataFrame
    visits: DataFrame
    likeness: SimilarityConfig

    @classmethod
    def of(
        cls,
        regions: DataFrame,
        docs: DataFrame,
        covered_spans: DataFrame,
        likeness: SimilarityConfig,
        within: ManagedFolder,
    ) -> ShardedPieceIndex:
        """Build the index from materialized regions with a ``family`` column.

        Text inside the merged ``covered_spans`` is not queried.
        """
        spark = docs.sparkSession
        total_bytes = regions.agg(F.expr("zeroifnull(sum(end - start))")).first()[0]
        num_shards = max(total_bytes // _SHARD_BYTES, sizing.shuffle_partitions(spark))
        with allocate_scratch_folder(spark, "shards") as scratch:
            texts = apply_bloom_filter(docs, regions, "xxhash64(doc_id)")
            sharded = join_by_id(
                _assign_shards(regions, num_shards, scratch), covered_spans, "left"
            )
            overlapping = F.expr(
                "filter(spans, span -> span.start < end AND start < span.end)"
            )
            sharded = sharded.select(*_SPAN_COLUMNS, "shard", overlapping.alias("held"))
            excerpts = settle(with_excerpts(sharded, texts, scratch), scratch)
            count_fn = partial(
                _count_shard_shingles,
                slices=num_shards,
                shingle_words=likeness.shingle_words,
            )
            packs = map_buckets(
                excerpts.drop("held"), F.col("shard"), count_fn, _PACK_SCHEMA
            )
            totals = settle(
                map_buckets(
                    packs, F.col("slice"), _aggregate_global_counts, _PACK_SCHEMA
                ),
                scratch,
            )
            split_fn = partial(_split_into_pieces, likeness=likeness)
            pieces = map_bucket_pairs(
                _with_bucket(excerpts, "shard"),
                _with_bucket(totals, "shard"),
                split_fn,
                _PIECE_SCHEMA,
            )
            pieces = settle(pieces, within)
            return cls(
                pieces,
                settle(
                    _route_pieces_to_shards(pieces, totals, num_shards, scratch), within
                ),
                likeness,
            )

    def wanted(self) -> DataFrame:
        """Return the query pieces, with the offsets of shingles outside all passages as ``wanted``."""
        return self.pieces.filter("size(wanted) > 0").select(*_SPAN_COLUMNS, "wanted")

    def possible_sources(
        self, targets: DataFrame, every: bool, within: ManagedFolder
    ) -> DataFrame:
        """Pair pieces with earlier pieces that may be similar around a target shingle.

        Return all candidates for each shingle if ``every`` is set, otherwise the earliest per shard.
        """
        routes = self.visits.join(targets, _SPAN_COLUMNS, "left_semi")
        tile_counts = routes.groupBy("shard").agg(
            F.ceil(F.expr("sum(end - start)") / _TILE_BYTES).alias("height")
        )
        tile_counts = settle(tile_counts, within)
        tile_id = F.xxhash64("shard", "row")
        tiles = (
            lookup_join(
                routes, tile_counts, "shard", "inner", "doc_id", profile=self.visits
            )
            .withColumn("row", F.pmod(F.xxhash64(*_SPAN_COLUMNS), "height"))
            .groupBy(*_SPAN_COLUMNS)
            .agg(F.collect_list(tile_id).alias("tiles"))
        )
        queries = self.pieces.filter("size(probes) > 0").select(
            *_SPAN_COLUMNS, "excerpt", "probes"
        )
        queries = queries.join(targets, _SPAN_COLUMNS).join(tiles, _SPAN_COLUMNS)
        queries = queries.withColumn("bucket", F.explode("tiles")).drop("tiles")
        candidates = (
            lookup_join(
                self.pieces.filter("offered"), tile_counts, "shard", "inner", "doc_id"
            )
            .withColumn("row", F.expr("explode(sequence(0L, height - 1))"))
            .select(*_SPAN_COLUMNS, "excerpt", tile_id.alias("bucket"))
        )
        # Both sides derive from the same table, so the cogroup needs fresh columns to disambiguate.
        candidates = candidates.toDF(*candidates.columns)
        pair_fn = partial(_find_candidate_pairs, every=every, likeness=self.likeness)
        return settle(
            map_bucket_pairs(queries, candidates, pair_fn, _PAIR_SCHEMA), within
        )


def _with_bucket(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn("bucket", F.col(column))


def _assign_shards(
    regions: DataFrame, num_shards: int, scratch: ManagedFolder
) -> DataFrame:
    """Assign each region a ``shard``, salting large families in proportion to their text size."""
    salt_counts = regions.groupBy("family").agg(
        F.ceil(F.expr("sum(end - start)") / _TILE_BYTES).alias("width")
    )
    joined = lookup_join(
        regions,
        settle(salt_counts.filter("width > 1"), scratch),
        "family",
        spread_by="doc_id",
    )
    salted_key = F.xxhash64("family", F.pmod(F.xxhash64(*_SPAN_COLUMNS), "width"))
    return joined.select(
        *_SPAN_COLUMNS, F.pmod(salted_key, F.lit(num_shards)).alias("shard")
    )


class _Shingles:
    """Flattened shingles of a batch of excerpts: each one's ``row``, ID (``kind``) and byte range."""

    def __init__(self, excerpts: pa.Table, shingle_words: int):
        texts = Texts.of(excerpts["excerpt"])
        words = Words.of(texts)
        hashes = window_hashes(words.hashes(), shingle_words)
        first_word = np.flatnonzero(
            words.text[: len(hashes)] == words.text[shingle_words - 1 :]
        )
        encoded = pa.array(hashes[first_word].view(np.int64)).dictionary_encode()
        self.keys = encoded.dictionary
        self.kind = encoded.indices.to_numpy().astype(np.intp)
        self.doc_ids, excerpt_starts = columns(excerpts, "doc_id", "start")
        self.row = words.text[first_word]
        self.offsets = np.searchsorted(self.row, np.arange(len(texts) + 1))
        shift = (excerpt_starts - texts.offsets[:-1])[self.row]
        self.start = words.starts[first_word] + shift
        self.end = words.ends[first_word + shingle_words - 1] + shift

    def tallies(self, dtype: np.dtype) -> np.ndarray:
        """Return one count record per distinct shingle."""
        occurrences = np.ones(len(self.kind), _SHARD_COUNT_DTYPE)
        occurrences["earliest"] = self.doc_ids[self.row]
        region_starts = self.start[self.offsets[self.row]].view(np.uint64)
        region_ids = mix64(self.doc_ids.view(np.uint64))[self.row] + region_starts
        occurrences["holders"] = mix64(~region_ids).view(np.int64)
        return _sum_counts(occurrences, self.kind, self.keys.to_numpy(), dtype)


def _sum_counts(
    counts: np.ndarray, kind: np.ndarray, keys: np.ndarray, dtype: np.dtype
) -> np.ndarray:
    sums = np.zeros(len(keys), dtype)
    sums["key"], sums["earliest"] = keys, np.iinfo(np.int64).max
    for name, ufunc in (
        ("earliest", np.minimum),
        ("count", np.add),
        ("holders", np.add),
    ):
        ufunc.at(sums[name], kind, counts[name])
    return sums


def _pack_counts(
    counts: np.ndarray, shard: np.ndarray | int, slice_id: np.ndarray | int
) -> pa.Table:
    """Serialize count records into one row per shard and slice of the key space."""
    shard, slice_id = np.broadcast_arrays(shard, slice_id)
    order = np.argsort(shard + slice_id, kind="stable")
    starts = np.flatnonzero(is_run_start((shard + slice_id)[order]))
    packs = [pack.tobytes() for pack in np.split(counts.take(order), starts)[1:]]
    return pa.table(
        [shard[order[starts]], slice_id[order[starts]], packs],
        arrow_schema(_PACK_SCHEMA),
    )


def _unpack_counts(packs: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the deserialized count records and the shard of each."""
    payload = Texts.of(packs["pack"])
    shards = np.repeat(*columns(packs, "shard"), payload.sizes // dtype.itemsize)
    return payload.data.view(dtype), shards


def _count_shard_shingles(shard: pa.Table, slices: int, shingle_words: int) -> pa.Table:
    counts = _Shingles(shard, shingle_words).tallies(_SHARD_COUNT_DTYPE)
    return _pack_counts(counts, shard["shard"][0].as_py(), counts["key"] % slices)


def _aggregate_global_counts(packs: pa.Table) -> pa.Table:
    """Return, for each shard, the global counts of its keys that also occur in other shards."""
    counts, shard = _unpack_counts(packs, _SHARD_COUNT_DTYPE)
    keys, shingle_ids, shard_counts = np.unique(
        counts["key"], return_inverse=True, return_counts=True
    )
    is_cross_shard = shard_counts[shingle_ids] > 1
    totals = _sum_counts(counts, shingle_ids, keys, _GLOBAL_COUNT_DTYPE)
    totals["shards"] = shard_counts
    np.add.at(
        totals["route"], shingle_ids, mix64(~shard.view(np.uint64)).view(np.int64)
    )
    return _pack_counts(
        totals.take(shingle_ids[is_cross_shard]),
        shard[is_cross_shard],
        packs["slice"][0].as_py(),
    )


def _split_into_pieces(
    regions: pa.Table, packs: pa.Table, likeness: SimilarityConfig
) -> pa.Table:
    """Split a shard's regions into pieces and select their target, probe and routing shingles.

    Unshared shingles occur nowhere else, so pieces with the same pattern of shared shingles are
    equivalent as sources.
    """
    regions = _sort_spans(regions)
    shingles, (totals, _) = _Shingles(regions, likeness.shingle_words), _unpack_counts(
        packs, _GLOBAL_COUNT_DTYPE
    )
    counts = shingles.tallies(_GLOBAL_COUNT_DTYPE)
    counts["shards"] = 1
    counts[pc.index_in(pa.array(totals["key"]), shingles.keys).to_numpy()] = totals
    positions, is_piece_start = _find_shared_spans(
        shingles.row, (counts["count"] > 1)[shingles.kind], likeness
    )
    if len(positions) == 0:
        return arrow_schema(_PIECE_SCHEMA).empty_table()
    counts, piece_starts = counts.take(shingles.kind[positions]), np.flatnonzero(
        is_piece_start
    )
    piece_ids = np.cumsum(is_piece_start) - 1
    first = positions[piece_starts]
    last = np.maximum.reduceat(positions, piece_starts)
    pattern_hashes = mix64(
        (counts["key"] + (positions - first[piece_ids])).view(np.uint64)
    )
    is_candidate = np.zeros(len(piece_starts), bool)
    is_candidate[
        np.unique(np.add.reduceat(pattern_hashes, piece_starts), return_index=True)[1]
    ] = True

    is_uncovered = ~_is_within_spans(shingles, regions["held"])
    in_dense_span = _DenseSpanFilter(
        positions, shingles.kind[positions], is_piece_start, is_uncovered, likeness
    )
    seen_earlier = counts["earliest"] < shingles.doc_ids[shingles.row[positions]]
    seen_earlier &= np.logical_or.reduceat(
        seen_earlier & is_uncovered[positions], piece_starts
    )[piece_ids]
    is_copied = in_dense_span(seen_earlier)
    is_query_shingle = is_copied & is_uncovered[positions]
    is_query_piece = np.logical_or.reduceat(is_query_shingle, piece_starts)
    probe_idx = _select_probe_shingles(
        counts, is_query_shingle, is_piece_start, in_dense_span
    )
    routing_idx = _select_routing_shingles(
        counts, is_copied & is_query_piece[piece_ids], is_piece_start, in_dense_span
    )
    targets = concat_ranges(first, (last - first + 1) * is_query_piece)
    targets = targets[is_uncovered[targets]]

    row = shingles.row[first]
    start = shingles.start[first]
    end = shingles.end[last]
    region_starts, shards, texts = (
        column[row] for column in columns(regions, "start", "shard", "excerpt")
    )
    excerpts = [
        text[lo:hi]
        for text, lo, hi in zip(texts, start - region_starts, end - region_starts)
    ]
    targets = np.split(shingles.start[targets], np.searchsorted(targets, first[1:]))
    keys = (
        np.split(counts["key"][idx], idx.searchsorted(piece_starts[1:]))
        for idx in (probe_idx, routing_idx)
    )
    pieces = [
        shingles.doc_ids[row],
        start,
        end,
        shards,
        excerpts,
        is_candidate,
        targets,
        *keys,
    ]
    return pa.table(pieces, arrow_schema(_PIECE_SCHEMA)).filter(
        is_candidate | is_query_piece
    )


def _sort_spans(spans: pa.Table) -> pa.Table:
    return spans.sort_by([("doc_id", "ascending"), ("start", "ascending")])


def _is_within_spans(shingles: _Shingles, spans: pa.ChunkedArray) -> np.ndarray:
    """Return whether each shingle lies within one of the merged ``spans`` of its row."""
    spans = spans.combine_chunks()
    row_prefixes = spans.value_parent_indices().to_numpy().astype(np.int64) << 32
    starts, ends = (
        row_prefixes | bound.to_numpy() for bound in spans.flatten().flatten()
    )
    span_idx = np.searchsorted(starts, shingles.row << 32 | shingles.start, "right")
    return np.append(-1, ends)[span_idx] >= shingles.row << 32 | shingles.end


def _find_shared_spans(
    region_ids: np.ndarray, is_shared: np.ndarray, likeness: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the shared shingles in all pieces, and a mask of piece starts.

    A span's similarity to any other is bounded by the fraction of its shingles that are not unique.
    """
    positions = np.flatnonzero(is_shared)
    region_starts = np.flatnonzero(is_run_start(region_ids[positions]))
    # Pad the gaps between regions so that no span across two of them can reach the threshold.
    gaps = np.diff(positions, prepend=0)
    gaps[region_starts] = (
        2
        * np.diff(region_starts, append=len(positions)).max(initial=0)
        / likeness.similarity
        + 2
    )
    padded_positions = np.cumsum(gaps)
    rank = np.arange(len(positions))
    score = rank - likeness.similarity * padded_positions
    suffix_max = np.maximum.accumulate(score[::-1])[::-1] + 1 - likeness.similarity
    span_ends = np.searchsorted(-suffix_max, TOLERANCE - score, "right") - 1
    long_enough = (
        padded_positions[span_ends] - padded_positions + 1 >= likeness.shingles
    )
    max_end = np.maximum.accumulate(np.where(long_enough, span_ends, -1))
    in_piece = max_end >= rank
    return positions[in_piece], (np.append(-1, max_end)[:-1] < rank)[in_piece]


class _DenseSpanFilter:
    """Select marked shingles in spans where they alone could reach the similarity threshold.

    A span qualifies only if it contains a target position, whether or not that shingle is shared.
    """

    def __init__(
        self,
        positions: np.ndarray,
        kind: np.ndarray,
        opens: np.ndarray,
        is_target: np.ndarray,
        likeness: SimilarityConfig,
    ):
        self._place = positions
        self._opens = opens
        self._wanted = is_target
        self._likeness = likeness
        self._piece_ends = np.append(np.flatnonzero(opens), len(kind))[np.cumsum(opens)]
        self._previous = _previous(kind)

    def __call__(self, mask: np.ndarray) -> np.ndarray:
        positions = self._place
        in_span = np.zeros(len(mask), bool)
        # Positions between shared shingles hold shingles that occur only once.
        unique_before = positions - np.arange(len(positions))
        # Extending a span back to the start of its first marked run never lowers its similarity.
        run_starts = np.flatnonzero(
            mask & (self._opens | is_run_start(mask, unique_before))
        )
        marked_idx = np.flatnonzero(mask)
        limits = marked_idx[marked_idx.searchsorted(self._piece_ends[run_starts]) - 1]
        fits_min_length = (
            positions[limits] - positions[run_starts] + 1 >= self._likeness.shingles
        )
        for first, limit in zip(
            run_starts[fits_min_length].tolist(), limits[fits_min_length].tolist()
        ):
            if in_span[limit]:
                continue
            window = slice(first, limit + 1)
            is_new = self._previous[window] < first
            num_distinct = (
                is_new.cumsum() + unique_before[window] - unique_before[first]
            )
            meets_threshold = (
                is_new & mask[window]
            ).cumsum() / num_distinct >= self._likeness.similarity
            last = limit - (mask[window] & meets_threshold)[::-1].argmax()
            long_enough = (
                positions[last] - positions[first] + 1 >= self._likeness.shingles
            )
            if (
                long_enough
                and self._wanted[positions[first] : positions[last] + 1].any()
            ):
                in_span[first : last + 1] = True
        return in_span & mask


def _argsort_by_shingle_id(kind: np.ndarray) -> np.ndarray:
    """Return the positions sorted by shingle ID, with ties in their original order."""
    return np.sort(kind << 32 | np.arange(len(kind))) & 0xFFFFFFFF


def _previous(kind: np.ndarray) -> np.ndarray:
    """Return the position of each shingle's previous occurrence, or -1 if there is none."""
    order = _argsort_by_shingle_id(kind)
    previous = np.empty(len(kind), np.intp)
    previous[order] = np.where(is_run_start(kind[order]), -1, np.roll(order, 1))
    return previous


def _select_probe_shingles(
    counts: np.ndarray,
    is_query_shingle: np.ndarray,
    opens: np.ndarray,
    in_dense_span: _DenseSpanFilter,
) -> np.ndarray:
    """Select the shingles that retrieve all sources of each query piece with the fewest candidates.

    Every source contains a query shingle. It also contains an *informative* shingle: one that is
    rare, or lies among enough common shingles to form a passage. Either set therefore finds it, so
    the cheaper one is used. Keys that occur in the same regions are deduplicated.
    """
    frequency = counts["count"]
    region_hashes = counts["holders"]
    piece_starts = np.flatnonzero(opens)
    piece_ids = np.cumsum(opens) - 1
    max_query_frequency = np.maximum.reduceat(
        frequency * is_query_shingle, piece_starts
    )[piece_ids]
    is_common = (_RARITY_FACTOR * frequency > max_query_frequency) & (
        max_query_frequency > 0
    )
    is_informative = ~is_common | in_dense_span(is_common)

    query_idx = np.flatnonzero(max_query_frequency)
    probe_masks = np.zeros((2, len(is_query_shingle)), bool)
    order = query_idx[
        np.lexsort(
            (counts["key"][query_idx], region_hashes[query_idx], piece_ids[query_idx])
        )
    ]
    for probe_mask, is_eligible in zip(probe_masks, (is_query_shingle, is_informative)):
        idx = order[is_eligible[order]]
        probe_mask[idx[is_run_start(piece_ids[idx], region_hashes[idx])]] = True
    num_links, num_pairs = (
        ufunc.reduceat(frequency * probe_masks, piece_starts, axis=1)
        for ufunc in (np.add, np.maximum)
    )
    best_strategy = (num_links + _LINKS_PER_PAIR * num_pairs).argmin(axis=0)
    return np.flatnonzero(np.choose(best_strategy[piece_ids], probe_masks))


def _select_routing_shingles(
    counts: np.ndarray,
    is_copied: np.ndarray,
    opens: np.ndarray,
    in_dense_span: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Select the copied shingles that route each piece to all its sources via the fewest shards.

    Shingles are chosen greedily by ascending shard count until the rest cannot form a passage.
    Boilerplate found in most shards is therefore used only if a source could consist of it alone.
    Keys that occur in the same shards are deduplicated.
    """
    shard_counts = counts["shards"]
    route_hashes = counts["route"]
    piece_starts = np.flatnonzero(opens)
    piece_ids = np.cumsum(opens) - 1
    is_selected = np.zeros(len(is_copied), bool)
    while is_copied.any():
        min_shards = np.minimum.reduceat(
            np.where(is_copied, shard_counts, np.inf), piece_starts
        )
        is_selected |= is_copied & (
            shard_counts <= _SIMILAR_COUNT_RATIO * min_shards[piece_ids]
        )
        is_copied = in_dense_span(is_copied & ~is_selected)
    idx = np.flatnonzero(is_selected & (shard_counts > 1))
    idx = idx[np.lexsort((counts["key"][idx], route_hashes[idx], piece_ids[idx]))]
    return np.sort(idx[is_run_start(piece_ids[idx], route_hashes[idx])])


def _route_pieces_to_shards(
    pieces: DataFrame, totals: DataFrame, slices: int, scratch: ManagedFolder
) -> DataFrame:
    """Route each query piece to its own shard and to every shard with one of its routing shingles."""
    queries = pieces.filter("size(probes) > 0")
    routing_keys = settle(
        queries.select(*_SPAN_COLUMNS, F.explode("guides").alias("key")), scratch
    )
    keys = (
        routing_keys.select("key")
        .distinct()
        .withColumn("bucket", F.pmod("key", F.lit(slices)))
    )
    routes = settle(
        map_bucket_pairs(
            keys, _with_bucket(totals, "slice"), _lookup_shards, _ROUTE_SCHEMA
        ),
        scratch,
    )
    routed = lookup_join(routing_keys, routes, "key", "inner", "doc_id").drop("key")
    destinations = routed.union(
        queries.select(*_SPAN_COLUMNS, F.array("shard"))
    ).groupBy(*_SPAN_COLUMNS)
    destinations = destinations.agg(
        F.array_distinct(F.flatten(F.collect_list("shards"))).alias("shards")
    )
    return destinations.select(*_SPAN_COLUMNS, F.explode("shards").alias("shard"))


def _lookup_shards(keys: pa.Table, packs: pa.Table) -> pa.Table:
    totals, shard = _unpack_counts(packs, _GLOBAL_COUNT_DTYPE)
    matched_idx = np.flatnonzero(np.isin(totals["key"], *columns(keys, "key")))
    matched_idx = matched_idx[np.argsort(totals["key"][matched_idx])]
    matched_keys, counts = np.unique(totals["key"][matched_idx], return_counts=True)
    shards = pa.ListArray.from_arrays(sizes_to_offsets(counts), shard[matched_idx])
    return pa.table([matched_keys, shards], arrow_schema(_ROUTE_SCHEMA))


def _find_candidate_pairs(
    asking: pa.Table, offered: pa.Table, every: bool, likeness: SimilarityConfig
) -> pa.Table:
    """Compute `ShardedPieceIndex.possible_sources` for one tile."""
    pairs, schema = [], arrow_schema(_PAIR_SCHEMA)
    if len(asking) == 0 or len(offered) == 0:
        return schema.empty_table()
    sides = (
        side.select([*_SPAN_COLUMNS, "excerpt"])
        for side in (_sort_spans(offered), asking)
    )
    pieces = pa.concat_tables(sides, promote_options="default")
    shingles = _Shingles(pieces, likeness.shingle_words)
    spans = list(zip(*columns(pieces, *_SPAN_COLUMNS)))
    tile = Tile(shingles.kind, shingles.offsets, likeness)
    keys = shingles.keys.to_numpy()
    for row, (starts, probes) in enumerate(
        zip(*columns(asking, "wanted", "probes")), len(offered)
    ):
        query_slice = slice(*shingles.offsets[row : row + 2])
        shingle_ids = shingles.kind[query_slice]
        probes = np.sort(probes)
        is_probe = (
            probes.take(probes.searchsorted(keys[shingle_ids]), mode="clip")
            == keys[shingle_ids]
        )
        num_earlier = shingles.doc_ids[: len(offered)].searchsorted(
            shingles.doc_ids[row]
        )
        sources = tile.rows_with(shingle_ids[is_probe], num_earlier)
        targets = shingles.start[query_slice].searchsorted(np.sort(starts))
        for source, positions in tile.possible_sources(row, sources, targets, every):
            bounds = (
                shingles.start[query_slice][positions],
                shingles.end[query_slice][positions],
            )
            pairs.append((*spans[row], *spans[source], *bounds))
    return pa.table(list(zip(*pairs)), schema) if pairs else schema.empty_table()


def _split_into_batches(
    sources: np.ndarray, cell_counts: np.ndarray
) -> list[np.ndarray]:
    return np.split(
        sources, np.flatnonzero(is_run_start(np.cumsum(cell_counts) // _CELLS_AT_ONCE))
    )[1:]


class Tile:
    """Inverted index over rows of zero-based shingle IDs; row ``i`` starts at ``kind[offsets[i]]``."""

    def __init__(
        self, kind: np.ndarray, offsets: np.ndarray, likeness: SimilarityConfig
    ):
        self._kind = kind
        self._sizes = np.diff(offsets)
        self._likeness = likeness
        self._places = list(map(slice, offsets.tolist(), offsets[1:].tolist()))
        order = _argsort_by_shingle_id(kind)
        row_ids = sizes_to_segment_ids(self._sizes)
        run_starts = np.flatnonzero(is_run_start(kind[order], row_ids[order]))
        repeats = np.diff(run_starts, append=len(kind))
        # The weights of all occurrences of a shingle within a row sum to 1.
        self._weight = np.empty(len(kind))
        self._weight[order] = np.repeat(1 / repeats, repeats)
        self._holders = row_ids[order[run_starts]]
        self._holder_counts = np.bincount(kind[order[run_starts]])
        self._holder_offsets = sizes_to_offsets(self._holder_counts)
        self._own_place = np.full(len(self._holder_counts), -1, np.int32)

    def rows_with(self, shingle_ids: np.ndarray, end_row: int) -> np.ndarray:
        """Return the rows before ``end_row`` that contain any of the given shingles, in order."""
        rows = self._holders[
            concat_ranges(
                self._holder_offsets[shingle_ids], self._holder_counts[shingle_ids]
            )
        ]
        return np.flatnonzero(np.bincount(rows)[:end_row])

    def possible_sources(
        self, row: int, sources: np.ndarray, targets: np.ndarray, every: bool
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each source with the target positions of ``row`` that a similar span may cover.

        Positions are sorted. Each is reported for all such sources if ``every`` is set, otherwise
        only for the first.
        """
        max_repeats = round(1 / self._weight[self._places[row]].min())
        if max_repeats <= _FEW_REPEATS and len(sources):
            batches = _split_into_batches(sources, self._sizes[sources])
            sources = np.concatenate(
                [self._sifted(row, batch, targets, max_repeats) for batch in batches]
            )
        for batch in _split_into_batches(
            sources, np.maximum(self._sizes[sources], self._sizes[row])
        ):
            is_candidate = self._within_bound(row, batch)[:, targets]
            if not every:
                is_candidate &= (
                    is_candidate.argmax(axis=0) == np.arange(len(batch))[:, None]
                )
            for idx in np.flatnonzero(is_candidate.any(axis=1)):
                yield batch[idx], targets[is_candidate[idx]]
            if not every and len(targets := targets[~is_candidate.any(axis=0)]) == 0:
                return

    def _matched(
        self, query_shingles: np.ndarray, sources: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Map the query's shingles and the concatenated source shingles to their last query position.

        Shingles absent from the query map to -1. The third array is their cumulative weight.
        """
        source_slices = [self._places[source] for source in sources.tolist()]
        source_shingles = np.concatenate(
            [self._kind[row_slice] for row_slice in source_slices]
        )
        weights = np.concatenate(
            [self._weight[row_slice] for row_slice in source_slices]
        )
        np.maximum.at(
            self._own_place,
            query_shingles,
            np.arange(len(query_shingles), dtype=np.int32),
        )
        query_pos = self._own_place.take(query_shingles)
        match_pos = self._own_place.take(source_shingles)
        self._own_place[query_shingles] = -1
        weights *= match_pos < 0
        return query_pos, match_pos, np.cumsum(weights, out=weights)

    def _sifted(
        self, row: int, sources: np.ndarray, targets: np.ndarray, max_repeats: int
    ) -> np.ndarray:
        """Prune most sources that `_within_bound` would reject by applying its first bound per run.

        A *run* is a sequence of shingles that both sides have in the same order. Completing a run
        never lowers the score, and near-duplicates have far fewer runs than shingles.
        """
        threshold = self._likeness.similarity
        query_shingles = self._kind[self._places[row]]
        _, match_pos, unmatched_weight = self._matched(query_shingles, sources)
        offsets = sizes_to_offsets(self._sizes[sources])
        runs = []
        for occurrence in range(max_repeats):
            match_pos = (
                np.append(_previous(query_shingles), -1)[match_pos]
                if occurrence
                else match_pos
            )
            is_shared, continues_run = match_pos >= 0, np.zeros(
                len(match_pos) + 1, bool
            )
            continues_run[1:-1] = is_shared[:-1] & (np.diff(match_pos) == 1)
            continues_run[offsets] = False
            first, last = (
                np.flatnonzero(is_shared & ~mask)
                for mask in (continues_run[:-1], continues_run[1:])
            )
            runs.append(np.array([first, match_pos[first], match_pos[last] + 1]))
        source_pos, start, stop = np.hstack(runs)
        source_idx = offsets.searchsorted(source_pos, "right") - 1
        # Shift each source into its own numeric range, wider than any score.
        shift = source_idx * 2 * (len(query_shingles) + len(match_pos))
        order = np.argsort(shift + start, kind="stable")
        source_pos, start, stop, source_idx, shift = (
            arr[order] for arr in (source_pos, start, stop, source_idx, shift)
        )

        cum_reward = np.append(
            0, np.cumsum((1 - threshold) * is_run_start(query_shingles))
        )
        cum_gain = cum_reward + np.append(
            0, np.cumsum(threshold * self._weight[self._places[row]])
        )
        max_stop = np.maximum.accumulate(shift + stop)
        new_start = np.maximum(np.append(0, max_stop)[:-1] - shift, start)
        covered_end = max_stop - shift
        base_score = (
            np.cumsum(cum_gain[covered_end] - cum_gain[new_start])
            - cum_gain[covered_end]
        )
        base_score -= threshold * unmatched_weight[source_pos] + shift
        start_score = base_score + cum_reward[start + 1] + threshold - 1
        stop_order = np.argsort(shift + stop)
        suffix_max = np.maximum.accumulate(
            (base_score + cum_reward[stop])[stop_order][::-1]
        )[::-1]
        end = stop[
            stop_order[
                np.searchsorted(-suffix_max, TOLERANCE - start_score, "right") - 1
            ]
        ]
        has_target = targets.searchsorted(start) < targets.searchsorted(end)
        return sources[
            np.unique(source_idx[has_target & (end - start >= self._likeness.shingles)])
        ]

    def _within_bound(self, row: int, sources: np.ndarray) -> np.ndarray:
        """Return a source-by-position mask that is False where no similar spans cover the position.

        At threshold t, a shared shingle scores 1 - t and an unmatched one on either side scores -t.
        Similar spans have a total score of at least 0. The source span contains the first and last
        shingle of the query span, and therefore all unmatched shingles between them. The bound
        equals the exact score unless shingles repeat or are reordered.
        """
        threshold = self._likeness.similarity
        min_length = self._likeness.shingles
        query_slice = self._places[row]
        sizes = self._sizes[sources]
        query_shingles = self._kind[query_slice]
        query_pos, match_pos, unmatched_weight = self._matched(query_shingles, sources)
        hits = np.flatnonzero(match_pos >= 0)
        cost = threshold * unmatched_weight[hits]
        flat_idx = (
            sizes_to_segment_ids(sizes)[hits] * len(query_shingles) + match_pos[hits]
        )
        min_cost, max_cost = (
            np.full((len(sources), len(query_shingles)), fill)
            for fill in (np.inf, -np.inf)
        )
        np.minimum.at(min_cost.ravel(), flat_idx, cost)
        np.maximum.at(max_cost.ravel(), flat_idx, cost)
        min_cost = min_cost.take(query_pos, axis=1)
        max_cost = max_cost.take(query_pos, axis=1)

        is_shared = min_cost < np.inf
        gains = np.where(
            is_shared,
            (1 - threshold) * is_run_start(query_shingles),
            -threshold * self._weight[query_slice],
        )
        scores, is_feasible = gains.cumsum(axis=1), True
        # When shingles are reordered, omitting the source's costs can give the tighter bound.
        penalty = np.where(is_shared, 0, np.inf)
        for start_score, end_score in (
            (scores - max_cost, scores - min_cost),
            (scores + penalty, scores - penalty),
        ):
            start_score = np.minimum.accumulate(
                start_score[:, : len(query_shingles) - min_length + 1], axis=1
            )
            end_score = np.maximum.accumulate(
                end_score[:, min_length - 1 :][:, ::-1], axis=1
            )[:, ::-1]
            is_feasible &= end_score - start_score >= threshold - 1 - TOLERANCE
            if not is_feasible.any():
                return np.zeros_like(is_shared)
        padded = np.zeros((len(query_shingles) + min_length - 1, len(sources)), bool)
        padded[min_length - 1 : len(query_shingles)] = is_feasible.T
        return sliding_reduce(padded, min_length, np.logical_or).T
