"""Near-duplicate passage detection using compact windows (Peng, Wang and Deng, 2023).

For each hash function, the Cartesian tree of a text's shingle hashes groups its passages by
min-hash: passages that contain a node and lie within its subtree share that node's hash. Each group
is a compact window, and a text of n words has only about 2n/t windows of at least t shingles.

Windows with the same min-hash collide. A passage covered by colliding windows from enough hash
functions becomes a candidate, which is verified by comparing the shingles of both documents.

Most passages are resolved with a few links. Each window is linked to two *partners*, the first and
the previous window with its min-hash. Both may be in documents that contain only part of the
passage, so unless one matches the window's full *signature* (its min-hashes under all functions),
the window is also linked to the earliest one that does. A passage in m documents therefore yields
at most 3m links per min-hash. A window with more collisions than links is treated as colliding with
every document linked nearby.

Linking is only the first pass. If a min-hash has windows that are left unlinked, the text around
all its windows is searched with a `ShardedPieceIndex`. Each shingle there that no verified passage
covers yet is checked against its earliest possible sources and, if those fail, against all others
without limit. These passes only add rows for unmatched text, so the output scales with the amount
of text rather than with the number of pairs in a cluster of near duplicates.

Pairs are verified in tiles, so each text is shuffled once per tile instead of once per pair.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart import sizing
from salesmart.frames import create_small_df
from salesmart.llm.arrays import (
    columns,
    is_run_start,
    sizes_to_segment_ids,
    mix64,
    sliding_reduce,
    window_hashes,
    xxh64,
)
from salesmart.llm.corpus import (
    select_id_and_text,
    join_by_id,
    deduplicate_by_id,
    read_table,
)
from salesmart.llm.crowds import TOLERANCE, ShardedPieceIndex
from salesmart.llm.shared_keys import map_shared_records, record_schema, record_dtype
from salesmart.llm.spans import remove_spans, merge_spans, with_excerpts
from salesmart.llm.tasks import arrow_schema, map_bucket_pairs, map_buckets, settle
from salesmart.llm.texts import Texts, blocks
from salesmart.llm.words import Words
from salesmart.operators.bloom import apply_bloom_filter
from salesmart.operators.joins import lookup_join
from salesmart.sources.files import ManagedFolder
from salesmart.sources.scratch import allocate_scratch_folder

# A window and its margins span ``size`` bytes from ``start``. Relative to ``start``, its shortest
# passages begin between ``first_start`` and ``last_start`` and contain the shingle at ``centre``.
# ``signature`` belongs to the first of these passages. Signatures only change at a window start.
_POSITION_FIELDS = ("start", "size", "first_start", "last_start", "centre")
_WINDOW_DTYPE = record_dtype(*_POSITION_FIELDS, hashes=["signature"])
_SOURCE_COLUMNS = {"id": "doc_id", "start": "start", "centre": "centre", "size": "size"}
# ``key`` is set until a colliding window is assigned partners; after that the other columns apply.
_COLLISION_SCHEMA = (
    f"{record_schema(_WINDOW_DTYPE)}, has_unlinked boolean, is_crowded boolean, "
    "first_source_id long, first_source_start int, first_source_centre int, first_source_size int, "
    "previous_source_id long, previous_source_start int, previous_source_centre int, "
    "previous_source_size int"
)
_CANDIDATE_SCHEMA = (
    "doc_id long, start int, end int, source_id long, source_start int, source_end int"
)
_CANDIDATE_COLUMNS = arrow_schema(_CANDIDATE_SCHEMA).names
_OURS = _CANDIDATE_COLUMNS[:3]
_THEIRS = _CANDIDATE_COLUMNS[3:]
_PASSAGE_SCHEMA = f"{_CANDIDATE_SCHEMA}, n_words int, similarity double"
_REGION_SCHEMA = (
    "doc_id long, start int, end int, family long, follows boolean, leads long"
)
_NUM_DOCUMENT_CLASSES = 4096
_LINKS_PER_BUCKET = 100_000
# Target text size for each side of a tile, and for all candidates in a bucket of tiles.
_TILE_BYTES, _BUCKET_BYTES = 64 << 10, 4 << 20
# Maximum number of bytes by which a single edit may shift two copies of a passage apart.
_DRIFT_BYTES = 256
# Maximum matrix size for comparing spans in one step. Larger searches are bisected.
_CELLS_AT_ONCE = 1_000_000
_FAST_PATH_SLOTS = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Match thresholds: minimum length in ``words`` and Jaccard ``similarity`` of shingle sets.

    A candidate must collide under ``collisions`` of the ``hashes`` hash functions. With the
    defaults, a minimum-length passage exactly at the threshold does so with probability 0.999.
    """

    words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 8
    collisions: int = 3

    def __post_init__(self) -> None:
        if not (2 <= self.shingle_words <= self.words and 0 < self.similarity <= 1):
            raise ValueError(
                "Shingles need two words or more, and similarities lie in (0, 1]"
            )

    @property
    def shingles(self) -> int:
        return self.words - self.shingle_words + 1


def find_near_duplicate_passages(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Find passages that are near duplicates of a passage in a document with a smaller id.

    Each row has the byte range ``start`` to ``end`` in ``doc_id``, the range ``source_start`` to
    ``source_end`` in ``source_id``, the passage's ``n_words`` and the exact ``similarity``. Both
    ranges start and end with a shared shingle. Words are lowercased runs of letters and digits.
    Partial copies never mask a match, but a passage with many sources may not list all of them.

    Null, empty and short texts yield no passages. Rows with a null id are dropped, duplicate ids
    are deduplicated by keeping the greatest text, and other columns are ignored.
    """
    docs = deduplicate_by_id(select_id_and_text(docs))
    with allocate_scratch_folder(docs.sparkSession, "passages") as scratch:
        candidates, hot_regions = _find_candidate_spans(docs, likeness, scratch)
        passages = _passages_among(candidates, docs, likeness, scratch)
        if not hot_regions.isEmpty():
            covered_spans = settle(merge_spans(passages), scratch)
            index = ShardedPieceIndex.of(
                hot_regions, docs, covered_spans, likeness, scratch
            )
            if not index.visits.isEmpty():
                pairs = index.possible_sources(
                    index.wanted(), every=False, within=scratch
                )
                passages = _extend_passages(passages, pairs, docs, likeness, scratch)
                uncovered = _find_uncovered_shingles(pairs, passages, scratch)
                pairs = index.possible_sources(uncovered, every=True, within=scratch)
                passages = _extend_passages(passages, pairs, docs, likeness, scratch)
        return settle(_drop_redundant_links(passages))


def remove_near_duplicate_passages(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Remove the text matched by `find_near_duplicate_passages`, preserving all columns."""
    spans = merge_spans(find_near_duplicate_passages(docs, likeness))
    return remove_spans(deduplicate_by_id(docs), settle(spans))


def compact_windows(hashes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Find the Cartesian tree nodes whose subtrees span at least ``length`` positions.

    Returns the first and last index of each subtree and of its minimum hash. The latter two differ
    if the hash repeats with no other such node in between, e.g. for a word repeated many times.
    """
    nodes = np.zeros(0, np.intp)
    if len(hashes) >= length:
        # These nodes and all their ancestors are minima of some sliding window of size ``length``.
        # Comparing only the upper 32 bits is faster, at the cost of a few false positives on ties.
        high_bits = (hashes >> np.uint64(32)).astype(np.uint32)
        minima = np.pad(sliding_reduce(high_bits, length, np.minimum), length - 1)
        nodes = np.flatnonzero(high_bits == sliding_reduce(minima, length, np.maximum))
    while True:
        run_starts = is_run_start(hashes[nodes])
        first = nodes[run_starts]
        last = nodes[np.roll(run_starts, -1)]
        values = hashes[first]
        left = np.append(last, -1)[_previous_smaller_indices(values)] + 1
        right = (
            np.append(first[::-1], len(hashes))[
                _previous_smaller_indices(values[::-1])
            ][::-1]
            - 1
        )
        is_long_enough = right - left + 1 >= length
        if is_long_enough.all():
            return left, right, first, last
        nodes = nodes[is_long_enough[np.cumsum(run_starts) - 1]]


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each previous smaller value (the ancestor bounding a subtree), or -1."""
    pointers = np.arange(len(values)) - 1
    active = np.arange(len(values))
    while len(active):
        target = pointers[active]
        active = active[(target >= 0) & (values[target] >= values[active])]
        pointers[active] = pointers[pointers[active]]
    return pointers


def _find_candidate_spans(
    docs: DataFrame, likeness: SimilarityConfig, within: ManagedFolder
) -> tuple[DataFrame, DataFrame]:
    """Return span pairs with enough links, and high-collision regions that may be missing links."""
    generate_windows = partial(_generate_windows, likeness=likeness)
    with allocate_scratch_folder(docs.sparkSession, "windows") as scratch:
        colliding = settle(
            map_shared_records(
                docs,
                generate_windows,
                _WINDOW_DTYPE,
                _assign_local_partners,
                _COLLISION_SCHEMA,
            ),
            scratch,
        )
        unassigned = colliding.filter("key IS NOT NULL").select(*_WINDOW_DTYPE.names)
        windows = _select_locally_partnered(colliding).unionByName(
            settle(_with_partners(unassigned), scratch)
        )
        bucket = _doc_id_bucket(colliding)
        candidates = map_buckets(
            _build_partner_links(windows).unionByName(
                _build_signature_links(windows, scratch)
            ),
            bucket,
            partial(_merge_links_into_candidates, collisions=likeness.collisions),
            _CANDIDATE_SCHEMA,
        )
        window_positions = windows.select(
            "doc_id", *_POSITION_FIELDS, "is_crowded", "in_class", "first.source_id"
        )
        hot_regions = map_buckets(
            window_positions.drop("centre"),
            bucket,
            partial(_find_high_collision_regions, collisions=likeness.collisions),
            _REGION_SCHEMA,
        )
        return settle(candidates, within), _merge_region_families(
            settle(hot_regions, within), within
        )


def _doc_id_bucket(materialized_df: DataFrame) -> Column:
    min_buckets = 4 * sizing.shuffle_partitions(materialized_df.sparkSession)
    num_buckets = max(2 * materialized_df.count() // _LINKS_PER_BUCKET, min_buckets)
    return F.pmod(F.xxhash64("doc_id"), F.lit(num_buckets))


def _generate_windows(
    doc_ids: np.ndarray, texts: Texts, likeness: SimilarityConfig
) -> Iterator[np.ndarray]:
    words = Words.of(texts)
    radius = likeness.shingles - 1
    shingles = window_hashes(words.hashes(), likeness.shingle_words)
    end_text_idx = words.text[likeness.shingle_words - 1 :]
    cross_text_shingles = np.flatnonzero(words.text[: len(shingles)] != end_text_idx)
    first_word = np.searchsorted(words.starts, texts.offsets)
    batches = []
    signature_deltas = np.zeros(len(shingles), np.int64)
    for salt in mix64(np.arange(likeness.hashes, dtype=np.uint64)):
        # Reserve 0 as a sentinel below all other hashes, so only its subtree spans multiple texts.
        hashes = mix64(shingles ^ salt) | np.uint64(1)
        hashes[cross_text_shingles] = 0
        nodes = np.stack(compact_windows(hashes, likeness.shingles))
        left, right, first, last = nodes[:, hashes[nodes[2]] > 0]
        left = np.maximum(left, first - radius)
        right = np.minimum(right, last + radius)
        # The margins let verification extend a passage beyond the last colliding window.
        text_idx = words.text[left]
        margin = likeness.words // 2
        start = words.starts[np.maximum(left - margin, first_word[text_idx])]
        end_word = np.minimum(
            right + likeness.shingle_words + margin, first_word[text_idx + 1]
        )
        end = words.ends[end_word - 1]
        windows = np.empty(len(left), _WINDOW_DTYPE)
        windows["key"], windows["doc_id"] = (
            hashes[first].view(np.int64),
            doc_ids[text_idx],
        )
        windows["start"], windows["size"] = start - texts.offsets[text_idx], end - start
        for name, word_idx in (
            ("first_start", left),
            ("last_start", right - radius),
            ("centre", first),
        ):
            windows[name] = words.starts[word_idx] - start
        np.add.at(signature_deltas, left, np.diff(windows["key"], prepend=0))
        batches.append((windows, left))
    min_hash_sums = np.cumsum(signature_deltas)
    for windows, left in batches:
        windows["signature"] = min_hash_sums[left]
        yield windows


def _assign_local_partners(windows: np.ndarray, complete: np.ndarray) -> pa.Table:
    """Assign partners within a bucket where possible, avoiding the two shuffles in `_with_partners`.

    This applies to ``complete`` min-hashes whose documents all fall into different classes.
    """
    order = np.lexsort([windows[name] for name in ("start", "doc_id", "key")])
    data = {name: windows[name][order] for name in _WINDOW_DTYPE.names}
    doc_id = data["doc_id"]
    signature = data["signature"]
    is_group_start = is_run_start(data["key"])
    group = np.cumsum(is_group_start) - 1
    row_idx = np.arange(len(order))
    classes = np.sort(
        (group * _NUM_DOCUMENT_CLASSES + _document_class(doc_id))[
            is_run_start(group, doc_id)
        ]
    )
    needs_shuffle = ~complete[order] | np.isin(
        group, classes[~is_run_start(classes)] // _NUM_DOCUMENT_CLASSES
    )

    first = np.flatnonzero(is_group_start)[group]
    data |= {
        "has_unlinked": row_idx - first >= 3,
        "is_crowded": np.bincount(group)[group] > 3,
    }
    null_masks = {"key": ~needs_shuffle, "signature": np.zeros(len(order), bool)}
    for partner, partner_idx, is_null in (
        ("first", first, needs_shuffle),
        ("previous", row_idx - 1, row_idx - first < 2),
    ):
        is_null = is_null | needs_shuffle
        null_masks["signature"] |= (
            ~is_null
            & (signature[partner_idx] == signature)
            & (doc_id[partner_idx] < doc_id)
        )
        for name, column in _SOURCE_COLUMNS.items():
            data[f"{partner}_source_{name}"] = data[column][partner_idx]
            null_masks[f"{partner}_source_{name}"] = is_null
    arrays = {
        name: pa.array(values, mask=null_masks.get(name))
        for name, values in data.items()
    }
    return pa.table(arrays, arrow_schema(_COLLISION_SCHEMA))


def _document_class(doc_ids: np.ndarray) -> np.ndarray:
    return (xxh64(doc_ids) % np.uint64(_NUM_DOCUMENT_CLASSES)).astype(np.int64)


def _select_locally_partnered(colliding: DataFrame) -> DataFrame:
    """Select windows resolved by `_assign_local_partners`, in the schema of `_with_partners`."""
    partners = (
        F.struct(
            *(
                F.col(f"{partner}_source_{name}").alias(f"source_{name}")
                for name in _SOURCE_COLUMNS
            )
        ).alias(partner)
        for partner in ("first", "previous")
    )
    metadata_cols = [
        "has_unlinked",
        "is_crowded",
        F.lit(False).alias("in_class"),
        "signature",
    ]
    return colliding.filter("key IS NULL").select(
        "doc_id", *_POSITION_FIELDS, *metadata_cols, *partners
    )


def _source_struct() -> Column:
    return F.struct(
        *(
            F.col(column).alias(f"source_{name}")
            for name, column in _SOURCE_COLUMNS.items()
        )
    )


def _with_partners(colliding: DataFrame) -> DataFrame:
    """Add the ``first`` and ``previous`` window with the same min-hash to each window.

    ``signature`` is set to null if either partner is in an earlier document and has the same one.
    All windows of a min-hash are flagged ``is_crowded`` if any two of them may be left unlinked.

    To avoid skew from common passages, documents are hash-partitioned into classes. The first
    document of each class is linked across classes, and the others within their own class.
    """
    doc_class = F.pmod(F.xxhash64("doc_id"), F.lit(_NUM_DOCUMENT_CLASSES)).cast("int")
    class_spec = Window.partitionBy("key", doc_class).orderBy("doc_id", "start")
    is_first = F.col("doc_id") == F.first("doc_id").over(class_spec)
    next_doc_differs = F.lead("doc_id").over(class_spec) != F.col("doc_id")
    tiers = F.array(
        F.when(is_first, -1), F.when(~is_first | next_doc_differs, doc_class)
    )

    tier_spec = Window.partitionBy("key", "tier").orderBy("doc_id", "start")
    source_with_signature = _source_struct().withField("signature", F.col("signature"))
    partners = {
        "first": F.first(source_with_signature).over(tier_spec),
        "previous": F.lag(source_with_signature).over(tier_spec),
    }
    has_unlinked = (F.row_number().over(tier_spec) > 3) | (F.col("tier") >= 0)
    full_tier_spec = tier_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_crowded = (F.count("*").over(full_tier_spec) > 3) | F.max("has_class_tier").over(
        full_tier_spec
    )
    signature_matches = (
        f"{name}.signature = signature AND {name}.source_id < doc_id"
        for name in partners
    )
    first, previous = (F.col(name).dropFields("signature") for name in partners)
    return (
        colliding.withColumn("tiers", tiers)
        .withColumn("has_class_tier", F.col("tiers")[1].isNotNull())
        .select(*colliding.columns, "has_class_tier", F.explode("tiers").alias("tier"))
        .filter(F.col("tier").isNotNull())
        .withColumns(
            partners | {"has_unlinked": has_unlinked, "is_crowded": is_crowded}
        )
        .select(
            "doc_id",
            *_POSITION_FIELDS,
            "has_unlinked",
            "is_crowded",
            F.expr("tier >= 0 AS in_class"),
            F.expr(
                f"if({' OR '.join(signature_matches)}, NULL, signature) AS signature"
            ),
            first.alias("first"),
            F.when(previous != first, previous).alias("previous"),
        )
    )


def _build_partner_links(windows: DataFrame) -> DataFrame:
    window_cols = ["doc_id", *_POSITION_FIELDS, "has_unlinked"]
    links = windows.select(*window_cols, F.posexplode(F.array("first", "previous")))
    return links.select(*window_cols, F.expr("pos = 0 AS to_first"), "col.*").filter(
        "source_id < doc_id"
    )


def _build_signature_links(windows: DataFrame, scratch: ManagedFolder) -> DataFrame:
    """Link windows whose partners may mask their source to the earliest with the same signature."""
    # The two windows may come from different hash functions, so align them on their starts.
    with_signature = windows.filter("signature IS NOT NULL").withColumn(
        "centre", F.col("first_start")
    )
    unresolved = with_signature.filter("has_unlinked").drop(
        "first", "previous", "is_crowded", "in_class"
    )
    earliest = (
        with_signature.groupBy("signature")
        .agg(F.min(_source_struct()).alias("source"), F.max("doc_id").alias("latest"))
        .filter("source.source_id < latest")
        .select("signature", "source.*")
    )
    links = lookup_join(
        unresolved, settle(earliest, scratch), "signature", "inner", spread_by="doc_id"
    )
    return (
        links.filter("source_id < doc_id")
        .withColumn("to_first", F.lit(False))
        .drop("signature")
    )


def _merge_links_into_candidates(links: pa.Table, collisions: int) -> pa.Table:
    """Merge overlapping link intervals per document pair and keep spans with enough collisions."""
    link = {
        name: links[name].to_numpy().astype(np.int64) for name in links.column_names
    }
    shift = (
        link["source_start"] + link["source_centre"] - link["start"] - link["centre"]
    )
    order = np.lexsort((shift, link["source_id"], link["doc_id"]))
    is_new_alignment = is_run_start(link["doc_id"][order], link["source_id"][order])
    is_new_alignment[1:] |= np.diff(shift[order]) > _DRIFT_BYTES

    # Pack the alignment id into the high bits so intervals of different alignments never overlap.
    starts = np.cumsum(is_new_alignment) << 32 | link["start"][order]
    by_start = np.argsort(starts + link["first_start"][order])
    starts, order = starts[by_start], order[by_start]
    link = {name: values[order] for name, values in link.items()}
    doc_keyed_starts = (
        np.unique(link["doc_id"], return_inverse=True)[1] << 32 | link["start"]
    )
    fully_linked = link["has_unlinked"] == 0
    assumed_colliding = ~fully_linked & (link["to_first"] == 1)
    first = link["first_start"]
    last = link["last_start"]
    overlap_counts = _count_overlaps(
        starts + first, starts + last, fully_linked, starts + first
    )
    overlap_counts += _count_overlaps(
        doc_keyed_starts + first,
        doc_keyed_starts + last,
        assumed_colliding,
        doc_keyed_starts + last,
    )
    running_max_end = np.maximum.accumulate(starts + link["size"])
    group_starts = np.flatnonzero(np.append(True, starts[1:] > running_max_end[:-1]))
    spans = {
        "doc_id": link["doc_id"][group_starts],
        "start": link["start"][group_starts],
        "end": np.maximum.reduceat(link["start"] + link["size"], group_starts),
        "source_id": link["source_id"][group_starts],
        "source_start": np.minimum.reduceat(link["source_start"], group_starts),
        "source_end": np.maximum.reduceat(
            link["source_start"] + link["source_size"], group_starts
        ),
    }
    has_enough_collisions = (
        np.maximum.reduceat(overlap_counts, group_starts) >= collisions
    )
    return pa.table(spans, arrow_schema(_CANDIDATE_SCHEMA)).filter(
        has_enough_collisions
    )


def _count_overlaps(
    starts: np.ndarray, ends: np.ndarray, mask: np.ndarray, query_ends: np.ndarray
) -> np.ndarray:
    """Count the intervals selected by ``mask`` that overlap each range [start, query_end]."""
    num_started = np.searchsorted(np.sort(starts[mask]), query_ends, "right")
    return num_started - np.searchsorted(np.sort(ends[mask]), starts)


def _find_high_collision_regions(windows: pa.Table, collisions: int) -> pa.Table:
    """Merge ``is_crowded`` windows that overlap enough colliding windows to be in a candidate.

    A region's ``family`` is the median first source id of its windows, which near duplicates share.
    ``follows`` is true if that source is only the first document of a class. ``leads`` counts the
    region's windows that come first in a class with multiple documents.
    """
    doc_id, start, size, first, last, is_crowded = columns(
        windows, "doc_id", "start", "size", "first_start", "last_start", "is_crowded"
    )
    starts = np.unique(doc_id, return_inverse=True)[1] << 32 | start
    overlap_counts = _count_overlaps(
        starts + first, starts + last, np.ones_like(is_crowded), starts + last
    )
    selected = np.flatnonzero(is_crowded & (overlap_counts >= collisions))
    selected = selected[np.argsort(starts[selected])]
    running_max_end = np.maximum.accumulate((starts + size)[selected])
    group_starts = np.flatnonzero(
        starts[selected] > np.append(-1, running_max_end)[:-1]
    )
    ends = np.maximum.reduceat((start + size)[selected], group_starts)
    source_ids, in_class = (
        column[selected] for column in columns(windows, "source_id", "in_class")
    )
    # A class leader's window appears twice. Only its cross-class link counts toward the median.
    is_leader = in_class & (source_ids == doc_id[selected])
    sizes = np.diff(group_starts, append=len(selected))
    leader_counts = np.add.reduceat(is_leader, group_starts)
    median_idx = np.lexsort((source_ids, is_leader, sizes_to_segment_ids(sizes)))[
        group_starts + (sizes - leader_counts) // 2
    ]
    spans = [doc_id[selected[group_starts]], start[selected[group_starts]], ends]
    return pa.table(
        [*spans, source_ids[median_idx], in_class[median_idx], leader_counts],
        arrow_schema(_REGION_SCHEMA),
    )


def _merge_region_families(regions: DataFrame, within: ManagedFolder) -> DataFrame:
    """Reassign each materialized ``follows`` region to the family of its class's first document.

    Otherwise a large near-duplicate cluster would split into one family per class and hit all shards.
    """
    leaders = regions.filter("leads > 0").groupBy(F.col("doc_id").alias("leader"))
    leaders = leaders.agg(F.max(F.struct("leads", "family"))["family"].alias("head"))
    followers = regions.filter("follows").withColumn("leader", F.col("family"))
    reassigned = lookup_join(
        followers, settle(leaders, within), "leader", spread_by="doc_id"
    )
    reassigned = reassigned.select(*_OURS, F.coalesce("head", "family").alias("family"))
    return settle(
        regions.filter("NOT follows").select(*_OURS, "family").union(reassigned), within
    )


def _find_uncovered_shingles(
    pairs: DataFrame, passages: DataFrame, scratch: ManagedFolder
) -> DataFrame:
    """Return, per piece, the ``wanted`` shingles of these pairs that no passage covers."""
    shingles = pairs.select(*_OURS, F.inline(F.arrays_zip("wanted", "wanted_ends")))
    is_covered = F.expr(
        "exists(spans, span -> span.start <= wanted AND wanted_ends <= span.end)"
    )
    joined = join_by_id(shingles, settle(merge_spans(passages), scratch), "left")
    uncovered = joined.filter(F.col("spans").isNull() | ~is_covered)
    return settle(
        uncovered.groupBy(*_OURS).agg(F.collect_set("wanted").alias("wanted")), scratch
    )


def _extend_passages(
    passages: DataFrame,
    pairs: DataFrame,
    docs: DataFrame,
    likeness: SimilarityConfig,
    scratch: ManagedFolder,
) -> DataFrame:
    """Append passages covering ``wanted`` shingles of materialized pairs, dropping nested ones."""
    wanted = pairs.select(*_CANDIDATE_COLUMNS, "wanted")
    new_passages = _passages_among(
        wanted.drop("wanted"), docs, likeness, scratch, wanted
    )
    ordered_spec = Window.partitionBy("doc_id").orderBy(
        "start", F.desc("end"), *_THEIRS
    )
    prev_max_end = F.max("end").over(
        ordered_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_passages = new_passages.withColumn(
        "reached", F.zeroifnull(prev_max_end)
    ).filter("reached < end")
    return passages.union(new_passages.drop("reached"))


def _passages_among(
    candidates: DataFrame,
    docs: DataFrame,
    likeness: SimilarityConfig,
    within: ManagedFolder,
    wanted: DataFrame | None = None,
) -> DataFrame:
    if candidates.isEmpty():
        return create_small_df(docs.sparkSession, [], _PASSAGE_SCHEMA)
    with allocate_scratch_folder(docs.sparkSession, "excerpts") as scratch:
        candidates = _assign_tiles(candidates, scratch)
        excerpts = _excerpts_by_bucket(candidates, docs, scratch)
        if wanted is not None:
            candidates = candidates.join(wanted, wanted.drop("wanted").columns)
        verify = partial(_verify_candidates, likeness=likeness)
        return settle(
            map_bucket_pairs(candidates, excerpts, verify, _PASSAGE_SCHEMA), within
        )


def _assign_tiles(candidates: DataFrame, scratch: ManagedFolder) -> DataFrame:
    """Assign each materialized candidate to a tile and add that tile's ``bucket``.

    Spans with the same earliest source form a *family* and tend to share their other sources too.
    Each family is split into a grid of tiles whose dimensions scale with its text size.
    """
    size = F.expr("end - start")
    source_size = F.expr("source_end - source_start")
    total_bytes = candidates.agg(
        F.zeroifnull(F.sum(size) + F.sum(source_size))
    ).first()[0]
    num_buckets = max(
        total_bytes // _BUCKET_BYTES,
        8 * sizing.shuffle_partitions(candidates.sparkSession),
    )
    span_spec = Window.partitionBy(*_OURS)
    with_family = candidates.select(
        "*",
        F.min("source_id").over(span_spec).alias("family"),
        (size / F.count("*").over(span_spec)).alias("own_bytes"),
        F.sum(source_size).over(span_spec).alias("source_bytes"),
    )
    with_family = settle(with_family, scratch)
    families = with_family.groupBy("family").agg(
        F.ceil(F.sum("own_bytes") / _TILE_BYTES).alias("height"),
        F.ceil(F.max("source_bytes") / _TILE_BYTES).alias("width"),
    )
    row = F.pmod(F.xxhash64(*_OURS), "height")
    column = F.pmod(F.xxhash64(*_THEIRS), "width")
    bucket = F.pmod(F.xxhash64("family", row, column), F.lit(num_buckets))
    tiled = lookup_join(
        with_family, settle(families, scratch), "family", "inner", spread_by="doc_id"
    )
    return settle(tiled.select(*_CANDIDATE_COLUMNS, bucket.alias("bucket")), scratch)


def _excerpts_by_bucket(
    candidates: DataFrame, docs: DataFrame, scratch: ManagedFolder
) -> DataFrame:
    """Return each span's ``excerpt`` once per ``bucket`` in which a candidate references it."""
    span_refs = candidates.select(*_OURS, "bucket").union(
        candidates.select(*_THEIRS, "bucket")
    )
    spans = span_refs.groupBy(*_OURS).agg(F.collect_set("bucket").alias("buckets"))
    excerpts = with_excerpts(
        spans, apply_bloom_filter(docs, span_refs, "xxhash64(doc_id)"), scratch
    )
    return excerpts.select(*_OURS, "excerpt", F.explode("buckets").alias("bucket"))


class _SpanPair:
    """A span from each of two shingle sequences, trimmed to start and end with shared shingles."""

    def __init__(
        self, spans: list[range], sides: list[np.ndarray], in_both: np.ndarray
    ):
        self.stretches = spans
        self.sides = sides
        self.in_both = in_both
        in_target, in_source = _presence_mask(sides, len(in_both))
        self.similarity = np.count_nonzero(in_both) / np.count_nonzero(
            in_target | in_source
        )

    @classmethod
    def of(
        cls,
        target: np.ndarray,
        source: np.ndarray,
        target_span: range,
        source_span: range,
        length: int,
    ) -> _SpanPair | None:
        """Return the trimmed pair, or None if either side has fewer than ``length`` shingles left."""
        if min(len(target_span), len(source_span)) < length:
            return None
        combined = np.concatenate(
            [
                target[target_span.start : target_span.stop],
                source[source_span.start : source_span.stop],
            ]
        )
        order = combined.argsort()
        shingle_ids = np.zeros(len(combined), np.intp)
        combined = combined[order]
        shingle_ids[order[1:]] = (combined[1:] != combined[:-1]).cumsum()
        sides = shingle_ids[: len(target_span)], shingle_ids[len(target_span) :]
        in_both = np.logical_and(*_presence_mask(sides, shingle_ids[order[-1]] + 1))
        target_slice = _bounding_slice(in_both[sides[0]])
        source_slice = _bounding_slice(in_both[sides[1]])
        if (
            min(
                target_slice.stop - target_slice.start,
                source_slice.stop - source_slice.start,
            )
            < length
        ):
            return None
        return cls(
            [target_span[target_slice], source_span[source_slice]],
            [sides[0][target_slice], sides[1][source_slice]],
            in_both,
        )


def _bounding_slice(mask: np.ndarray) -> slice:
    """Return the smallest slice that contains every True value in ``mask``."""
    (indices,) = mask.nonzero()
    return slice(int(indices[0]), int(indices[-1]) + 1) if len(indices) else slice(0, 0)


def find_similar_spans(
    target: np.ndarray, source: np.ndarray, likeness: SimilarityConfig
) -> Iterator[tuple[range, range, float]]:
    """Greedily find similar spans in two shingle sequences, to seed `find_covering_spans`.

    Both sides are trimmed to their shared shingles. If they fall below the threshold, the side with
    the widest gap between shared shingles is split at that gap and each part is retried.
    """
    stack = [[range(len(target)), range(len(source))]]
    while stack:
        pair = _SpanPair.of(target, source, *stack.pop(), likeness.shingles)
        if pair is None:
            continue
        if pair.similarity >= likeness.similarity:
            yield *pair.stretches, pair.similarity
            continue
        shared = [np.flatnonzero(pair.in_both[side]) for side in pair.sides]
        gaps = [np.diff(positions) for positions in shared]
        side = int(gaps[1].max() > gaps[0].max())
        widest = np.flatnonzero(gaps[side] == gaps[side].max())
        for positions in np.split(shared[side], [widest[len(widest) // 2] + 1]):
            stack.append(pair.stretches.copy())
            stack[-1][side] = pair.stretches[side][positions[0] : positions[-1] + 1]


def find_covering_spans(
    target: np.ndarray,
    source: np.ndarray,
    likeness: SimilarityConfig,
    wanted: np.ndarray | None = None,
) -> list[tuple[range, range, float]]:
    """Find matching spans that together cover every ``target`` position that is part of any match.

    If ``wanted`` is given, only those positions need to be covered.

    The search is an exact branch and bound. A *box* holds, for each side, the lower and upper
    bounds on a span's first and last position. If its widest spans match, they cover all the
    others. If not, and the box has too many distinct spans to compare exhaustively, it is narrowed
    to the spans that may still match, or bisected.
    """
    full_pair = _SpanPair.of(
        target, source, range(len(target)), range(len(source)), likeness.shingles
    )
    if full_pair is None:
        return []
    if full_pair.similarity >= likeness.similarity:
        return [(*full_pair.stretches, full_pair.similarity)]
    if (aligned := _find_aligned_spans(full_pair, likeness)) is not None:
        return aligned
    matches, covered = [], np.zeros(len(target), bool)
    if wanted is None:
        matches += find_similar_spans(target, source, likeness)
    else:
        covered = np.bincount(wanted, minlength=len(target)) == 0
    for target_span, _, _ in matches:
        covered[target_span.start : target_span.stop] = True
    stack = [np.array([[(span[0], span[-1])] * 2 for span in full_pair.stretches])]
    while stack:
        box = stack.pop()
        target_span, source_span = map(range, box[:, 0, 0], box[:, 1, 1] + 1)
        uncovered = target_span.start + np.flatnonzero(
            ~covered[target_span.start : target_span.stop]
        )
        if len(uncovered) == 0:
            continue
        box[0, 0, 1], box[0, 1, 0] = min(box[0, 0, 1], uncovered[-1]), max(
            box[0, 1, 0], uncovered[0]
        )
        pair = _SpanPair.of(target, source, target_span, source_span, likeness.shingles)
        if pair is None:
            continue
        if pair.similarity >= likeness.similarity:
            box_matches = [(*pair.stretches, pair.similarity)]
        elif (box_matches := _find_aligned_spans(pair, likeness)) is None:
            box_matches = _find_phrase_spans(box, pair, likeness)
        if box_matches is None:
            stack += _smaller_boxes(box, pair, likeness)
            continue
        matches += box_matches
        for target_span, _, _ in box_matches:
            covered[target_span.start : target_span.stop] = True
    return _select_minimal_cover(matches)


def _find_aligned_spans(
    pair: _SpanPair, likeness: SimilarityConfig
) -> list[tuple[range, range, float]] | None:
    """Find covering spans using running counts. Return None if shingles repeat or are reordered."""
    target, source = pair.sides
    target_pos, source_pos = (np.flatnonzero(pair.in_both[side]) for side in pair.sides)
    has_repeats = any(np.bincount(side).max() > 1 for side in pair.sides)
    if has_repeats or not np.array_equal(target[target_pos], source[source_pos]):
        return None
    first, threshold = np.arange(len(target_pos)), likeness.similarity
    surplus = (1 + threshold) * first - threshold * (target_pos + source_pos)
    suffix_max = np.maximum.accumulate(surplus[::-1])[::-1] + 1 - threshold
    last = np.searchsorted(-suffix_max, TOLERANCE - surplus, "right") - 1
    intersection = last - first + 1
    sizes = np.array([target_pos[last] - target_pos, source_pos[last] - source_pos]) + 1
    jaccard = intersection / (sizes.sum(axis=0) - intersection)
    first = first[sizes.min(axis=0) >= likeness.shingles]
    if (jaccard[first] < threshold).any():
        return None
    target_span, source_span = pair.stretches
    return _select_minimal_cover(
        [
            (
                target_span[target_pos[i] :][: sizes[0, i]],
                source_span[source_pos[i] :][: sizes[1, i]],
                jaccard[i],
            )
            for i in first[is_run_start(np.maximum.accumulate(last[first]))]
        ]
    )


def _find_phrase_spans(
    box: np.ndarray, pair: _SpanPair, likeness: SimilarityConfig
) -> list[tuple[range, range, float]] | None:
    """Find a box's covering spans with one matrix product. Return None if it would be too large.

    A *phrase* is a run of shingles that always occur together. Completing a shared phrase never
    lowers similarity, so only spans of whole phrases are considered. Repetitive text has few phrases.
    Also returns None for text with less than a passage's length of repeats, as its boxes narrow quickly.
    """
    repeat_counts = (
        len(side) - np.count_nonzero(np.bincount(side)) for side in pair.sides
    )
    if max(repeat_counts) < likeness.shingles:
        return None
    vocab_size = len(pair.in_both)
    combined = np.concatenate(
        [[vocab_size], pair.sides[0], [vocab_size], pair.sides[1], [vocab_size]]
    )
    prev_ids, next_ids = np.divmod(
        np.unique(combined[:-1] * (vocab_size + 1) + combined[1:]), vocab_size + 1
    )
    always_adjacent = (np.bincount(prev_ids)[prev_ids] == 1) & (
        np.bincount(next_ids)[next_ids] == 1
    )
    is_phrase_start = np.ones(vocab_size + 1, bool)
    is_phrase_start[next_ids[always_adjacent & (prev_ids < vocab_size)]] = False
    if (
        np.count_nonzero(is_phrase_start[combined]) * np.count_nonzero(is_phrase_start)
        > _CELLS_AT_ONCE
    ):
        return None
    target, source = (
        _PhraseSpans(
            side, is_phrase_start[:-1], pair.in_both, bounds - span.start, likeness
        )
        for side, bounds, span in zip(pair.sides, box, pair.stretches)
    )
    span_counts = (len(target.sizes), len(source.sizes))
    num_shared_phrases = len(target.weights)
    if min(span_counts) == 0:
        return []
    if max(span_counts) * max(min(span_counts), num_shared_phrases) > _CELLS_AT_ONCE:
        return None
    in_target = target.contents()
    in_source = source.contents()
    intersection = (in_target * target.weights) @ in_source.T.astype(float)
    jaccard = intersection / (target.sizes[:, None] + source.sizes - intersection)
    target_idx, source_idx = np.nonzero(jaccard >= likeness.similarity)
    if len(target_idx) * num_shared_phrases > _CELLS_AT_ONCE:
        return None
    in_both = in_target[target_idx] & in_source[source_idx]
    endpoints = np.array(
        [*target.trimmed(target_idx, in_both), *source.trimmed(source_idx, in_both)]
    )
    endpoints = endpoints[
        :, (endpoints[1::2] - endpoints[::2]).min(axis=0) >= likeness.shingles
    ]
    endpoints = endpoints[:, np.lexsort((-endpoints[1], endpoints[0]))]
    matches = []
    for positions in endpoints.T[is_run_start(np.maximum.accumulate(endpoints[1]))]:
        parts = slice(*positions[:2]), slice(*positions[2:])
        present = _presence_mask(
            [side[part] for side, part in zip(pair.sides, parts)], vocab_size
        )
        spans = (span[part] for span, part in zip(pair.stretches, parts))
        matches.append((*spans, present.all(axis=0).sum() / present.any(axis=0).sum()))
    return matches


class _PhraseSpans:
    """Whole-phrase spans on one side of a box that could match a span on the other side.

    Only maximal spans are kept: those that cannot grow without gaining a new phrase. ``sizes`` holds
    their distinct shingle counts, and ``weights`` the lengths of the phrases shared by both sides.
    """

    def __init__(
        self,
        side: np.ndarray,
        opens: np.ndarray,
        in_both: np.ndarray,
        bounds: np.ndarray,
        likeness: SimilarityConfig,
    ):
        starts = np.flatnonzero(opens[side])
        size = len(side)
        stops = np.append(starts[1:], size)
        phrases, first_occurrences = np.unique(side[starts], return_index=True)
        lengths = (stops - starts)[first_occurrences]
        is_shared = in_both[phrases]
        one_hot = side[starts, None] == phrases
        next_start = np.minimum.accumulate(
            np.where(one_hot, starts[:, None], size)[::-1]
        )[::-1]

        # From each start, add phrases in order of first occurrence, ending before the next new one.
        order = np.argsort(next_start, axis=1)
        first_seen_at = np.take_along_axis(next_start, order, axis=1)
        ends = np.column_stack([first_seen_at[:, 1:], np.full(len(starts), size)])
        sizes = lengths[order].cumsum(axis=1)
        previous_recurs_at = np.append(size, next_start[1:][one_hot[:-1]])
        is_valid = (first_seen_at < size) & (ends <= previous_recurs_at[:, None])
        is_valid &= (starts[:, None] <= bounds[0, 1]) & (ends > bounds[1, 0])
        is_valid &= ends - starts[:, None] >= likeness.shingles
        is_valid &= (lengths * is_shared)[order].cumsum(
            axis=1
        ) / sizes >= likeness.similarity

        self.sizes = sizes[is_valid]
        self.weights = lengths[is_shared].astype(float)
        self._first = np.nonzero(is_valid)[0]
        self._ends = ends[is_valid]
        self._last = np.searchsorted(stops, self._ends)
        self._size = size
        self._next_start = next_start[:, is_shared]
        self._last_stop = np.maximum.accumulate(one_hot[:, is_shared] * stops[:, None])

    def contents(self) -> np.ndarray:
        """Return a boolean matrix indicating which shared phrases each span contains."""
        return self._next_start[self._first] < self._ends[:, None]

    def trimmed(
        self, span_idx: np.ndarray, phrase_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and stops of the given spans, trimmed to the phrases in ``phrase_mask``."""
        starts = np.where(
            phrase_mask, self._next_start[self._first[span_idx]], self._size
        )
        return starts.min(axis=1), (
            phrase_mask * self._last_stop[self._last[span_idx]]
        ).max(axis=1)


def _smaller_boxes(
    box: np.ndarray, pair: _SpanPair, likeness: SimilarityConfig
) -> list[np.ndarray]:
    """Return sub-boxes with all matches of a box whose widest ``pair`` failed, most promising last."""
    origins = np.array([span.start for span in pair.stretches])[:, None, None]
    box = box - origins
    # Every span in the box includes the positions between the latest start and the earliest end.
    required_shingles = [
        side[slice(*np.maximum(bounds.flat[1:3], 0))]
        for side, bounds in zip(pair.sides, box)
    ]
    in_either = pair.in_both | _presence_mask(required_shingles, len(pair.in_both)).any(
        axis=0
    )
    if pair.in_both.sum() / in_either.sum() < likeness.similarity:
        return []
    surpluses = [
        _compute_surplus_bounds(side, pair.in_both, bounds, likeness)
        for side, bounds in zip(pair.sides, box)
    ]
    for side, endpoint in np.ndindex(2, 2):
        positions = np.flatnonzero(
            surpluses[side][endpoint] + surpluses[1 - side].max() >= -TOLERANCE
        )
        if len(positions) == 0:
            return []
        box[side, endpoint] = positions[[0, -1]] + endpoint * (likeness.shingles - 1)
    box += origins
    if list(map(range, box[:, 0, 0], box[:, 1, 1] + 1)) != pair.stretches:
        return [box]
    side, endpoint = divmod(np.diff(box).argmax(), 2)
    lower = box.copy()
    upper = box.copy()
    midpoint = box[side, endpoint].sum() // 2
    lower[side, endpoint, 1], upper[side, endpoint, 0] = midpoint, midpoint + 1
    return [lower, upper] if endpoint else [upper, lower]


def _compute_surplus_bounds(
    side: np.ndarray,
    in_both: np.ndarray,
    bounds: np.ndarray,
    likeness: SimilarityConfig,
) -> np.ndarray:
    """Bound the surplus of spans that start, and of spans that end, with each minimum-length span.

    At threshold t, a shared shingle adds (1 - t) / 2 to each side and an unshared one subtracts t
    from its side, however often it repeats. Two spans match if their surpluses sum to at least 0.
    """
    is_shared = in_both[side]
    positions = np.arange(len(side))
    length = likeness.shingles
    costs = likeness.similarity / np.bincount(side)[side]
    prefix_sums = np.append(
        0, np.cumsum(np.where(is_shared, (1 - likeness.similarity) / 2, -costs))
    )
    can_start, can_end = (
        is_shared & (bounds[:, :1] <= positions) & (positions <= bounds[:, 1:])
    )
    start_sums = np.where(can_start, prefix_sums[:-1], np.inf)[: len(side) - length + 1]
    end_sums = np.where(can_end, prefix_sums[1:], -np.inf)[length - 1 :]
    suffix_max = np.maximum.accumulate(end_sums[::-1])[::-1]
    return np.array(
        [suffix_max - start_sums, end_sums - np.minimum.accumulate(start_sums)]
    )


def _select_minimal_cover(
    matches: list[tuple[range, range, float]],
) -> list[tuple[range, range, float]]:
    cover = []
    for target_span, *rest in sorted(
        matches, key=lambda match: (match[0].start, -match[0].stop)
    ):
        if not cover or target_span.stop > cover[-1][0].stop:
            if len(cover) > 1 and target_span.start <= cover[-2][0].stop:
                cover.pop()
            cover.append((target_span, *rest))
    return cover


def _presence_mask(sides: Sequence[np.ndarray], vocab_size: int) -> np.ndarray:
    present = np.zeros((len(sides), vocab_size), bool)
    for row, side in zip(present, sides):
        row[side] = True
    return present


class _ShingledExcerpts:
    """Shingle hashes for a block of excerpts, with their byte offsets in the original documents."""

    def __init__(self, excerpts: Texts, starts: np.ndarray, shingle_words: int):
        self._words = Words.of(excerpts)
        self._extra_words = shingle_words - 1
        self._hashes = window_hashes(self._words.hashes(), shingle_words)
        self._first_word = np.searchsorted(self._words.starts, excerpts.offsets)
        self._to_document = starts - excerpts.offsets[:-1]

    def shingles(self, row: int) -> np.ndarray:
        return self._hashes[
            self._first_word[row] : self._first_word[row + 1] - self._extra_words
        ]

    def places(self, row: int, starts: np.ndarray) -> np.ndarray:
        """Return the indices of the shingles that start at the given document byte offsets."""
        word_idx = np.searchsorted(self._words.starts, starts - self._to_document[row])
        return word_idx - self._first_word[row]

    def span(self, row: int, shingles: range) -> tuple[int, int]:
        first_word = self._first_word[row]
        offset = self._to_document[row]
        last_word = first_word + shingles[-1] + self._extra_words
        return (
            offset + self._words.starts[first_word + shingles[0]],
            offset + self._words.ends[last_word],
        )


def _find_spans_fast_path(
    target: np.ndarray, source: np.ndarray, length: int, slots: np.ndarray
) -> list[tuple[range, range, float]] | None:
    """Return covering spans if the overlap is too short or is one identical span, otherwise None.

    ``slots`` is a reusable hash bitmap, all False on entry and exit. Hits may be false positives.
    """
    target_slots, source_slots = (
        side.view(np.int64) & len(slots) - 1 for side in (target, source)
    )
    slices = []
    for probe_slots, build_slots in (
        (target_slots, source_slots),
        (source_slots, target_slots),
    ):
        slots[build_slots] = True
        slices.append(bounds := _bounding_slice(slots[probe_slots]))
        slots[build_slots] = False
        if bounds.stop - bounds.start < length:
            return []
    target_slice, source_slice = slices
    if target[target_slice].tobytes() != source[source_slice].tobytes():
        return None
    return [
        (
            range(target_slice.start, target_slice.stop),
            range(source_slice.start, source_slice.stop),
            1.0,
        )
    ]


def _verify_candidates(
    candidates: pa.Table, excerpts: pa.Table, likeness: SimilarityConfig
) -> pa.Table:
    """Return a bucket's verified passages, limited to those with a ``wanted`` shingle if given."""
    excerpt_lookup = {}
    for rows, texts in blocks(excerpts.to_batches(), "excerpt"):
        block = _ShingledExcerpts(
            texts, *columns(rows, "start"), likeness.shingle_words
        )
        excerpt_lookup |= {
            span: (block, row) for row, span in enumerate(zip(*columns(rows, *_OURS)))
        }
    wanted_starts = [None] * len(candidates)
    if "wanted" in candidates.column_names:
        (wanted_starts,) = columns(candidates, "wanted")
    passages = []
    schema = arrow_schema(_PASSAGE_SCHEMA)
    slots = np.zeros(_FAST_PATH_SLOTS, bool)
    sides = (zip(*columns(candidates, *side)) for side in (_OURS, _THEIRS))
    for target, source, wanted in zip(*sides, wanted_starts):
        (target_block, target_row), (source_block, source_row) = (
            excerpt_lookup[target],
            excerpt_lookup[source],
        )
        target_shingles = target_block.shingles(target_row)
        source_shingles = source_block.shingles(source_row)
        if wanted is not None:
            wanted = target_block.places(target_row, wanted)
        matches = _find_spans_fast_path(
            target_shingles, source_shingles, likeness.shingles, slots
        )
        if matches is None:
            matches = find_covering_spans(
                target_shingles, source_shingles, likeness, wanted
            )
        passages += [
            (
                target[0],
                *target_block.span(target_row, target_span),
                source[0],
                *source_block.span(source_row, source_span),
            )
            + (len(target_span) + likeness.shingle_words - 1, similarity)
            for target_span, source_span, similarity in matches
            if wanted is None
            or ((target_span.start <= wanted) & (wanted < target_span.stop)).any()
        ]
    return pa.table(list(zip(*passages)), schema) if passages else schema.empty_table()


def _drop_redundant_links(passages: DataFrame) -> DataFrame:
    """Keep only the first and last source of an exact match, as its sources duplicate each other.

    If the passage is nested in a longer exact match, that match's source replaces the last one.
    """
    passages = passages.repartition("doc_id").distinct()
    ordered_spec = Window.partitionBy("doc_id", "similarity").orderBy(
        "start", F.desc("end")
    )
    prev_max_end = F.max("end").over(
        ordered_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    passages = passages.withColumn("reached", F.zeroifnull(prev_max_end))
    passage_spec = Window.partitionBy("doc_id", "start", "end", "similarity")
    is_first, is_last = (
        F.col("source_id") == agg_fn("source_id").over(passage_spec)
        for agg_fn in (F.min, F.max)
    )
    is_outermost = F.min("reached").over(passage_spec) < F.col("end")
    is_needed = (F.col("similarity") < 1) | is_first | (is_last & is_outermost)
    return (
        passages.withColumn("needed", is_needed)
        .filter("needed")
        .drop("needed", "reached")
    )


def query_near_duplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all passages of at least 50 words that nearly duplicate one in an earlier document."""
    passages = find_near_duplicate_passages(read_table(spark, data_dir, "documents"))
    return passages.withColumnRenamed("source_id", "source_doc_id")
