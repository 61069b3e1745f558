"""Test that passage search limits shuffled data without missing matches. All text is synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from salesmart.frames import create_small_df
from salesmart.llm import crowds, passages, shared_keys
from salesmart.llm.arrays import mix64
from salesmart.llm.spans import merge_spans
from salesmart.sources.scratch import allocate_scratch_folder
from tests.llm.examples import documents, generate_text
from tests.llm.test_passages import subtrees


def test_large_duplicate_group_forms_single_cluster(spark):
    docs_df = documents(spark, dict.fromkeys(range(400), generate_text(70, 0)))
    with allocate_scratch_folder(spark, "families") as scratch_dir:
        _, spans_df = passages._find_candidate_spans(
            docs_df, passages.SimilarityConfig(), scratch_dir
        )
        assert Counter(row.family for row in spans_df.collect()) == {0: 400}


def test_common_phrase_does_not_route_piece_to_every_shard(spark):
    texts = {
        doc_id: f"{generate_text(30, doc_id)} {generate_text(6, 99)} {generate_text(30, doc_id + 0.5)}"
        for doc_id in range(40)
    }
    texts |= {doc_id: f"{texts[doc_id]} {generate_text(5, 98)}" for doc_id in range(8)}
    texts[40] = texts[0]
    spans = [(doc_id, 0, len(text.encode()), doc_id) for doc_id, text in texts.items()]
    spans_df = create_small_df(
        spark, spans, "doc_id long, start int, end int, family long"
    )
    with allocate_scratch_folder(spark, "crowd") as scratch_dir:
        empty_spans_df = merge_spans(spans_df.limit(0))
        index = crowds.ShardedPieceIndex.of(
            spans_df,
            documents(spark, texts),
            empty_spans_df,
            passages.SimilarityConfig(),
            scratch_dir,
        )
        shard_by_doc = {row.doc_id: row.shard for row in index.pieces.collect()}
        routes = {(row.doc_id, row.shard) for row in index.visits.collect()}
    assert shard_by_doc[0] != shard_by_doc[40] and routes == {
        (40, shard_by_doc[0]),
        (40, shard_by_doc[40]),
    }


@pytest.mark.parametrize("kinds", [5, 12, 40, 10_000])
def test_every_source_covering_target_position_contains_routing_shingle(kinds):
    rng = np.random.default_rng(kinds)
    config = passages.SimilarityConfig(words=12)
    num_sources = 0
    for _ in range(30):
        shingles, target_mask = rng.integers(kinds, size=30), rng.random(30) < 0.15
        unique_positions = rng.choice(30, 2, replace=False)
        shingles[unique_positions] = kinds + unique_positions
        shared_positions = np.flatnonzero(shingles < kinds)
        counts = np.zeros(len(shared_positions), crowds._GLOBAL_COUNT_DTYPE)
        is_piece_start = shared_positions == shared_positions[0]
        counts["key"] = counts["route"] = shingles[shared_positions]
        counts["shards"] = rng.integers(2, 50, kinds)[shingles[shared_positions]]
        span_filter = crowds._DenseSpanFilter(
            shared_positions,
            shingles[shared_positions],
            is_piece_start,
            target_mask,
            config,
        )
        routing_selection = crowds._select_routing_shingles(
            counts,
            span_filter(np.ones(len(shared_positions), bool)),
            is_piece_start,
            span_filter,
        )
        for start in rng.integers(22, size=10):
            source_shingles = shingles[start : start + rng.integers(8, 20)]
            source_shingles = np.where(
                (source_shingles >= kinds) | (rng.random(len(source_shingles)) < 0.05),
                -1,
                source_shingles,
            )
            matches = passages.find_covering_spans(shingles, source_shingles, config)
            if any(target_mask[span].any() for span, _, _ in matches):
                num_sources += 1
                assert np.isin(counts["key"][routing_selection], source_shingles).any()
    assert num_sources > 30


def test_window_pairing_is_identical_with_and_without_shuffle(spark):
    rng = np.random.default_rng(0)
    windows = np.zeros(1500, passages._WINDOW_DTYPE)
    windows["key"], windows["doc_id"] = rng.zipf(1.3, 1500), rng.integers(
        -300, 300, 1500
    )
    windows["signature"] = rng.integers(3, size=1500)
    for name in passages._POSITION_FIELDS:
        windows[name] = rng.permutation(1500)
    collisions_df = spark.createDataFrame(
        passages._assign_local_partners(windows, windows["key"] % 7 > 0)
    )
    remaining_df = collisions_df.filter("key IS NOT NULL").select(*windows.dtype.names)
    all_windows_df = create_small_df(
        spark, windows.tolist(), shared_keys.record_schema(windows.dtype)
    )

    def count_pairs(paired_df) -> Counter:
        window_columns = paired_df.drop("first", "previous").columns
        return Counter(
            paired_df.select(*window_columns, "first.*", "previous.*").collect()
        )

    local_pairs = count_pairs(passages._select_locally_partnered(collisions_df))
    assert local_pairs + count_pairs(
        passages._with_partners(remaining_df)
    ) == count_pairs(passages._with_partners(all_windows_df))
    assert local_pairs.total() > 500


def test_key_is_complete_only_when_all_its_records_are_colocated(spark):
    record_dtype = shared_keys.record_dtype()

    def generate_records(doc_ids, texts):
        records = np.zeros(len(doc_ids), record_dtype)
        records["key"], records["doc_id"] = texts.sizes, doc_ids
        yield records

    def count_complete(records, is_complete):
        keys, counts = np.unique(records["key"][is_complete], return_counts=True)
        return pa.table({"key": keys, "records": counts})

    sizes = np.random.default_rng(0).geometric(0.02, 400).tolist()
    docs_df = documents(
        spark, {doc_id: "x" * size for doc_id, size in enumerate(sizes)}
    ).repartition(4)
    key_counts = shared_keys.map_shared_records(
        docs_df,
        generate_records,
        record_dtype,
        count_complete,
        "key long, records long",
    ).collect()
    assert key_counts and all(
        num_records == sizes.count(key) > 1 for key, num_records in key_counts
    )


@pytest.mark.parametrize("bits", [26, 32, 50])
def test_hashes_with_equal_high_bits_produce_no_extra_windows(bits):
    hashes = np.random.default_rng(bits).permutation(3000).astype(
        np.uint64
    ) << np.uint64(bits)
    assert list(zip(*passages.compact_windows(hashes, 46))) == subtrees(
        hashes, 0, 2999, 46
    )


@pytest.mark.parametrize("size", [256, 1 << 20])
def test_fast_path_matches_exact_search(size):
    rng = np.random.default_rng(size)
    config = passages.SimilarityConfig(words=12)
    hash_slots, outcomes = np.zeros(size, bool), set()
    for _ in range(200):
        shingles = mix64(rng.integers(200, size=20, dtype=np.uint64))
        source_shingles = np.where(rng.random(20) < 0.1, ~shingles, shingles)[
            rng.integers(16) :
        ]
        matches = passages._find_spans_fast_path(
            shingles, source_shingles, config.shingles, hash_slots
        )
        assert matches is None or matches == passages.find_covering_spans(
            shingles, source_shingles, config
        )
        outcomes.add(None if matches is None else len(matches))
    assert outcomes == {None, 0, 1} and not hash_slots.any()
