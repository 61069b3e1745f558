"""Tests for near-duplicate passages: Cartesian tree windows, injected copies and match accuracy."""

import re
from itertools import combinations, count, product

import numpy as np
import pyarrow.parquet as pq
import pytest

from salesmart.llm import crowds, passages
from salesmart.llm.arrays import sizes_to_offsets
from salesmart.sources.scratch import allocate_scratch_folder
from tests.llm.examples import (
    collect_by_doc_id,
    documents,
    generate_text,
    with_clashing_columns,
    words,
)


def extract_words(content: bytes) -> list[str]:
    return re.findall(r"[^\W_]+", content.decode().lower())


def assert_valid_passage_matches(rows: list, texts: dict) -> None:
    for (
        doc_id,
        start,
        end,
        source_id,
        source_start,
        source_end,
        n_words,
        similarity,
    ) in rows:
        doc_words = extract_words(texts[doc_id].encode()[start:end])
        source_words = extract_words(texts[source_id].encode()[source_start:source_end])
        doc_set, source_set = (
            {tuple(w[i : i + 5]) for i in range(len(w) - 4)}
            for w in (doc_words, source_words)
        )
        assert (
            source_id < doc_id
            and n_words == len(doc_words)
            and min(len(doc_words), len(source_words)) >= 50
        )
        assert (
            similarity == len(doc_set & source_set) / len(doc_set | source_set) >= 0.8
        )


def subtrees(hashes: np.ndarray, left: int, right: int, length: int) -> list[tuple]:
    if right - left + 1 < length:
        return []
    root = left + hashes[left : right + 1].argmin()
    children = subtrees(hashes, left, root - 1, length), subtrees(
        hashes, root + 1, right, length
    )
    return [*children[0], (left, right, root, root), *children[1]]


@pytest.mark.parametrize(
    ("size", "length"), [(0, 3), (2, 3), (3, 3), (50, 1), (3000, 46)]
)
def test_compact_windows_match_cartesian_subtrees_meeting_min_length(size, length):
    hashes = np.random.default_rng(size).permutation(size).astype(np.uint64)
    actual = list(zip(*passages.compact_windows(hashes, length)))
    assert actual == subtrees(hashes, 0, size - 1, length)


def test_finds_intact_span_in_long_heavily_edited_copy():
    doc = np.arange(100_000)
    source = np.where((doc % 10 < 5) | (abs(doc - 70_027) < 30), doc, -doc)
    matches = list(
        passages.find_similar_spans(doc, source, passages.SimilarityConfig())
    )
    assert [
        (70_000 in doc_span, 70_056 in source_span)
        for doc_span, source_span, _ in matches
    ] == [(True, True)]


def test_finds_passage_spanning_middle_edit_when_full_copy_is_below_threshold(spark):
    passage = words(80, 0)
    edited = [
        "edit" if pos in (8, 40, 72) else word for pos, word in enumerate(passage)
    ]
    texts = {1: " ".join(passage), 2: " ".join(edited)}
    rows = passages.find_near_duplicate_passages(documents(spark, texts)).collect()
    assert_valid_passage_matches(rows, texts)
    assert [(row.n_words, row.similarity) for row in rows] == [(63, 54 / 64)]


def brute_force_similar_pairs(
    doc: list, source: list, likeness: passages.SimilarityConfig
) -> dict:
    def enumerate_spans(shingles: list) -> list[tuple]:
        return [
            (
                range(start, end),
                set(shingles[start:end]),
                {shingles[start], shingles[end - 1]},
            )
            for start in range(len(shingles))
            for end in range(start + likeness.shingles, len(shingles) + 1)
        ]

    pairs = product(enumerate_spans(doc), enumerate_spans(source))
    return {
        (doc_span, source_span): len(doc_set & source_set) / len(doc_set | source_set)
        for (doc_span, doc_set, doc_endpoints), (
            source_span,
            source_set,
            source_endpoints,
        ) in pairs
        if doc_endpoints <= source_set and source_endpoints <= doc_set
        if len(doc_set & source_set) / len(doc_set | source_set) >= likeness.similarity
    }


@pytest.mark.parametrize("kinds", [12, 40, 10_000])
def test_span_coverage_matches_brute_force_with_scattered_edits(kinds):
    rng = np.random.default_rng(kinds)
    config = passages.SimilarityConfig(words=12)
    for _ in range(40):
        doc = rng.integers(kinds, size=30).tolist()
        rotation = rng.choice([0, 0, 4, 15])
        source = doc[rotation:] + doc[:rotation]
        for pos in rng.integers(30, size=rng.integers(3, 9)):
            source[pos : pos + rng.integers(3)] = rng.integers(
                -kinds, 0, rng.integers(3)
            ).tolist()
        expected = brute_force_similar_pairs(doc, source, config)
        matches = passages.find_covering_spans(np.array(doc), np.array(source), config)
        assert all(
            expected[doc_span, source_span] == similarity
            for doc_span, source_span, similarity in matches
        )
        covered = {pos for doc_span, _, _ in matches for pos in doc_span}
        assert covered == {pos for doc_span, _ in expected for pos in doc_span}

        target_positions = np.arange(2, 30, 9)
        matches = passages.find_covering_spans(
            np.array(doc), np.array(source), config, target_positions
        )
        assert (
            covered & set(target_positions)
            <= {pos for doc_span, _, _ in matches for pos in doc_span}
            <= covered
        )


def generate_periodic_shingles(
    rng: np.random.Generator, period: int, size: int, n_edits: int
) -> np.ndarray:
    shingles = np.arange(size) % period
    shingles[rng.integers(size, size=n_edits)] = rng.integers(-50 * n_edits, 0, n_edits)
    return shingles


@pytest.mark.parametrize("cells_at_once", [0, 300, 1_000_000])
def test_span_coverage_matches_brute_force_for_periodic_copies(
    monkeypatch, cells_at_once
):
    monkeypatch.setattr(passages, "_CELLS_AT_ONCE", cells_at_once)
    rng = np.random.default_rng(0)
    config = passages.SimilarityConfig(words=12)
    for period in 3 * [1, 2, 3, 5, 8, 11]:
        doc = generate_periodic_shingles(rng, period, 30, 3)
        source = generate_periodic_shingles(rng, period, 26, 3)
        expected = brute_force_similar_pairs(doc.tolist(), source.tolist(), config)
        matches = passages.find_covering_spans(doc, source, config)
        assert all(
            expected[doc_span, source_span] == similarity
            for doc_span, source_span, similarity in matches
        )
        covered = {pos for doc_span, _, _ in matches for pos in doc_span}
        assert covered == {pos for doc_span, _ in expected for pos in doc_span}


def test_search_steps_are_bounded_for_long_periodic_copies(monkeypatch):
    call_counter = count()
    original_smaller_boxes = passages._smaller_boxes

    def count_calls(*args):
        assert next(call_counter) < 50
        return original_smaller_boxes(*args)

    monkeypatch.setattr(passages, "_smaller_boxes", count_calls)
    rng = np.random.default_rng(0)
    doc = generate_periodic_shingles(rng, 30, 1500, 15)
    source = generate_periodic_shingles(rng, 30, 1500, 15)
    assert passages.find_covering_spans(doc, source, passages.SimilarityConfig())


def test_finds_injected_passages_without_false_positives(spark):
    texts = {}
    for seed in range(40):
        passage = words(50 + 5 * seed, seed)
        edit_positions = range(25, len(passage) - 5, 100)
        edited = [
            "edit" if pos in edit_positions else word
            for pos, word in enumerate(passage)
        ]
        heavily_edited = [
            f"{word}0" if pos % 10 == 5 else word for pos, word in enumerate(passage)
        ]
        edited[120:120] = ["some", "inserted", "words"] if seed > 30 else []
        for variant_index, variant in enumerate(
            [passage, edited, heavily_edited, passage[:40]]
        ):
            doc_id = 100 * variant_index + seed
            texts[doc_id] = (
                f"{generate_text(seed, 1000 + doc_id)}\n{' '.join(variant)}. {generate_text(70, 2000 + doc_id)}"
            )
    rows = passages.find_near_duplicate_passages(
        documents(spark, texts).repartition(3)
    ).collect()
    assert_valid_passage_matches(rows, texts)
    actual = sorted((row.doc_id, row.source_id, row.n_words) for row in rows)
    assert actual == [
        (100 + seed, seed, 50 + 5 * seed + 3 * (seed > 30)) for seed in range(40)
    ]


def test_common_passage_links_all_documents_without_emitting_all_pairs(
    spark, as_if_large
):
    texts = {
        doc_id: f"{generate_text(9, doc_id)} {generate_text(60, 0)} {generate_text(9, -doc_id - 0.5)}"
        for doc_id in range(1, 600)
    }
    rows = passages.find_near_duplicate_passages(documents(spark, texts)).collect()
    assert_valid_passage_matches(rows, texts)
    assert {row.doc_id for row in rows} == set(range(2, 600)) and len(rows) < 2 * len(
        texts
    )


def assert_finds_sources_among_decoys(spark, make_decoys, edited: bool = False) -> None:
    """Assert that 30 copies match their sources despite decoys before and between each pair."""
    texts, expected = {}, set()
    for seed in range(30):
        passage = words(50, seed)
        variants = [*make_decoys(passage, seed), passage]
        texts |= {
            100 * index + seed: " ".join(variant)
            for index, variant in enumerate(2 * variants)
        }
        if edited:
            second_copy = [*passage[:25], "edit", *passage[26:]]
            texts[100 * (2 * len(variants) - 1) + seed] = " ".join(second_copy)
        expected.add(
            (100 * (2 * len(variants) - 1) + seed, 100 * (len(variants) - 1) + seed)
        )
    rows = passages.find_near_duplicate_passages(documents(spark, texts)).collect()
    assert_valid_passage_matches(rows, texts)
    n_missed = len(expected - {(row.doc_id, row.source_id) for row in rows})
    assert n_missed == 0


@pytest.mark.parametrize("edited", [False, True])
def test_finds_source_among_decoys_sharing_half_the_passage(spark, any_size, edited):
    def make_half_passage_decoys(passage: list[str], seed: int) -> list[list[str]]:
        halves = enumerate([passage[:27], passage[23:]] * 8, 100 * (seed + 1))
        return [
            [*words(50, padding_seed), *half, *words(50, padding_seed + 0.5)]
            for padding_seed, half in halves
        ]

    assert_finds_sources_among_decoys(spark, make_half_passage_decoys, edited)


def test_finds_source_among_decoys_differing_by_one_word(spark):
    def make_single_edit_decoys(passage: list[str], seed: int) -> list[list[str]]:
        return [[*passage[:-1], "other"], ["other", *passage[1:]]]

    assert_finds_sources_among_decoys(spark, make_single_edit_decoys)


def test_boilerplate_next_to_copied_passages_does_not_generate_all_pairs(
    spark, monkeypatch
):
    candidate_counts = []
    original_passages_among = passages._passages_among

    def count_candidates(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_passages_among(candidates, *args)

    monkeypatch.setattr(passages, "_passages_among", count_candidates)
    texts = {
        100 * copy_index + seed: generate_text(60, seed)
        for copy_index in range(4)
        for seed in range(100)
    }
    texts |= {
        400 + seed: f"{generate_text(13, 1000)} {generate_text(60, seed)}"
        for seed in range(100)
    }
    rows = passages.find_near_duplicate_passages(documents(spark, texts)).collect()
    assert_valid_passage_matches(rows, texts)
    assert {row.doc_id for row in rows} == set(range(100, 500))
    assert len(candidate_counts) == 3 and candidate_counts[-1] < 500


def test_finds_copied_text_in_near_duplicates_without_verifying_all_pairs(
    spark, monkeypatch
):
    candidate_counts = []
    original_passages_among = passages._passages_among

    def count_candidates(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_passages_among(candidates, *args)

    monkeypatch.setattr(passages, "_passages_among", count_candidates)
    rng = np.random.default_rng(0)
    n_copies = 120
    passage = words(200, 0)
    edit_positions = [set(rng.integers(200, size=6)) for _ in range(n_copies)]
    variants = [
        [
            f"edit{doc_id}x{pos}" if pos in edit_positions[doc_id] else word
            for pos, word in enumerate(passage)
        ]
        for doc_id in range(n_copies)
    ]
    texts = dict(enumerate(map(" ".join, variants)))
    rows = passages.find_near_duplicate_passages(documents(spark, texts)).collect()
    assert_valid_passage_matches(rows, texts)
    assert sum(candidate_counts[1:]) < 3 * n_copies

    shingles = [
        np.array([hash(tuple(w[pos : pos + 5])) for pos in range(196)])
        for w in variants
    ]
    first_seen = {
        shingle: doc_id for doc_id in reversed(texts) for shingle in shingles[doc_id]
    }
    expected, covered = set(), set()
    for source_id, doc_id in combinations(range(n_copies), 2):
        matches = passages.find_covering_spans(
            shingles[doc_id], shingles[source_id], passages.SimilarityConfig()
        )
        copied = [
            pos
            for doc_span, _, _ in matches
            for pos in doc_span
            if first_seen[shingles[doc_id][pos]] < doc_id
        ]
        expected |= {(doc_id, pos + offset) for pos in copied for offset in range(5)}
    for row in rows:
        start_word = len(extract_words(texts[row.doc_id].encode()[: row.start]))
        covered |= {(row.doc_id, start_word + offset) for offset in range(row.n_words)}
    assert expected and expected <= covered


@pytest.mark.parametrize("kinds", [3, 12, 40, 10_000])
def test_source_pruning_has_no_false_negatives(kinds):
    rng = np.random.default_rng(kinds)
    config = passages.SimilarityConfig(words=12)
    for _ in range(10):
        doc = rng.integers(kinds, size=30).tolist()
        sources = [doc[rotation:] + doc[:rotation] for rotation in 3 * [0, 0, 4, 15]]
        for source in sources:
            for pos in rng.integers(30, size=rng.integers(3, 9)):
                source[pos : pos + rng.integers(3)] = rng.integers(
                    -kinds, 0, rng.integers(3)
                )
        rows = [*sources, doc]
        shingle_ids = np.unique(np.concatenate(rows), return_inverse=True)[1]
        tile = crowds.Tile(shingle_ids, sizes_to_offsets(list(map(len, rows))), config)
        expected = {
            (source_index, pos)
            for source_index, source in enumerate(map(np.array, sources))
            for doc_span, _, _ in passages.find_covering_spans(
                np.array(doc), source, config
            )
            for pos in doc_span
        }
        candidates = {
            (source_index, pos)
            for pos in range(30)
            for source_index, _ in tile.possible_sources(
                12, np.arange(12), np.array([pos]), True
            )
        }
        assert expected <= candidates
        assert kinds < 10_000 or len(candidates) < 12 * 30


def test_tiling_avoids_shuffling_text_once_per_pair(spark, as_if_large):
    docs = documents(
        spark, {doc_id: generate_text(300, doc_id) for doc_id in range(200)}
    )
    doc_spans = spark.range(200).selectExpr("id AS doc_id", "0 AS start", "1000 AS end")
    source_spans = doc_spans.toDF("source_id", "source_start", "source_end")
    with allocate_scratch_folder(spark, "tiles") as scratch:
        tiled_pairs = passages._assign_tiles(
            scratch.store(doc_spans.crossJoin(source_spans)), scratch
        )
        bucket_sizes = [
            row["count"] for row in tiled_pairs.groupBy("bucket").count().collect()
        ]
        assert (
            sum(bucket_sizes) == 200 * 200 and max(bucket_sizes) < sum(bucket_sizes) / 4
        )
        assert (
            passages._excerpts_by_bucket(tiled_pairs, docs, scratch).count() <= 8 * 200
        )


def test_handles_edge_case_rows_and_empty_input(spark):
    text = generate_text(60_000, 0)
    repetitive_text = "la " * 500
    rows = [
        (None, text),
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (4, f"Look: {text}!"),
    ]
    rows += [
        (5, repetitive_text),
        (6, repetitive_text),
        (7, f"{generate_text(80, 1)} {generate_text(80, 1)}"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated = passages.remove_near_duplicate_passages(docs)
    assert deduplicated.columns == docs.columns
    expected = dict(rows[1:]) | {4: "Look: !", 6: " "}
    assert {
        doc_id: row.text for doc_id, row in collect_by_doc_id(deduplicated).items()
    } == expected
    assert passages.find_near_duplicate_passages(docs.limit(0)).isEmpty()


def test_finds_all_exact_duplicate_passages_in_sample_corpus(spark, large_sample_dir):
    corpus = pq.read_table(f"{large_sample_dir}/documents.parquet").to_pydict()
    texts = dict(zip(corpus["doc_id"], corpus["text"]))
    first_seen = {}
    expected_ids = set()
    for doc_id in sorted(texts):
        doc_words = extract_words(texts[doc_id].encode())
        for window_hash in map(hash, zip(*(doc_words[shift:] for shift in range(50)))):
            if first_seen.setdefault(window_hash, doc_id) != doc_id:
                expected_ids.add(doc_id)
    rows = passages.query_near_duplicate_passages(spark, large_sample_dir).collect()
    assert_valid_passage_matches(rows, texts)
    assert expected_ids and expected_ids <= {row.doc_id for row in rows}
