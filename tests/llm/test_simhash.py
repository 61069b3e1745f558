"""Tests that SimHash groups match a brute-force pairwise comparison of fingerprints."""

import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from salesmart.frames import create_small_df
from salesmart.llm import simhash
from tests.llm.examples import (
    collect_by_doc_id,
    documents,
    generate_text,
    with_clashing_columns,
)


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(fingerprints: dict, distance: int = 3) -> dict:
    components = {}
    for root in sorted(fingerprints):
        stack = [root]
        while stack:
            doc_id = stack.pop()
            if doc_id not in components:
                components[doc_id] = root
                fingerprint = fingerprints[doc_id]
                stack += [
                    k
                    for k, f in fingerprints.items()
                    if (f ^ fingerprint).bit_count() <= distance
                ]
    return components


def test_fingerprints_match_reference_for_edge_case_texts():
    for text in ["", " \t", "One", "one TWO", "É\x0bb\x1cc\xa0d e", "a b " * 40_000]:
        assert simhash.fingerprint(text.encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize(
    ("distance", "segment_bits", "tile"), [(3, 2, 512), (3, 8, 4), (5, 4, 8)]
)
def test_components_match_brute_force_for_chains_and_dense_clusters(
    spark, distance, segment_bits, tile
):
    rng = random.Random(distance)
    values = [0, 2**64 - 1]
    for _ in range(400):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(0, distance + 2))
        )
        values.append(rng.choice(values) ^ flip_mask)
    fingerprints = dict(zip(rng.sample(range(-500, 500), len(values)), values))
    signed_values = np.array(values, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_small_df(
        spark, zip(fingerprints, signed_values), "doc_id long, fingerprint long"
    )
    actual = collect_by_doc_id(
        simhash.fingerprint_components(fingerprints_df, distance, segment_bits, tile)
    )
    assert {k: row.component_id for k, row in actual.items()} == brute_force_components(
        fingerprints, distance
    )


@pytest.mark.parametrize("points", [10, 10**7, 10**11])
def test_at_least_one_grid_mask_excludes_any_three_flipped_bits(points):
    grid_masks = simhash.grid_masks(points, 3, 2).view(np.uint64).tolist()
    rng = random.Random(0)
    for _ in range(2000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(grid_mask & flip_mask == 0 for grid_mask in grid_masks)


def test_handles_edge_case_rows_and_empty_input(spark, as_if_large):
    text = generate_text(3000, 0)
    rows = [
        (None, text),
        (1, None),
        (2, " "),
        (3, text),
        (3, text),
        (4, f"{text} more"),
        (5, "a"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    groups = (
        simhash.near_duplicate_groups(docs).select("doc_id", "component_id").collect()
    )
    assert sorted(map(tuple, groups)) == [(1, 1), (2, 1), (3, 3), (4, 3), (5, 5)]
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated.collect()) == [1, 3, 5]
    assert simhash.near_duplicate_groups(docs.limit(0)).isEmpty()


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    fingerprints = {row["doc_id"]: reference_simhash(row["text"]) for row in rows}
    components = brute_force_components(fingerprints)
    expected = [
        (doc_id, f"{fingerprint:016x}", components[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    actual = simhash.query_near_duplicate_groups(spark, sample_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
