"""Tests that exact substring deduplication matches a brute-force sliding-window search."""

import hashlib
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from salesmart.llm import suffixes
from tests.llm.examples import (
    collect_by_doc_id,
    documents,
    generate_text,
    with_clashing_columns,
)


def brute_force_deduplicate_spans(texts: dict, length: int) -> dict:
    """Return the removed spans and retained bytes for each document ID."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        content = (texts[doc_id] or "").encode()
        duplicate_mask = np.zeros(len(content), bool)
        for start in range(len(content) - length + 1):
            if content[start : start + length] in seen:
                duplicate_mask[start : start + length] = True
            seen.add(content[start : start + length])
        spans = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        retained_bytes = np.frombuffer(content, np.uint8)[~duplicate_mask].tobytes()
        results[doc_id] = [tuple(span) for span in spans.tolist()], retained_bytes
    return results


def collect_deduplication_results(docs, length: int) -> dict:
    rows = collect_by_doc_id(suffixes.remove_repeated_bytes(docs, length))
    return {
        doc_id: ([tuple(span) for span in row.spans], row.kept)
        for doc_id, row in rows.items()
    }


@pytest.mark.parametrize("length", [1, 7, 30, 100])
def test_edge_case_texts_match_brute_force(spark, length):
    shared_text = generate_text(60, 0)
    rng = random.Random(length)
    texts = {
        -5: None,
        0: "",
        1: "a" * 101,
        2: "xy" * 51,
        3: f"{generate_text(30, 1)} {shared_text} {generate_text(5, 2)} {shared_text}",
        4: shared_text[:99],
        5: shared_text[99:],
        6: "".join(rng.choices("ab", k=3000)),
        7: "😀é\x00" * 40,
        2**40: generate_text(12_000, 3) + shared_text,
        9: generate_text(12_000, 3)[30_000:40_000],
    }
    docs = with_clashing_columns(documents(spark, texts)).repartition(3)
    assert collect_deduplication_results(docs, length) == brute_force_deduplicate_spans(
        texts, length
    )


def test_splitting_skewed_anchors_does_not_change_results(spark, as_if_large):
    shared_text = generate_text(25, 0)
    texts = {
        doc_id: f"{generate_text(20, doc_id % 90)}{shared_text}{generate_text(20, doc_id % 70)}"
        for doc_id in range(1, 200)
    }
    actual = collect_by_doc_id(
        suffixes.find_repeated_spans(documents(spark, texts), bucket_windows=200)
    )
    expected = {
        doc_id: spans
        for doc_id, (spans, _) in brute_force_deduplicate_spans(texts, 100).items()
        if spans
    }
    assert {
        doc_id: list(map(tuple, row.spans)) for doc_id, row in actual.items()
    } == expected


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    text = generate_text(40, 0)
    docs = documents(
        spark, [(None, text), (1, text), (1, text), (2, ""), (2, text), (2, None)]
    )
    assert collect_deduplication_results(docs, 100) == brute_force_deduplicate_spans(
        {1: text, 2: text}, 100
    )
    assert collect_deduplication_results(docs.limit(0), 100) == {}


def test_deduplication_preserves_valid_utf8_and_input_columns(spark):
    shared_text = generate_text(40, 0)
    # The characters next to the passage in documents 1 and 2 share one of their two UTF-8 bytes.
    texts = {
        1: f"é{shared_text}é",
        2: f"before ĩ{shared_text}è after",
        3: None,
        4: shared_text,
    }
    docs = with_clashing_columns(documents(spark, texts))
    deduplicated = suffixes.remove_repeated_text(docs)
    assert deduplicated.columns == docs.columns
    assert {
        doc_id: (row.text, row.spans)
        for doc_id, row in collect_by_doc_id(deduplicated).items()
    } == {
        1: (texts[1], "spans"),
        2: ("before  after", "spans"),
        3: (None, "spans"),
        4: ("", "spans"),
    }


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    texts = {row["doc_id"]: row["text"] for row in rows}
    expected = {}
    for doc_id, (spans, retained_bytes) in brute_force_deduplicate_spans(
        texts, 100
    ).items():
        n_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(retained_bytes).hexdigest()
        expected[doc_id] = (
            doc_id,
            len(retained_bytes) + n_removed,
            n_removed,
            len(spans),
            digest,
        )
    actual = collect_by_doc_id(suffixes.query_repeated_bytes(spark, sample_dir))
    assert {doc_id: tuple(row) for doc_id, row in actual.items()} == expected
