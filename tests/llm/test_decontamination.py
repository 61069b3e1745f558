"""Test that spaced-seed matching finds the same overlaps as a brute-force search."""

import random
import re

import pyarrow.parquet as pq
import pytest

from salesmart.frames import create_small_df
from salesmart.llm import decontamination
from salesmart.llm.decontamination import OverlapConfig
from tests.llm.examples import (
    collect_by_doc_id,
    documents,
    generate_text,
    with_clashing_columns,
    words,
)


def items(spark, rows):
    return create_small_df(spark, rows, "item_id long, text string")


def brute_force_overlap_spans(
    doc_words: list[str], item_words: list[str], config: OverlapConfig
) -> set[tuple[int, int]]:
    width = min(len(item_words), config.words)
    max_substitutions = config.substitutions if width == config.words else 0
    return {
        (doc_start, doc_start + width)
        for doc_start in range(len(doc_words) - width + 1)
        for item_start in range(len(item_words) - width + 1)
        if width >= config.fewest_words
        and sum(
            doc_words[doc_start + i] != item_words[item_start + i] for i in range(width)
        )
        <= max_substitutions
    }


@pytest.mark.parametrize(
    "overlap", [OverlapConfig(), OverlapConfig(11, 3, 5), OverlapConfig(6, 0, 6)]
)
def test_overlaps_match_brute_force(spark, overlap, any_size):
    # A two-word vocabulary produces every kind of near match by chance.
    rng = random.Random(0)
    words_by_doc = {
        doc_id: rng.choices(["x", "y"], k=3 * doc_id) for doc_id in range(25)
    }
    words_by_item = {
        item_id: rng.choices(["x", "y"], k=item_id) for item_id in range(4, 22)
    }
    expected = {
        (doc_id, item_id, *span)
        for doc_id, doc_words in words_by_doc.items()
        for item_id, item_words in words_by_item.items()
        for span in brute_force_overlap_spans(doc_words, item_words, overlap)
    }
    docs_df = documents(
        spark, {doc_id: " ".join(tokens) for doc_id, tokens in words_by_doc.items()}
    )
    benchmark_df = items(
        spark,
        [(item_id, " ".join(tokens)) for item_id, tokens in words_by_item.items()],
    )
    actual = decontamination.find_benchmark_overlaps(
        docs_df, benchmark_df, overlap
    ).collect()
    assert len(expected) > 100 and sorted(map(tuple, actual)) == sorted(expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    item_words = words(20, 0, "abcdé")
    text = " ".join(item_words)
    edited = ", ".join(
        "other" if i % 7 == 3 else word.upper() for i, word in enumerate(item_words)
    )
    benchmark_df = items(
        spark, [(1, text), (1, text), (None, text), (2, None), (3, ""), (4, "short")]
    )
    rows = [(None, text), (1, None), (2, ""), (3, "short"), (4, edited), (4, edited)]
    rows += [
        (5, f"{generate_text(100_000, 1)}\n{text}"),
        (6, " ".join(item_words[:10]) + " a b c"),
    ]
    docs_df, benchmark_df = map(
        with_clashing_columns, (documents(spark, rows), benchmark_df)
    )
    assert sorted(
        map(
            tuple, decontamination.detect_contamination(docs_df, benchmark_df).collect()
        )
    ) == [
        (1, False, 0, 0),
        (2, False, 0, 0),
        (3, False, 0, 0),
        (4, True, 2, 20),
        (5, True, 2, 20),
        (6, False, 0, 0),
    ]
    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and sorted(
        collect_by_doc_id(clean_df)
    ) == [1, 2, 3, 6]
    assert (
        decontamination.drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 6
    )
    assert decontamination.detect_contamination(
        docs_df.limit(0), benchmark_df
    ).isEmpty()


def test_detects_all_quoted_benchmark_items_in_sample_corpus(spark, sample_dir):
    def extract_ngrams(text: str, n: int) -> set[tuple]:
        tokens = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(tokens[offset:] for offset in range(n))))

    item_texts = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    item_13grams, item_4grams = (
        set().union(*(extract_ngrams(text, n) for text in item_texts)) for n in (13, 4)
    )
    results = collect_by_doc_id(decontamination.query_contamination(spark, sample_dir))
    assert any(row.contaminated for row in results.values())
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        must_flag = bool(extract_ngrams(doc["text"], 13) & item_13grams)
        may_flag = bool(extract_ngrams(doc["text"], 4) & item_4grams)
        assert must_flag <= results[doc["doc_id"]].contaminated <= may_flag
