"""Test that sequence packing preserves all tokens, respects capacity and needs little padding."""

import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from salesmart.llm import packing, patterns
from salesmart.llm.texts import Texts
from salesmart.llm.tokens import TOKEN_ID, Encoder
from tests.llm.examples import documents, generate_text, with_clashing_columns


def reference_token_ids(
    texts: list, tokenizer_file: str | None = None
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file or packing.default_tokenizer_file())
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def assert_packed(rows: list, docs: list[tuple], capacity: int) -> int:
    """Check the contents and offsets of the packed pieces and return the number of sequences."""
    expected = Counter()
    for (doc_id, _), ids in zip(docs, reference_token_ids([text for _, text in docs])):
        ids = np.array([*ids, 2], TOKEN_ID)
        starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
        for piece_index, (start, piece) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            expected[doc_id, piece_index, start, len(piece), zlib.crc32(piece)] += 1
    assert Counter(row[:5] for row in rows) == expected
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_matches_reference_tokenizer(vocabulary):
    tokenizer_file = Path(packing.default_tokenizer_file()).with_name(vocabulary)
    fragments = [
        *"   \n\n\t\r.,'aZ7é語😀\xa0\x85\x1f 　\x00",
        "the",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    encoder = Encoder(tokenizer_file.read_text(encoding="utf-8"))
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    for batch in ([""], texts[:1000], texts):
        encoded = encoder.encode(Texts.of(pa.array(batch)))
        actual = [np.frombuffer(ids, TOKEN_ID).tolist() for ids in encoded]
        assert actual == reference_token_ids(batch, str(tokenizer_file))


@pytest.mark.parametrize("seed", range(5))
def test_pattern_fit_is_optimal_and_bin_plan_covers_all_items(seed):
    rng = np.random.default_rng(seed)
    histogram = np.append(0, rng.integers(0, 10 ** (2 * seed + 1), 60))
    full_patterns = patterns.full_patterns(60)
    repeats = patterns.fit_repeats(full_patterns, histogram)
    residual = histogram - np.bincount(full_patterns.ravel(), np.repeat(repeats, 3))
    neg_gradient = (
        np.append(0, residual[1:])[full_patterns].sum(axis=1) / histogram.max()
    )
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 1e-6
        and abs(neg_gradient[repeats > 0]).max() < 1e-6
    )

    planned_counts = np.zeros_like(histogram)
    for pattern, num_bins in patterns.plan_bins(histogram).items():
        assert sum(pattern) <= 60
        np.add.at(planned_counts, list(pattern), num_bins)
    assert (planned_counts == histogram).all()


def test_pattern_packing_beats_best_fit_on_adversarial_input():
    histogram = np.bincount([4, 3, 3] * 600, minlength=11)
    assert patterns.plan_bins(histogram).total() == 600
    assert patterns.pack_best_fit(histogram).total() == 700


@pytest.mark.parametrize("capacity", [16, 2500])
def test_edge_case_rows_round_trip_through_packed_sequences(spark, capacity):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (3, "other"),
    ]
    rows += [
        (4, " a" * (capacity - 1)),
        (5, " a" * capacity),
        (6, generate_text(5000, 0)),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    tokenizer_file = packing.default_tokenizer_file()
    packed_df = packing.pack_documents(docs_df, tokenizer_file, capacity)
    pieces = packed_df.collect()
    assert_packed(pieces, rows, capacity)
    sequences = {
        row.sequence_id: row
        for row in packing.build_training_sequences(packed_df).collect()
    }
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        ids = np.frombuffer(sequence.ids, TOKEN_ID)[
            piece.offset : piece.offset + piece.length
        ]
        assert zlib.crc32(ids) == piece.ids_crc32 and piece.offset in sequence.offsets
    assert packing.pack_documents(docs_df.limit(0), tokenizer_file, capacity).isEmpty()


def test_sample_corpus_sequence_count_is_near_lower_bound(spark, sample_dir):
    corpus = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    rows = packing.query_packed_pieces(spark, sample_dir).collect()
    num_sequences = assert_packed(
        rows, list(zip(corpus["doc_id"], corpus["text"])), 1024
    )
    assert num_sequences <= 1.005 * math.ceil(sum(row.length for row in rows) / 1024)
