"""Pack tokenised documents into as few training sequences as possible, splitting only long ones.

Spark computes a fixed-size histogram of piece lengths, which `salesmart.llm.patterns` turns into a
bin-packing plan. The plan's slots and the pieces are then both numbered in order of length, so each
piece can be assigned to a sequence from its row number alone.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from functools import partial
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.frames import create_small_df
from salesmart.llm.arrays import sizes_to_offsets, sizes_to_segment_ids, concat_ranges
from salesmart.llm.corpus import select_id_and_text, read_table, repartition_if_small
from salesmart.llm.patterns import Pattern, plan_bins
from salesmart.llm.tasks import arrow_schema, map_batches, settle
from salesmart.llm.texts import Texts, blocks
from salesmart.llm.tokens import TOKEN_ID, shared_encoder
from salesmart.operators.ordering import with_row_number

MAX_SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT_ID = 2

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
# Longer sequences use wider length buckets, which bounds the size of the least-squares fit.
_MAX_DISTINCT_SIZES = 1024


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    end_id: int = END_OF_DOCUMENT_ID,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenise each text, append ``end_id`` and split it into pieces of ``capacity`` tokens.

    Only a document's first piece may be shorter. Each row has ``doc_id``, ``piece`` (zero-based),
    the ``start`` and ``length`` of its tokens, ``ids_crc32`` and, if ``with_ids`` is set, the token
    ``ids`` as little-endian 32-bit integers. A null or empty text yields only ``end_id``. Duplicate
    rows and rows with a null id are kept. Other columns are ignored.
    """
    schema = f"{_PIECE_SCHEMA}, ids binary" if with_ids else _PIECE_SCHEMA
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenize = partial(
        _tokenize_batches,
        definition=definition,
        capacity=capacity,
        end_id=end_id,
        schema=schema,
    )
    return map_batches(repartition_if_small(select_id_and_text(docs)), tokenize, schema)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    end_id: int = END_OF_DOCUMENT_ID,
    with_ids: bool = True,
) -> DataFrame:
    """Assign each piece from `tokenize_into_pieces` a ``sequence_id`` and an ``offset`` within it.

    Pieces are contiguous within a sequence, and those of equal length are assigned in id order.
    Empty input gives an empty result.
    """
    bucket_width = math.ceil(capacity / _MAX_DISTINCT_SIZES)
    pieces = settle(
        tokenize_into_pieces(docs, tokenizer_file, capacity, end_id, with_ids)
    )
    size_bucket = F.least(
        F.ceil(F.col("length") / bucket_width), F.lit(capacity // bucket_width)
    )
    sized_pieces = pieces.withColumn("size", size_bucket)
    histogram = np.zeros(capacity // bucket_width + 1, np.int64)
    for size, count in sized_pieces.groupBy("size").count().collect():
        histogram[size] = count
    slot_ranges = create_small_df(
        docs.sparkSession,
        _places(plan_bins(histogram)),
        "size long, first long, last long, first_sequence long, per_sequence long",
    )
    offset_window = Window.partitionBy("sequence_id").orderBy(F.desc("number"))
    return (
        with_row_number(
            sized_pieces, ["size", "doc_id", "piece", "ids_crc32"], "number"
        )
        .join(F.broadcast(slot_ranges), "size")
        .filter("number BETWEEN first AND last")
        .withColumn(
            "sequence_id", F.expr("first_sequence + (number - first) DIV per_sequence")
        )
        .withColumn("offset", F.sum("length").over(offset_window) - F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def build_training_sequences(packed: DataFrame) -> DataFrame:
    """Return the concatenated token ``ids`` and piece start ``offsets`` per ``sequence_id``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    concatenated_ids = F.aggregate(
        pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return packed.groupBy("sequence_id").agg(
        concatenated_ids.alias("ids"), pieces["offset"].alias("offsets")
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
    definition: str,
    capacity: int,
    end_id: int,
    schema: str,
) -> Iterator[pa.RecordBatch]:
    for batch, texts in blocks(batches):
        encoded = shared_encoder(definition).encode(texts)
        doc_ends = encoded.offsets[1:] // TOKEN_ID.itemsize
        token_ids = np.insert(encoded.data.view(TOKEN_ID), doc_ends, end_id)
        token_counts = np.diff(doc_ends, prepend=0) + 1
        piece_counts = -(-token_counts // capacity)
        text_idx = sizes_to_segment_ids(piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        piece_ends = (
            token_counts[text_idx] - (piece_counts[text_idx] - 1 - piece_idx) * capacity
        )
        piece_lengths = np.minimum(piece_ends, capacity)
        piece_bytes = Texts(
            token_ids.view(np.uint8),
            TOKEN_ID.itemsize * sizes_to_offsets(piece_lengths),
        )
        output_columns = {
            "doc_id": batch["doc_id"].take(text_idx),
            "piece": piece_idx,
            "start": piece_ends - piece_lengths,
            "length": piece_lengths,
            "ids_crc32": list(map(crc32, piece_bytes)),
            "ids": piece_bytes.arrow(),
        }
        yield pa.RecordBatch.from_pydict(output_columns, arrow_schema(schema))


def _places(plan: Counter[Pattern]) -> Iterator[tuple[int, ...]]:
    """For each size in each pattern, yield the range of piece numbers assigned to its sequences.

    A plan has a few patterns per size, so this yields at most a few thousand rows.
    """
    slots, num_sequences, num_pieces = [], 0, 0
    for pattern, repeats in plan.items():
        slots += [
            (size, num_sequences, per_sequence, repeats)
            for size, per_sequence in Counter(pattern).items()
        ]
        num_sequences += repeats
    for size, first_sequence, per_sequence, repeats in sorted(slots):
        yield size, num_pieces + 1, num_pieces + per_sequence * repeats, first_sequence, per_sequence
        num_pieces += per_sequence * repeats


def default_tokenizer_file() -> str:
    """Return the path of the 50,257-token byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "Set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def query_packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 1,024-token sequences and return each piece's sequence and offset."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, default_tokenizer_file(), with_ids=False)
