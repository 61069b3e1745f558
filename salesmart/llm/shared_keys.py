"""Find duplicate keys in a very large set of small records.

Deduplication extracts a record for every few words of the corpus, and most keys are unique. Records
are packed many to a row for the shuffle, which takes about half the bytes and a fraction of the
time of one row per record. Only records with a shared key are expanded into rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import sizing
from salesmart.llm.arrays import (
    columns,
    distinct_pairs,
    is_run_start,
    sizes_to_segment_ids,
    mix64,
)
from salesmart.llm.corpus import select_id_and_text, repartition_if_small
from salesmart.llm.tasks import map_batches, map_buckets
from salesmart.llm.texts import Texts, blocks

_RecordExtractor = Callable[[np.ndarray, Texts], Iterable[np.ndarray]]

_PACK_SCHEMA = "bucket int, proven boolean, pack binary"
_SQL_TYPE_BY_SIZE = {4: "int", 8: "long"}
_PACK_BATCH_SIZE = 500_000
_BUCKETS_PER_PARTITION = 8


def record_dtype(*int32_names: str, hashes: Sequence[str] = ()) -> np.dtype:
    """Build a dtype with 64-bit ``key``, ``doc_id`` and ``hashes`` fields, then ``int32_names``."""
    int64_fields = [(name, "<i8") for name in ("key", "doc_id", *hashes)]
    return np.dtype([*int64_fields, *((name, "<i4") for name in int32_names)])


def record_schema(dtype: np.dtype) -> str:
    return ", ".join(
        f"{name} {_SQL_TYPE_BY_SIZE[dtype[name].itemsize]}" for name in dtype.names
    )


def records_with_shared_key(
    docs: DataFrame, extract: _RecordExtractor, dtype: np.dtype
) -> DataFrame:
    """Return the records from ``extract(doc_ids, texts)`` whose key occurs more than once.

    Two records are enough to detect a duplicate, so each batch sends at most two per key to that
    key's bucket. The rest are flagged ``proven`` and salted across buckets, which prevents skew
    when a passage appears in every text.
    """

    def filter_shared(bucket: pa.Table) -> pa.Table:
        records, is_salted = _unpack_records(bucket, dtype)
        _, key_idx, counts = np.unique(
            records["key"], return_inverse=True, return_counts=True
        )
        is_shared = is_salted | (counts[key_idx] > 1)
        return pa.table({name: records[name][is_shared] for name in dtype.names})

    return map_buckets(
        _build_packs(docs, extract),
        F.col("bucket"),
        filter_shared,
        record_schema(dtype),
    )


def map_shared_records(
    docs: DataFrame,
    extract: _RecordExtractor,
    dtype: np.dtype,
    func: Callable[[np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``func`` with each bucket's `records_with_shared_key` and a mask of the *complete* ones.

    If a record is complete, all records with its key are in the same bucket and are also complete.
    """

    def process_bucket(bucket: pa.Table) -> pa.Table:
        records, is_salted = _unpack_records(bucket, dtype)
        pack_ids = sizes_to_segment_ids(
            pc.binary_length(bucket["pack"]).to_numpy() // dtype.itemsize
        )
        candidates = np.flatnonzero(
            is_salted | (_count_upper_bounds(records["key"]) > 1)
        )
        _, key_idx, counts = np.unique(
            records["key"][candidates], return_inverse=True, return_counts=True
        )
        # A key can have salted records elsewhere only if a single pack holds two of its records.
        packs_per_key = np.bincount(distinct_pairs(key_idx, pack_ids[candidates])[0])
        is_complete = packs_per_key == counts
        is_complete[key_idx[is_salted[candidates]]] = False
        is_shared = is_salted[candidates] | (counts[key_idx] > 1)
        return func(
            records.take(candidates[is_shared]), is_complete[key_idx[is_shared]]
        )

    return map_buckets(
        _build_packs(docs, extract), F.col("bucket"), process_bucket, schema
    )


def _build_packs(docs: DataFrame, extract: _RecordExtractor) -> DataFrame:
    num_buckets = _BUCKETS_PER_PARTITION * sizing.shuffle_partitions(docs.sparkSession)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, count = [], 0
        for rows, texts in blocks(batches):
            for records in extract(*columns(rows, "doc_id"), texts):
                buffer.append(records)
                count += len(records)
                if count >= _PACK_BATCH_SIZE:
                    yield _pack_records(np.concatenate(buffer), num_buckets)
                    buffer, count = [], 0
        if count:
            yield _pack_records(np.concatenate(buffer), num_buckets)

    # Sort so that a task retried after executor loss routes each record to the same bucket.
    sorted_docs = repartition_if_small(select_id_and_text(docs)).sortWithinPartitions(
        "doc_id"
    )
    return map_batches(sorted_docs, pack_partition, _PACK_SCHEMA)


def _count_upper_bounds(keys: np.ndarray) -> np.ndarray:
    """Return an upper bound on each key's count, used to filter out most keys before sorting."""
    slots = keys.view(np.int64) & (2 << len(keys).bit_length()) - 1
    return np.bincount(slots).take(slots)


def _pack_records(records: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    keys = records["key"].astype(np.uint64)
    frequent_idx = np.flatnonzero(_count_upper_bounds(keys) > 2)
    key_order = frequent_idx[np.argsort(keys[frequent_idx])]
    sorted_keys = keys[key_order]
    is_salted = np.zeros(len(keys), bool)
    is_salted[key_order[2:]] = sorted_keys[2:] == sorted_keys[:-2]
    keys[is_salted] += np.flatnonzero(is_salted).astype(np.uint64)
    routes = 2 * (mix64(keys) % np.uint64(num_buckets)).astype(np.int64) + is_salted
    route_order = np.argsort(
        routes.astype(np.min_scalar_type(2 * num_buckets)), kind="stable"
    )
    pack_starts = np.flatnonzero(is_run_start(routes[route_order]))
    pack_routes = routes[route_order[pack_starts]]
    record_bytes = (
        records.view(np.uint8).reshape(len(records), -1).take(route_order, axis=0)
    )
    # Transpose the bytes so that zeros are contiguous and compress well in the shuffle.
    packs = [
        part.T.copy().tobytes() for part in np.split(record_bytes, pack_starts[1:])
    ]
    return pa.record_batch(
        {
            "bucket": (pack_routes // 2).astype(np.int32),
            "proven": pack_routes % 2 == 1,
            "pack": packs,
        }
    )


def _unpack_records(bucket: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    packs, is_salted = columns(bucket, "pack", "proven")
    parts = [
        np.frombuffer(pack, np.uint8).reshape(dtype.itemsize, -1) for pack in packs
    ]
    records = np.frombuffer(np.hstack(parts).T.copy(), dtype)
    return records, np.repeat(is_salted, [part.shape[1] for part in parts])
