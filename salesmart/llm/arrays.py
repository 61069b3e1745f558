"""NumPy utilities shared across operators: run detection, sliding windows and hashing."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_XXH64_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)


def columns(table: pa.Table | pa.RecordBatch, *cols: str) -> list[np.ndarray]:
    """Return the named Arrow columns as NumPy arrays. The columns must not contain nulls."""
    return [table.column(col).to_numpy(zero_copy_only=False) for col in cols]


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any key differs from its predecessor."""
    mask = np.zeros(len(keys[0]), bool)
    mask[:1] = True
    for key in keys:
        mask[1:] |= key[1:] != key[:-1]
    return mask


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate ``(left, right)`` pairs. Values must be integers in ``[0, 2^31)``."""
    pairs = np.sort(left.astype(np.int64) << 32 | right)
    pairs = pairs[is_run_start(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment ID, given the sizes of contiguous segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def xxh64(values: np.ndarray, seed: int = 42) -> np.ndarray:
    """Return the unsigned XXH64 of each 64-bit value, bit-identical to Spark's ``xxhash64``."""
    p1, p2, p3, p4, p5 = _XXH64_PRIMES
    hashes = _rotate_left(values.view(np.uint64) * p2, 31) * p1 ^ p5 + np.uint64(
        seed + 8
    )
    hashes = _rotate_left(hashes, 27) * p1 + p4
    hashes = (hashes ^ hashes >> np.uint64(33)) * p2
    hashes = (hashes ^ hashes >> np.uint64(29)) * p3
    return hashes ^ hashes >> np.uint64(32)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << np.uint64(bits) | values >> np.uint64(64 - bits)


def sliding_reduce(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window in log(window_size) steps. Combined subwindows may overlap."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def window_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``window_size`` values."""
    return mix64(sliding_reduce(values.astype(np.uint64), window_size, _combine_hashes))


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    hashes = left * GOLDEN_RATIO_64
    hashes ^= hashes >> np.uint64(29)
    hashes += right
    return hashes
