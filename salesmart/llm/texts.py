"""Batches of texts stored in one UTF-8 buffer, the format in which tasks process documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesmart.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    mix64,
)

# Sentinel for positions past the end of a text, outside the range of byte values.
PADDING = 256
BLOCK_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """Texts in a contiguous byte buffer, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | pa.ChunkedArray) -> Texts:
        """Wrap an Arrow string or binary column, treating nulls as empty texts."""
        values = pc.fill_null(values.cast(pa.large_binary()), b"")
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        if len(values) == 0:
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return iter(self.arrow().to_numpy(zero_copy_only=False))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def take(self, indices: np.ndarray) -> Texts:
        return Texts.of(self.arrow().take(indices))

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position in ``data``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def distinct(self) -> tuple[Texts, np.ndarray]:
        """Dictionary-encode the texts, returning the distinct values and each text's index."""
        encoded = self.arrow().dictionary_encode()
        return Texts.of(encoded.dictionary), encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each text from its length and its 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)
        sizes = self.sizes
        hashes = mix64(
            windows[self.offsets[:-1]] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        )
        long_idx = np.flatnonzero(sizes > 8)
        counts = (sizes[long_idx] - 1) // 8
        text_idx = np.repeat(long_idx, counts)
        starts = 8 * concat_ranges(1, counts)
        chunks = (
            windows[self.offsets[text_idx] + starts]
            & _LOW_BYTE_MASKS[np.minimum(sizes[text_idx] - starts, 8)]
        )
        np.add.at(
            hashes, text_idx, mix64(chunks + GOLDEN_RATIO_64 * starts.astype(np.uint64))
        )
        return hashes + sizes.astype(np.uint64)

    def among(self, values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in ``data`` that occur in ``values``."""
        table = bytes(value in values for value in range(256))
        return np.frombuffer(bytearray(self.data).translate(table), bool)

    def runs(self, mask: np.ndarray) -> tuple[Texts, np.ndarray]:
        """Return each text's maximal runs of selected bytes and their start offsets in ``data``."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Texts(self.data[mask], sizes_to_offsets(ends - starts)), starts

    def strides(self, stride: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and relative start offset of each ``stride``-byte chunk.

        Every text has at least one chunk, even if it is empty.
        """
        counts = np.maximum(1, -(-self.sizes // stride))
        return sizes_to_segment_ids(counts), stride * concat_ranges(0, counts)

    def padded(
        self, text_idx: np.ndarray, starts: np.ndarray, width: int
    ) -> np.ndarray:
        """Return one right-padded column of ``width`` byte values per text index and start."""
        if len(self.data) == 0:
            return np.full((width, len(text_idx)), PADDING)
        positions = self.offsets[text_idx] + starts + np.arange(width)[:, None]
        values = self.data.take(positions, mode="clip").astype(np.intp)
        values[positions >= self.offsets[text_idx + 1]] = PADDING
        return values


def blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Split batches into blocks of about ``BLOCK_BYTES`` of text. A longer text gets its own block."""
    for batch in batches:
        offsets = Texts.of(batch.column(column)).offsets
        start_row = 0
        while start_row < batch.num_rows:
            end_row = (
                np.searchsorted(offsets, offsets[start_row] + BLOCK_BYTES, "right") - 1
            )
            block = batch.slice(start_row, max(1, end_row - start_row))
            yield block, Texts.of(block.column(column))
            start_row += block.num_rows
