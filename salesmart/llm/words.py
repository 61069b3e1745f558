"""Split a block of texts into words: runs of letters and digits, compared in lowercase."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesmart.llm.arrays import sizes_to_segment_ids
from salesmart.llm.texts import Texts

_CANDIDATE_WORD_BYTES = bytes(
    value for value in range(256) if value > 127 or chr(value).isalnum()
)
# UTF-8 lead bytes and sequence lengths for U+0080 to U+00BF and U+2000 to U+2FFF, which contain
# spaces, punctuation and symbols. All other non-ASCII characters are treated as letters.
_SYMBOL_LENGTH_BY_LEAD_BYTE = {0xC2: 2, 0xE2: 3}


@dataclass(frozen=True)
class Words:
    """Words of a block. Word ``i`` is in text ``text[i]``, at block bytes ``starts[i]:ends[i]``.

    Its lowercase form is ``vocabulary[entry[i]]``, so a repeated word is processed once per block.
    """

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    spellings: Texts

    @classmethod
    def of(cls, texts: Texts) -> Words:
        is_word_byte = texts.among(_CANDIDATE_WORD_BYTES)
        for lead_byte, size in _SYMBOL_LENGTH_BY_LEAD_BYTE.items():
            is_word_byte[
                np.flatnonzero(texts.data == lead_byte)[:, None] + np.arange(size)
            ] = False
        words, starts = texts.runs(is_word_byte)
        text_idx = sizes_to_segment_ids(np.diff(np.searchsorted(starts, texts.offsets)))
        return cls(text_idx, starts, starts + words.sizes, words)

    @property
    def vocabulary(self) -> pa.Array:
        return self._dictionary[0]

    @property
    def entry(self) -> np.ndarray:
        return self._dictionary[1]

    def hashes(self) -> np.ndarray:
        # Hashing every word is faster than deduplicating first.
        return Texts.of(_to_lowercase(self.spellings)).hashes()

    @cached_property
    def _dictionary(self) -> tuple[pa.Array, np.ndarray]:
        distinct_words, vocab_idx = self.spellings.distinct()
        return _to_lowercase(distinct_words), vocab_idx


def _to_lowercase(words: Texts) -> pa.Array:
    return pc.utf8_lower(words.arrow().view(pa.large_string()))
