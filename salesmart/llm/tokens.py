"""Encode whole texts as token ids with a pretrained tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from salesmart.llm.arrays import sizes_to_offsets
from salesmart.llm.texts import Texts

TOKEN_ID = np.dtype("<u4")

_MAX_CACHE_BYTES = 96 << 20
_BYTES_PER_ENTRY = 130


class Encoder:
    """Caching tokenizer wrapper that produces the same ids much faster, without special tokens.

    A byte-level tokenizer never merges across word boundaries. For these tokenizers, texts are
    split at word boundaries and each distinct fragment is encoded only once.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _splits_at_word_boundaries(json.loads(definition))
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: Texts) -> Texts:
        """Return each text's token ids as the raw bytes of a ``TOKEN_ID`` array."""
        boundaries = _word_boundaries(texts) if self._may_cut else texts.offsets
        fragments, indices = Texts(texts.data, boundaries).distinct()
        encoded = Texts.of(
            pa.array(self._ids_of(list(fragments)), pa.large_binary())
        ).take(indices)
        first_fragment_idx = (
            np.searchsorted(boundaries, texts.offsets) if self._may_cut else slice(None)
        )
        return Texts(encoded.data, encoded.offsets[first_fragment_idx])

    def _ids_of(self, fragments: list[bytes]) -> list[bytes]:
        if self._known_bytes > _MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        ids = list(map(self._known.get, fragments))
        cache_misses = [i for i, encoded in enumerate(ids) if encoded is None]
        for i, encoded in zip(
            cache_misses, self._encoded([fragments[i] for i in cache_misses])
        ):
            ids[i] = self._known[fragments[i]] = encoded
            self._known_bytes += _BYTES_PER_ENTRY + len(fragments[i]) + len(encoded)
        return ids

    def _encoded(self, fragments: list[bytes]) -> Texts:
        strings = list(map(bytes.decode, fragments))
        encoding = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.intp), minlength=len(fragments)
        )
        ids = np.array(encoding.ids, TOKEN_ID)
        return Texts(ids.view(np.uint8), TOKEN_ID.itemsize * sizes_to_offsets(counts))


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return the process-wide encoder, so that its cache is reused across tasks."""
    return Encoder(definition)


def _splits_at_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", [])
    contents = Texts.of(
        pa.array([token["content"] for token in added_tokens], pa.string())
    )
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and len(_word_boundaries(contents)) == len(contents.offsets)
    )


def _word_boundaries(texts: Texts) -> np.ndarray:
    """Return offsets of text boundaries and of word ends before a space, newline, comma or period."""
    data = texts.data
    # Non-ASCII whitespace is two bytes starting with C2, or three starting with E1, E2 or E3.
    is_visible = data > ord(" ")
    is_visible[1:] &= data[:-1] != 0xC2
    is_visible[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_lowercase = (data >= ord("a")) & (data <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    is_boundary[1:-1] |= is_lowercase[:-1] & (
        (data[1:] == ord(",")) | (data[1:] == ord("."))
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
