"""A word-level tokenization cache, and the packed binary format for token ids in Spark.

Regex-based tokenizers never merge across the boundary before a word's leading space, or between a letter and trailing
punctuation. Splitting at these boundaries preserves the token ids and reduces most of the work to cache lookups.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from strata.llm.arrays import Ragged
from strata.llm.workers import apply_model

# Token ids are packed into one byte string per text, as little-endian unsigned 32-bit integers.
PACKED_ID = "<u4"

# Memory overhead of a dict entry and its two bytes objects, excluding their contents.
_ENTRY_BYTES = 140

# Larger slices have a lower proportion of distinct words, and only distinct words need individual lookups.
WORD_SLICE_BYTES = 4 << 20


def _byte_class(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_LETTER = _byte_class(string.ascii_letters.encode())
_CLOSING = _byte_class(b'\n!"#$%&()*+,.:;=?')
# ASCII whitespace, plus the UTF-8 lead bytes of all other whitespace characters.
_MAY_BE_SPACE = _byte_class(b"\t\n\v\f\r \xc2\xe1\xe2\xe3")


def find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets, including both ends, where splitting UTF-8 text preserves its tokens."""
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = _LETTER.take(data[:-1]) & _CLOSING.take(data[1:])
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & ~_MAY_BE_SPACE.take(data[1:])
    return is_boundary


class WordCache:
    """A per-worker cache of packed token ids by word, cleared when it exceeds ``max_bytes``."""

    def __init__(self, max_bytes: int = 256 << 20):
        self._max_bytes = max_bytes
        self._bytes = 0
        self._known = {}

    def encode(
        self, texts: pa.Array, encode_words: Callable[[list[bytes]], Sequence[bytes]]
    ) -> pa.Array:
        """Return the packed token ids of each text, calling ``encode_words`` for cache misses."""
        texts = Ragged.from_bytes(texts)
        boundaries = find_safe_boundaries(texts.values)
        # A text's last byte is followed by the next text, which must not affect its boundaries.
        boundaries[texts.offsets[1:] - 1] = False
        boundaries[texts.offsets] = True
        boundaries = np.flatnonzero(boundaries)
        words = Ragged(texts.values, boundaries).to_bytes().dictionary_encode()
        packed = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist(), encode_words
        )
        ids = Ragged.from_bytes(pa.array(packed, pa.large_binary()).take(words.indices))
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, texts.offsets)]
        ).to_bytes()

    def _look_up(
        self, words: list[bytes], encode_words: Callable[[list[bytes]], Sequence[bytes]]
    ) -> list[bytes]:
        if self._bytes > self._max_bytes:
            self._bytes, self._known = 0, {}
        packed = list(map(self._known.get, words))
        miss_indices = [index for index, ids in enumerate(packed) if ids is None]
        uncached_words = [words[index] for index in miss_indices]
        encoded = encode_words(uncached_words)
        for index, word, ids in zip(miss_indices, uncached_words, encoded, strict=True):
            packed[index] = self._known[word] = ids
        self._bytes += (
            _ENTRY_BYTES * len(uncached_words)
            + sum(map(len, uncached_words))
            + sum(map(len, encoded))
        )
        return packed


def unpack_ids(spark: SparkSession, packed: Column) -> Column:
    """Unpack token ids into an integer array. Null input gives an empty array."""
    return apply_model(spark, PACKED_ID, _unpack, packed, returns="array<bigint>")


def _unpack(dtype: str, packed: pa.Array) -> pa.Array:
    ids = Ragged.from_bytes(packed, dtype)
    return pa.ListArray.from_arrays(
        ids.offsets.astype(np.int32), ids.values.astype(np.int64)
    )
