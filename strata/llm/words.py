"""Word tokenization: split on ASCII punctuation, whitespace and control characters, and lowercase A-Z."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.llm.arrays import GOLDEN_GAMMA, Ragged, mix64, lengths_to_offsets

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]++"
_SPACE = ord(" ")
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalised_words(text: Column) -> Column:
    """Split text into an array of normalised words using Spark SQL."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(_WORD), 0)


class Words:
    """The normalised words of a batch of texts.

    Attributes:
        texts: The normalised bytes of each text.
        starts, ends: Each word's byte offsets within the batch.
        hashes: The 64-bit hash of each word, grouped by text.
    """

    def __init__(self, texts: pa.Array):
        raw = Ragged.from_bytes(texts)
        # Pad the buffer so an 8-byte read is safe at any offset.
        self._bytes = (
            raw.values.tobytes().translate(_BYTE_NORMALIZATION_TABLE) + b" " * 8
        )
        self.texts = Ragged(np.frombuffer(self._bytes, np.uint8)[:-8], raw.offsets)

        in_word = self.texts.values != _SPACE
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[raw.offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.hashes = Ragged(
            self._hash_words(), np.searchsorted(self.starts, raw.offsets)
        )

    def stem_hashes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words with at least ``size`` bytes (1 to 8) and their ``size``-byte prefix hashes."""
        indices = np.flatnonzero(self.ends - self.starts >= size)
        return indices, mix64(
            self._eight_bytes(self.starts[indices]) & _LOW_BYTE_MASKS[size]
            ^ GOLDEN_GAMMA
        )

    def _eight_bytes(self, offsets: np.ndarray) -> np.ndarray:
        return np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=(1,))[
            offsets
        ]

    def _hash_words(self) -> np.ndarray:
        """Hash each word in 8-byte chunks."""
        chunk_counts = (self.ends - self.starts + 7) >> 3
        bounds = lengths_to_offsets(chunk_counts)
        chunk_indices = np.arange(bounds[-1]) - np.repeat(bounds[:-1], chunk_counts)
        offsets = np.repeat(self.starts, chunk_counts) + 8 * chunk_indices
        chunks = (
            self._eight_bytes(offsets)
            & _LOW_BYTE_MASKS[
                np.minimum(np.repeat(self.ends, chunk_counts) - offsets, 8)
            ]
        )
        prefix_sums = np.cumsum(
            mix64(chunks + chunk_indices.view(np.uint64) * GOLDEN_GAMMA)
        )
        return np.diff(prefix_sums[bounds[1:] - 1], prepend=np.uint64(0))
