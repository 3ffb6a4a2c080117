"""NumPy utilities for vectorized processing of text batches within a task."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_bytes(cls, array: pa.Array, dtype: str = "u1") -> Ragged:
        """Create a view of an Arrow string or binary array, reinterpreting its bytes as ``dtype``."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_bytes(self) -> pa.Array:
        """Convert to an Arrow binary array with one element per row."""
        offsets = pa.py_buffer(self.offsets.astype(np.int64) * self.values.itemsize)
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets, data]
        ).cast(pa.binary())

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end]
            for start, end in itertools.pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def remaining(self) -> np.ndarray:
        """Return the number of values from each position (inclusive) to the end of its row."""
        return np.repeat(self.offsets[1:], self.lengths) - np.arange(len(self.values))

    def window_hashes(self, window_size: int) -> np.ndarray:
        """Hash the sliding window starting at each value, truncating windows at the end of the row."""
        values = self.values.astype(np.uint64, copy=False)
        remaining = self.remaining()
        hashes = values + np.uint64(window_size)
        for step in range(1, window_size):
            hashes *= GOLDEN_GAMMA
            hashes[:-step] += values[step:] * (remaining[:-step] > step)
        return mix64(hashes)

    def hashed_ngrams(
        self, ngram_sizes: range, num_bits: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each size, yield the row indices and hash buckets (out of ``2 ** num_bits``) of all within-row n-grams."""
        row_indices = self.owners()
        remaining = self.remaining()
        for size in ngram_sizes:
            is_complete = remaining >= size
            yield row_indices[is_complete], top_bits(
                self.window_hashes(size)[is_complete], num_bits
            )


class HashSet:
    """Sorted 64-bit hashes with a Bloom-style prefilter that rejects most non-members in a single lookup."""

    def __init__(self, sorted_hashes: np.ndarray):
        self.hashes = sorted_hashes
        self._bits = max(16, len(sorted_hashes).bit_length() + 2)
        self._flags = np.zeros(1 << self._bits, bool)
        self._flags[top_bits(sorted_hashes, self._bits)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matches in ``hashes`` and the index of each one's first occurrence in the set."""
        candidates = np.flatnonzero(self._flags[top_bits(hashes, self._bits)])
        set_indices = np.searchsorted(self.hashes, hashes[candidates]).clip(
            max=len(self.hashes) - 1
        )
        is_match = self.hashes[set_indices] == hashes[candidates]
        return candidates[is_match], set_indices[is_match]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def top_bits(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    """Return the ``num_bits`` most significant bits of each 64-bit hash as an array index."""
    return (hashes >> np.uint64(64 - num_bits)).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order; much faster than ``np.unique`` on hashes."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def build_list_array(
    values: pa.Array, row_indices: np.ndarray, num_rows: int
) -> pa.Array:
    """Group values into one Arrow list per row. The values must be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
