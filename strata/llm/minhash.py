"""MinHash sketches, LSH banding and exact Jaccard comparison of word n-gram sets."""

from __future__ import annotations

import functools
import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from strata.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    mix64,
    lengths_to_offsets,
    sorted_distinct,
    build_struct_array,
)
from strata.llm.words import Words

SKETCH_SCHEMA = "fingerprint binary, n_ngrams bigint, bands array<bigint>"

# A set of bands is stored as a bitmask in a signed 64-bit integer.
_MAX_BANDS = 63
_NGRAMS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH settings for near-duplicate detection.

    Attributes:
        ngram: Number of words per n-gram. A shorter text is treated as a single n-gram.
        threshold: Minimum Jaccard similarity of the n-gram sets for two texts to be linked as near-duplicates.
        recall: Minimum probability of finding a pair at the threshold. More similar pairs are missed far less often.
        max_hashes: Maximum number of MinHash values per text. More hashes yield fewer false-positive candidate pairs.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 256

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and self.ngram > 0
            and self.banding
        ):
            raise ValueError(f"No banding serves {self}")

    @functools.cached_property
    def banding(self) -> tuple[int, int] | None:
        """The number of LSH bands and rows per band, or ``None`` if ``recall`` cannot be reached.

        Uses as many rows per band as ``max_hashes`` allows, with the fewest bands that reach ``recall``. Two texts
        with similarity ``s`` collide in at least one band with probability ``1 - (1 - s ** rows) ** bands``.
        """
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, min(self.max_hashes // rows, _MAX_BANDS) + 1):
                if (1 - self.threshold**rows) ** bands <= 1 - self.recall:
                    return bands, rows
        return None

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute a MinHash sketch for each text, as a struct matching :data:`SKETCH_SCHEMA`.

        Texts with the same normalised words have the same ``fingerprint``.
        """
        bands, rows = self.banding
        word_hashes = Words(texts).hashes
        ngrams = self._ngrams(word_hashes)
        has_ngrams = ngrams.lengths > 0
        ngram_hashes = ngrams.values.astype(np.uint32)
        starts = ngrams.offsets[:-1][has_ngrams]

        # The n-gram hashes are already random, so multiplying by an odd number is a sufficient permutation.
        multipliers = (
            mix64(
                np.arange(1, bands * rows + 1, dtype=np.uint64) * GOLDEN_GAMMA
            ).astype(np.uint32)
            | 1
        )
        signatures = np.zeros((bands * rows, len(texts)), np.uint64)
        for min_hashes, multiplier in zip(signatures, multipliers):
            min_hashes[has_ngrams] = np.minimum.reduceat(
                ngram_hashes * multiplier, starts
            )
        band_hashes = np.arange(bands, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
        for row in signatures.reshape(rows, bands, len(texts)):
            band_hashes = mix64(band_hashes + row)

        return build_struct_array(
            fingerprint=pa.array(
                [
                    hashlib.blake2b(hashes, digest_size=16).digest()
                    for hashes in word_hashes
                ],
                pa.binary(),
            ),
            n_ngrams=ngrams.lengths,
            bands=pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * bands, band_hashes.T.ravel().view(np.int64)
            ),
        )

    def are_linked(
        self, texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return whether the exact Jaccard similarity meets the threshold for each pair of indices into ``texts``."""
        ngram_sets = [
            sorted_distinct(ngrams) for ngrams in self._ngrams(Words(texts).hashes)
        ]
        sizes = np.array([len(ngrams) for ngrams in ngram_sets])
        n_shared = _intersection_sizes(
            Ragged(np.concatenate(ngram_sets), lengths_to_offsets(sizes))
        )[left, right]
        return n_shared / (sizes[left] + sizes[right] - n_shared) >= self.threshold

    def _ngrams(self, word_hashes: Ragged) -> Ragged:
        """Return the 64-bit hash of every n-gram in each text."""
        is_full_window = word_hashes.remaining() >= np.repeat(
            np.minimum(word_hashes.lengths, self.ngram), word_hashes.lengths
        )
        return Ragged(
            word_hashes.window_hashes(self.ngram)[is_full_window],
            lengths_to_offsets(is_full_window)[word_hashes.offsets],
        )


def _intersection_sizes(sets: Ragged) -> np.ndarray:
    """Compute pairwise set intersection sizes by multiplying binary incidence matrices.

    Only values that occur in more than one set are counted, so the diagonal does not give the set sizes.
    """
    order = np.argsort(sets.values)
    sorted_values = sets.values[order]
    is_duplicate = np.concatenate(
        [[False], sorted_values[1:] == sorted_values[:-1], [False]]
    )
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    set_indices = sets.owners()[order[is_shared]]
    column_indices = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

    sizes = np.zeros((len(sets), len(sets)))
    n_columns = column_indices.max(initial=-1) + 1
    for chunk_start in range(0, n_columns, _NGRAMS_PER_PRODUCT):
        chunk = slice(
            *np.searchsorted(
                column_indices, [chunk_start, chunk_start + _NGRAMS_PER_PRODUCT]
            )
        )
        incidence = np.zeros(
            (len(sets), min(n_columns - chunk_start, _NGRAMS_PER_PRODUCT)), np.float32
        )
        incidence[set_indices[chunk], column_indices[chunk] - chunk_start] = 1
        sizes += incidence @ incidence.T
    return sizes
