"""Detect benchmark contamination in training text and remove the matching spans or documents.

The benchmark's normalised word n-grams are indexed in a broadcast hash set. Each task looks up the n-grams of its own
texts and compares the actual words on every hit to rule out hash collisions. The corpus is never shuffled.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import (
    HashSet,
    build_list_array,
    lengths_to_offsets,
    build_struct_array,
)
from strata.llm.frames import with_struct_fields, row_as_struct
from strata.llm.words import Words
from strata.llm.workers import apply_model, sanitize_utf8, iter_slices
from strata.names import quoted, require_known
from strata.runtime import materialize

WINDOW_WORDS = 10

# Maximum bytes of benchmark text per broadcast. The index uses about seven times as much memory in each Python worker.
MAX_INDEX_BYTES = 32 << 20

# The marker counts as a word, so the text on either side of a removed span cannot join into a new matching n-gram.
REMOVAL_MARKER = "\N{HORIZONTAL ELLIPSIS}"

_ITEMS_TYPE = "array<string>"
_SPANS_TYPE = (
    "array<struct<first_word: bigint, n_words: bigint, start: bigint, end: bigint>>"
)
_FINDINGS_SCHEMA = f"n_words bigint, n_hit bigint, items {_ITEMS_TYPE}, spans {_SPANS_TYPE}, contaminated boolean"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    window: int = WINDOW_WORDS,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with a ``benchmark`` table of ``item_id`` and ``text``.

    An n-gram is ``window`` consecutive words of an item, or the entire item if it is shorter. A document word is a hit
    if it falls within a matching n-gram. Adds ``n_words``, ``n_hit``, ``items`` (the matched item IDs, as sorted
    strings), ``spans`` (each run of consecutive hits, with zero-based ``start`` and ``end`` character offsets) and
    ``contaminated``.

    Null or empty text in either table has no words. An item with a null ID still matches but is omitted from ``items``.
    Benchmark items are deduplicated, while duplicate documents each get their own result. An empty benchmark matches
    nothing. Text is never truncated. Existing columns with the output names are replaced, and empty ``docs`` produce
    an empty result.

    The benchmark size is computed up front; each ``max_index_bytes`` of its text requires one pass over the documents.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_utf8("text").alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    n_passes = max(1, math.ceil(total_bytes / max_index_bytes))

    prev_findings = F.array().cast(_ITEMS_TYPE), F.array().cast(_SPANS_TYPE)
    for pass_index in range(n_passes):
        if pass_index:
            # Materialize the previous pass so workers hold only one index in memory at a time.
            docs = materialize(docs, "contamination")
            prev_findings = (F.col("items"), F.col("spans"))
        shard = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_passes)) == pass_index
        )
        index = BenchmarkIndex(shard.toArrow(), window)
        findings = apply_model(
            docs.sparkSession,
            index,
            BenchmarkIndex.scan,
            sanitize_utf8(text),
            *prev_findings,
            returns=_FINDINGS_SCHEMA,
        )
        docs = with_struct_fields(docs, findings)
    return docs


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    *,
    text: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Remove the contamination detected by :func:`find_contamination`, returning only the input columns.

    ``remove="documents"`` drops contaminated documents. ``remove="spans"`` keeps every row and replaces each matched
    span with an ellipsis. Clean documents, including those with null text, are unchanged in both modes.
    """
    require_known("removal", remove, ("documents", "spans"))
    wrapped_docs = docs.select(row_as_struct(docs), F.col(quoted(text)).alias("text"))
    findings = find_contamination(wrapped_docs, benchmark, window=window)
    if remove == "documents":
        return findings.filter("NOT contaminated").select("doc.*")
    redacted_text = apply_model(
        docs.sparkSession,
        REMOVAL_MARKER,
        _cut_spans,
        sanitize_utf8("text"),
        F.col("spans"),
        returns="string",
    )
    cleaned_text = F.when(F.col("contaminated"), redacted_text).otherwise(F.col("text"))
    return findings.select(
        F.col("doc").withField(quoted(text), cleaned_text).alias("doc")
    ).select("doc.*")


def _cut_spans(mark: str, texts: pa.Array, spans: pa.Array) -> pa.Array:
    def redact(text: str, text_spans: list[dict]) -> str:
        boundaries = [
            0,
            *(span[field] for span in text_spans for field in ("start", "end")),
            len(text),
        ]
        return mark.join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )

    return pa.array(map(redact, texts.to_pylist(), spans.to_pylist()), pa.string())


class BenchmarkIndex:
    """An index from benchmark n-gram hashes to their source items and byte offsets in the normalised item text."""

    def __init__(self, items: pa.Table, window: int):
        self._ids = items["item_id"].to_pylist()
        self._texts = []
        self._sizes = set()
        texts = items["text"].combine_chunks()
        hashes = [np.empty(0, np.uint64)]
        locations = [np.empty((0, 3), np.int32)]
        for chunk in iter_slices(texts):
            words = Words(texts[chunk])
            row_indices = words.hashes.owners()
            remaining = words.hashes.remaining()
            ngram_sizes = np.minimum(words.hashes.lengths, window)[row_indices]
            for size in np.unique(ngram_sizes).tolist():
                starts = np.flatnonzero((ngram_sizes == size) & (remaining >= size))
                text_offsets = words.texts.offsets[row_indices[starts]]
                location_cols = (
                    chunk.start + row_indices[starts],
                    words.starts[starts] - text_offsets,
                    words.ends[starts + size - 1] - text_offsets,
                )
                hashes.append(words.hashes.window_hashes(size)[starts])
                locations.append(np.column_stack(location_cols).astype(np.int32))
                self._sizes.add(size)
            self._texts += (text.tobytes() for text in words.texts)
        hashes = np.concatenate(hashes)
        order = np.argsort(hashes)
        self._windows = HashSet(hashes[order])
        self._places = np.concatenate(locations)[order]

    def scan(
        self, texts: pa.Array, prev_items: pa.Array, prev_spans: pa.Array
    ) -> pa.Array:
        """Find the matches in each text and merge them with the findings from previous benchmark shards."""
        words = Words(texts)
        lookup_item_ids = functools.cache(self._items_of)
        row_indices = words.hashes.owners()
        remaining = words.hashes.remaining()
        row_offsets = words.hashes.offsets
        items = [set(ids) for ids in prev_items.to_pylist()]
        hit_mask = np.zeros(len(row_indices), bool)
        for row_offset, spans in zip(row_offsets, prev_spans.to_pylist()):
            for span in spans:
                hit_mask[row_offset + span["first_word"] :][: span["n_words"]] = True

        for size in self._sizes:
            starts, slots = self._windows.find(words.hashes.window_hashes(size))
            in_bounds = remaining[starts] >= size
            for start, slot in zip(
                starts[in_bounds].tolist(), slots[in_bounds].tolist()
            ):
                passage = words.texts.values[
                    words.starts[start] : words.ends[start + size - 1]
                ].tobytes()
                if ids := lookup_item_ids(passage, slot):
                    hit_mask[start : start + size] = True
                    items[row_indices[start]] |= ids

        n_hit = np.bincount(row_indices[hit_mask], minlength=len(texts))
        return build_struct_array(
            n_words=words.hashes.lengths,
            n_hit=n_hit,
            items=pa.array(
                [sorted(ids - {None}) for ids in items], pa.list_(pa.string())
            ),
            spans=_build_hit_spans(words, row_indices, np.flatnonzero(hit_mask)),
            contaminated=n_hit > 0,
        )

    def _items_of(self, passage: bytes, slot: int) -> set[str | None]:
        """Return the IDs of items with an n-gram that matches both the hash at ``slot`` and the passage's words."""
        hashes = self._windows.hashes
        words = passage.split()
        locations = self._places[
            slot : np.searchsorted(hashes, hashes[slot], "right")
        ].tolist()
        return {
            self._ids[item]
            for item, start, end in locations
            if self._texts[item][start:end].split() == words
        }


def _build_hit_spans(
    words: Words, row_indices: np.ndarray, hits: np.ndarray
) -> pa.Array:
    """Merge consecutive matched words into spans for each text."""
    # Adding the row index creates a gap between adjacent texts, so a span cannot cross a text boundary.
    shifted_hits = hits + row_indices[hits]
    first_words = hits[np.diff(shifted_hits, prepend=-2) != 1]
    last_words = hits[np.diff(shifted_hits, append=-2) != 1]
    span_rows = row_indices[first_words]
    char_offsets = lengths_to_offsets(words.texts.values & 0xC0 != 0x80)
    text_starts = char_offsets[words.texts.offsets[span_rows]]
    spans = build_struct_array(
        first_word=first_words - words.hashes.offsets[span_rows],
        n_words=last_words - first_words + 1,
        start=char_offsets[words.starts[first_words]] - text_starts,
        end=char_offsets[words.ends[last_words]] - text_starts,
    )
    return build_list_array(spans, span_rows, len(words.texts))
