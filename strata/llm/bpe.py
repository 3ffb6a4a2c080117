"""Byte-level BPE by dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is *compatible*: re-encoding the
pair's bytes yields the same two tokens (van Antwerpen and Neubeck, 2024). Of all tokens that end a prefix, exactly one
is therefore compatible with the last token of the preceding prefix. A *prefix table* stores that token for each byte
offset, and the encoding is recovered by backtracking through it. Each entry depends only on the bytes up to its offset,
so an append extends the table, and an edit recomputes only the entries of the affected words.

Token ids match tiktoken's for the same ranks and pattern, and are packed as in :mod:`strata.llm.word_cache`.
"""

from __future__ import annotations

import base64
import functools
import math
import os.path
import struct
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import Ragged, build_struct_array
from strata.llm.frames import with_struct_fields
from strata.llm.word_cache import PACKED_ID, WordCache, find_safe_boundaries
from strata.llm.workers import apply_model, sanitize_utf8
from strata.names import quoted

# Pre-tokenization pattern for the GPT-2 family of vocabularies. Each match (a *piece*) is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)
_PAIR_CACHE_SIZE = 1 << 18
_TOKENS_SCHEMA = "token_ids binary, n_tokens bigint"


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each text, adding packed ``token_ids``, ``n_tokens`` and, with ``round_trip``, the ``decoded`` bytes.

    Null or empty text yields no tokens. Special token strings are treated as plain text. Runtime is linear in text
    length, even for a single piece. Rows are encoded independently, without a shuffle. Merges of equal rank are applied
    left to right. Existing columns with the output names are replaced, and empty input yields an empty result.
    """
    encode_fn, schema = (
        (_encode_and_decode, f"{_TOKENS_SCHEMA}, decoded binary")
        if round_trip
        else (_encode, _TOKENS_SCHEMA)
    )
    return with_struct_fields(
        docs,
        apply_model(
            docs.sparkSession,
            vocabulary,
            encode_fn,
            sanitize_utf8(text),
            returns=schema,
        ),
    )


def decode(
    docs: DataFrame, vocabulary: Vocabulary, *, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode packed ids into a binary ``decoded`` column. Null yields no bytes; out-of-vocabulary ids fail the job."""
    decoded = apply_model(
        docs.sparkSession,
        vocabulary,
        Vocabulary.decode,
        F.col(quoted(token_ids)),
        returns="binary",
    )
    return with_struct_fields(docs, F.struct(decoded.alias("decoded")))


def index_prefixes(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Like :func:`encode`, but also add the ``prefix_table`` for later edits. A null ``text`` becomes empty."""
    return _splice(
        docs,
        vocabulary,
        sanitize_utf8("text"),
        F.lit(""),
        F.lit(b""),
        F.lit(0),
        F.lit(0),
    )


def apply_edit(
    indexed_df: DataFrame,
    vocabulary: Vocabulary,
    start: Column,
    end: Column,
    replacement: Column,
) -> DataFrame:
    """Replace the zero-based character range ``[start, end)`` and re-encode only the affected words.

    Takes the output of :func:`index_prefixes` or a previous edit and updates its ``text``, ``prefix_table``,
    ``token_ids`` and ``n_tokens``. Offsets are clamped to the text bounds, and a null offset means the end of the text.
    If ``end`` precedes ``start``, nothing is removed. A null text or replacement is treated as empty, and rows with a
    null ``prefix_table`` are fully re-encoded.
    """
    replacement = F.make_valid_utf8(F.coalesce(replacement, F.lit("")))
    return _splice(
        indexed_df,
        vocabulary,
        replacement,
        sanitize_utf8("text"),
        F.col("prefix_table"),
        start,
        end,
    )


def append(indexed_df: DataFrame, vocabulary: Vocabulary, suffix: Column) -> DataFrame:
    """Append ``suffix`` using :func:`apply_edit`. The ids match a full re-encode, even if the suffix extends a word."""
    return apply_edit(indexed_df, vocabulary, F.lit(None), F.lit(None), suffix)


def _splice(
    docs: DataFrame,
    vocabulary: Vocabulary,
    replacement: Column,
    text: Column,
    table: Column,
    start: Column,
    end: Column,
) -> DataFrame:
    columns = replacement, text, table, start.cast("bigint"), end.cast("bigint")
    schema = f"text string, prefix_table binary, {_TOKENS_SCHEMA}"
    return with_struct_fields(
        docs,
        apply_model(docs.sparkSession, vocabulary, _edit, *columns, returns=schema),
    )


def _encode(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    return build_struct_array(**_token_fields(vocabulary.encode(texts)))


def _encode_and_decode(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    packed_ids = vocabulary.encode(texts)
    return build_struct_array(
        **_token_fields(packed_ids), decoded=vocabulary.decode(packed_ids)
    )


def _edit(vocabulary: Vocabulary, *columns: pa.Array) -> pa.Array:
    texts, tables, packed_ids = [], [], []
    for new, text, table, start, end in zip(
        *(column.to_pylist() for column in columns)
    ):
        start = len(text) if start is None else max(start, 0)
        end = len(text) if end is None else max(end, start)
        head = text[:start]
        old = text[start:end]
        tail = text[end:]
        if table is None:
            table, head, old, new, tail = b"", "", "", head + new + tail, ""
        table = vocabulary.edit_table(
            np.frombuffer(table, PACKED_ID), *map(str.encode, (head, old, new, tail))
        )
        texts.append(head + new + tail)
        tables.append(table.tobytes())
        packed_ids.append(_pack(vocabulary.read_tokens(table.tolist())))
    return build_struct_array(
        text=pa.array(texts, pa.string()),
        prefix_table=pa.array(tables, pa.binary()),
        **_token_fields(pa.array(packed_ids, pa.binary())),
    )


def _token_fields(packed_ids: pa.Array) -> dict[str, pa.Array | np.ndarray]:
    return {
        "token_ids": packed_ids,
        "n_tokens": Ragged.from_bytes(packed_ids, PACKED_ID).lengths,
    }


def _pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _pretokenize(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Split UTF-8 text into pieces, yielding ``(byte offset, piece)`` pairs."""
    offset = 0
    for piece in map(str.encode, _SPLIT_REGEX.findall(data.decode())):
        yield offset, piece
        offset += len(piece)


class Vocabulary:
    """A byte-level BPE vocabulary. A token's id is its rank, and lower ranks merge first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("Ranks must count from 0 without gaps or repeats")
        tokens = sorted(ranks, key=ranks.get)
        self._tokens = pa.array(tokens, pa.large_binary())
        self._lengths = [len(token) for token in tokens]
        self._halves = [_find_last_merge(token, ranks) for token in tokens]
        self._words = WordCache(100 << 20)

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Load a ``.tiktoken`` file with one base64 token and its rank per line. Executors do not need the file."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        return self._words.encode(
            texts, lambda words: [self._encode_word(word) for word in words]
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to bytes."""
        ids = Ragged.from_bytes(packed_ids, PACKED_ID)
        tokens = Ragged.from_bytes(self._tokens.take(ids.values))
        return Ragged(tokens.values, tokens.offsets[ids.offsets]).to_bytes()

    def extend_table(self, table: list[int], piece: bytes) -> list[int]:
        """Extend a partial prefix table in place to cover all of ``piece``, and return it."""
        is_compatible = self._compatible
        next_offset = len(table)
        automaton, max_token_length = self._automaton
        for end, (token, length) in automaton.iter(
            piece.decode("latin-1"), max(0, next_offset - max_token_length)
        ):
            if end == next_offset and (
                length > end or is_compatible(table[end - length], token)
            ):
                table.append(token)
                next_offset += 1
        return table

    def read_tokens(self, table: list[int]) -> list[int]:
        """Recover token ids by backtracking through the prefix table of one or more concatenated pieces."""
        tokens = []
        end = len(table)
        lengths = self._lengths
        while end:
            tokens.append(token := table[end - 1])
            end -= lengths[token]
        return tokens[::-1]

    def edit_table(
        self, table: np.ndarray, head: bytes, old: bytes, new: bytes, tail: bytes
    ) -> np.ndarray:
        """Incrementally compute the prefix table of ``head + new + tail`` from that of ``head + old + tail``."""
        # Find the nearest split boundaries that remain valid regardless of the replacement text.
        start = np.flatnonzero(
            find_safe_boundaries(np.frombuffer(head, np.uint8))[:-1]
        ).max(initial=0)
        stop = (
            np.flatnonzero(find_safe_boundaries(np.frombuffer(tail, np.uint8))[1:]) + 1
        ).min(initial=len(tail))
        old_pieces = dict(_pretokenize(head[start:] + old + tail[:stop]))
        entries = []
        for offset, piece in _pretokenize(head[start:] + new + tail[:stop]):
            common_prefix_length = len(
                os.path.commonprefix([piece, old_pieces.get(offset, b"")])
            )
            entries += self.extend_table(
                table[start + offset :][:common_prefix_length].tolist(), piece
            )
        return np.concatenate(
            [
                table[:start],
                np.array(entries, PACKED_ID),
                table[len(head) + len(old) + stop :],
            ]
        )

    def _encode_word(self, word: bytes) -> bytes:
        ids = []
        for piece in _SPLIT_REGEX.findall(word.decode()):
            ids += self.read_tokens(self.extend_table([], piece.encode()))
        return _pack(ids)

    @functools.cached_property
    def _automaton(self) -> tuple[ahocorasick.Automaton, int]:
        """An Aho-Corasick automaton matching all tokens ending at each byte (longest first), and the max token length."""
        automaton = ahocorasick.Automaton()
        for rank, token in enumerate(self._tokens.to_pylist()):
            automaton.add_word(token.decode("latin-1"), (rank, len(token)))
        automaton.make_automaton()
        return automaton, max(self._lengths)

    @functools.cached_property
    def _compatible(self) -> Callable[[int, int], bool]:
        merge_pairs = self._halves
        rank_by_pair = {pair: rank for rank, pair in enumerate(merge_pairs) if pair}
        merge_ranks = [rank if pair else -1 for rank, pair in enumerate(merge_pairs)]

        @functools.lru_cache(_PAIR_CACHE_SIZE)
        def is_compatible(left: int, right: int) -> bool:
            """Undo merges at the token boundary, latest first, checking that no cross-boundary merge takes priority."""
            min_allowed_rank = math.inf
            while rank_by_pair.get((left, right), math.inf) >= min_allowed_rank:
                if merge_ranks[left] > merge_ranks[right]:
                    min_allowed_rank = left
                    left = merge_pairs[left][1]
                elif merge_pairs[right]:
                    # Merges of equal rank are applied left to right, so a cross-boundary merge would win a tie.
                    min_allowed_rank = right + 1
                    right = merge_pairs[right][0]
                else:
                    return True
            return False

        return is_compatible

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("_automaton", "_compatible")
        }


def _find_last_merge(
    token: bytes, ranks: Mapping[bytes, int]
) -> tuple[int, int] | None:
    """Return the pair of token ids that BPE merges to form ``token``, or None for a single byte."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, i = min(
            (ranks.get(parts[i] + parts[i + 1], math.inf), i)
            for i in range(len(parts) - 1)
        )
        if rank >= ranks[token]:
            raise ValueError(
                f"Token {token!r} does not arise from merging tokens of lower rank"
            )
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return (ranks[parts[0]], ranks[parts[1]]) if len(parts) == 2 else None
