"""Tests of byte-level BPE against tiktoken, covering full and incremental encoding."""

import base64
import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.llm import bpe, queries
from strata.llm.word_cache import WordCache, unpack_ids
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import get_final_plan, create_df, collect_records, rows

EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from(list(" \n\t'.,!stelrvmdaA1é\xa0\u2003漢")), max_size=25
)


def build_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def encode_all(vocabulary, texts):
    return [
        ids(packed)
        for packed in vocabulary.encode(pa.array(texts, pa.string())).to_pylist()
    ]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load(queries.get_tokenizer_path(queries.BYTE_BPE_FILE))


@pytest.fixture(scope="module")
def expected():
    lines = map(
        bytes.split,
        queries.get_tokenizer_path(queries.BYTE_BPE_FILE).read_bytes().splitlines(),
    )
    return build_reference_encoder(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        EDGE_CASE_TEXT_STRATEGY
        | st.text(st.characters(exclude_categories=["Cn", "Cs"])),
        max_size=4,
    )
)
def test_encode_matches_tiktoken_for_arbitrary_text(vocabulary, expected, texts):
    assert encode_all(vocabulary, texts) == list(map(expected, texts))


@pytest.mark.parametrize("seed", range(20))
def test_merge_ties_and_repeated_chars_match_tiktoken_with_random_vocabularies(seed):
    rng = random.Random(seed)
    ranks = {bytes([byte]): byte for byte in range(256)}
    while len(ranks) < 280:
        tokens = build_reference_encoder(ranks)("".join(rng.choices("aab", k=30)))
        index = rng.randrange(len(tokens) - 1)
        token_bytes = list(ranks)
        ranks[token_bytes[tokens[index]] + token_bytes[tokens[index + 1]]] = len(ranks)
    texts = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in ("a", "ab", "aaab")
        for size in range(60)
    ]
    assert encode_all(bpe.Vocabulary(ranks), texts) == list(
        map(build_reference_encoder(ranks), texts)
    )


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    head=EDGE_CASE_TEXT_STRATEGY,
    old=EDGE_CASE_TEXT_STRATEGY,
    new=EDGE_CASE_TEXT_STRATEGY,
    tail=EDGE_CASE_TEXT_STRATEGY,
)
def test_edited_prefix_table_matches_full_rebuild(
    vocabulary, expected, head, old, new, tail
):
    def build_prefix_table(text):
        return vocabulary.edit_table(np.zeros(0, "<u4"), b"", b"", text.encode(), b"")

    edited = vocabulary.edit_table(
        build_prefix_table(head + old + tail), *map(str.encode, (head, old, new, tail))
    ).tolist()
    assert edited == build_prefix_table(head + new + tail).tolist()
    assert vocabulary.read_tokens(edited) == expected(head + new + tail)


def test_edit_recomputes_only_nearby_bytes(vocabulary, monkeypatch):
    text = generate_prose(1, 2_000).encode()
    recomputed_sizes = []
    original_extend = vocabulary.extend_table
    prefix_table = vocabulary.edit_table(np.zeros(0, "<u4"), b"", b"", text, b"")

    def spy_extend_table(_, partial_table, piece):
        recomputed_sizes.append(len(piece) - len(partial_table))
        return original_extend(partial_table, piece)

    monkeypatch.setattr(bpe.Vocabulary, "extend_table", spy_extend_table)
    vocabulary.edit_table(
        prefix_table, text[:5_000], text[5_000:5_003], b"new", text[5_003:]
    )
    assert 0 < sum(recomputed_sizes) < 20


def test_edge_case_and_long_texts_round_trip_without_shuffle(
    spark, vocabulary, expected
):
    texts = [*EDGE_CASE_TEXTS, generate_prose(2, 30_000), "ab" * 20_000, " " * 5_000]
    encoded = bpe.encode(
        with_conflicting_columns(
            create_documents_df(spark, texts), "N_Tokens", "decoded"
        ),
        vocabulary,
    )
    result = bpe.decode(encoded, vocabulary).withColumn(
        "ids", unpack_ids(spark, F.col("token_ids"))
    )
    assert result.columns == [
        "doc_id",
        "text",
        "odd.name `x`",
        "token_ids",
        "n_tokens",
        "decoded",
        "ids",
    ]
    assert rows(result, "doc_id", "ids", "n_tokens", "decoded") == [
        (doc_id, expected(text or ""), len(expected(text or "")), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]
    assert "Exchange" not in get_final_plan(encoded)
    assert bpe.encode(create_documents_df(spark, []), vocabulary).isEmpty()


def test_apply_edit_and_append_update_text_and_token_ids(spark, vocabulary, expected):
    edits = [
        ("the cät sat", 4, 7, "dog"),
        (None, None, None, "unbeliev"),
        ("abc", -5, 99, None),
        ("hello", 3, 1, "p "),
    ]
    indexed = bpe.index_prefixes(
        create_df(spark, "text string, start int, end int, new string", edits),
        vocabulary,
    )
    edited = bpe.apply_edit(
        indexed, vocabulary, F.col("start"), F.col("end"), F.col("new")
    )
    actual = {
        row["text"]: ids(row["token_ids"])
        for row in collect_records(bpe.append(edited, vocabulary, F.lit("able")))
    }
    assert actual == {
        text: expected(text)
        for text in ("the dog satable", "unbelievable", "able", "help loable")
    }


def test_append_encodes_full_text_when_prefix_table_is_null(spark, vocabulary):
    unindexed = create_documents_df(spark, ["to be contin", None]).withColumn(
        "prefix_table", F.lit(None).cast("binary")
    )
    appended = bpe.append(unindexed, vocabulary, F.lit("ued"))
    assert rows(appended) == rows(
        bpe.index_prefixes(
            create_documents_df(spark, ["to be continued", "ued"]), vocabulary
        )
    )


def test_encode_decode_and_append_handle_empty_input(spark, vocabulary):
    empty_df = create_documents_df(spark, [])
    assert bpe.decode(bpe.encode(empty_df, vocabulary), vocabulary).collect() == []
    assert (
        bpe.append(
            bpe.index_prefixes(empty_df, vocabulary), vocabulary, F.lit("x")
        ).collect()
        == []
    )


def test_word_cache_eviction_does_not_change_results():
    cache = WordCache(max_bytes=0)
    texts = pa.array(["one two, one", "", "two"])
    assert [cache.encode(texts, list).to_pylist() for _ in range(2)] == [
        [b"one two, one", b"", b"two"]
    ] * 2


def test_vocabulary_rejects_tokens_unreachable_by_merges():
    with pytest.raises(ValueError, match="does not arise"):
        bpe.Vocabulary({bytes([byte]): byte for byte in range(256)} | {b"abc": 256})


def test_bpe_round_trip_query_matches_tiktoken(spark, data_set, expected):
    def build_expected_row(doc_id, text):
        packed = np.array(expected(text), "<u4")
        return (
            doc_id,
            len(packed),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    documents = rows(data_set.sql("SELECT doc_id, coalesce(text, '') FROM documents"))
    assert rows(queries.bpe_round_trip(spark, data_set.folder)) == [
        build_expected_row(*row) for row in documents
    ]
