"""Tests for token files: variable-byte encoding, ordering and lossless round trips."""

import itertools
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from strata.llm import queries, varbyte
from strata.llm.token_files import (
    TextTokenizer,
    read_token_files,
    tokenize,
    write_token_files,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import create_df, collect_records, rows

SCHEMA = "doc_id bigint, token_ids binary"

# The minimum and maximum value for each encoded byte length.
BOUNDARY_TOKEN_IDS = [0, 255, 256, 65_535, 65_536, 2**24 - 1, 2**24, 2**32 - 1]


def pack(ids):
    return np.array(ids, "<u4").tobytes()


def get_reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(str(queries.get_tokenizer_path(tokenizer_name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_varbyte_control_bytes_precede_data_and_encode_lengths():
    encoded = varbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807, 0]))
    assert encoded == bytes([0b11_10_01_00, 0, *range(1, 11), 0])


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(BOUNDARY_TOKEN_IDS) | st.integers(0, 2**32 - 1)))
def test_varbyte_round_trips_uint32_values(numbers):
    encoded = np.frombuffer(varbyte.encode(np.array(numbers, "<u4")), np.uint8)
    assert varbyte.decode(encoded, len(numbers)).tolist() == numbers


@pytest.mark.parametrize("by_word", [True, False])
@pytest.mark.parametrize("name", [queries.WORD_BPE_FILE, "byte_bpe_50k.json"])
def test_per_word_encoding_preserves_token_ids(name, by_word):
    combinations = map(
        "".join,
        itertools.product(
            ["A", "'s", ".", " ", "\n", "\u0301", "\u2003", "1"], repeat=4
        ),
    )
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        generate_prose(1, 3_000),
        *combinations,
    ]
    tokenizer = TextTokenizer(queries.get_tokenizer_path(name), by_word=by_word)
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(pack, get_reference_token_ids(name, texts))
    )


def test_tokenizes_edge_case_and_long_texts_in_full_and_appends_end_token(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(2, 20_000)]
    tokenizer = TextTokenizer(queries.get_tokenizer_path(queries.WORD_BPE_FILE))
    tokenized_df = tokenize(
        with_conflicting_columns(create_documents_df(spark, texts), "token_ids"),
        tokenizer,
        end_id=1,
    )
    expected = [
        pack([*ids, 1]) for ids in get_reference_token_ids(queries.WORD_BPE_FILE, texts)
    ]
    assert rows(tokenized_df, "doc_id", "token_ids") == list(enumerate(expected))


def test_edge_case_rows_round_trip_in_order_across_files(spark, tmp_path):
    data = [(n * 37 % 200, pack([70_000, n, 5])) for n in range(200)]
    data += [
        (None, pack([5])),
        (-3, None),
        (7, pack([1, 2])),
        (7, pack([1, 2])),
        (2**62, pack([70_000] * 50_000)),
    ]
    folder = tmp_path / "token files"
    write_token_files(
        with_conflicting_columns(create_df(spark, SCHEMA, data), "record", "start"),
        str(folder),
        file_bytes=1_000,
    )

    stored = sorted(
        collect_records(read_token_files(spark, str(folder))),
        key=lambda row: (row["start"], row["n_tokens"]),
    )
    assert [row["doc_id"] for row in stored] == [
        *sorted(doc_id for doc_id, _ in data if doc_id is not None),
        None,
    ]
    assert [row["start"] for row in stored] == [
        0,
        *itertools.accumulate(row["n_tokens"] for row in stored[:-1]),
    ]
    assert sorted((str(row["doc_id"]), row["token_ids"]) for row in stored) == sorted(
        (str(doc_id), ids or b"") for doc_id, ids in data
    )
    files = sorted(folder.glob("*.tok"))
    assert len(files) > 10 and struct.unpack_from("<2I", files[0].read_bytes(), 16) == (
        70_000,
        5,
    )
    assert max(file.stat().st_size for file in files) < 1.3 * 50_000
    with pytest.raises(FileExistsError):
        write_token_files(create_df(spark, SCHEMA, data), str(folder))

    # Truncate the last file to simulate corruption.
    files[-1].write_bytes(files[-1].read_bytes()[:-1])
    with pytest.raises(PythonException, match="cut off"):
        read_token_files(spark, str(folder)).collect()


def test_empty_input_writes_no_token_files(spark, tmp_path):
    write_token_files(create_df(spark, SCHEMA, []), str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).isEmpty() and not list(
        tmp_path.rglob("*.tok")
    )


def test_query_matches_reference_tokenizer(spark, data_set):
    doc_ids, texts = zip(*rows(data_set.sql("SELECT doc_id, text FROM documents")))
    token_ids = [
        [*ids, queries.END_OF_DOCUMENT]
        for ids in get_reference_token_ids(queries.WORD_BPE_FILE, texts)
    ]
    offsets = itertools.accumulate(map(len, token_ids), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(pack(ids)))
        for doc_id, offset, ids in zip(doc_ids, offsets, token_ids)
    ]
    assert rows(queries.token_file_index(spark, data_set.folder)) == expected
