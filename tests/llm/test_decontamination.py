"""Tests for detecting and removing benchmark contamination, using a brute-force reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import expected_sql, queries
from strata.llm.arrays import Ragged
from strata.llm.decontamination import BenchmarkIndex, decontaminate, find_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_normalised_words,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_final_plan, create_df, rows

ITEMS = "item_id bigint, text string"


def find_overlap_brute_force(text, items, window):
    words = get_normalised_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item = get_normalised_words(item)
        size = min(window, len(item))
        ngrams = {
            tuple(item[start : start + size]) for start in range(len(item) - size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
        bool(matched_positions),
    )


@pytest.mark.parametrize(
    "max_index_bytes", [150, 1 << 20], ids=["several passes", "one pass"]
)
def test_contamination_matches_brute_force(spark, max_index_bytes):
    rng = random.Random(1)

    def generate_text(n_words):
        return "".join(
            rng.choice(["a", "B", "é", "longer1234"]) + rng.choice([" ", ", ", "_"])
            for _ in range(n_words)
        )

    items = [
        (item_id, generate_text(size))
        for item_id, size in ((2, 3), (10, 4), (9, 12), (9, 20), (None, 9))
    ]
    items += [
        (1, None),
        (3, "?!"),
        (4, "X"),
        (5, "twice same"),
        items[0],
        (11, items[0][1]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng.randrange(40)) for _ in range(150)),
        f"{generate_prose(1, 50_000)} {items[3][1]}",
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts), "ITEMS", "spans", "n_hit"
    )
    result_df = find_contamination(
        docs_df,
        create_df(spark, ITEMS, items),
        window=5,
        max_index_bytes=max_index_bytes,
    )
    expected = [
        (doc_id, *find_overlap_brute_force(text, items, 5))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        rows(result_df, "doc_id", "n_words", "n_hit", "items", "contaminated")
        == expected
    )
    assert "Exchange" not in get_final_plan(result_df)


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        Ragged,
        "window_hashes",
        lambda self, size: np.zeros(len(self.values), np.uint64),
    )
    index = BenchmarkIndex(
        pa.table({"item_id": ["1", "2"], "text": ["one two", "three four"]}), window=2
    )
    result = index.scan(pa.array(["one three, FOUR"]), pa.array([[]]), pa.array([[]]))[
        0
    ].as_py()
    assert (result["n_hit"], result["items"]) == (2, ["2"])


def test_removes_documents_or_spans_without_creating_new_matches(spark):
    benchmark_df = create_df(spark, ITEMS, [(1, "one two three four")])
    texts = [
        "Ünï \N{SNOWMAN}: One, two\nthree four! End.",
        "one one two three two three",
        "one two",
        None,
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts), "contaminated", "doc"
    )
    filtered_df, redacted_df = (
        decontaminate(docs_df, benchmark_df, mode, window=3)
        for mode in ("documents", "spans")
    )
    assert filtered_df.columns == redacted_df.columns == docs_df.columns
    assert rows(filtered_df, "doc_id", "text") == [(2, "one two"), (3, None)]
    assert rows(redacted_df, "doc_id", "text") == list(
        enumerate(["Ünï \N{SNOWMAN}: …! End.", "one … two three", *texts[2:]])
    )
    assert (
        find_contamination(redacted_df, benchmark_df, window=3)
        .filter("contaminated")
        .isEmpty()
    )


def test_handles_empty_inputs(spark):
    assert rows(
        find_contamination(
            create_documents_df(spark, ["a b"]), create_df(spark, ITEMS, [])
        ),
        "n_words",
        "n_hit",
    ) == [(2, 0)]
    assert find_contamination(
        create_documents_df(spark, []), create_df(spark, ITEMS, [(1, "a")])
    ).isEmpty()


def test_query_matches_reference_sql(spark, data_set):
    assert_same_rows(
        queries.benchmark_overlap(spark, data_set.folder),
        data_set.sql(expected_sql.BENCHMARK_HITS),
    )
