"""Tests for the Jaccard similarity join, using a brute-force all-pairs reference."""

import collections
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import queries
from strata.llm.minhash import SimilarityConfig
from strata.llm.near_duplicates import drop_near_duplicates, jaccard_join
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_normalised_words,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import create_df, sort_rows, rows


def deduplicate_brute_force(docs):
    """Compare all pairs and return the expected join rows and the deduplicated documents."""
    doc_words = [tuple(get_normalised_words(text)) for _, text in docs]
    shingles = [
        {words[start : start + 5] for start in range(max(len(words) - 4, 1))} - {()}
        for words in doc_words
    ]
    neighbours = collections.defaultdict(list)
    components = [{index} for index in range(len(docs))]
    for a, b in itertools.combinations(range(len(docs)), 2):
        min_size, max_size = sorted((len(shingles[a]), len(shingles[b])))
        if (
            min_size
            and 5 * min_size >= 4 * max_size
            and 9 * len(shingles[a] & shingles[b]) >= 4 * (min_size + max_size)
        ):
            neighbours[a].append(b)
            neighbours[b].append(a)
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    representatives = [
        min(members, key=lambda index: (docs[index][0] is None, docs[index][0] or 0))
        for members in components
    ]

    def build_join_row(index):
        neighbour_words = [doc_words[neighbour] for neighbour in neighbours[index]]
        counts = (
            len(neighbour_words),
            neighbour_words.count(doc_words[index]),
            len(set(neighbour_words) - {doc_words[index]}),
        )
        return docs[index][0], docs[representatives[index]][0], *counts

    return sort_rows(map(build_join_row, range(len(docs)))), sort_rows(
        {docs[index] for index in representatives}
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    base_words = generate_prose(1, 150).split()
    chain_words = generate_prose(2, 400).split()

    def replace_random_words(count):
        positions = rng.sample(range(len(base_words)), count)
        return " ".join(
            f"new{rng.randrange(10**6)}" if index in positions else word
            for index, word in enumerate(base_words)
        )

    threshold_words = generate_prose(3, 54).split()
    long_text = generate_prose(4, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(replace_random_words(rng.randint(1, 6)) for _ in range(70)),
        *[" ".join(base_words).upper()] * 40,
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)),
        *(" ".join(threshold_words[:end]) for end in (54, 44, 35)),
        *(
            f"{' '.join(chain_words[:60])} {generate_prose(seed, 30)}"
            for seed in range(10, 40)
        ),
        *(
            long_text,
            f"Added. {long_text}",
            long_text[: len(long_text) * 2 // 3],
            None,
            "X!",
        ),
    ]
    rng.shuffle(texts)
    duplicate_row = (1_000, generate_prose(5, 20))
    return [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (1_000, generate_prose(6, 20)),
        (None, generate_prose(5, 20)),
        (None, generate_prose(7, 20)),
    ]


@pytest.mark.parametrize("block_texts", [4, 256], ids=["many tiles", "one tile"])
def test_counts_each_pair_once_regardless_of_block_size(spark, corpus, block_texts):
    docs_df = with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", corpus),
        "node",
        "row",
        "class_id",
    )
    assert (
        rows(jaccard_join(docs_df, block_texts=block_texts))
        == deduplicate_brute_force(corpus)[0]
    )


def test_keeps_one_unchanged_document_per_cluster(spark, corpus):
    docs_df = with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", corpus), "doc", "row", "repeat"
    )
    deduplicated_df = drop_near_duplicates(docs_df, block_texts=8)
    assert (
        deduplicated_df.columns == docs_df.columns
        and rows(deduplicated_df, "doc_id", "text")
        == deduplicate_brute_force(corpus)[1]
    )


def test_empty_input_returns_no_clusters(spark):
    assert jaccard_join(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("recall", [0.9, 0.9999])
def test_lsh_banding_meets_target_recall_at_similarity_threshold(recall):
    config = SimilarityConfig(recall=recall)
    doc_words = [generate_prose(seed, 54).split() for seed in range(1_000)]
    n_bands, band_size = config.banding
    assert (
        n_bands * band_size <= config.max_hashes
        and 1 - (1 - 0.8**band_size) ** n_bands >= recall
    )
    sketches = (
        config.sketch(pa.array(" ".join(words[:end]) for words in doc_words))
        for end in (54, 44)
    )
    full_bands, truncated_bands = (
        np.array(sketch.field("bands").to_pylist()) for sketch in sketches
    )
    assert np.mean((full_bands == truncated_bands).any(axis=1)) >= recall - 0.03


def test_rejects_unreachable_target_recall():
    with pytest.raises(ValueError, match="No banding"):
        SimilarityConfig(max_hashes=2)


def test_query_matches_brute_force(spark, data_set):
    docs = rows(data_set.sql("SELECT doc_id, text FROM documents"))
    assert (
        rows(queries.near_duplicate_classes(spark, data_set.folder))
        == deduplicate_brute_force(docs)[0]
    )
