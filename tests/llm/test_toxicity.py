"""Tests for the toxicity model: feature interactions, edge cases and held-out accuracy."""

import random

import numpy as np
import pytest

from strata.llm import queries
from strata.llm.toxicity import TrainingConfig, fit_toxicity, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import get_final_plan, create_df, collect_records, rows

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Synthetic XOR labels: each word is toxic for only one fictional group, so no single term is predictive.
IS_TOXIC = {
    ("rusty", "robots"): 1,
    ("rusty", "goblins"): 0,
    ("slimy", "robots"): 0,
    ("slimy", "goblins"): 1,
}


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(1)
    pairs = rng.choices(list(IS_TOXIC), k=400)
    texts = [
        f"{generate_prose(n, 8)} {word} {rng.choice(['old', 'big'])} {group}"
        for n, (word, group) in enumerate(pairs)
    ]
    labels = [(n, IS_TOXIC[pair]) for n, pair in enumerate(pairs)]
    edge_case_labels = [(400, 0), (None, 1), (1, None), (9_999, 1), labels[0]]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*texts, None]), "toxic", "key"
    )
    return docs_df.union(docs_df.limit(5)), create_df(
        spark, LABELS_SCHEMA, labels + edge_case_labels
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity(*examples)


def test_learns_pairwise_interactions_that_a_linear_model_cannot(
    spark, examples, model
):
    unseen_df = create_documents_df(
        spark, [f"«{word.upper()}» old {group}!" for word, group in IS_TOXIC]
    )
    assert rows(score_toxicity(unseen_df, model), "doc_id", "predicted") == list(
        enumerate(IS_TOXIC.values())
    )
    linear_model = fit_toxicity(*examples, TrainingConfig(rank=0, max_examples=150))
    assert all(
        0.3 < score < 0.7
        for (score,) in rows(score_toxicity(unseen_df, linear_model), "score")
    )


def test_recognises_unseen_word_forms_by_stem(spark):
    # Synthetic data: each form of the fictional insult occurs only once, and a single form alone is non-toxic.
    texts = [
        f"{generate_prose(n, 8)} {' '.join(f'grumbl{n}x{form}' for form in range(n % 3))}"
        for n in range(300)
    ]
    model = fit_toxicity(
        create_documents_df(spark, texts),
        create_df(spark, LABELS_SCHEMA, [(n, int(n % 3 == 2)) for n in range(300)]),
    )
    unseen_df = create_documents_df(
        spark,
        ["Grumbling, grumblers!", "grumbling grumbling", "grumblers", "grumpy grump"],
    )
    assert rows(score_toxicity(unseen_df, model), "doc_id", "predicted") == list(
        enumerate([1, 0, 0, 0])
    )


def test_scores_edge_case_and_long_texts_without_truncation_or_shuffle(spark, model):
    texts = [*EDGE_CASE_TEXTS, f"rusty old {'filler ' * 300_000} robots"]
    scored_df = score_toxicity(
        with_conflicting_columns(
            create_documents_df(spark, texts), "Score", "predicted"
        ),
        model,
    )
    *edge_case_rows, long_text_row = sorted(
        collect_records(scored_df), key=lambda row: row["doc_id"]
    )
    assert (
        len(edge_case_rows) == len(EDGE_CASE_TEXTS)
        and len({row["score"] for row in edge_case_rows}) == 1
        and 0 < edge_case_rows[0]["score"] < 0.7
    )
    assert long_text_row["predicted"] == 1 and "Exchange" not in get_final_plan(
        scored_df
    )


def test_handles_empty_inputs(spark, model):
    untrained_model = fit_toxicity(
        create_documents_df(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert rows(
        score_toxicity(create_documents_df(spark, ["word"]), untrained_model),
        "score",
        "predicted",
    ) == [(0.5, 0)]
    assert score_toxicity(create_documents_df(spark, []), model).isEmpty()


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, large_data_set):
    labels = dict(rows(large_data_set.sql("SELECT doc_id, toxic FROM labels")))
    predictions = rows(
        queries.toxicity_scores(spark, large_data_set.folder).filter("held_out"),
        "doc_id",
        "predicted",
    )
    false_positive_rate, recall = (
        np.mean(
            [
                predicted
                for doc_id, predicted in predictions
                if labels.get(doc_id) == label
            ]
        )
        for label in (0, 1)
    )
    assert false_positive_rate <= 0.01 and recall >= 0.8
