"""Tests for language identification: Viterbi decoding against a reference, spans, scripts and held-out accuracy."""

import numpy as np
import pytest

from strata.llm import queries
from strata.llm.language import fit_languages, identify_languages, keep_identified
from strata.llm.viterbi import decode_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import get_final_plan, create_df, collect_records, rows

# Alphabets of synthetic languages. Two of them share the Latin script and half of their letters.
LETTERS = {"aa": "aeioptk", "bb": "aeiomnrs", "cy": "абвгде"}


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (generate_prose(seed, 200, letters), lang)
        for lang, letters in LETTERS.items()
        for seed in range(10)
    ]
    return fit_languages(
        create_df(
            spark, "text string, lang string", [*examples, (None, "aa"), ("zzz", None)]
        )
    )


def reference_viterbi_path(scores, penalty):
    path_scores, backpointers = scores[0], []
    for row in scores[1:]:
        backpointers.append(
            np.where(
                path_scores >= path_scores.max() - penalty,
                np.arange(len(row)),
                path_scores.argmax(),
            )
        )
        path_scores = np.maximum(path_scores, path_scores.max() - penalty) + row
    path = [path_scores.argmax()]
    for previous_states in reversed(backpointers):
        path.append(previous_states[path[-1]])
    return path[::-1]


@pytest.mark.parametrize("penalty", [0, 3, 12, 10_000])
def test_decode_spans_matches_reference_viterbi_including_long_ties(penalty):
    rng = np.random.default_rng(penalty)
    offsets = np.cumsum([0, 0, 1, 127, 0, 900, 128, 3, 1_500, 0])
    scores = rng.integers(-5, 1, (offsets[-1], 3))
    scores[1_300:2_200] = 0
    span_starts, labels = decode_spans(scores, offsets, penalty)
    expected = [
        label
        for sequence in np.split(scores, offsets)
        if len(sequence)
        for label in reference_viterbi_path(sequence, penalty)
    ]
    assert (
        np.repeat(labels, np.diff(span_starts, append=len(scores))).tolist() == expected
    )


def test_spans_split_on_language_changes_but_not_on_a_single_loanword(spark, model):
    aa_text, bb_text, cy_text = (
        generate_prose(99, n_words, LETTERS[lang])
        for lang, n_words in (("aa", 60), ("bb", 20), ("cy", 1))
    )
    texts = [f"{aa_text} {bb_text} {cy_text}", f"{aa_text} marsno {aa_text}"]
    mixed_row, loanword_row = collect_records(
        identify_languages(create_documents_df(spark, texts), model).orderBy("doc_id")
    )
    assert [
        (span["lang"], texts[0][span["start"] : span["end"]] + ".")
        for span in mixed_row["spans"]
    ] == [
        ("aa", aa_text),
        ("bb", bb_text),
        ("cy", cy_text),
    ]
    assert (
        mixed_row["lang_pred"] == "aa"
        and 0.6 < mixed_row["score"] < 0.8 < mixed_row["confidence"]
    )
    assert [span["lang"] for span in loanword_row["spans"]] == ["aa"]


def test_handles_edge_case_and_long_texts_without_shuffle(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "12 \u0301",
        "漢字",
        "р" * 200_000,
        generate_prose(1, 9, LETTERS["aa"]) + generate_prose(2, 40_000, LETTERS["bb"]),
    ]
    result_df = identify_languages(
        with_conflicting_columns(create_documents_df(spark, texts), "Score", "spans"),
        model,
    )
    rows_by_text = {row["text"]: row for row in collect_records(result_df)}
    for text, row in rows_by_text.items():
        assert (row["lang_pred"] == "und") == (not any(map(str.isalpha, text or "")))
        assert (
            0 <= row["score"] <= row["confidence"] <= 1
            and row["odd.name `x`"] == "theirs"
        )
    assert (rows_by_text[None]["spans"], rows_by_text["漢字"]["confidence"]) == ([], 0)
    assert [rows_by_text[text]["lang_pred"] for text in texts[-3:]] == [
        "aa",
        "cy",
        "bb",
    ]
    assert result_df.count() == len(texts) and "Exchange" not in get_final_plan(
        result_df
    )


def test_keeps_and_labels_only_documents_in_known_languages(spark, model):
    mixed_text = generate_prose(6, 60, LETTERS["cy"]) + generate_prose(
        7, 30, LETTERS["aa"]
    )
    texts = [generate_prose(5, 30, LETTERS["bb"]), mixed_text, "漢字", "42", None]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts), "lang", "doc", "confidence"
    )
    identified_df = keep_identified(docs_df, model)
    assert identified_df.columns == docs_df.columns
    assert rows(identified_df, "doc_id", "lang", "confidence") == [
        (0, "bb", "theirs"),
        (1, "cy", "theirs"),
    ]


def test_handles_empty_inputs(spark, model):
    untrained_model = fit_languages(create_df(spark, "text string, lang string", []))
    assert rows(
        identify_languages(create_documents_df(spark, ["word"]), untrained_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert identify_languages(create_documents_df(spark, []), model).isEmpty()


def test_held_out_accuracy_meets_threshold(spark, data_set):
    labels = dict(
        rows(
            data_set.sql(
                "SELECT doc_id, lang FROM documents WHERE text IS NOT NULL AND lang IS NOT NULL"
            )
        )
    )
    predictions = rows(
        queries.language_spans(spark, data_set.folder).filter("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert (
        len(predictions) > 200
        and np.mean(
            [labels[doc_id] == lang for doc_id, lang in predictions if doc_id in labels]
        )
        >= 0.98
    )
