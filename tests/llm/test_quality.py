"""Tests for quality rules: text counts against brute force, robust covariance estimation (MCD) and filtering."""

import collections
import re

import numpy as np
import pytest

from strata.llm import expected_sql, queries
from strata.llm.mcd import fit_mcd
from strata.llm.quality import evaluate_quality, keep_sound
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_final_plan,
    create_df,
    collect_records,
    rows,
)

SCHEMA = "doc_id bigint, text string, lang string, source string"
BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_reference_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = collections.Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n \na\na \n \n\na\r\n#*$%&|<>",
        "a b c d e f a b c d e",
        "a a a a a a",
        f"a b c d e {generate_prose(1, 40)} a b c\td\ne",
        generate_prose(2, 60_000) * 2,
        "word " * 100_000,
        "one two three " + "x" * 500_000,
    ]
    result = evaluate_quality(
        with_conflicting_columns(
            create_documents_df(spark, texts), "lang", "source", "n_words", "x", "row"
        )
    ).toArrow()
    assert rows(result, *BASE_COLUMNS) == [
        (doc_id, *compute_reference_counts(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert all(
        row["kept"] != row["base_failed"] and row["distance"] is None
        for row in collect_records(result)
    )


def test_mcd_is_robust_to_25_percent_outliers(spark):
    rng = np.random.default_rng(1)
    true_covariance = np.array([[1, 0.9], [0.9, 1]])
    points = np.vstack(
        [
            rng.multivariate_normal([5, -5], true_covariance, 3_000),
            rng.normal([8, -8], 0.3, (1_000, 2)),
        ]
    )
    data = [("mixed", x) for x in points.tolist()] + [
        ("normal", x) for x in points[:3_000].tolist()
    ]
    data += [("tied", [1.0, 2.0])] * 9
    fitted = collect_records(
        fit_mcd(
            create_df(spark, "cohort string, x array<double>", data),
            [0.01, 0.01],
            support=0.7,
        )
    )
    estimates = {
        row["cohort"]: (np.array(row["centre"]), np.linalg.inv(row["precision"]))
        for row in fitted
    }

    assert estimates["normal"][1] == pytest.approx(true_covariance, abs=0.15)
    assert estimates["tied"][0] == pytest.approx([1, 2]) and estimates["tied"][
        1
    ] == pytest.approx(np.eye(2) / 10_000)
    centre, covariance = estimates["mixed"]
    distances = np.einsum(
        "ni,ij,nj->n", points - centre, np.linalg.inv(covariance), points - centre
    )
    assert (
        centre == pytest.approx([5, -5], abs=0.1)
        and distances[3_000:].min() > distances[:3_000].max()
    )
    assert points[np.argsort(distances)[:2_800]].mean(axis=0) == pytest.approx(
        centre, abs=0.01
    )


def test_detects_outliers_per_source_with_language_fallback(spark):
    def generate_table_text(seed):
        return generate_prose(seed, 150).replace(" ", " | ")

    inliers = [(n, generate_prose(n, 12 + 5 * n), "en", None) for n in range(150)]
    inliers += [(200 + n, generate_table_text(n), "en", "tables") for n in range(50)]
    inliers += [
        (None, generate_prose(1, 99), "en", "rare"),
        (301, generate_prose(2, 99), None, None),
        inliers[0],
    ]
    outliers = [
        (0, generate_table_text(1), "en", None),
        (None, generate_table_text(2), "en", "rare"),
        (302, generate_prose(3, 99).upper(), "xx", None),
    ]
    docs_df = with_conflicting_columns(
        create_df(
            spark, SCHEMA, [*inliers, *outliers, outliers[0], (303, None, "en", None)]
        ),
        "kept",
        "doc",
        "row",
    )
    filtered_df = keep_sound(docs_df)
    assert filtered_df.columns == docs_df.columns and "Broadcast" not in get_final_plan(
        filtered_df
    )
    assert rows(filtered_df, "doc_id", "text", "lang", "source") == rows(
        create_df(spark, SCHEMA, inliers)
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(create_df(spark, SCHEMA, [])).isEmpty()


def test_query_matches_reference_sql_and_quality_labels(spark, data_set):
    result = queries.quality_outliers(spark, data_set.folder).toArrow()
    assert_same_rows(
        result.select(BASE_COLUMNS), data_set.sql(expected_sql.TEXT_COUNTS)
    )
    labels = dict(rows(data_set.sql("SELECT doc_id, quality FROM labels")))
    base_passed_rows = [
        row for row in collect_records(result) if not row["base_failed"]
    ]
    confusion_matrix = collections.Counter(
        (labels.get(row["doc_id"]), row["kept"]) for row in base_passed_rows
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False]
    )
