"""Tests for license detection, checking the keyword prefilter and overlap suppression against brute force."""

import random
import re

from strata.llm import expected_sql, queries
from strata.llm.license_rules import RULES
from strata.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_normalised_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_final_plan, collect_records, rows

# Synthetic license statements mapped to their expected licenses. They are test data and do not apply to this file.
STATEMENTS = {
    "Released under the MIT\n * License.": ["mit"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "the GNU Lesser General Public License": ["lgpl"],
    "GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public License v3.0": ["agpl-3.0"],
    "General Public License; either version 2, or (at your option) any later version": [
        "gpl-2.0-or-later"
    ],
    "Apache License, Version 2.0 or the MIT license": ["apache-2.0", "mit"],
    "CC BY-NC-SA 4.0, see https://creativecommons.org/licenses/by-nc-sa/4.0/": [
        "cc-by-nc-sa"
    ],
    "Creative Commons Attribution-NonCommercial": ["cc-by-nc"],
    "Copyright (c) 2020 Nobody. Tous droits réservés.": [
        "all-rights-reserved",
        "copyright",
    ],
    "This is not licensed under the MIT License, and not in the public domain.": [],
    "Submit licenses; the ſmit license; M\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}T license; general public": [],
}


def sample(pattern, rng):
    """Generate a random string that matches the pattern."""
    pattern = re.sub(r"\(\?:\[\^ \]\+ \)\{1,\d+\}\?", "some one ", pattern)
    pattern = pattern.replace("[^ ]+", "word").replace("[0-9]{2}", "24")
    pattern = re.sub(
        r"\[([^]]+)\]", lambda match: rng.choice(match[1].replace("-", "")), pattern
    )
    pattern = re.sub(r"([^()])\?", lambda match: rng.choice([match[1], ""]), pattern)
    while "(" in pattern:
        pattern = re.sub(
            r"\(\?:([^()]*)\)(\??)",
            lambda m: rng.choice(m[1].split("|") + [""] * len(m[2])),
            pattern,
        )
    return pattern


def match_licenses_brute_force(text):
    """Match every rule without the keyword prefilter, resolving overlaps by pairwise comparison."""
    text = " ".join(get_normalised_words(text))
    detections = [
        (
            text.count(" ", 0, match.start()),
            text.count(" ", 0, match.end()),
            rule_index,
            rule.priority,
        )
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rf"(?<![^ ])(?:{rule.pattern})(?![^ ])", text)
    ]

    def is_suppressed(first, last, rule_index, priority):
        return any(
            (other_priority > priority and start <= last and first <= end)
            or (
                other_priority == priority
                and start <= first
                and last <= end
                and (end - start, -other_index) > (last - first, -rule_index)
            )
            for start, end, other_index, other_priority in detections
        )

    return sorted(
        (*detection[:3], is_suppressed(*detection)) for detection in detections
    )


def test_detects_most_specific_license(spark):
    assert (
        dict(
            rows(
                scan_licenses(create_documents_df(spark, STATEMENTS)),
                "text",
                "licenses",
            )
        )
        == STATEMENTS
    )


def test_every_rule_passes_prefilter_and_suppression_matches_brute_force(spark):
    rng = random.Random(1)
    samples = [sample(rule.pattern, rng) for _ in range(4) for rule in RULES]
    assert len(RULES) > 250 and all(
        rule.keyword in text.split() for rule, text in zip(RULES * 4, samples)
    )
    texts = [
        *samples[: len(RULES)],
        *(" ".join(rng.sample(samples, 12)) for _ in range(40)),
        *STATEMENTS,
    ]
    for row in collect_records(scan_licenses(create_documents_df(spark, texts))):
        matches = [
            (
                match["first_word"],
                match["last_word"],
                match["rule"],
                match["suppressed"],
            )
            for match in row["detections"]
        ]
        assert matches == match_licenses_brute_force(row["text"])
        assert row["doc_id"] >= len(RULES) or row["doc_id"] in [
            match[2] for match in matches
        ]


def test_scans_edge_case_and_long_texts_in_jvm_without_shuffle(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "word " * 200_000 + "MIT License",
        "Lesser General Public License. " * 20_000,
    ]
    scanned_df = scan_licenses(
        with_conflicting_columns(
            create_documents_df(spark, texts), "SCORE", "detections"
        )
    )
    summary_df = scanned_df.selectExpr(
        "doc_id", "n_words", "size(detections)", "licenses", "score"
    )
    unmatched_rows = [
        (doc_id, len(get_normalised_words(text)), 0, [], 0)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert rows(summary_df) == [
        *unmatched_rows,
        (10, 200_002, 1, ["mit"], 0.6),
        (11, 80_000, 40_000, ["lgpl"], 0.6),
    ]
    assert not re.search("Python|Exchange", get_final_plan(summary_df))
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()


def test_query_license_names_match_reference_sql(spark, data_set):
    result_df = queries.license_findings(spark, data_set.folder)
    expected = data_set.sql(expected_sql.LICENSE_NAME_POSITIONS)
    assert_same_rows(result_df.select(*expected.column_names), expected)
    assert {("gpl", "gpl,gpl-3.0"), ("", "cc-by-nc")} < set(
        rows(result_df, "base_labels", "labels")
    )
