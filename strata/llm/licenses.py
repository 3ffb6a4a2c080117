"""Detect license statements in text with ordered signature rules, using only Spark SQL.

Text is tokenised into normalised words, so matching ignores case, punctuation, comment markers and line breaks. Rules
are prefiltered by keyword, so most texts skip all of the hundreds of regular expressions. Overlapping detections are
then resolved by priority and containment. No shuffle is required.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.frames import with_struct_fields, let
from strata.llm.license_rules import CONFIDENCE, RULES, LicenseRule
from strata.llm.words import normalised_words
from strata.names import quoted

_RULE_SCHEMA = "rule: int, label: string, priority: int, keyword: string, pattern: string, confidence: double"


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] = RULES, *, text: str = "text"
) -> DataFrame:
    """Scan each full text and add ``n_words``, ``detections``, sorted ``licenses`` and a ``score`` from 0 to 1.

    Each detection contains ``first_word`` and ``last_word`` (zero-based), the ``rule`` index into ``rules``, that
    rule's ``label``, ``priority`` and ``confidence``, and a ``suppressed`` flag. A detection is suppressed by an
    overlapping detection of higher priority, or by one of equal priority that contains it and is either longer or from
    an earlier rule. ``licenses`` lists the labels of unsuppressed detections; ``score`` is their maximum confidence.

    Null or empty text yields no words, no licenses and a score of 0. Duplicate rows get identical results. Runtime is
    linear in text length, even for text made up entirely of license statements. Existing columns with the output names
    are overwritten, and empty input returns an empty DataFrame.
    """

    def scan(words: Column) -> Column:
        return let(
            let(_detect_licenses(words, rules), _flag_suppressed),
            lambda detections: _summarize(words, detections),
        )

    return with_struct_fields(
        docs, let(normalised_words(F.coalesce(quoted(text), F.lit(""))), scan)
    )


def _detect_licenses(words: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the matches of every rule whose keyword appears in ``words``, sorted by ``first_word``."""
    rule_table = [
        rule._asdict()
        | {"rule": index, "pattern": rf"(?<![^ ])(?:{rule.pattern})(?![^ ])"}
        for index, rule in enumerate(rules)
    ]
    rule_table = json.dumps(
        [rule | {"confidence": CONFIDENCE[rule["priority"]]} for rule in rule_table]
    )
    keywords = F.from_json(
        F.lit(json.dumps(sorted({rule.keyword for rule in rules}))), "array<string>"
    )

    def run_rules(matched_keywords: Column) -> Column:
        rules_column = F.from_json(F.lit(rule_table), f"array<struct<{_RULE_SCHEMA}>>")
        candidate_rules = F.filter(
            rules_column, lambda rule: F.array_contains(matched_keywords, rule.keyword)
        )
        matches = let(
            F.array_join(words, " "),
            lambda text: F.transform(
                candidate_rules, lambda rule: _match_rule(text, rule)
            ),
        )
        return F.when(
            F.size(matched_keywords) > 0,
            F.sort_array(F.flatten(F.array_compact(matches))),
        ).otherwise(F.array())

    return let(F.array_intersect(words, keywords), run_rules)


def _match_rule(text: Column, rule: Column) -> Column:
    """Return the detections for one rule, or null if it does not match.

    All match boundaries are marked with brackets in a single pass. Normalised words never contain brackets.
    """

    def extract_spans(marked_words: Column) -> Column:
        starts = F.array_compact(
            F.transform(
                marked_words, lambda word, index: F.when(word.startswith("["), index)
            )
        )
        ends = F.array_compact(
            F.transform(
                marked_words, lambda word, index: F.when(word.endswith("]"), index)
            )
        )
        rule_fields = [
            rule[name].alias(name)
            for name in ("rule", "label", "priority", "confidence")
        ]
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(
                start.alias("first_word"), end.alias("last_word"), *rule_fields
            ),
        )

    marked_words = F.split(F.regexp_replace(text, rule.pattern, F.lit("[$0]")), " ")
    return F.when(F.regexp_like(text, rule.pattern), let(marked_words, extract_spans))


def _flag_suppressed(detections: Column) -> Column:
    """Add a ``suppressed`` flag to each detection. The input must be sorted by ``first_word``."""

    def suppresses(other: Column, current: Column) -> Column:
        overlaps = (other.first_word <= current.last_word) & (
            current.first_word <= other.last_word
        )
        contains = (other.first_word <= current.first_word) & (
            current.last_word <= other.last_word
        )
        wins_tiebreak = (_detection_length(other) > _detection_length(current)) | (
            other.rule < current.rule
        )
        return (overlaps & (other.priority > current.priority)) | (
            contains & (other.priority == current.priority) & wins_tiebreak
        )

    def flag_detections(search_radius: Column) -> Column:
        def flag_detection(current: Column, index: Column) -> Column:
            neighbours = F.slice(
                detections,
                F.greatest(index - search_radius, F.lit(0)) + 1,
                2 * search_radius + 1,
            )
            return current.withField(
                "suppressed",
                F.exists(neighbours, lambda other: suppresses(other, current)),
            )

        return F.transform(detections, flag_detection)

    # A rule starts at most one detection per word, which bounds the index distance between overlapping detections.
    return let(
        F.size(F.array_distinct(detections.rule))
        * F.array_max(F.transform(detections, _detection_length)),
        flag_detections,
    )


def _detection_length(detection: Column) -> Column:
    return detection.last_word - detection.first_word + 1


def _summarize(words: Column, detections: Column) -> Column:
    valid_detections = F.filter(
        detections,
        lambda detection: ~detection.suppressed & detection.label.isNotNull(),
    )
    return F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        detections.alias("detections"),
        F.sort_array(F.array_distinct(valid_detections.label)).alias("licenses"),
        F.coalesce(F.array_max(valid_detections.confidence), F.lit(0.0)).alias("score"),
    )
