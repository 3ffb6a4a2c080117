"""Quality filtering in pure Spark SQL: reject texts that are statistical outliers for their language and source.

Two fixed rules are applied first. Each remaining text is converted to a feature vector and rejected if its Mahalanobis
distance from a robust estimate of its cohort's distribution is too large; see :mod:`strata.llm.mcd`. For example, a
text full of pipes and digits can pass in a tabular source but be rejected in a prose source.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.frames import row_key, row_as_struct
from strata.llm.mcd import fit_mcd, squared_distance
from strata.names import quoted
from strata.operators.columns import compute_once
from strata.runtime import materialize, materialize_result

COUNT_COLUMNS = "n_words word_chars n_symbols n_dup_lines n_repeat_words n_lines n_capitals n_nonletters".split()

# Maps each feature expression to a standard deviation floor, which applies even if all inliers have the same value.
# The arcsine square root transform makes a proportion's variance independent of its mean.
FEATURES = {
    "ln(word_chars / n_words)": 0.05,
    "asin(sqrt(n_symbols / word_chars))": 0.02,
    "asin(sqrt(n_capitals / word_chars))": 0.04,
    "asin(sqrt((n_nonletters - n_symbols) / word_chars))": 0.05,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
}

_REPEAT_WINDOW = 5

# Each match consumes one word and captures the window starting there in a lookahead; \G prevents mid-word matches.
_WINDOW_PATTERN = rf"\G(?=(\S++(?: \S++){{{_REPEAT_WINDOW - 1}}}))\S++ "

# Sorting makes duplicate windows adjacent. Most texts have no duplicates and skip the sort.
_SORTED_WINDOWS_SQL = """
    IF(size(array_distinct(windows)) = size(windows), array(),
       sort_array(transform(windows, (words, place) -> struct(words AS words, place AS place))))"""
_REPEAT_POSITIONS_SQL = """
    sort_array(
        filter(sorted, (one, at) -> one.words IN (get(sorted, at - 1).words, get(sorted, at + 1).words)).place)"""
_COVERED_WORDS_SQL = f"""
    aggregate(
        transform(places, (place, at) -> least(get(places, at + 1) - place, {_REPEAT_WINDOW})),
        0L, (total, words) -> total + words)"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    Attributes:
        min_words: Minimum word count required to pass the fixed rules.
        max_repeat_percent: Maximum percentage of words in repeated five-word windows allowed by the fixed rules.
        max_distance: Maximum Mahalanobis distance for texts that pass the fixed rules. Text statistics have much
            heavier tails than a normal distribution, so this is well above the usual chi-squared cut-off.
        noisy_words: Rates are noisy for short texts, so the covariance is scaled by ``1 + noisy_words / n_words``.
        support: Fraction of each cohort assumed to be inliers.
        min_cohort: Minimum number of texts needed to fit an estimate. Texts from smaller sources fall back to their
            language, then to the whole corpus, and are kept if that is also too small.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_distance: float = 8.0
    noisy_words: int = 50
    support: float = 0.7
    min_cohort: int = 50


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    key: str = "doc_id",
    text: str = "text",
    by: Sequence[str] = ("lang", "source"),
) -> DataFrame:
    """Return one row per document with ``key``, :data:`COUNT_COLUMNS`, ``base_failed``, ``kept`` and ``distance``.

    ``distance`` is null if the text failed the fixed rules or has no large enough cohort. Null texts are treated as
    empty and fail. A null language or source is a regular grouping value, and null keys are preserved. Duplicate rows
    are each counted and get the same result. Other columns are ignored, and empty input produces an empty result. Each
    text is read once, in full, in linear time apart from one sort, and only its counts are shuffled.
    """
    results = _evaluate_documents(docs, rules, key, text, by)
    return results.select(
        F.col("row.key").alias(key), *COUNT_COLUMNS, "base_failed", "kept", "distance"
    )


def keep_sound(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    key: str = "doc_id",
    text: str = "text",
    by: Sequence[str] = ("lang", "source"),
) -> DataFrame:
    """The documents that :func:`judge_quality` keeps, unchanged, also where their keys are null or repeated."""
    rejected = materialize_result(
        docs.sparkSession,
        "rejected",
        lambda: _evaluate_documents(docs, rules, key, text, by)
        .filter("NOT kept")
        .select("row"),
    )
    keyed_docs = docs.select(
        row_as_struct(docs), row_key(docs, key, text, *by).alias("row")
    )
    # Rejected keys grow with the corpus, so never broadcast them. Small and large runs get the same sort-merge plan.
    return keyed_docs.join(rejected.hint("merge"), "row", "left_anti").select("doc.*")


def _compute_text_stats(df: DataFrame) -> DataFrame:
    """Replace ``text`` with :data:`COUNT_COLUMNS`. Words are split on ASCII whitespace and lines on line feeds."""
    passthrough_columns = df.drop("text").columns
    intermediate_columns = {
        "spaced": F.trim(F.regexp_replace("text", r"\s{2,}+|[\t-\r]", " ")),
        "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S")),
        "characters": F.replace("spaced", F.lit(" ")),
        # Stripping lowercase ASCII letters leaves few characters, which makes counting by character class cheap.
        "unusual": F.regexp_replace("characters", r"[a-z]++", ""),
        "windows": F.regexp_extract_all("spaced", F.lit(_WINDOW_PATTERN), 1),
        "sorted": F.expr(_SORTED_WINDOWS_SQL),
        "places": F.expr(_REPEAT_POSITIONS_SQL),
    }
    for name, expr in intermediate_columns.items():
        df = compute_once(df, {name: expr})
    counts = {
        "n_words": F.expr(
            "octet_length(spaced) - octet_length(characters) + IF(spaced = '', 0, 1)"
        ),
        "word_chars": F.length("characters"),
        "n_symbols": F.length(F.regexp_replace("unusual", r"[^#*$%&|<>]++", "")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.expr(_COVERED_WORDS_SQL),
        "n_lines": F.size("lines"),
        "n_capitals": F.length(F.regexp_replace("unusual", r"\P{Lu}++", "")),
        "n_nonletters": F.length(F.regexp_replace("unusual", r"[\p{L}\p{M}]++", "")),
    }
    return df.select(
        *passthrough_columns,
        *(counts[name].cast("bigint").alias(name) for name in COUNT_COLUMNS),
    )


def _evaluate_documents(
    docs: DataFrame, rules: QualityRules, key: str, text: str, by: Sequence[str]
) -> DataFrame:
    df = docs.select(
        row_key(docs, key, text, *by).alias("row"),
        F.array(*(F.col(quoted(column)).cast("string") for column in by))
        .cast("array<string>")
        .alias("origin"),
        F.coalesce(quoted(text), F.lit("")).alias("text"),
    )
    failed_sql = f"n_words < {max(rules.min_words, 1)} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    features_sql = f"IF(base_failed, NULL, array({', '.join(FEATURES)})) AS x"
    df = materialize(
        _compute_text_stats(df).selectExpr(
            "*", f"{failed_sql} AS base_failed", features_sql
        ),
        "text-statistics",
    )
    features = df.filter("NOT base_failed").select("origin", "x")

    cohorts = materialize(_choose_cohorts(features, rules.min_cohort), "cohorts")
    members = _explode_cohorts(features).join(cohorts, "cohort", "left_semi")
    estimates = cohorts.join(
        fit_mcd(members, list(FEATURES.values()), rules.support), "cohort"
    )
    variance_scale = 1 + F.try_divide(F.lit(rules.noisy_words), "n_words")
    return (
        df.join(materialize(estimates, "estimates"), "origin", "left")
        .withColumn(
            "distance", F.sqrt(squared_distance(len(FEATURES)) / variance_scale)
        )
        .withColumn(
            "kept",
            F.expr(
                f"NOT base_failed AND coalesce(distance, 0) <= {rules.max_distance}"
            ),
        )
    )


def _explode_cohorts(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``cohort`` level: the whole corpus, language, and language plus source."""
    return df.selectExpr(
        "*",
        "explode(transform(sequence(0, size(origin)), n -> slice(origin, 1, n))) AS cohort",
    )


def _choose_cohorts(features: DataFrame, min_cohort: int) -> DataFrame:
    """Return the most specific ``cohort`` with at least ``min_cohort`` rows for each ``origin``."""
    origins = _explode_cohorts(features.groupBy("origin").count())
    eligible = (
        origins.groupBy("cohort")
        .agg(F.sum("count").alias("points"))
        .filter(F.col("points") >= min_cohort)
    )
    # An array sorts after its prefixes, so max() selects the most specific cohort.
    return (
        origins.join(eligible, "cohort")
        .groupBy("origin")
        .agg(F.max("cohort").alias("cohort"))
        .hint("rebalance")
    )
