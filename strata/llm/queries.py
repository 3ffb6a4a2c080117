"""Queries that run the corpus operators on the ``documents``, ``labels`` and ``benchmark`` tables.

Each query takes a Spark session and the directory containing these tables, and returns one row per document.
Tokenizer files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe
from strata.llm.decontamination import find_contamination
from strata.llm.language import fit_languages, identify_languages
from strata.llm.license_rules import FAMILY_NAMES, RULES
from strata.llm.licenses import scan_licenses
from strata.llm.near_duplicates import jaccard_join
from strata.llm.quality import evaluate_quality
from strata.llm.token_files import (
    TextTokenizer,
    read_token_files,
    tokenize,
    write_token_files,
)
from strata.llm.toxicity import fit_toxicity, score_toxicity
from strata.runtime import new_scratch_path
from strata.sources.inputs import InputTable

DOCUMENTS = InputTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = InputTable("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = InputTable("benchmark", "item_id bigint, text string")

BYTE_BPE_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_BPE_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def get_tokenizer_path(name: str) -> Path:
    """Return the path to a file in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(os.environ["TOKENIZER_DIR"], name)


def _in_fold(fold: int, n_folds: int) -> Column:
    return F.expr(f"crc32(CAST(CAST(doc_id AS string) AS binary)) % {n_folds} = {fold}")


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and its cohort's outlier check."""
    return evaluate_quality(DOCUMENTS.read(spark, data_dir)).drop(
        "n_lines", "n_capitals", "n_nonletters"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.load(get_tokenizer_path(BYTE_BPE_FILE))
    return bpe.encode(
        DOCUMENTS.read(spark, data_dir), vocabulary, round_trip=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's stream offset, token count and checksum."""
    tokenizer = TextTokenizer(get_tokenizer_path(WORD_BPE_FILE))
    output_dir = new_scratch_path(spark, "token-files")
    write_token_files(
        tokenize(DOCUMENTS.read(spark, data_dir), tokenizer, end_id=END_OF_DOCUMENT),
        output_dir,
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def language_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document and its spans, holding out a quarter of the documents from training."""
    docs = DOCUMENTS.read(spark, data_dir).withColumn("held_out", _in_fold(2, 4))
    model = fit_languages(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "confidence", "spans"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link counts, at a Jaccard threshold of 0.8 on word 5-grams."""
    return jaccard_join(DOCUMENTS.read(spark, data_dir))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's licenses, and where it names the MIT, Apache or General Public License in so many words.

    ``labels`` has the families so named even where a more exact detection suppresses them; ``licenses`` does not.
    """
    family_rule_ids = [RULES.index(rule) for rule in FAMILY_NAMES]
    scanned = scan_licenses(DOCUMENTS.read(spark, data_dir))
    return scanned.withColumn(
        "base", F.filter("detections", lambda x: x.rule.isin(family_rule_ids))
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.first_word)) AS first_word",
        "bigint(array_max(base.first_word)) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(base.label, licenses)), ',') AS labels",
        "score",
        "array_join(licenses, ',') AS licenses",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = _in_fold(1, 3)
    model = fit_toxicity(docs, LABELS.read(spark, data_dir).filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    return find_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )
