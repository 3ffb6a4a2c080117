"""Corpus pipeline: language ID, quality filtering, near-duplicate removal, decontamination and tokenization.

Each stage takes a session, the previous stage's output and the input table directory. All stages except the last
preserve the input schema, including extra columns. Every stage processes texts without truncation, accepts nulls in
any column, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm import bpe
from strata.llm.decontamination import decontaminate
from strata.llm.language import fit_languages, keep_identified
from strata.llm.near_duplicates import drop_near_duplicates
from strata.llm.quality import keep_sound
from strata.llm.queries import BENCHMARK, BYTE_BPE_FILE, DOCUMENTS, get_tokenizer_path
from strata.runtime import materialize, materialize_result


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents, keep texts in a known language, and overwrite ``lang``.

    If ``docs`` has no labels, train on the documents in ``sf_dir``. Drops texts with no letters; does not deduplicate.
    """
    model = fit_languages(docs)
    return keep_identified(
        docs, model if model.languages else fit_languages(DOCUMENTS.read(spark, sf_dir))
    )


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are too short, repetitive, or outliers for their language and source.

    Null text counts as too short. A null language or source forms its own group. Duplicate rows are kept or dropped
    together.
    """
    return keep_sound(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id (nulls last) in each cluster of exact and near duplicates.

    Duplicate rows are reduced to one. Texts that are null or contain no words are not clustered.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark or contain a shorter benchmark item in full.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return decontaminate(docs, BENCHMARK.read(spark, sf_dir))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its packed byte-level BPE ids and SHA-256 digests of the ids and the decoded bytes.

    Null or empty text yields no tokens. Duplicate rows are each encoded, and extra columns are dropped.
    """
    vocabulary = bpe.Vocabulary.load(get_tokenizer_path(BYTE_BPE_FILE))
    return bpe.encode(docs, vocabulary, round_trip=True).selectExpr(
        *("doc_id", "lang", "source", "n_tokens", "token_ids"),
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("language_id", filter_by_language),
    ("quality_rules", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""

    def run_stages() -> DataFrame:
        *filter_stages, (_, final_stage) = STAGES
        docs = DOCUMENTS.read(spark, sf_dir)
        for name, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return final_stage(spark, docs, sf_dir)

    return materialize_result(spark, "corpus", run_stages)
