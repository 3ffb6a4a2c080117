"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a linear weight and a low-rank latent vector, and every pair of terms in a text adds the dot product of
their vectors to its log odds (Rendle, 2010). This captures interactions that a linear model cannot: an insult and a
group mention may be harmless separately but toxic together. The pairwise sum takes time linear in the number of terms.

In inflected languages, each form of an insult is too rare to learn. A text's terms therefore include its words, their
stems, and an extra term for each stem shared by multiple distinct words in the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import (
    HashSet,
    Ragged,
    mix64,
    lengths_to_offsets,
    sorted_distinct,
)
from strata.llm.descent import minimize, sigmoid
from strata.llm.frames import with_struct_fields, bounded_sample
from strata.llm.words import Words
from strata.llm.workers import apply_model, sanitize_utf8
from strata.names import quoted
from strata.operators.joins import union_all
from strata.runtime import materialize, transient_scratch

THRESHOLD = 0.7

# Truncating words to this many bytes is an adequate language-independent stemmer.
STEM_BYTES = 6

_BATCH_TEXTS = 512


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the toxicity model.

    Attributes:
        max_examples: Maximum number of labelled documents per class, sampled by hash.
        max_terms: Maximum vocabulary size. Terms with the highest G statistic are selected first.
        min_evidence: Minimum G statistic against the label for a term to be selected; 15 corresponds to p = 0.0001.
        common_share: Terms in at least this fraction of texts also qualify, as they may matter only in interactions.
        common_texts: Minimum document frequency of a common term. With fewer texts, its vector would only fit noise.
        rank: Dimension of the latent vectors. With 0, the model reduces to logistic regression.
        steps: Number of mini-batch gradient descent steps.
        lasso: L1 penalty on weights. Grows with a term's relative document frequency and shrinks with sample size.
        ridge: L2 penalty on latent vectors, scaled the same way.
    """

    max_examples: int = 10_000
    max_terms: int = 20_000
    min_evidence: float = 15.0
    common_share: float = 0.1
    common_texts: int = 100
    rank: int = 4
    steps: int = 800
    lasso: float = 0.1
    ridge: float = 3.0


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model: hashed ``terms``, and ``parameters`` with a weight and vector per term, followed by the bias."""

    terms: HashSet
    parameters: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(
            sigmoid(
                _compute_margins(
                    self.parameters,
                    _lookup_term_indices(self.terms, _hash_terms(texts)),
                )[0]
            )
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> FactorizationMachine:
    """Fit a model on a bounded sample of ``docs`` joined to ``labels`` on ``key``. A label of 1 or true means toxic.

    Null keys and labels are dropped, and rows and texts are deduplicated. A key or text with conflicting labels is
    treated as toxic, and a key with several texts uses the one that sorts last. With no examples, every score is 0.5.
    """
    spark = docs.sparkSession
    key_labels = labels.select(
        F.col(quoted(key)).alias("key"),
        F.col(quoted(label)).cast("boolean").alias("toxic"),
    )
    key_labels = key_labels.dropna().groupBy("key").agg(F.max("toxic").alias("toxic"))
    sample = union_all(
        bounded_sample(key_labels.filter(predicate), training.max_examples)
        for predicate in ("toxic", "NOT toxic")
    )
    examples = (
        docs.select(F.col(quoted(key)).alias("key"), sanitize_utf8(text).alias("text"))
        # The sample has at most 2 * max_examples keys, so broadcast it to avoid shuffling the documents.
        .join(F.broadcast(sample), "key")
        .groupBy("key", "toxic")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.min("key").alias("key"), F.max("toxic").alias("toxic"))
    )
    hashes = apply_model(
        spark, None, _distinct_terms, F.col("text"), returns="array<bigint>"
    )

    with transient_scratch(spark):
        examples = materialize(
            examples.withColumn("terms", hashes), "toxicity-examples"
        )
        terms = HashSet(np.sort(_select_terms(examples, training).view(np.uint64)))
        term_indices = apply_model(
            spark, terms, _packed_slots, F.col("text"), returns="binary"
        )
        rows = (
            examples.select("key", "toxic", term_indices.alias("slots"))
            .toArrow()
            .sort_by("key")
        )
    parameters = _fit_parameters(
        rows["slots"].combine_chunks(),
        rows["toxic"].to_numpy(),
        len(terms.hashes),
        training,
    )
    return FactorizationMachine(terms, parameters)


def score_toxicity(
    docs: DataFrame,
    model: FactorizationMachine,
    *,
    text: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full text, and ``predicted``: 1 if it is at least ``threshold``, else 0.

    Scoring is case-insensitive and ignores term frequency. Null or empty text scores the same as text with no
    in-vocabulary terms. Duplicate rows get identical results, existing output columns are overwritten, and empty input
    gives empty output. No shuffle is required.
    """
    score = apply_model(
        docs.sparkSession,
        model,
        FactorizationMachine.score,
        sanitize_utf8(text),
        returns="double",
    )
    scored = with_struct_fields(docs, F.struct(score.alias("score")))
    return with_struct_fields(
        scored, F.struct((F.col("score") >= threshold).cast("int").alias("predicted"))
    )


def _hash_terms(texts: pa.Array) -> Ragged:
    """Hash each text's terms, with Unicode-aware lowercasing and splitting on punctuation."""
    words = Words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]+", " ")
    )
    hashes, (stemmed, stems) = words.hashes, words.stem_hashes(STEM_BYTES)

    # Sort to group words by text and stem.
    stem_keys = stems + hashes.owners()[stemmed].view(np.uint64)
    order = np.argsort(stem_keys)
    shared = order[1:][
        (np.diff(stem_keys[order]) == 0) & (np.diff(hashes.values[stemmed[order]]) != 0)
    ]

    # One column per term type (word, stem, shared stem); 0 marks an absent term.
    terms = np.zeros((len(hashes.values), 3), np.uint64)
    terms[:, 0], terms[stemmed, 1], terms[stemmed[shared], 2] = (
        hashes.values,
        stems,
        mix64(stems[shared]),
    )
    present = terms.ravel() != 0
    return Ragged(
        terms.ravel()[present], lengths_to_offsets(present)[3 * hashes.offsets]
    )


def _distinct_terms(_: None, texts: pa.Array) -> pa.Array:
    return pa.array(
        [sorted_distinct(terms).view(np.int64) for terms in _hash_terms(texts)],
        pa.list_(pa.int64()),
    )


def _lookup_term_indices(terms: HashSet, hashes: Ragged) -> Ragged:
    """Return the distinct vocabulary indices for each text, skipping out-of-vocabulary terms."""
    positions, term_indices = terms.find(hashes.values)
    pairs = sorted_distinct(
        (np.searchsorted(hashes.offsets, positions, "right") - 1) << 32 | term_indices
    )
    return Ragged(
        pairs.astype(np.uint32),
        np.searchsorted(pairs >> 32, np.arange(len(hashes) + 1)),
    )


def _packed_slots(terms: HashSet, texts: pa.Array) -> pa.Array:
    return _lookup_term_indices(terms, _hash_terms(texts)).to_bytes()


def _select_terms(examples: DataFrame, training: TrainingConfig) -> np.ndarray:
    """Return the hashes of discriminative or common terms. The rest are dropped to avoid overfitting."""
    n_texts, n_toxic = examples.agg(F.count("*"), F.count_if("toxic")).first()

    def log_likelihood(positives: Column, trials: Column) -> Column:
        return sum(
            F.coalesce(count * F.ln(F.try_divide(count, trials)), F.lit(0.0))
            for count in (positives, trials - positives)
        )

    common_threshold = max(training.common_texts, training.common_share * n_texts)
    doc_freq = F.count("*")
    toxic_doc_freq = F.count_if("toxic")
    g_statistic = 2 * (
        log_likelihood(toxic_doc_freq, doc_freq)
        + log_likelihood(n_toxic - toxic_doc_freq, n_texts - doc_freq)
        - log_likelihood(F.lit(n_toxic), F.lit(n_texts))
    )
    candidates = (
        examples.select("toxic", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(g_statistic.alias("evidence"), doc_freq.alias("texts"))
        .filter(f"evidence >= {training.min_evidence} OR texts >= {common_threshold}")
    )
    return (
        candidates.orderBy(F.desc("evidence"), "term")
        .limit(training.max_terms)
        .toArrow()["term"]
        .to_numpy()
    )


def _compute_margins(
    parameters: np.ndarray, term_indices: Ragged
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's log odds and the sum of its terms' latent vectors."""
    rows, (weights, *factors) = term_indices.owners(), parameters[term_indices.values].T
    margins = parameters[-1, 0] + np.bincount(
        rows, weights - sum(factor**2 for factor in factors) / 2, len(term_indices)
    )
    sums = np.array(
        [np.bincount(rows, factor, len(term_indices)) for factor in factors]
    ).reshape(len(factors), len(term_indices))
    return margins + (sums**2).sum(axis=0) / 2, sums.T


def _fit_parameters(
    examples: pa.Array, labels: np.ndarray, n_terms: int, training: TrainingConfig
) -> np.ndarray:
    """Fit the parameters by minimizing regularized log loss."""
    rng = np.random.default_rng(0)
    initial_params = np.zeros((n_terms + 1, training.rank + 1))
    if not len(examples):
        return initial_params
    initial_params[:-1, 1:] = rng.normal(0, 0.02, (n_terms, training.rank))
    initial_params[-1, 0] = np.log((labels.sum() + 1) / ((~labels).sum() + 1))

    # Scale the penalty by document frequency, so a rare predictive term can dominate while common terms stay small.
    doc_freq = np.bincount(
        Ragged.from_bytes(examples, "u4").values, minlength=n_terms + 1
    )[:, None] / len(examples)
    penalty = doc_freq / np.sqrt(len(examples))
    is_weight = np.arange(training.rank + 1) == 0

    def gradient(parameters: np.ndarray) -> np.ndarray:
        batch = rng.choice(
            len(examples), min(_BATCH_TEXTS, len(examples)), replace=False
        )
        term_indices = Ragged.from_bytes(examples.take(batch), "u4")
        margins, sums = _compute_margins(parameters, term_indices)
        errors = (sigmoid(margins) - labels[batch]) / len(batch)
        rows = term_indices.owners()
        partials = [1.0, *(sums[rows] - parameters[term_indices.values, 1:]).T]
        grad = np.column_stack(
            [
                np.bincount(term_indices.values, errors[rows] * partial, n_terms + 1)
                for partial in partials
            ]
        )
        grad = grad + training.ridge * penalty * ~is_weight * parameters
        grad[-1, 0] = errors.sum()
        return grad

    return minimize(
        gradient,
        initial_params,
        training.steps,
        rate=0.1,
        lasso=training.lasso * penalty * is_weight,
    )
