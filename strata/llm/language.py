"""Language identification for documents and for spans within mixed-language text.

A word's script limits its candidates to the languages that use that script. Each candidate is scored with naive Bayes
over the word's hashed character n-grams. Viterbi decoding then finds the label sequence with the highest total score,
applying a penalty for each language switch.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import build_list_array, build_struct_array
from strata.llm.frames import with_struct_fields, row_as_struct
from strata.llm.scripts import SCRIPTS, ScriptWords
from strata.llm.viterbi import decode_spans
from strata.llm.workers import apply_model, sanitize_utf8, ship_package, iter_slices
from strata.names import quoted

UNDETERMINED = "und"

# Limits the broadcast size: the model uses half a megabyte per language.
MAX_LANGUAGES = 256

# In nats. Each word contributes at most MAX_WORD_EVIDENCE, so a foreign span inside a text needs at least five words.
SWITCH_PENALTY = 12.0
MAX_WORD_EVIDENCE = 6.0

# Minimum fraction of a language's letters that must be in a script for the language to be a candidate for it.
MIN_SCRIPT_SHARE = 0.02

_NGRAM_SIZES = range(1, 5)
_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
# Smoothing weight of the background distribution shared by all languages, so an unseen n-gram never rules one out.
_BACKOFF = 0.01
_UNITS_PER_NAT = 32
_IMPOSSIBLE_SCORE = -(1 << 24)

_SPANS_TYPE = "array<struct<lang: string, start: bigint, end: bigint>>"
_PREDICTION_SCHEMA = (
    f"lang_pred string, score double, confidence double, spans {_SPANS_TYPE}"
)


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model trained by :func:`fit_languages`.

    Attributes:
        languages: Sorted language labels.
        log_probabilities: Log probabilities indexed by language and n-gram bucket.
        written_in: Boolean mask, indexed by script and language, of the candidate languages for each script.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    written_in: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct array of the prediction columns added by :func:`identify_languages`."""
        tokens = ScriptWords(texts if self.languages else pa.repeat("", len(texts)))
        word_ids = tokens.words.values
        row_indices = tokens.words.owners()
        word_lengths = tokens.ends - tokens.starts
        scores, probabilities = self._score(tokens)
        penalty = round(SWITCH_PENALTY * _UNITS_PER_NAT)
        span_starts, span_labels = decode_spans(
            scores.take(word_ids, axis=0), tokens.words.offsets, penalty
        )
        span_sizes = np.diff(span_starts, append=len(word_ids))
        labels = np.repeat(span_labels, span_sizes)

        names = pa.array([*self.languages, UNDETERMINED], pa.string())

        def sum_by_text_and_label(weights: np.ndarray) -> np.ndarray:
            return np.bincount(
                row_indices * len(names) + labels, weights, len(texts) * len(names)
            ).reshape(-1, len(names))

        letter_counts = sum_by_text_and_label(word_lengths)
        weighted_counts = sum_by_text_and_label(
            word_lengths * probabilities[word_ids, labels]
        )
        total_letters = letter_counts.sum(axis=1)
        dominant_labels = np.where(
            total_letters > 0, letter_counts.argmax(axis=1), len(self.languages)
        )
        spans = build_struct_array(
            lang=names.take(span_labels),
            start=tokens.starts[span_starts],
            end=tokens.ends[span_starts + span_sizes - 1],
        )
        return build_struct_array(
            lang_pred=names.take(dominant_labels),
            score=(
                weighted_counts[np.arange(len(texts)), dominant_labels]
                / total_letters.clip(min=1)
            ).clip(max=1),
            confidence=(weighted_counts.sum(axis=1) / total_letters.clip(min=1)).clip(
                max=1
            ),
            spans=build_list_array(spans, row_indices[span_starts], len(texts)),
        )

    def _score(self, tokens: ScriptWords) -> tuple[np.ndarray, np.ndarray]:
        """Return Viterbi emission scores and language probabilities, both indexed by distinct word and language."""
        log_likelihoods = np.zeros((len(self.log_probabilities), len(tokens.spellings)))
        candidates = self.written_in[tokens.scripts].T
        for word_ids, buckets in tokens.spellings.hashed_ngrams(
            _NGRAM_SIZES, _BUCKET_BITS
        ):
            for language in np.flatnonzero(candidates.any(axis=1)):
                weights = self.log_probabilities[language].take(buckets)
                log_likelihoods[language] += np.bincount(
                    word_ids, weights, len(tokens.spellings)
                )
        # Each letter was counted once per n-gram size. A word without candidates scores the same for all languages.
        log_likelihoods = np.where(
            candidates, log_likelihoods / len(_NGRAM_SIZES), np.finfo(float).min
        )
        log_likelihoods -= log_likelihoods.max(axis=0)
        likelihoods = np.exp(log_likelihoods) * candidates
        scores = np.where(
            candidates,
            (log_likelihoods.clip(min=-MAX_WORD_EVIDENCE) * _UNITS_PER_NAT).round(),
            _IMPOSSIBLE_SCORE,
        )
        return (
            np.ascontiguousarray(scores.T, np.int32),
            (likelihoods / likelihoods.sum(axis=0).clip(min=1)).T,
        )


def fit_languages(
    examples: DataFrame, *, text: str = "text", label: str = "lang"
) -> LanguageModel:
    """Train a language identification model on the full text of every labelled row, including duplicates.

    Counts are pre-aggregated per partition, so a dominant language does not become a hot key. Raises ``ValueError`` for
    more than ``MAX_LANGUAGES`` labels. With no labels, the model classifies every text as undetermined.
    """
    training_df = examples.select(
        F.col(quoted(label)).cast("string").alias("lang"),
        sanitize_utf8(text).alias("text"),
    )
    training_df = training_df.filter("lang IS NOT NULL")
    languages = tuple(
        sorted(
            row.lang
            for row in training_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
        )
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"Column {label} has more than {MAX_LANGUAGES} different labels"
        )

    ship_package(examples.sparkSession)
    partial_counts = training_df.mapInArrow(
        functools.partial(_count_features, languages), "cell bigint, count bigint"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((max(len(languages), 1), _BUCKETS + len(SCRIPTS)), np.float32)
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()

    ngram_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True).clip(min=1)
        for part in np.hsplit(counts, [_BUCKETS])
    )
    smoothed = (1 - _BACKOFF) * ngram_freqs + _BACKOFF * (
        ngram_freqs.mean(axis=0) + 1 / _BUCKETS
    ) / 2
    return LanguageModel(
        languages, np.log(smoothed), script_freqs.T >= MIN_SCRIPT_SHARE
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add language predictions based only on each document's full text, without a shuffle.

    ``spans`` holds the ``lang`` and the zero-based ``start`` and ``end`` character offsets of each single-language run
    of words. ``lang_pred`` is the language with the most letters, with ties broken alphabetically. ``confidence`` is
    the mean probability of each word's assigned language, weighted by letter count; it is low for languages the model
    was not trained on. ``score`` is the portion of ``confidence`` contributed by ``lang_pred``, so it is also low for
    mixed-language text. Both range from 0 to 1.

    Text that is null or has no letters is labelled ``und``, with no spans and 0 for both metrics. Words in a script
    with no candidate language inherit their neighbours' language, with probability 0. Duplicate rows get identical
    results. Existing columns with the output names are replaced, and empty input produces an empty result.
    """
    predictions = apply_model(
        docs.sparkSession,
        model,
        LanguageModel.predict,
        sanitize_utf8(text),
        returns=_PREDICTION_SCHEMA,
    )
    return with_struct_fields(docs, predictions)


def keep_identified(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_confidence: float = 0.5,
    text: str = "text",
    label: str = "lang",
) -> DataFrame:
    """Keep documents in one or more known languages and write the dominant language to the ``label`` column.

    Documents that are undetermined or below ``min_confidence`` are dropped. All other columns are unchanged.
    """
    wrapped_docs = docs.select(row_as_struct(docs), F.col(quoted(text)).alias("text"))
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("confidence") >= min_confidence
    )
    labelled_doc = F.col("doc").withField(quoted(label), F.col("lang_pred"))
    return (
        identify_languages(wrapped_docs, model)
        .filter(is_identified)
        .select(labelled_doc.alias("doc"))
        .select("doc.*")
    )


def _count_features(
    languages: tuple[str, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's sparse feature counts per language: n-grams per bucket, followed by letters per script."""
    counts = np.zeros((len(languages), _BUCKETS + len(SCRIPTS)))
    for batch in batches:
        for language in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            language_counts = counts[languages.index(language)]
            for chunk in iter_slices(texts):
                tokens = ScriptWords(texts[chunk])
                word_counts = np.bincount(
                    tokens.words.values, minlength=len(tokens.spellings)
                )
                for word_ids, buckets in tokens.spellings.hashed_ngrams(
                    _NGRAM_SIZES, _BUCKET_BITS
                ):
                    language_counts[:_BUCKETS] += np.bincount(
                        buckets, word_counts[word_ids], _BUCKETS
                    )
                language_counts[_BUCKETS:] += np.bincount(
                    tokens.scripts,
                    word_counts * (tokens.spellings.lengths - 2),
                    len(SCRIPTS),
                )
    nonzero_indices = np.flatnonzero(counts)
    yield pa.record_batch(
        {
            "cell": nonzero_indices,
            "count": counts.flat[nonzero_indices].astype(np.int64),
        }
    )
