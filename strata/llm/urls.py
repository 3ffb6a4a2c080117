"""URL filtering with manually maintained allow/block rules and a fallback classifier.

The classifier is a logistic regression on hashed character n-grams of the host and path, trained on a small table of
labelled URLs. Classification requires no shuffle, so a host with most of the pages does not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import Ragged, sorted_distinct
from strata.llm.descent import minimize, sigmoid
from strata.llm.frames import with_struct_fields, bounded_sample
from strata.llm.words import ascii_lower
from strata.llm.workers import apply_model, sanitize_utf8
from strata.names import quoted, require_known

ALLOW, BLOCK = "allow", "block"
MAX_EXAMPLES = 20_000

_NGRAM_SIZES = range(3, 6)
# Host and path each get 2 ** _BUCKET_BITS hash buckets.
_BUCKET_BITS = 18
_BUCKETS = 2 << _BUCKET_BITS
_HOST_AND_PATH = r"://([^/?#]*+)([^?#]*+)"


class UrlRule(NamedTuple):
    """A rule that assigns ``verdict`` to URLs with the prefix ``path`` on ``host`` or any of its subdomains."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        """The concatenated host and path."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression parameters: one weight per n-gram bucket (2 MB in total) and a bias."""

    weights: np.ndarray
    bias: float

    def score(self, paths: pa.Array, hosts: pa.Array) -> pa.Array:
        """Return the probability that each URL should be blocked."""
        rows, buckets, values = _extract_features(hosts, paths)
        return pa.array(
            sigmoid(
                self.bias
                + np.bincount(rows, self.weights[buckets] * values, len(hosts))
            )
        )


def split_urls(pages: DataFrame, *, url: str = "url") -> DataFrame:
    """Add ``host`` (from the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased) and ``path`` columns.

    Both are empty if the URL is null or has no ``://``. Any port or username remains part of the host.
    """
    host, path = (
        F.regexp_extract(sanitize_utf8(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    return with_struct_fields(
        pages, F.struct(ascii_lower(host).alias("host"), path.alias("path"))
    )


def fit_url_model(
    examples: DataFrame,
    *,
    url: str = "url",
    label: str = "blocked",
    max_examples: int = MAX_EXAMPLES,
    ridge: float = 0.2,
) -> UrlModel:
    """Fit a model on up to ``max_examples`` distinct rows, sampled by hash. A ``label`` of true or 1 means block.

    Duplicates and rows with a null URL or label are dropped. With no examples, every score is 0.5.
    """
    labelled = examples.select(
        F.col(quoted(url)).alias("url"),
        F.col(quoted(label)).cast("boolean").alias("blocked"),
    )
    sample = split_urls(bounded_sample(labelled.dropna(), max_examples)).toArrow()
    labels = sample["blocked"].to_numpy()
    rows, buckets, values = _extract_features(
        sample["host"].combine_chunks(), sample["path"].combine_chunks()
    )
    used_buckets, columns = np.unique(buckets, return_inverse=True)

    def gradient(parameters: np.ndarray) -> np.ndarray:
        weights, bias = parameters[:-1], parameters[-1]
        errors = (
            sigmoid(bias + np.bincount(rows, weights[columns] * values, len(labels)))
            - labels
        )
        return np.append(
            np.bincount(columns, errors[rows] * values, len(used_buckets))
            + ridge * weights,
            errors.sum(),
        )

    fitted = minimize(gradient, np.zeros(len(used_buckets) + 1), steps=300, rate=0.1)
    weights = np.zeros(_BUCKETS, np.float32)
    weights[used_buckets] = fitted[:-1]
    return UrlModel(weights, float(fitted[-1]))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    *,
    url: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, the model's ``score``, the matching ``rule`` (if any) and the ``verdict``.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a page is blocked when
    its score exceeds ``threshold``. Null or malformed URLs are scored as empty strings, and URLs are never truncated.
    Duplicate rows get identical results, existing output columns are overwritten, and empty input gives empty output.
    Every rule is evaluated against every page, so limit the list to a few hundred rules.
    """
    pages = split_urls(pages, url=url)
    host, path = F.col("host"), F.col("path")
    score = apply_model(
        pages.sparkSession, model, UrlModel.score, path, host, returns="double"
    )

    def build_result(rule: Column, verdict: Column) -> Column:
        return F.struct(rule.cast("string").alias("rule"), verdict.alias("verdict"))

    model_result = build_result(
        F.lit(None), F.when(F.col("score") > threshold, BLOCK).otherwise(ALLOW)
    )
    rule_results = [
        F.when(
            F.concat(F.lit("."), host).endswith(ascii_lower(F.lit(f".{rule.host}")))
            & path.startswith(rule.path),
            build_result(
                F.lit(rule.name),
                F.lit(require_known("verdict", rule.verdict, (ALLOW, BLOCK))),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    ]
    return with_struct_fields(
        with_struct_fields(pages, F.struct(score.alias("score"))),
        F.coalesce(*rule_results, model_result),
    )


def _extract_features(
    hosts: pa.Array, paths: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return n-gram (row, bucket, value) arrays. Host and path are L2-normalised separately so neither dominates."""
    feature_keys = [
        (2 * rows + component) << _BUCKET_BITS | buckets
        for component, texts in enumerate((hosts, pc.ascii_lower(paths)))
        for rows, buckets in _add_boundary_markers(texts).hashed_ngrams(
            _NGRAM_SIZES, _BUCKET_BITS
        )
    ]
    feature_keys = sorted_distinct(np.concatenate(feature_keys))
    component_ids = feature_keys >> _BUCKET_BITS
    return (
        feature_keys // _BUCKETS,
        feature_keys % _BUCKETS,
        np.bincount(component_ids)[component_ids] ** -0.5,
    )


def _add_boundary_markers(texts: pa.Array) -> Ragged:
    return Ragged.from_bytes(
        pc.binary_join_element_wise("^", texts.cast(pa.string()), "$", "")
    )
