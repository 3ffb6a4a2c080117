"""Exact medians for arbitrarily large groups.

Spark's built-in median buffers all of a group's distinct values in one task. This module first finds a *bracket*,
an interval containing the median, and narrows it with histograms until it holds few enough rows. Clamping values
to the bracket preserves the median while bounding the number of distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.names import as_list
from strata.operators.joins import lookup_join
from strata.runtime import materialize

MAX_VALUES_PER_GROUP = 100_000

_BINS = 4_096


def exact_median(
    df: DataFrame,
    keys: str | Sequence[str],
    column: str,
    name: str,
    *extra_aggs: Column,
    max_values: int = MAX_VALUES_PER_GROUP,
) -> DataFrame:
    """Compute the per-key median of the finite numbers in ``column`` as ``name``, along with any ``extra_aggs``.

    No task buffers more than ``max_values`` values per group. ``df`` is scanned twice, plus once per
    narrowing iteration, each of which shrinks a bracket by a factor of a few thousand.
    """
    keys, value = as_list(keys), F.col(column)
    initial_bracket = _build_bracket(F.min(value), F.max(value), F.count(value))
    groups = materialize(
        df.groupBy(*keys).agg(*extra_aggs, initial_bracket), "median-groups"
    )
    values = df.select(*keys, value.alias("_value")).filter("_value IS NOT NULL")

    brackets = groups.select(*keys, "_bracket")
    needs_narrowing = F.expr(
        f"_bracket.size > {max_values} AND _bracket.low < _bracket.high"
    )
    while not brackets.filter(needs_narrowing).isEmpty():
        narrowed = _narrow_brackets(
            lookup_join(values, brackets.filter(needs_narrowing), keys), keys
        )
        brackets = materialize(
            brackets.filter(~needs_narrowing).union(narrowed), "median-brackets"
        )

    medians = (
        lookup_join(values, brackets, keys)
        .groupBy(
            *keys,
            F.expr("greatest(_bracket.low, least(_value, _bracket.high)) AS _value"),
        )
        .agg(F.count("*").alias("_rows"))
        .groupBy(*keys)
        .agg(F.percentile("_value", 0.5, F.col("_rows")).alias(name))
    )
    return lookup_join(groups.drop("_bracket"), medians, keys, "left")


def _build_bracket(low: Column, high: Column, size: Column) -> Column:
    return F.struct(low.alias("low"), high.alias("high"), size.alias("size")).alias(
        "_bracket"
    )


def _narrow_brackets(values: DataFrame, keys: list[str]) -> DataFrame:
    """Split each bracket into bins, plus underflow and overflow bins, and keep the one containing the median."""
    bins = values.groupBy(
        *keys,
        F.width_bucket("_value", "_bracket.low", "_bracket.high", _BINS).alias("_bin"),
    ).agg(
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
        F.count("*").alias("_rows"),
    )
    window = Window.partitionBy(*keys)
    count_cols = {
        "_up_to": F.sum("_rows").over(window.orderBy("_bin")),
        "_all": F.sum("_rows").over(window),
    }
    median_bins = bins.withColumns(count_cols).filter(
        "2 * (_up_to - _rows) <= _all AND _all <= 2 * _up_to"
    )
    # If the two middle values fall in different bins, they are the lower bin's maximum and the upper bin's minimum.
    single_bin_bracket = _build_bracket(F.min("_low"), F.max("_high"), F.sum("_rows"))
    cross_bin_bracket = _build_bracket(F.min("_high"), F.max("_low"), F.lit(0))
    bracket = F.when(F.count("*") == 1, single_bin_bracket).otherwise(cross_bin_bracket)
    return median_bins.groupBy(*keys).agg(bracket.alias("_bracket"))
