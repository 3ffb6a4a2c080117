"""Joins that tolerate skewed keys."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.names import as_list, quoted


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` using null-safe equality. ``lookup_df`` must have at most one row per key.

    Adaptive query execution (AQE) only splits a skewed partition if both sides of the join read directly
    from a shuffle, which is not the case after an aggregate on the join key. Null-safe equality gives
    the join its own shuffles, so skew handling always applies. If ``lookup_df`` is below the broadcast
    threshold at runtime, it is broadcast instead.
    """
    aliases = {key: f"_summary_{key}" for key in as_list(keys)}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in aliases.items()
    )
    return df.join(
        lookup_df.withColumnsRenamed(aliases), F.expr(join_condition), how
    ).drop(*aliases.values())


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )
