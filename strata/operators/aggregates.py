"""Pivots, table summaries, percentages of totals and rankings."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.numbers import percentage
from strata.names import as_list
from strata.operators.joins import union_all

# Metadata key for a pivot column's original value, stored as a single-element list (or an empty list for null).
_PIVOTED = "pivoted_value"


def pivot_count(
    df: DataFrame,
    keys: str | Sequence[str],
    column: str,
    values: Mapping[str, object],
    total: str = "total",
) -> DataFrame:
    """Count rows per key: a ``total`` plus one column per entry in ``values`` (output name to ``column`` value).

    Explicit values keep the schema stable and need only one pass. Unlisted values count towards the total only.
    """
    count_cols = [
        F.count_if(F.col(column) == value).alias(name) for name, value in values.items()
    ]
    return df.groupBy(*as_list(keys)).agg(F.count("*").alias(total), *count_cols)


def open_pivot_count(
    df: DataFrame, keys: str | Sequence[str], column: str, total: str = "total"
) -> DataFrame:
    """Like :func:`pivot_count`, but pivot on every distinct string in ``column``, including null.

    Column names combine the value's ordinal position and alphanumeric characters to avoid collisions; the exact value
    is stored in column metadata. Raises ``ValueError`` if there are more than ``spark.sql.pivotMaxValues`` values.
    """
    limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    values = [
        value
        for (value,) in df.select(column).distinct().orderBy(column).take(limit + 1)
    ]
    if len(values) > limit:
        raise ValueError(
            f"{column} has more than {limit} values, which is too many for a column each"
        )

    def build_count_col(position: int, value: str | None) -> Column:
        name = "_".join(
            [
                column,
                str(position),
                *re.findall("[a-z0-9]+", (value or "").lower()[:40]),
            ]
        )
        metadata = {_PIVOTED: [] if value is None else [value]}
        return F.count_if(F.col(column).eqNullSafe(value)).alias(
            name, metadata=metadata
        )

    count_cols = (
        build_count_col(position, value) for position, value in enumerate(values, 1)
    )
    return df.groupBy(*as_list(keys)).agg(F.count("*").alias(total), *count_cols)


def unpivot_counts(wide_df: DataFrame, column: str, count: str) -> DataFrame:
    """Unpivot :func:`open_pivot_count` output to one row per input row and pivot value, preserving other columns."""
    pivot_values = {
        field.name: field.metadata[_PIVOTED]
        for field in wide_df.schema
        if _PIVOTED in field.metadata
    }
    entries = [
        F.struct(F.lit(value[0] if value else None).cast("string"), name)
        for name, value in pivot_values.items()
    ]
    entry_array = F.array(
        *(entry.cast(f"struct<{column}: string, {count}: bigint>") for entry in entries)
    )
    id_cols = (name for name in wide_df.columns if name not in pivot_values)
    return wide_df.select(
        *id_cols,
        F.inline(entry_array.cast(f"array<struct<{column}: string, {count}: bigint>>")),
    )


def summarize_each(
    frames: Mapping[str, DataFrame],
    label: str,
    *measures: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Summarize each DataFrame, even if empty, in one row: its name as ``label``, ``row_count`` and ``measures``.

    All inputs share one aggregation, so the stage count does not grow with the number of tables. Measures must
    ignore nulls: missing columns are filled with null, and each input gets an all-null placeholder row.
    Columns in ``by`` are additional grouping keys.
    """
    labelled_dfs = [
        df.select("*", F.lit(name).alias(label), F.expr("true AS _is_row"))
        for name, df in frames.items()
    ]
    placeholders = (
        labelled_dfs[0]
        .sparkSession.range(1, numPartitions=1)
        .select(F.explode(F.lit(list(frames))).alias(label))
    )
    return (
        union_all([*labelled_dfs, placeholders])
        .groupBy(label, *by)
        .agg(F.count("_is_row").alias("row_count"), *measures)
    )


def with_share(
    summary: DataFrame, amount: str, name: str, precision: int = 5
) -> DataFrame:
    """Add each row's ``amount`` as an exact percentage of the grand total."""
    total = summary.agg(F.sum(amount)).scalar()
    share = percentage(F.col(amount), F.col("_whole"), precision)
    return summary.withColumn("_whole", total).withColumn(name, share).drop("_whole")


def top_n_per_group(
    df: DataFrame,
    keys: str | Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    name: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1.

    Spark applies the limit in every task before the shuffle, so a large group is never shuffled in full.
    """
    window = Window.partitionBy(*as_list(keys)).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(window)).filter(F.col(name) <= n)
