"""Data quality reports and checks that prevent invalid batches from being written."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.names import as_list, quoted
from strata.operators.aggregates import summarize_each
from strata.operators.joins import lookup_join, union_all
from strata.runtime import materialize

log = logging.getLogger(__name__)

MAX_LOGGED_EXAMPLES = 20


class QualityError(ValueError):
    """Raised when a batch fails a data quality check and must not be written."""


class ForeignKey(NamedTuple):
    """A foreign key from ``child`` (the rows of ``table``) to ``parent``, named ``column`` on both sides."""

    table: str
    column: str
    child: DataFrame
    parent: DataFrame


def require_rows(df: DataFrame, min_rows: int = 2) -> None:
    """Raise :class:`QualityError` if there are fewer than ``min_rows`` rows, without running a full count."""
    row_count = len(df.select().take(min_rows))
    if row_count < min_rows:
        raise QualityError(f"{row_count} row(s), but at least {min_rows} are required")


def find_duplicate_keys(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Return duplicate keys with their number of ``occurrences``. Nulls are treated as equal."""
    return (
        df.groupBy(*as_list(keys))
        .agg(F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per ``key``, assuming duplicates are rare and rows with the same key are identical.

    Only the key column is shuffled to find duplicates. Unique rows are not shuffled unless there are
    too many duplicate keys to broadcast.
    """
    duplicate_keys = materialize(
        find_duplicate_keys(df, key).select(key), "repeated-keys"
    )
    return lookup_join(df, duplicate_keys, key, "left_anti").unionByName(
        lookup_join(df, duplicate_keys, key, "left_semi").dropDuplicates([key])
    )


def require_filled(df: DataFrame, column: str) -> None:
    """Log how often ``column`` is null or repeated, and raise :class:`QualityError` if it is ever null."""
    profile = profile_candidate_keys({"rows": df.select(column)}).first()
    message = "Of %d rows, %d have no %s and %d repeat one"
    log.info(
        message, profile.row_count, profile.null_count, column, profile.surplus_count
    )
    if profile.null_count:
        raise QualityError(f"{profile.null_count} row(s) have no {column}")


def require_unique_key(df: DataFrame, keys: str | Sequence[str]) -> None:
    """Raise :class:`QualityError` with an example violation unless ``keys`` is non-null and unique."""
    keys = as_list(keys)
    is_invalid = " OR ".join(
        ["occurrences > 1", *(f"{quoted(key)} IS NULL" for key in keys)]
    )
    example = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("occurrences"))
        .filter(is_invalid)
        .first()
    )
    if example is not None:
        raise QualityError(
            f"{', '.join(keys)} is null or repeated, for example {example.asDict()}"
        )


def drop_null_keys(df: DataFrame, keys: str | Sequence[str] = "id") -> DataFrame:
    """Drop rows with a null in any key column. Key columns missing from ``df`` are ignored."""
    present_keys = [key for key in as_list(keys) if key in df.columns]
    return (
        df.filter(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in present_keys))
        if present_keys
        else df
    )


def fingerprint(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of ``columns``.

    Spark's ``xxhash64`` skips nulls, so each column is hashed separately and nested types are hashed as JSON.
    """
    nested_columns = {name for name, dtype in df.dtypes if "<" in dtype}
    values = (
        f"to_json({quoted(name)})" if name in nested_columns else quoted(name)
        for name in columns
    )
    return F.expr(f"xxhash64({', '.join(f'xxhash64({value})' for value in values)})")


def find_uniform_batches(df: DataFrame, batch_col: str, content_col: str) -> DataFrame:
    """Return batches with only one distinct value in ``content_col``, a non-null column such as a fingerprint.

    Comparing the minimum and maximum avoids shuffling the distinct values.
    """
    is_uniform = (F.min(content_col) == F.max(content_col)).alias("_uniform")
    return df.groupBy(batch_col).agg(is_uniform).filter("_uniform").select(batch_col)


def profile_candidate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check whether each column in ``tables`` is a candidate key, using a single aggregation over all tables.

    Returns ``table_name``, ``column_name``, ``row_count``, ``null_count``, the exact ``distinct_count``,
    ``surplus_count`` (duplicates beyond the first occurrence) and ``is_key``.
    """
    names = [(table, column) for table, df in tables.items() for column in df.columns]

    def unpivot(table: str, df: DataFrame) -> DataFrame:
        pairs = (
            f"{names.index((table, column))}, CAST({quoted(column)} AS string)"
            for column in df.columns
        )
        return df.selectExpr(
            f"stack({len(df.columns)}, {', '.join(pairs)}) AS (place, value)"
        )

    value_counts = (
        union_all(unpivot(table, df) for table, df in tables.items())
        .groupBy("place", "value")
        .count()
    )
    # Add a zero-count row per column so that empty tables still appear in the report.
    zero_counts = value_counts.sparkSession.range(
        len(names), numPartitions=1
    ).selectExpr("int(id) AS place", "0L AS count")
    name = F.lit([list(pair) for pair in names])[F.col("place")]
    return (
        union_all([value_counts, zero_counts])
        .groupBy("place")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(count) FILTER (WHERE value IS NULL) AS null_count"),
            F.expr("count(value) AS distinct_count"),
        )
        .select(
            name[0].alias("table_name"),
            name[1].alias("column_name"),
            "row_count",
            "null_count",
            "distinct_count",
        )
        .selectExpr(
            "*",
            "row_count - null_count - distinct_count AS surplus_count",
            "row_count = distinct_count AS is_key",
        )
    )


def profile_text_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``row_count``, ``null_count`` and total ``characters`` per ``table_name`` and text ``column_name``."""
    lengths = {
        table: df.selectExpr(
            *(
                f"length({quoted(column)}) AS length_{i}"
                for i, column in enumerate(df.columns)
            )
        )
        for table, df in tables.items()
    }
    measures = [
        F.expr(
            f"struct(count(length_{i}) AS filled, coalesce(sum(length_{i}), 0) AS characters)"
        )
        for i in range(max(len(df.columns) for df in tables.values()))
    ]
    columns_by_table = F.create_map(
        *(F.lit(item) for table, df in tables.items() for item in (table, df.columns))
    )
    return (
        summarize_each(lengths, "table_name", F.array(*measures).alias("measures"))
        .select(
            "*",
            F.posexplode(columns_by_table[F.col("table_name")]).alias(
                "place", "column_name"
            ),
        )
        .selectExpr(
            "table_name",
            "column_name",
            "row_count",
            "row_count - measures[place].filled AS null_count",
            "measures[place].characters AS characters",
        )
    )


def find_orphan_keys(foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    """Return non-null foreign key values missing from the parent, with the ``row_count`` an inner join would drop.

    Uses a single aggregation instead of anti joins, so hot keys are partially aggregated before the shuffle.
    """
    key_dfs = (
        df.selectExpr(
            f"{i} AS place",
            f"{quoted(key.column)} AS missing_value",
            f"{is_parent} AS listed",
        )
        for i, key in enumerate(foreign_keys)
        for df, is_parent in ((key.child, False), (key.parent, True))
    )
    name = F.lit([[key.table, key.column] for key in foreign_keys])[F.col("place")]
    return (
        union_all(key_dfs)
        .filter("missing_value IS NOT NULL")
        .groupBy("place", "missing_value")
        .agg(F.count("*").alias("row_count"), F.max("listed").alias("listed"))
        .filter("NOT listed")
        .select(
            name[0].alias("table_name"),
            name[1].alias("column_name"),
            "missing_value",
            "row_count",
        )
    )


def reconcile_row_counts(
    df: DataFrame, batch_col: str, file_col: str, expected_count_col: str
) -> DataFrame:
    """Count files by batch and rows per file, and flag whether each batch matches its expected row count."""
    sizes = (
        df.groupBy(batch_col, file_col)
        .agg(
            F.count("*").alias("rows_per_file"),
            F.max(expected_count_col).alias("announced"),
        )
        .groupBy(batch_col, "rows_per_file")
        .agg(F.count("*").alias("files"), F.max("announced").alias("announced"))
    )
    totals = sizes.groupBy(batch_col).agg(
        F.expr("sum(rows_per_file * files) AS landed_total"),
        F.max("announced").alias("announced_total"),
    )
    return lookup_join(sizes.drop("announced"), totals, batch_col).selectExpr(
        "*", "landed_total = announced_total AS complete"
    )


def log_findings(findings: DataFrame, message: str) -> int:
    """Log a sample of the materialized ``findings`` as warnings and return the total count.

    ``message`` is formatted with each sampled row's values. The total is also logged if it exceeds the sample size.
    """
    examples = findings.take(MAX_LOGGED_EXAMPLES)
    for row in examples:
        log.warning(message, *row)
    total = findings.count() if len(examples) == MAX_LOGGED_EXAMPLES else len(examples)
    if total > len(examples):
        log.warning("There are %d findings of this kind in all", total)
    return total
