"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.names import quoted

_HASH_RANGE = 1 << 62


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    Uses a generator so the struct is evaluated once per row, however often its fields are referenced downstream.
    """
    expanded = F.inline_outer(F.array(struct_col))
    field_names = {name.lower() for name in df.select(expanded).columns}
    return df.select(
        *(quoted(name) for name in df.columns if name.lower() not in field_names),
        expanded,
    )


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a ``doc`` struct to avoid name collisions with an operator's own columns."""
    return F.struct(*map(quoted, df.columns)).alias("doc")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for each element of an array."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def row_key(df: DataFrame, key: str, *content_cols: str) -> Column:
    """A join key that tells rows apart even where their ``key`` is null or repeated; repeated rows share it.

    It sorts by ``key``, nulls last.
    """
    key_col = F.col(quoted(key))
    content_hash = F.xxhash64(*(F.xxhash64(quoted(column)) for column in content_cols))
    # Without the cast, the struct's nullability differs from that of a stored copy, causing an extra shuffle on joins.
    stored_type = f"struct<is_null: boolean, key: {df.select(key_col).dtypes[0][1]}, content: bigint>"
    return F.struct(key_col.isNull(), key_col, content_hash).cast(stored_type)


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct rows by hash, so the result is independent of partitioning."""
    df = df.distinct()
    row_hash = F.pmod(F.xxhash64(*map(quoted, df.columns)), F.lit(_HASH_RANGE))
    # Pre-filter so that each partition does not send ``limit`` rows to the final merge.
    fraction = min(1.0, (2 * limit + 100) / max(df.count(), 1))
    return df.filter(row_hash < fraction * _HASH_RANGE).orderBy(row_hash).limit(limit)
