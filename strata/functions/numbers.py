"""Sums, distinct counts and exact percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def distinct_sketch(column: Column | str) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch (at most 16 KB, standard error under 1%).

    Sketches can be stored and merged with ``hll_union_agg``. Values are hashed first so that empty strings are counted.
    """
    return F.hll_sketch_agg(F.when(F.isnotnull(column), F.xxhash64(column)), 14)


def percentage(part: Column, total: Column, precision: int = 5) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up to two decimal places; null if ``total`` is 0.

    Inputs may be counts or amounts with up to four decimal places. Integer division avoids the double rounding
    that floating-point or decimal division would introduce.
    """
    part = part.cast("decimal(28,4)")
    total = total.cast("decimal(28,4)")
    basis_points = F.call_function(
        "div", F.abs(part) * 20_000 + F.abs(total), F.abs(total) * 2
    )
    signed_basis_points = basis_points * (F.signum(part) * F.signum(total)).cast(
        "bigint"
    )
    return F.when(total != 0, signed_basis_points.cast("decimal(20,0)") / 100).cast(
        f"decimal({precision},2)"
    )
