"""Helpers for computing expensive columns and standardizing column names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.names import quoted


def compute_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace expensive columns, placing them last and evaluating each only once per row.

    Spark inlines a regular column's expression into every downstream filter on it. Wrapping the columns in a
    generator prevents this, while filters on other columns are still pushed down to the scan.
    """
    if not columns:
        return df
    passthrough_cols = (quoted(name) for name in df.columns if name not in columns)
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(*passthrough_cols, F.inline_outer(F.array(values)))


def standardize_names(df: DataFrame) -> DataFrame:
    """Lowercase all column names and replace spaces with underscores."""
    names = [column.lower().replace(" ", "_") for column in df.columns]
    if len(set(names)) < len(names):
        raise ValueError(
            f"Column names collide once standardized: {', '.join(df.columns)}"
        )
    return df.toDF(*names)
