"""Config-driven flattening of nested arrays into rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.names import quoted


@dataclass(frozen=True)
class FlattenSpec:
    """Configuration for flattening one feed.

    Attributes:
        expand: The array-of-structs column to explode.
        fields: Struct fields to promote to top-level columns. Defaults to all fields.
        rename: Mapping from field name to output column name.
        drop: Columns to drop from the result.
        position: Optional output column for each element's array index.
    """

    expand: str
    fields: Sequence[str] | None = None
    rename: Mapping[str, str] = field(default_factory=dict)
    drop: Sequence[str] = ()
    position: str | None = None


def flatten(df: DataFrame, spec: FlattenSpec) -> DataFrame:
    """Explode an array into one row per non-null element, preserving the parent row's other columns.

    Fields missing from the struct become null string columns. If the array column is absent, only ``drop`` applies.
    """
    if spec.expand not in df.columns:
        return df.drop(*spec.drop)
    struct_fields = df.schema[spec.expand].dataType.elementType.names
    parent_cols = [quoted(column) for column in df.columns if column != spec.expand]
    position = [f"_position AS {quoted(spec.position)}"] if spec.position else []

    def project_field(name: str) -> str:
        value = (
            f"_element.{quoted(name)}"
            if name in struct_fields
            else "CAST(NULL AS string)"
        )
        return f"{value} AS {quoted(spec.rename.get(name, name))}"

    return (
        df.select(
            *parent_cols,
            F.posexplode_outer(quoted(spec.expand)).alias("_position", "_element"),
        )
        .filter("_element IS NOT NULL")
        .selectExpr(
            *parent_cols,
            *position,
            *map(project_field, struct_fields if spec.fields is None else spec.fields),
        )
        .drop(*spec.drop)
    )
