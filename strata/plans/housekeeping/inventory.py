"""Table discovery and inventory for a warehouse, given only its root directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.aggregates import summarize_each
from strata.runtime import create_empty_df
from strata.sources.table import KEY_BUCKET
from strata.sources.warehouse import Warehouse

# Candidate names for a table's load date column.
LOAD_DATE_COLUMNS = ("dat_ref_carga", "date_ref_carga")

_SCHEMA = "layer string, table_name string, row_count bigint, column_count int, latest_load string"


def build_inventory(warehouse: Warehouse, prefix: str = "") -> DataFrame:
    """Register each table as ``<prefix><layer>.<table>`` and query it for row count, column count and latest load date."""
    tables = warehouse.register(prefix)
    if not tables:
        return create_empty_df(warehouse.spark, _SCHEMA)
    load_date_dfs, metadata_entries = {}, []
    for name, table in tables.items():
        df = warehouse.spark.table(name).drop(KEY_BUCKET)
        load_date_expr = next(
            (column for column in LOAD_DATE_COLUMNS if column in df.columns), "NULL"
        )
        load_date_dfs[name] = df.selectExpr(f"CAST({load_date_expr} AS string) AS load")
        metadata_entries.append(
            f"'{name}', struct('{table.layer}', '{table.name}', {len(df.columns)})"
        )
    return (
        summarize_each(load_date_dfs, "name", F.max("load").alias("latest_load"))
        .selectExpr(
            "*",
            f"inline(array(map({', '.join(metadata_entries)})[name])) AS (layer, table_name, column_count)",
        )
        .select("layer", "table_name", "row_count", "column_count", "latest_load")
    )
