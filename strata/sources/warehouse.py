"""The bronze/silver/gold warehouse: table paths, table discovery and catalog registration."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from strata.names import quoted, require_known
from strata.runtime import map_in_parallel, new_scratch_path
from strata.sources.storage import Storage
from strata.sources.table import Table

LAYERS = ("bronze", "silver", "gold")
WRITE_MODES = ("append", "overwrite")
NUM_KEY_BUCKETS = 8

_TABLE_NAME_PATTERN = re.compile(r"[a-z0-9][a-z0-9_]*")


class Warehouse:
    """A collection of tables stored under ``<root>/<layer>.db/<table>``.

    Args:
        spark: The session used for reads and writes.
        root: A directory accessible to every executor.
        key_buckets: The number of hash buckets for a new upserted table, fixed at creation. A batch rewrites only
            the buckets containing its keys, so allow about one per gigabyte of expected table size.
    """

    def __init__(
        self, spark: SparkSession, root: str, key_buckets: int = NUM_KEY_BUCKETS
    ):
        if key_buckets < 1:
            raise ValueError("A table needs at least one key bucket")
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._storage = Storage(spark, self.root)
        self._key_buckets = key_buckets

    @classmethod
    def scratch(cls, spark: SparkSession, label: str = "warehouse") -> Warehouse:
        """Create an empty warehouse in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, label))

    def table(self, layer: str, name: str) -> Table:
        """Return a handle to a table, which need not exist. ``layer`` and ``name`` are trimmed and lowercased."""
        layer = require_known("layer", layer.strip().lower(), LAYERS)
        name = name.strip().lower()
        if not _TABLE_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"Table name {name!r} must consist of letters, digits and underscores"
            )
        return Table(
            self.spark,
            self._storage,
            f"{self.root}/{layer}.db/{name}",
            layer,
            name,
            self._key_buckets,
        )

    def save(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        mode: str = "overwrite",
        partition_by: str | Sequence[str] = (),
        *,
        merge_schema: bool = False,
        preview: bool = False,
    ) -> Table:
        """Write ``df`` to a table in any layer. With ``preview``, print the saved table's schema and one row."""
        table = self.table(layer, name)
        if require_known("mode", mode.strip().lower(), WRITE_MODES) == "append":
            table.append(df, partition_by, merge_schema=merge_schema)
        else:
            table.overwrite(df, partition_by)
        if preview:
            saved_df = table.read()
            saved_df.printSchema()
            saved_df.show(1)
        return table

    def checkpoint_path(self, stream_name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return f"{self.root}/checkpoints/{stream_name}"

    def tables(self) -> list[Table]:
        """List all existing tables by scanning the layer directories."""
        candidates = (
            self.table(layer, entry.name)
            for layer in LAYERS
            for entry in self._storage.list(f"{self.root}/{layer}.db")
            if entry.is_folder and _TABLE_NAME_PATTERN.fullmatch(entry.name)
        )
        return [table for table in candidates if table.exists()]

    def register(self, prefix: str = "") -> dict[str, Table]:
        """Register all tables in the catalog as ``<prefix><layer>.<table>`` and return them keyed by that name.

        Registration is idempotent; rerunning it picks up new tables, columns, partitions and overwrites.
        """
        tables = {f"{prefix}{table}": table for table in self.tables()}
        for layer in {table.layer for table in tables.values()}:
            location = _quote_sql_string(
                self._storage.qualified(f"{self.root}/{layer}.db")
            )
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quoted(prefix + layer)} LOCATION {location}"
            )
        map_in_parallel(
            self.spark, lambda table: self._register(table, prefix), tables.values()
        )
        return tables

    def _register(self, table: Table, prefix: str) -> None:
        name = f"{quoted(prefix + table.layer)}.{quoted(table.name)}"
        location = self._storage.qualified(table.path)
        if self.spark.catalog.tableExists(name):
            if (
                self.spark.sql(f"SHOW TBLPROPERTIES {name} ('strata.location')")
                .first()
                .value
                != location
            ):
                raise ValueError(
                    f"{name} is already the name of another table; register with a different prefix"
                )
            # This is an external table that we registered, so dropping it does not delete the data files.
            self.spark.sql(f"DROP TABLE {name}")
        layout = table.layout()
        partition_cols = ", ".join(map(quoted, layout.folder_columns))
        self.spark.sql(
            f"CREATE TABLE {name} ({layout.stored_schema.toNullable().toDDL()}) USING parquet "
            + (f"PARTITIONED BY ({partition_cols}) " if partition_cols else "")
            + f"LOCATION {_quote_sql_string(f'{location}/{layout.folder}')} "
            + f"TBLPROPERTIES ('strata.location' = {_quote_sql_string(location)})"
        )
        if partition_cols and self._storage.exists(table.location):
            self.spark.catalog.recoverPartitions(name)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
