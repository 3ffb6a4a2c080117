"""A warehouse table, stored as a directory of Parquet files plus a layout metadata file."""

from __future__ import annotations

import copy
import dataclasses
import json
import logging
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.names import as_list, quoted
from strata.operators.joins import lookup_join
from strata.operators.upsert import merge
from strata.runtime import create_empty_df, materialize, transient_scratch
from strata.sources.storage import Storage, StorageUsage

log = logging.getLogger(__name__)

LAYOUT_FILE = "_layout.json"
KEY_BUCKET = "key_bucket"

# Only one data directory is active at a time. An overwrite writes to the other, then points the layout at it.
DATA_FOLDERS = ("a", "b")

# Spark's directory name for a null partition value, and the characters it escapes in other values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]""")


@dataclass(frozen=True)
class TableLayout:
    """Table metadata that is missing from the Parquet files, or could only be inferred by opening all of them.

    Attributes:
        schema: All columns in order, including partition columns and columns missing from older files.
        partition_by: The partition columns.
        keys: The merge key columns of an upserted table.
        buckets: The number of hash buckets for the merge keys.
        folder: The active data directory, one of ``DATA_FOLDERS``.
        stamp: An optional label recorded by the last overwrite, such as the snapshot date.
    """

    schema: StructType
    partition_by: Sequence[str] = ()
    keys: Sequence[str] = ()
    buckets: int = 0
    folder: str = DATA_FOLDERS[0]
    stamp: str | None = None

    @property
    def folder_columns(self) -> list[str]:
        """The physical partition columns: the key bucket for a keyed table, otherwise ``partition_by``."""
        return [KEY_BUCKET] if self.keys else list(self.partition_by)

    @property
    def stored_schema(self) -> StructType:
        """The physical schema, including the key bucket column for a keyed table."""
        return (
            StructType(list(self.schema)).add(KEY_BUCKET, "long")
            if self.keys
            else self.schema
        )

    def bucket(self) -> Column:
        """Return an expression that hashes a row's keys to its bucket."""
        key_cols = (
            F.col(quoted(key)).cast(self.schema[key].dataType) for key in self.keys
        )
        return F.pmod(F.xxhash64(*key_cols), F.lit(self.buckets))

    def to_json(self) -> str:
        """Serialize the layout to JSON."""
        return json.dumps({**vars(self), "schema": self.schema.jsonValue()})

    @classmethod
    def from_json(cls, text: str) -> TableLayout:
        """Deserialize a layout produced by :meth:`to_json`."""
        metadata = json.loads(text)
        return cls(**{**metadata, "schema": StructType.fromJson(metadata["schema"])})


class Table:
    """A table in a :class:`~strata.sources.warehouse.Warehouse`, stored as plain Parquet at :attr:`location`.

    Every change is a single Spark write, so Spark's output commit protocol handles executor failures.
    There is no transaction log: each table, or each :meth:`section` of it, supports only one writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        storage: Storage,
        path: str,
        layer: str,
        name: str,
        key_buckets: int,
    ):
        self.spark = spark
        self.path = path
        self.layer = layer
        self.name = name
        self._storage = storage
        self._key_buckets = key_buckets
        self._section: dict[str, str] = {}

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"

    def layout(self) -> TableLayout | None:
        """Return the table's layout, or None if the table does not exist."""
        path = f"{self.path}/{LAYOUT_FILE}"
        return (
            TableLayout.from_json(self._storage.read_text(path))
            if self._storage.exists(path)
            else None
        )

    def exists(self) -> bool:
        """Return whether the table exists. An interrupted initial overwrite does not create it."""
        return self._storage.exists(f"{self.path}/{LAYOUT_FILE}")

    @property
    def location(self) -> str:
        """The path of the active data directory."""
        return self._root(self._stored_layout())

    def section(self, column: str, value: str) -> Table:
        """Return this table scoped to one ``value`` of its first partition ``column``.

        Rows written to the section have ``column`` set to ``value``. A section reads and writes only its own
        directory, so different sections can be appended to concurrently.
        """
        section = copy.copy(self)
        section._section = {column: value}
        return section

    def read(self, view: str | None = None) -> DataFrame:
        """Read the table, optionally registering it as a temporary view named ``view``."""
        df = self._read(self._stored_layout())
        if view:
            df.createOrReplaceTempView(view)
        return df

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Read rows whose last partition column (or key bucket) is in ``values``, without listing other partitions."""
        layout = self._stored_layout()
        dir_names = {
            _format_partition_dir(layout.folder_columns[-1], value) for value in values
        }
        return self._read(
            layout,
            [
                f"{parent}/{name}"
                for parent in self._parents(layout)
                for name in dir_names
            ],
        )

    def read_last_partitions(self, count: int) -> DataFrame:
        """Read the last ``count`` leaf partitions of each parent, in name order. Null sorts after any date."""
        layout = self._stored_layout()
        return self._read(
            layout,
            [
                path
                for parent in self._parents(layout)
                for path in self._folders(parent)[-count:]
            ],
        )

    def partition_usage(self, value: object) -> StorageUsage:
        """Return a partition's file count and size in bytes, for a table or section with one partition column."""
        layout = self._stored_layout()
        return self._storage.usage(
            f"{self._root(layout)}/{_format_partition_dir(layout.folder_columns[-1], value)}"
        )

    def create(
        self, schema: StructType, partition_by: str | Sequence[str] = ()
    ) -> Table:
        """Create an empty table with the given schema if it does not exist."""
        self._prepare(TableLayout(schema, as_list(partition_by)), merge_schema=False)
        return self

    def overwrite(
        self,
        df: DataFrame,
        partition_by: str | Sequence[str] = (),
        *,
        check: Callable[[DataFrame], object] | None = None,
        stamp: str | None = None,
    ) -> Table:
        """Atomically replace the table's data, schema and partitioning.

        The data is written once, to the inactive directory. ``check`` then receives the staged data and may raise to
        abort the commit. The previous data stays readable for in-flight queries until the next overwrite.
        """
        if self._section:
            raise ValueError(f"Only the whole of {self} can be overwritten")
        old_layout = self.layout()
        staging_dir = next(
            folder
            for folder in DATA_FOLDERS
            if not old_layout or folder != old_layout.folder
        )
        layout = TableLayout(
            df.schema, as_list(partition_by), folder=staging_dir, stamp=stamp
        )
        self._write(df, layout, "overwrite")
        if check:
            check(self._read(layout))
        self._save_layout(layout)
        return self

    def append(
        self,
        df: DataFrame,
        partition_by: str | Sequence[str] = (),
        *,
        merge_schema: bool = False,
    ) -> Table:
        """Append rows, creating the table on the first load.

        With ``merge_schema``, new columns are added to the table. Existing files are not rewritten;
        their rows read as null in the new columns.
        """
        df, partition_by = self._in_section(df, partition_by)
        self._write(
            df,
            self._prepare(TableLayout(df.schema, partition_by), merge_schema),
            "append",
        )
        return self

    def append_new(
        self,
        df: DataFrame,
        keys: str | Sequence[str],
        partition_by: str | Sequence[str] = (),
        *,
        within: Column | None = None,
    ) -> Table:
        """Append only rows whose ``keys`` are not already in the table, making the load idempotent.

        Rows with the same key must have the same value in the last ``partition_by`` column. Only the batch's
        partitions are checked, so the cost of a load does not grow with the table's history. ``within`` further
        filters the existing rows to check against.
        """
        keys, partition_by = as_list(keys), as_list(partition_by)
        if self.exists():
            if not partition_by:
                existing_df = self.read()
            elif partition_values := [
                value
                for (value,) in df.select(quoted(partition_by[-1])).distinct().collect()
            ]:
                existing_df = self.read_partitions(partition_values)
            else:
                return self
            existing_df = existing_df if within is None else existing_df.filter(within)
            df = lookup_join(df, existing_df.select(*keys), keys, "left_anti")
        return self.append(df, partition_by)

    def replace_partitions(
        self, df: DataFrame, partition_by: str | Sequence[str]
    ) -> Table:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        if not partition_by:
            raise ValueError("Replacing partitions needs at least one partition column")
        df, partition_by = self._in_section(df, partition_by)
        layout = self._prepare(TableLayout(df.schema, partition_by), merge_schema=False)
        self._write(df, layout, "overwrite", partitions="dynamic")
        return self

    def upsert(
        self,
        source: DataFrame,
        keys: str | Sequence[str],
        *,
        update: Sequence[str] | None = None,
        insert: Sequence[str] | None = None,
        version: Sequence[str] = (),
        tiebreak: Sequence[str] = (),
        volatile: Sequence[str] = (),
        merge_schema: bool = False,
    ) -> Table:
        """Merge ``source`` into the table; see :func:`~strata.operators.upsert.merge` for the merge semantics.

        A missing table is first created empty, with the source's columns except ``tiebreak``.
        Only the affected key buckets are read and rewritten, and only rows matching a source key are merged.
        The source is evaluated twice, first for its keys, so the keys must be deterministic. Spark stages the new
        files and commits them once the job succeeds, so a failed merge leaves the data unchanged.
        """
        keys, is_new = as_list(keys), not self.exists()
        schema = StructType(
            [field for field in source.schema if field.name not in tiebreak]
        )
        layout = self._prepare(
            TableLayout(schema, keys=keys, buckets=self._key_buckets), merge_schema
        )
        options = {
            "update": update,
            "insert": insert,
            "version": version,
            "tiebreak": tiebreak,
            "volatile": volatile,
        }
        matched = unmatched = create_empty_df(self.spark, layout.schema)
        bucket = layout.bucket()
        with transient_scratch(self.spark):
            if not is_new:
                # Materialize the keys so Spark knows if they are small enough to broadcast, avoiding a table shuffle.
                batch_keys = materialize(
                    source.select(*map(quoted, keys)).distinct(), "batch-keys"
                )
                affected_buckets = self.buckets_of(batch_keys)
                target = self.read_partitions(affected_buckets)
                matched, unmatched = (
                    lookup_join(target, batch_keys, keys, how)
                    for how in ("left_semi", "left_anti")
                )
                # Overwriting a bucket that was not read would delete its existing rows.
                keys_changed_error = F.raise_error(
                    f"The source's keys changed while merging {self}"
                )
                bucket = F.when(bucket.isin(affected_buckets), bucket).otherwise(
                    keys_changed_error
                )
            merged = merge(matched, source, keys, **options).withColumn(
                KEY_BUCKET, bucket
            )
            result = merged.hint("rebalance", KEY_BUCKET).unionByName(
                unmatched.withColumn(KEY_BUCKET, layout.bucket())
            )
            self._write(result, layout, "overwrite", partitions="dynamic")
        return self

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Return the distinct key buckets that the rows of ``df`` hash to."""
        return df.agg(F.collect_set(self._stored_layout().bucket())).first()[0]

    def _stored_layout(self) -> TableLayout:
        layout = self.layout()
        if layout is None:
            raise FileNotFoundError(f"Table {self} does not exist at {self.path}")
        return layout

    def _in_section(
        self, df: DataFrame, partition_by: str | Sequence[str]
    ) -> tuple[DataFrame, list[str]]:
        for column, value in self._section.items():
            df = df.withColumn(column, F.lit(value))
        return df, list(dict.fromkeys([*self._section, *as_list(partition_by)]))

    def _root(self, layout: TableLayout) -> str:
        return "/".join(
            [
                self.path,
                layout.folder,
                *(_format_partition_dir(*entry) for entry in self._section.items()),
            ]
        )

    def _folders(self, parent: str) -> list[str]:
        return [
            f"{parent}/{entry.name}"
            for entry in self._storage.list(parent)
            if entry.is_folder
        ]

    def _parents(self, layout: TableLayout) -> list[str]:
        """Return the parent directories of the leaf partitions."""
        parents = [self._root(layout)]
        for _ in layout.folder_columns[len(self._section) : -1]:
            parents = [folder for parent in parents for folder in self._folders(parent)]
        return parents

    def _read(
        self, layout: TableLayout, folders: Sequence[str] | None = None
    ) -> DataFrame:
        paths = list(
            filter(
                self._storage.exists,
                [self._root(layout)] if folders is None else folders,
            )
        )
        if not paths:
            return create_empty_df(self.spark, layout.schema.toNullable())
        reader = self.spark.read.schema(layout.stored_schema).option(
            "basePath", f"{self.path}/{layout.folder}"
        )
        return reader.parquet(*paths).selectExpr(*map(quoted, layout.schema.names))

    def _save_layout(self, layout: TableLayout, *, replace: bool = True) -> TableLayout:
        self._storage.write_text(
            f"{self.path}/{LAYOUT_FILE}", layout.to_json(), replace=replace
        )
        return layout

    def _prepare(self, batch: TableLayout, merge_schema: bool) -> TableLayout:
        """Create the table or validate the batch's layout against it, and return the layout to write with."""
        layout = self.layout()
        if layout is None:
            log.info("Creating %s", self)
            return self._save_layout(batch, replace=False)
        if list(batch.keys) != list(layout.keys):
            raise ValueError(
                f"{self} is kept by the key {list(layout.keys)}, not {list(batch.keys)}"
            )
        if batch.partition_by and list(batch.partition_by) != list(layout.partition_by):
            raise ValueError(
                f"{self} is partitioned by {list(layout.partition_by)}, not {list(batch.partition_by)}"
            )
        types = {field.name: field.dataType.simpleString() for field in layout.schema}
        for field in batch.schema:
            if (
                field.name in types
                and field.dataType.simpleString() != types[field.name]
            ):
                raise ValueError(
                    f"{self}.{field.name} is {types[field.name]}, not {field.dataType.simpleString()}"
                )
        new_fields = [field for field in batch.schema if field.name not in types]
        if not new_fields:
            return layout
        if not merge_schema:
            raise ValueError(
                f"{self} lacks {', '.join(field.name for field in new_fields)}; pass merge_schema=True"
            )
        return self._save_layout(
            dataclasses.replace(
                layout, schema=StructType([*layout.schema, *new_fields])
            )
        )

    def _write(
        self, df: DataFrame, layout: TableLayout, mode: str, partitions: str = "static"
    ) -> None:
        log.info("Writing %s (%s)", self, mode)
        writer = (df.drop(*self._section) if self._section else df).write.option(
            "partitionOverwriteMode", partitions
        )
        writer.mode(mode).partitionBy(
            *layout.folder_columns[len(self._section) :]
        ).parquet(self._root(layout))


def _format_partition_dir(column: str, value: object) -> str:
    """Return Spark's partition directory name for a string, integer, date or null value."""
    escaped = (
        _NULL_PARTITION
        if value in (None, "")
        else _PARTITION_ESCAPE_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", str(value)
        )
    )
    return f"{column}={escaped}"
