"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strata.sources.inputs import InputTable


class DataSet:
    """A folder of raw Parquet tables, each registered as a DuckDB view of the same name."""

    def __init__(self, folder: Path):
        self.folder = str(folder)
        self._duckdb = duckdb.connect()
        for path in folder.glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            self._duckdb.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )

    def sql(self, query: str) -> pa.Table:
        return self._duckdb.sql(query).to_arrow_table()


def _to_arrow_table(schema: str, data) -> pa.Table:
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in data
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def create_df(spark: SparkSession, schema: str, data) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(_to_arrow_table(schema, data), schema)


def write_input(folder: Path, table: InputTable, data) -> str:
    """Append rows to a raw table in ``folder`` as a new Parquet file, and return the folder."""
    path = Path(table.path(str(folder)))
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table.schema, data),
        path / f"part-{len(list(path.iterdir()))}.parquet",
    )
    return str(folder)


def list_data_files(folder: str) -> set[Path]:
    """Recursively list the Parquet files in ``folder``. Every write produces new file names."""
    return set(Path(folder).rglob("*.parquet"))


def list_scratch_entries(spark: SparkSession) -> set[Path]:
    """List the entries in the library's shared scratch directory."""
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("strata/*"))


def _to_naive_utc(value):
    return (
        value.astimezone(dt.UTC).replace(tzinfo=None)
        if isinstance(value, dt.datetime) and value.tzinfo
        else value
    )


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, preserving their order and converting timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: _to_naive_utc(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def _sort_key(row: tuple) -> tuple:
    """Build a nulls-first sort key. Floats are rounded and compared last, so rounding error does not reorder rows."""
    exact_keys = [
        (value is not None, repr(value) if isinstance(value, (list, dict)) else value)
        for value in row
    ]
    float_keys = [round(value, 6) for value in row if isinstance(value, float)]
    return [
        (True, 0) if isinstance(value, float) else (is_not_null, value)
        for is_not_null, value in exact_keys
    ], float_keys


def sort_rows(data) -> list[tuple]:
    return sorted(map(tuple, data), key=_sort_key)


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples sorted by :func:`sort_rows`."""
    return sort_rows(
        [row[name] for name in columns or row] for row in collect_records(result)
    )


def assert_rows(result: DataFrame | pa.Table, expected) -> None:
    """Assert that the rows match ``expected``, ignoring row order and floating-point rounding error."""
    actual = rows(result)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_same_rows(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that the column names, types and rows match a DuckDB result."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_rows(actual, rows(expected))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).split("[")[0].split("<")[0])
        for field in table.schema
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-7)
    return got == wanted


def utc(*parts: int) -> dt.datetime:
    return dt.datetime(*parts, tzinfo=dt.UTC)


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


@contextmanager
def task_reads(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the bytes each task in the block read from files, caches and shuffles."""
    context = spark.sparkContext._jsc.sc()
    status_store = context.statusStore()
    as_java = spark.sparkContext._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    bytes_per_task = []
    first_stage_id = context.dagScheduler().nextStageId()
    yield bytes_per_task
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        for task in as_java(status_store.taskList(stage_id, 0, 1 << 30)):
            if task.taskMetrics().isDefined():
                metrics = task.taskMetrics().get()
                shuffle_metrics = metrics.shuffleReadMetrics()
                bytes_per_task.append(
                    metrics.inputMetrics().bytesRead()
                    + shuffle_metrics.localBytesRead()
                )


_LIST_FIELD_BY_FEED = {
    "bike_status": "bikes",
    "system_pricing_plan": "plans",
    "vehicle_types": "vehicle_types",
}


def make_bike_file(
    feed: str, stamp: int, elements, area: str = "a", **overrides
) -> dict:
    """Build the record for a landed bike-share file; ``overrides`` replace its column values."""
    envelope = {
        "last_updated": stamp,
        "ttl": 60,
        "version": "2.3",
        "data": {_LIST_FIELD_BY_FEED.get(feed, "stations"): elements},
    }
    return {
        "file_path": f"{feed}/{area}/{stamp}.json",
        "feed": feed,
        "area": area,
        "landed_at": utc(2025, 3, 1),
        "body": json.dumps([envelope]),
        **overrides,
    }


def make_catalog_file(
    endpoint: str, stamp: float, elements, page: str = "p1", **overrides
) -> dict:
    """Build the record for a landed catalogue file; ``overrides`` replace its column values."""
    envelope = {
        "type": endpoint,
        "data": elements,
        "ttl": len(elements or []),
        "version": 1.0,
        "last_updated": stamp,
    }
    return {
        "file_path": f"{endpoint}/{page}/{stamp}.json",
        "endpoint": endpoint,
        "landed_at": utc(2025, 3, 1),
        "body": json.dumps([envelope], indent=4),
        **overrides,
    }
