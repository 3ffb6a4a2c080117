"""Spark session setup, shared scratch space, and parallel execution of independent jobs."""

from __future__ import annotations

import atexit
import contextvars
import functools
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.sources.storage import Storage

Item = TypeVar("Item")
Result = TypeVar("Result")

# None of these settings affect results.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Let Spark split skewed join partitions, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the legacy default, this timestamp type has statistics that let scans skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Stored JSON decompresses to roughly 30 times its size, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # Jobs run many short, similar queries, so cache their generated code and reduce planning overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_PARALLEL_JOBS = 16

_TRANSIENT_ROOT: contextvars.ContextVar[str | None] = contextvars.ContextVar(
    "transient_root", default=None
)


def build_session(
    app_name: str = "strata",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session with the library's defaults, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@functools.cache
def _get_local_scratch_dir() -> tempfile.TemporaryDirectory:
    """Return the process-wide temporary directory, which is removed at exit."""
    temp_dir = tempfile.TemporaryDirectory(prefix="strata-", ignore_cleanup_errors=True)
    atexit.register(temp_dir.cleanup)
    return temp_dir


def _get_scratch_root(spark: SparkSession) -> str:
    """The library's part of the shared folder named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out: on a cluster, a folder on one machine
    would be neither visible to the executors nor survive their loss.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        root = _get_local_scratch_dir().name
    return f"{root.rstrip('/')}/strata"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared scratch space."""
    return f"{_TRANSIENT_ROOT.get() or _get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a scratch folder that is deleted when the ``with`` block exits. Results must not depend on its files."""
    root = _get_scratch_root(spark)
    with Storage(spark, root).temporary_folder(root, label) as folder:
        yield folder


@contextmanager
def transient_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the ``with`` block on exit. DataFrames that read it must not outlive the block."""
    with scratch_folder(spark, "work") as folder:
        token = _TRANSIENT_ROOT.set(folder)
        try:
            yield
        finally:
            _TRANSIENT_ROOT.reset(token)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch space and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner the
    actual data size, so the result is broadcast only if it is under the broadcast threshold.
    """
    return materialize_at(df, new_scratch_path(df.sparkSession, label))


def materialize_result(
    spark: SparkSession, label: str, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete any intermediate data it materialized."""
    path = new_scratch_path(spark, label)
    with transient_scratch(spark):
        return materialize_at(build_fn(), path)


def materialize_at(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Like :func:`materialize`, but write to the given new ``path``, such as one in a :func:`scratch_folder`."""
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the planner knows is empty, which an empty list alone does not achieve."""
    return spark.createDataFrame([], schema).limit(0)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` in memory or on disk for the duration of a ``with`` block.

    Spark does not coalesce small partitions of a cached shuffle, so prefer :func:`materialize` for shuffled data.
    """
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def map_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job(item)`` concurrently for all items, so that jobs for independent tables share the cluster.

    Every job runs to completion even if another one fails; the first failure is raised afterwards.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(job),
                item,
            )
            for item in items
        ]
    return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run zero-argument jobs concurrently using :func:`map_in_parallel`."""
    return map_in_parallel(spark, lambda job: job(), jobs)
