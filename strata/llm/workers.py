"""Helpers for applying NumPy functions to text columns with Arrow UDFs and a broadcast model."""

from __future__ import annotations

import functools
import itertools
import tempfile
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext, SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import strata
from strata.llm.arrays import Ragged
from strata.names import quoted

Model = TypeVar("Model")

# Process batches in slices of about this size, since intermediate arrays are many times larger than the input.
SLICE_BYTES = 1 << 20

_SHIP_PACKAGE_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make strata importable in the session's Python workers, whether or not it is installed there."""
    with _SHIP_PACKAGE_LOCK:
        _add_sources(spark.sparkContext)


@functools.cache
def _add_sources(context: SparkContext) -> None:
    package = Path(strata.__file__).parent
    # If the package is not a directory, it was imported from an archive that Spark has already distributed.
    if package.is_dir():
        # Spark serves the archive to the executors and deletes the directory on shutdown.
        path = Path(
            tempfile.mkdtemp(dir=SparkFiles.getRootDirectory()), "strata-sources.zip"
        )
        with zipfile.ZipFile(path, "w") as archive:
            for source in package.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package.parent)), source.read_bytes()
                )
        context.addPyFile(str(path))


def broadcast_model(spark: SparkSession, model: Model) -> Broadcast[Model]:
    """Broadcast a model of bounded size to the executors. Each Python worker reuses its copy across tasks."""
    ship_package(spark)
    return spark.sparkContext.broadcast(model)


def sanitize_utf8(text: str) -> Column:
    """Make a column safe to read in Python: replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(quoted(text)).cast("string"), F.lit("")))


def iter_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or binary array at row boundaries into slices of about ``size`` bytes."""
    slice_ids = Ragged.from_bytes(texts).offsets[:-1] // size
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return itertools.starmap(slice, itertools.pairwise(boundaries))


def apply_model(
    spark: SparkSession,
    model: object,
    method: Callable[..., pa.Array],
    *columns: Column,
    returns: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``method(model, *arrays)`` to ``columns`` as an Arrow UDF. The first column must be string or binary."""
    model_broadcast = broadcast_model(spark, model)

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(arrays[0], slice_bytes):
                yield method(
                    model_broadcast.value, *(array[row_slice] for array in arrays)
                )

    apply.__name__ = method.__name__
    return F.arrow_udf(apply, returns)(*columns)
