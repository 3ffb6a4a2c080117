"""Read a landing folder of JSON files, ``<feed>/.../<file>.json``, as one row per file."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.storage import Storage

# Streams process a backlog in micro-batches of about this many bytes of JSON, each committed separately.
MAX_BATCH_BYTES = 16 << 30

_READ_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.json"}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_landed_files(
    spark: SparkSession,
    folder: str,
    path_columns: Sequence[str],
    *,
    stream: bool = False,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read each file as its relative ``file_path``, one column per subfolder level, ``landed_at`` and ``body``.

    With ``stream``, the result is a streaming DataFrame that yields each new file once.
    Spark skips zero-byte files; use :func:`find_empty_files` to get those.
    """
    reader = (
        spark.readStream.option("maxBytesPerTrigger", max_batch_bytes)
        if stream
        else spark.read
    )
    files = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**_READ_OPTIONS)
        .load(folder)
    )
    return _select_file_columns(files, folder, path_columns)


def find_empty_files(
    spark: SparkSession, folder: str, path_columns: Sequence[str]
) -> DataFrame:
    """Return the zero-byte files that Spark lists but does not read, with the schema of :func:`read_landed_files`."""
    files = spark.read.format("binaryFile").options(**_READ_OPTIONS).load(folder)
    storage = Storage(spark, folder)
    skipped_df = _list_input_paths(files).join(
        files.select("path"), "path", "left_anti"
    )
    empty_paths = [
        row.path
        for row in skipped_df.toLocalIterator()
        if storage.usage(row.path).bytes == 0
    ]
    columns = {
        "path": pa.array(empty_paths, pa.string()),
        "modificationTime": pa.array(
            map(storage.modified_millis, empty_paths), pa.timestamp("ms", "UTC")
        ),
        "content": pa.repeat(b"", len(empty_paths)),
    }
    return _select_file_columns(
        spark.createDataFrame(pa.table(columns)), folder, path_columns
    )


def _list_input_paths(files: DataFrame) -> DataFrame:
    """Return a scan's input paths, normalized to match its ``path`` column, without passing them through Python."""
    spark = files.sparkSession
    jvm = spark.sparkContext._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files._jdf.inputFiles()
    )
    string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    uris_df = DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )
    decoded_uri = F.url_decode(F.replace("value", F.lit("+"), F.lit("%2B")))
    return uris_df.select(
        F.regexp_replace(decoded_uri, "^([a-z0-9]+):///", "$1:/").alias("path")
    )


def _select_file_columns(
    files: DataFrame, folder: str, path_columns: Sequence[str]
) -> DataFrame:
    root = Storage(files.sparkSession, folder).qualified(folder).rstrip("/")
    file_path = F.substr("path", F.lit(len(root) + 2))
    return files.select(
        file_path.alias("file_path"),
        *(
            F.split_part(file_path, F.lit("/"), F.lit(depth)).alias(name)
            for depth, name in enumerate(path_columns, 1)
        ),
        F.col("modificationTime").alias("landed_at"),
        F.col("content").cast("string").alias("body"),
    )
