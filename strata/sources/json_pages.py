"""Read and write landed pages: multiline JSON files that each contain one array of flat objects."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.runtime import create_empty_df
from strata.sources.storage import Storage

ROWS_PER_PAGE = 10_000


def write_pages(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str],
    rows_per_page: int = ROWS_PER_PAGE,
) -> None:
    """Write ``df`` as JSON pages of at most ``rows_per_page`` objects, partitioned by ``partition_by``.

    Each task paginates its own rows batch by batch, which avoids shuffling or accumulating them in memory.
    """
    partition_columns = list(partition_by)
    data_columns = [column for column in df.columns if column not in partition_columns]

    def paginate(batches):
        for batch in batches:
            groups = (
                pa.table(batch)
                .group_by(partition_columns)
                .aggregate([("value", "list")])
            )
            record_lists = groups["value_list"].cast(pa.list_(pa.string()))
            row_counts = pc.list_value_length(record_lists)
            for offset in range(0, pc.max(row_counts).as_py() or 0, rows_per_page):
                lines = pc.binary_join(
                    pc.list_slice(record_lists, offset, offset + rows_per_page), ",\n"
                )
                page = groups.select(partition_columns).append_column(
                    "value", pc.binary_join_element_wise("[", lines, "]", "\n")
                )
                yield from page.filter(pc.greater(row_counts, offset)).to_batches()

    json_df = df.select(
        *partition_columns, F.to_json(F.struct(*data_columns)).alias("value")
    )
    pages_df = json_df.mapInArrow(paginate, json_df.schema)
    pages_df.write.mode("append").option("maxRecordsPerFile", 1).partitionBy(
        *partition_columns
    ).text(folder)


def read_pages(
    spark: SparkSession,
    folder: str,
    schema: str,
    subfolders: Sequence[str] | None = None,
) -> DataFrame:
    """Read the pages in ``folder``, or only the given ``subfolders``, as one row per object. Skip missing folders.

    ``schema`` declares the object fields and the partition columns. Missing fields are read
    as null. A page with malformed JSON produces a single row of nulls.
    """
    requested_paths = (
        [folder] if subfolders is None else [f"{folder}/{name}" for name in subfolders]
    )
    existing_paths = list(filter(Storage(spark, folder).exists, requested_paths))
    if not existing_paths:
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", folder)
        .json(existing_paths, multiLine=True, encoding="UTF-8")
    )
