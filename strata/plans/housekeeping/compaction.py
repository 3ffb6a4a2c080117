"""Small-file compaction for date-partitioned tables with frequent appends."""

from __future__ import annotations

import datetime as dt
import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.names import quoted
from strata.sources.table import Table

TARGET_FILE_BYTES = 128 << 20


def compact(
    table: Table, run_date: dt.date, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact each partition before ``run_date`` to at most ``ceil(size / file_bytes)`` files without changing rows.

    The table must be partitioned by one date column. Open, null-date and already compact partitions are skipped.
    Spark commits the new files only once all are written, so a failed run keeps the old files and is safe to retry.
    Returns one row per partition with its ``closed`` flag, ``files_before`` and ``files_after``.
    """
    [partition_column] = table.layout().partition_by
    usage_before = {
        day: table.partition_usage(day)
        for (day,) in table.read().select(partition_column).distinct().collect()
    }
    closed_days = {day for day in usage_before if day is not None and day < run_date}
    target_file_counts = {
        day: math.ceil(usage_before[day].bytes / file_bytes) for day in closed_days
    }
    if target_file_counts := {
        day: num_files
        for day, num_files in target_file_counts.items()
        if num_files < usage_before[day].files
    }:
        df = table.read_partitions(target_file_counts)
        # Give each date its own range of shuffle partitions, one per file, and distribute its rows by content hash.
        range_entries, offset = [], 0
        for day, num_files in target_file_counts.items():
            range_entries.append(f"DATE '{day}', array({offset}, {num_files})")
            offset += num_files
        id_range = F.expr(
            f"map({', '.join(range_entries)})[{quoted(partition_column)}]"
        )
        partition_id = id_range[0] + F.pmod(
            F.hash(*map(quoted, df.columns)), id_range[1]
        )
        table.replace_partitions(
            df.repartitionById(offset, partition_id), partition_column
        )

    report = {
        partition_column: pa.array(list(usage_before), pa.date32()),
        "closed": pa.array([day in closed_days for day in usage_before], pa.bool_()),
        "files_before": pa.array(
            [usage.files for usage in usage_before.values()], pa.int64()
        ),
        "files_after": pa.array(
            [table.partition_usage(day).files for day in usage_before], pa.int64()
        ),
    }
    return table.spark.createDataFrame(pa.table(report))
