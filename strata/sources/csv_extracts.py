"""Read and write CSV extracts with headers in a landing folder, one extract per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.sources.storage import Storage

# RFC 4180: quotes inside a value are escaped by doubling, and backslashes are literal.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so each file is read by a single task.
ROWS_PER_FILE = 1_000_000


def write_extract(df: DataFrame, folder: str, name: str) -> None:
    """Write ``df`` as a new extract at ``<folder>/<name>.csv``, a folder of part files that each have a header."""
    df.write.options(
        **_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(f"{folder}/{name}.csv")


def find_extracts(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return the path of every ``<name>.csv`` file or folder in ``folder``, keyed by name."""
    names = (entry.name for entry in Storage(spark, folder).list(folder))
    return {
        name[: -len(".csv")]: f"{folder}/{name}"
        for name in names
        if name.lower().endswith(".csv")
    }


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read an extract with all columns as raw strings; only empty strings become null."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False).csv(
        path
    )
