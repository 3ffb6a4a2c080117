"""Read raw input that is already stored in Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Streams process a large backlog in micro-batches of about this many stored bytes, each committed separately.
MAX_BATCH_BYTES = 256 << 30


@dataclass(frozen=True)
class InputTable:
    """A file or folder at ``<data_dir>/<name>.parquet``. The explicit ``schema`` avoids a schema inference job."""

    name: str
    schema: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read all rows as stored."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read_stream(
        self, spark: SparkSession, data_dir: str, max_batch_bytes: int = MAX_BATCH_BYTES
    ) -> DataFrame:
        """Read the table as a stream, including files added to its folder later."""
        # Streaming reads accept a folder or a glob but not a single file; this glob matches a file or a folder.
        pattern = f"{data_dir}/{{{self.name}}}.parquet"
        return (
            spark.readStream.schema(self.schema)
            .option("maxBytesPerTrigger", max_batch_bytes)
            .parquet(pattern)
        )

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"
