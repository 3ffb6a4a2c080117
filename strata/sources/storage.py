"""File system operations missing from the DataFrame API, for any file system configured in Spark."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class DirectoryEntry(NamedTuple):
    """A file or folder in a directory listing."""

    name: str
    is_folder: bool


class StorageUsage(NamedTuple):
    """The file count and total size in bytes under a path."""

    files: int
    bytes: int


class Storage:
    """A wrapper around the Hadoop file system for ``root``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str):
        self._context = spark.sparkContext
        self._path = self._java_class("org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(
            self._context._jsc.hadoopConfiguration()
        )

    def _java_class(self, name: str):
        return getattr(self._context._jvm, name)

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def usage(self, path: str) -> StorageUsage:
        """Return the file count and total size of a file or folder, including subfolders."""
        summary = self._fs.getContentSummary(self._path(path))
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def modified_millis(self, path: str) -> int:
        """Return a file's modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._path(path)).getModificationTime()

    def list(self, folder: str) -> list[DirectoryEntry]:
        """List entries sorted by name, skipping those Spark treats as hidden. Return [] if ``folder`` is missing."""
        if not self.exists(folder):
            return []
        statuses = self._fs.listStatus(self._path(folder))
        entries = (
            DirectoryEntry(status.getPath().getName(), status.isDirectory())
            for status in statuses
        )
        return sorted(
            entry for entry in entries if not entry.name.startswith(("_", "."))
        )

    @contextmanager
    def temporary_folder(self, parent: str, label: str) -> Iterator[str]:
        """Create a uniquely named folder in ``parent`` and delete only that folder on exit."""
        folder = f"{parent}/{label}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._path(folder))
        try:
            yield folder
        finally:
            self._fs.delete(self._path(folder), True)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str, *, replace: bool = True) -> None:
        """Write a small UTF-8 file to a hidden temporary path, then rename it so readers never see a partial write.

        If ``replace`` is False, an existing file is preserved, including one just created by a concurrent writer.
        """
        folder, _, name = path.rpartition("/")
        temp_path = self._path(f"{folder}/_{name}.{uuid.uuid4().hex}")
        target_path = self._path(path)
        stream = self._fs.create(temp_path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._fs.exists(target_path) and self._fs.rename(temp_path, target_path):
            return
        if replace:
            self._rename_over(temp_path, target_path)
        else:
            self._fs.delete(temp_path, False)

    def _rename_over(self, source_path, target_path) -> None:
        rename_enum = self._java_class("org.apache.hadoop.fs.Options$Rename")
        options = self._context._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._java_class("org.apache.hadoop.fs.FileContext")
        file_context.getFileContext(self._fs.getUri(), self._fs.getConf()).rename(
            source_path, target_path, options
        )
