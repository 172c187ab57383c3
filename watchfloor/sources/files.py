"""File system operations that Spark's readers and writers don't provide.

These use the Hadoop FileSystem API, so they support any location that Spark can read.
"""

from __future__ import annotations

import secrets
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that can safely append to a directory after an earlier job was killed."""
    # Reusing a killed job's attempt ID would also commit its leftover output, duplicating rows.
    attempt_id = secrets.randbelow(2**31)
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


@dataclass(frozen=True)
class StoragePath:
    """A file or directory on any file system accessible to the session."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified URI, which other machines need to resolve this path."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.isFile(path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names in this directory that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths under this directory that match a glob pattern."""
        return [status.getPath().toString() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, without fetching the rest from the JVM."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically. Raise ``FileExistsError`` if it already exists."""
        fs, path = self._resolve()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.pending")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(self.uri)

    def delete(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)

    def _matches(self, pattern: str):
        fs, path = (self / pattern)._resolve()
        return fs.globStatus(path) or []

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
