"""Hadoop FileSystem helpers for operations that Spark's reader and writer do not provide."""

import uuid
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible filesystem, accessed with the session's config."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(self.path)
        self._storage = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._storage.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._storage.getContentSummary(self._path).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [entry.getPath().getName() for entry in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last of :meth:`names` without fetching the rest, or None if none match."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        with closing(self._storage.open(self._to_path(self._path, name))) as stream:
            return stream.readAllBytes().decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = self._to_path(self._path, f"_draft-{uuid.uuid4().hex}")
        target_path = self._to_path(self._path, name)
        with closing(self._storage.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self._storage.exists(target_path) or not self._storage.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def _matches(self, pattern: str) -> Sequence:
        return self._storage.globStatus(self._to_path(self._path, pattern))
