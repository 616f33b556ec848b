"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory at a path or URI, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        """Check whether the path exists."""
        return self._files.exists(self._path)

    def has(self, name: str) -> bool:
        """Check whether the directory contains an entry with the given name."""
        return self._files.exists(self._path.suffix(f"/{name}"))

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def is_committed(self) -> bool:
        """Check for the ``_SUCCESS`` marker of a completed Spark write."""
        return self.has("_SUCCESS")

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._path)

    def discard_at_exit(self) -> None:
        """Mark the directory for deletion on application exit. Use only if this run created it."""
        self._files.deleteOnExit(self._path)

    def discard(self) -> None:
        """Recursively delete the directory now. Use only if this run created it."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def add_file(self, name: str, content: bytes) -> str:
        """Write a small new file to the directory and return its fully qualified URI."""
        path = self._files.makeQualified(self._path.suffix(f"/{name}"))
        with closing(self._files.create(path, False)) as stream:
            stream.write(content)
        return path.toUri().toString()

    def publish_file(self, name: str, content: bytes) -> None:
        """Write a small file atomically via rename. The target must not already exist."""
        temp_name = f".{uuid.uuid4().hex}"
        self.add_file(temp_name, content)
        paths = (self._path.suffix(f"/{entry}") for entry in (temp_name, name))
        if self.has(name) or not self._files.rename(*paths):
            raise FileExistsError(
                f"Another job has written {name} in {self._path.toString()}"
            )

    def read_file(self, name: str) -> bytes:
        """Read the contents of a small file in the directory."""
        with closing(self._files.open(self._path.suffix(f"/{name}"))) as stream:
            return bytes(stream.readAllBytes())
