"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Files:
    """Hadoop file system wrapper for small files and folder listings under a root path."""

    def __init__(self, spark: SparkSession, root: str):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        path = self._path_type(root)
        self._system = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.root: str = self._system.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether the root exists."""
        return self._system.exists(self._path_type(self.root))

    def size(self, name: str) -> int:
        """Return the total size of a folder's files in bytes."""
        return self._system.getContentSummary(self._path(name)).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the entries that match a glob pattern."""
        return [
            entry.getPath().getName()
            for entry in self._system.globStatus(self._path(pattern)) or ()
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last of :meth:`names` in sort order, without fetching the others from the JVM."""
        entries = self._system.globStatus(self._path(pattern))
        return entries[-1].getPath().getName() if entries else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically; raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        target = self._path(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target) or not self._system.rename(temp_path, target):
            raise FileExistsError(f"{self.root}/{name}")

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder; raise ``OSError`` if the target exists or the rename fails."""
        target = self._path(new_name)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(
            self._path(name), target
        ):
            raise OSError(f"Can't move {name} to {new_name} in {self.root}")

    def _path(self, name: str):
        return self._path_type(f"{self.root}/{name}")
