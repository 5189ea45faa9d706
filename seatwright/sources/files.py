"""Directory operations on any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed through the Hadoop FileSystem API, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        return self._system.makeQualified(self._root).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._system.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._root)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._system.getContentSummary(self._root).getLength()

    def contains(self, name: str) -> bool:
        return self._system.exists(self._hadoop_path(self._root, name))

    def create(self, name: str, text: str = "") -> None:
        """Create a small text file. Fails if the file already exists."""
        with closing(
            self._system.create(self._hadoop_path(self._root, name), False)
        ) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        with closing(self._system.open(self._hadoop_path(self._root, name))) as stream:
            return stream.readAllBytes().decode()


class TemporaryFolder(HadoopFolder):
    """A randomly named temporary directory under ``parent``. This library never deletes any other directory."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/seatwright-{uuid4().hex}")
        self._system.mkdirs(self._root)
        self._system.deleteOnExit(self._root)

    def remove(self) -> None:
        """Delete the directory immediately instead of on application exit."""
        self._system.delete(self._root, True)
        self._system.cancelDeleteOnExit(self._root)
