"""Small-file I/O through the Hadoop FileSystem API."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory on any Hadoop-compatible file system. Names are paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(str(location))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(root)
        self._made: set[str] = set()
        self.location: str = self._root.toString()

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    def names(self) -> list[str]:
        """List the directory's entries non-recursively."""
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish(name, text.encode("utf-8"))

    def publish(self, name: str, content: bytes) -> None:
        """Write a new file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._resolve(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._resolve(name)):
            self._fs.delete(temp_path, False)
            raise FileExistsError(self.path(name))

    def new_name(self, prefix: str) -> str:
        """Reserve a unique subdirectory name."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._made.add(name)
        return name

    def discard(self, name: str) -> None:
        """Delete a subdirectory reserved by this instance. Raises ``KeyError`` for any other name."""
        self._made.remove(name)
        self._fs.delete(self._resolve(name), True)

    def new_temporary(self, prefix: str) -> str:
        """Create a subdirectory that is deleted on application exit, and return its full path."""
        name = self.new_name(prefix)
        self._fs.mkdirs(self._resolve(name))
        self._fs.deleteOnExit(self._resolve(name))
        return self.path(name)

    def _resolve(self, name: str):
        return self._hadoop_path(self._root, name)
