"""Read and write small files on any file system that Spark is configured to access."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed via the Hadoop FileSystem API with the session's config and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._root = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._hadoop_path(self._root)).toString()

    @property
    def is_there(self) -> bool:
        """Whether the path exists and is a directory."""
        return self._files.isDirectory(self._hadoop_path(self._root))

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def names_in(self, name: str) -> list[str]:
        """List the names of the entries in a subdirectory."""
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._path(name))
        ]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically, raising `FileExistsError` if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._path(name)):
            raise FileExistsError(f"{self._root}/{name} was written by someone else")

    def _path(self, name: str):
        return self._hadoop_path(f"{self._root}/{name}")
