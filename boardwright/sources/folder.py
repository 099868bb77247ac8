"""Small-file I/O and metadata operations on any file system that Spark can access."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._root = self._files.makeQualified(self._hadoop_path(path))

    @property
    def uri(self) -> str:
        """The folder's absolute, percent-encoded URI."""
        return self._root.toUri().toASCIIString()

    def exists(self, name: str) -> bool:
        """Return whether a file or subfolder with this name exists."""
        return self._files.exists(self._path(name))

    def create(self, name: str) -> None:
        """Create a subfolder and its parents if they don't exist."""
        self._files.mkdirs(self._path(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_once(self, name: str, text: str) -> None:
        """Write a file atomically, failing if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder, failing if the destination already exists."""
        if self.exists(new_name):
            raise FileExistsError(f"{self.uri}/{new_name}")
        if not self._files.rename(self._path(name), self._path(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.uri}")

    def _path(self, name: str) -> JavaObject:
        return self._hadoop_path(self._root, name)


class ScratchFolder(Folder):
    """A new, randomly named subfolder of ``parent``. Only scratch folders support deletion."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/{uuid.uuid4().hex}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._root, True)
