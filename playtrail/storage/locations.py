"""Paths on the cluster's shared file system."""

from __future__ import annotations

from functools import cached_property
from itertools import islice
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed through the same Hadoop FileSystem that Spark uses for it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return self._nearby(f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return self._nearby(self.path.rpartition("/")[0])

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._hadoop_path)

    def glob(self, pattern: str, at_most: int | None = None) -> list[Location]:
        """List the files and directories under this path that match a Hadoop glob pattern."""
        matches = self._fs.globStatus((self / pattern)._hadoop_path) or []
        return [
            self._nearby(status.getPath().toString())
            for status in islice(matches, at_most)
        ]

    def modified_at(self) -> int:
        return self._fs.getFileStatus(self._hadoop_path).getModificationTime()

    def write_text(self, text: str = "") -> None:
        """Create or overwrite a small file, creating any missing parent directories."""
        stream = self._fs.create(self._hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Return the contents of a small file, or an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _nearby(self, path: str) -> Location:
        """Return a location on the same file system, reusing the cached JVM handles to avoid lookups."""
        location = Location(self.spark, path)
        location._fs, location._path_class = self._fs, self._path_class
        return location

    @cached_property
    def _path_class(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _hadoop_path(self):
        return self._path_class(self.path)

    @cached_property
    def _fs(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnedFolder(Location):
    """A uniquely named directory that this run creates and can therefore safely delete."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid4().hex}")
        self._fs.mkdirs(self._hadoop_path)

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._hadoop_path)
