"""File utilities for any storage accessible through the cluster's Hadoop configuration."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder, given as a path or a URI."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def _hadoop(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    @property
    def uri(self) -> str:
        """The fully qualified URI, which is interpreted the same way on every node."""
        fs, path = self._hadoop()
        return fs.makeQualified(path).toUri().toString()

    def exists(self) -> bool:
        fs, path = self._hadoop()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        fs, path = self._hadoop()
        if not fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(path))

    def read_text(self) -> str:
        fs, path = self._hadoop()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create a text file atomically. The file must not already exist."""
        fs, path = self._hadoop()
        temp_path = path.suffix(f".{uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(f"{self.path} was written by another job")


class ManagedFolder(Location):
    """A new, uniquely named folder. Only these support deletion, since they cannot contain unrelated data."""

    def __init__(self, parent: Location, prefix: str) -> None:
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        fs, path = self._hadoop()
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def remove(self) -> None:
        fs, path = self._hadoop()
        fs.cancelDeleteOnExit(path)
        fs.delete(path, True)
