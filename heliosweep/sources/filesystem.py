"""Basic file operations on any Hadoop-compatible file system available to the Spark session."""

import re

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


class Location:
    """A file or directory, resolved through the Hadoop FileSystem API as it is in Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def spelling(self) -> str:
        """Return the fully qualified path as the ``binaryFile`` reader reports it."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def children(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read(self) -> bytes:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish(self, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(".draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path):
            raise OSError(f"Could not publish {self._path.toString()}")
