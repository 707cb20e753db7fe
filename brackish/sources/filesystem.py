"""Access small metadata files and directory listings through the Hadoop file system that Spark uses for a path."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A path on HDFS, an object store or a local disk, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._location = str(location).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        self._filesystem = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._location}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified URI, including its scheme, which resolves the same way on every node."""
        return self._filesystem.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._filesystem.exists(self._path)

    def child_names(self) -> list[str]:
        """Return the names of this directory's immediate children, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._filesystem.listStatus(self._path)
        ]

    def data_file_count(self) -> int:
        """Count the entries in this directory that Spark doesn't treat as hidden. Returns 0 for a file."""
        return len(self._filesystem.globStatus(self._path.suffix("/[^._]*")) or ())

    def read_text(self) -> str:
        """Read the entire file as UTF-8. Intended for small files."""
        stream = self._filesystem.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write this file atomically. An existing file is never overwritten."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._filesystem.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._filesystem.rename(temp_path, self._path):
            raise FileExistsError(self._location)

    def make_folder(self) -> None:
        """Create this directory if it doesn't exist."""
        self._filesystem.mkdirs(self._path)

    def make_temporary_child(self, prefix: str) -> SharedPath:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        child.make_folder()
        self._filesystem.deleteOnExit(child._path)
        return child
