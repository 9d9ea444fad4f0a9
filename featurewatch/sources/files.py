"""File operations that Spark's readers and writers do not provide, for any file system Spark supports."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self, subdir: str) -> list[str]:
        """List a subdirectory's entries in sorted order, excluding the hidden files that Spark also ignores."""
        if not self._system.exists(self._at(subdir)):
            return []
        names = [
            status.getPath().getName()
            for status in self._system.listStatus(self._at(subdir))
        ]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def make(self, subdir: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._system.mkdirs(self._at(subdir))

    def move(self, source: str, target: str) -> None:
        """Rename a path within this directory, failing if the target already exists."""
        self._system.mkdirs(self._at(target).getParent())
        if self._system.exists(self._at(target)):
            raise FileExistsError(f"{self.path}/{target} already exists")
        if not self._system.rename(self._at(source), self._at(target)):
            raise OSError(f"could not move {source} to {target} in {self.path}")

    def _at(self, name: str):
        return self._new_path(f"{self.path}/{name}")
