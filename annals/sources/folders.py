"""Hadoop FileSystem helpers that work on any file system Spark is configured for."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Directory:
    """A directory on HDFS, an object store or a local disk. The path may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._path_of(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Directory:
        return Directory(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI (scheme and authority), which resolves the same on every node."""
        return self._files.makeQualified(self._location).toUri().toString()

    def names(self) -> list[str]:
        """Returns the sorted entry names, excluding those that Spark treats as hidden."""
        if not self._files.exists(self._location):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )
        return sorted(
            name for name in names if not name.startswith((".", "_")) or "=" in name
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._path_of(self._location, name))

    def subfolders(self) -> list[str]:
        entries = ((name, self._path_of(self._location, name)) for name in self.names())
        return [
            name
            for name, path in entries
            if self._files.getFileStatus(path).isDirectory()
        ]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path_of(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        self.add_bytes(name, text.encode())

    def add_bytes(self, name: str, data: bytes) -> None:
        """Writes a new file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._path_of(self._location, f".{uuid.uuid4().hex}")
        target = self._path_of(self._location, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(data)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, target):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")


class ManagedDirectory(Directory):
    """A directory with a unique, random name. The library only ever deletes managed directories."""

    def __init__(self, parent: Directory, prefix: str) -> None:
        self.name = f"{prefix}{uuid.uuid4()}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def remove(self, entry_name: str | None = None) -> None:
        """Recursively deletes the directory, or only its child ``entry_name`` if given."""
        target = (
            self._path_of(self._location, entry_name) if entry_name else self._location
        )
        self._files.delete(target, True)
