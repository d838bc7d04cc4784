"""Utilities for small metadata files on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed via the session's Hadoop configuration. For metadata, not row data."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        raw_path = self._hadoop_path(str(path))
        self._fs = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(raw_path)
        self.path: str = self._root.toString()

    @property
    def uri(self) -> str:
        """The path with special characters percent-encoded."""
        return self._root.toUri().toASCIIString()

    def is_file(self) -> bool:
        return self._fs.isFile(self._root)

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted base names of the entries that match `pattern`."""
        matches = self._fs.globStatus(self._child(pattern)) or []
        return sorted(match.getPath().getName() for match in matches)

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def read(self, name: str) -> bytes:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, value: Any) -> None:
        self.create(name, json.dumps(value, ensure_ascii=False, indent=1).encode())

    def read_json(self, name: str) -> Any:
        return json.loads(self.read(name))

    def rename(self, name: str, new_name: str) -> None:
        if self.exists(new_name):
            raise FileExistsError(f"{self.path}/{new_name} exists already")
        target = self._child(new_name)
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._child(name), target):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def make_temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        child = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(child)
        self._fs.deleteOnExit(child)
        return child.toString()

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories created by this run."""
        self._fs.delete(self._root, True)

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)
