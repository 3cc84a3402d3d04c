"""Read and write small text files on any file system configured in Spark."""

from __future__ import annotations

import threading
import uuid
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

# A local rename overwrites its target, so renames are serialized across the application's threads.
_RENAME_LOCK = threading.Lock()


class Folder:
    """A folder on a Hadoop-compatible file system; names are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._spark = spark

    def path(self, name: str) -> str:
        """Return the full path of ``name``."""
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether a file or folder called ``name`` exists."""
        return self._file_system.exists(self._resolve(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the relative paths that match ``pattern``."""
        depth = pattern.count("/") + 1
        matches = self._file_system.globStatus(self._resolve(pattern)) or []
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._file_system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Atomically create the text file ``name``. Return false if it already exists."""
        temp_path = self._resolve(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        with _RENAME_LOCK:
            if not self.exists(name) and self._file_system.rename(
                temp_path, self._resolve(name)
            ):
                return True
        if not self.exists(name):
            raise OSError(f"could not create {self.path(name)}")
        return False

    @cached_property
    def _path_class(self) -> JavaClass:
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._path_class(self.location).getFileSystem(
            self._spark._jsc.hadoopConfiguration()
        )

    def _resolve(self, name: str) -> JavaObject:
        return self._path_class(self.path(name))
