"""Path operations for Hadoop-compatible file systems."""

from __future__ import annotations

import re
from copy import copy
from typing import Any

from pyspark.sql import SparkSession


class HadoopPath:
    """A fully qualified Hadoop path with the file system operations needed to publish a table."""

    def __init__(self, spark: SparkSession, path: object) -> None:
        self.spark = spark
        self._new_path = self._java("org.apache.hadoop.fs.Path")
        jvm_path = self._new_path(str(path))
        self._file_system = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._text = self._file_system.makeQualified(jvm_path).toString()

    def _java(self, class_name: str) -> Any:
        return getattr(self.spark._jvm, class_name)

    @property
    def _path(self) -> Any:
        return self._new_path(self._text)

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> HadoopPath:
        # A refresh builds hundreds of paths, so defer JVM calls until a path is used.
        child = copy(self)
        child._text = f"{self._text.rstrip('/')}/{name}"
        return child

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> HadoopPath:
        return HadoopPath(self.spark, self._path.getParent().toString())

    @property
    def location(self) -> str:
        """The path without scheme and host."""
        return self._path.toUri().getPath()

    @property
    def glob(self) -> str:
        """The glob-escaped path. Spark readers treat paths as globs, and names may contain brackets."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(self))

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the immediate children, or an empty list if the directory doesn't exist."""
        if not self.exists():
            return []
        # Concatenate in the JVM: fetching thousands of entries individually over Py4J would take seconds.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._file_system.listStatus(self._path)
        )
        joined_paths = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def size_bytes(self) -> int:
        return (
            self._file_system.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def create(self) -> HadoopPath:
        if not self.exists():
            self._file_system.mkdirs(self._path)
        return self

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file at this path. Fails if the file already exists."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def set_modified(self, epoch_millis: int) -> None:
        self._file_system.setTimes(self._path, epoch_millis, -1)

    def move_to(self, target: HadoopPath) -> None:
        """Move this path to ``target`` with a single rename. Fails if the target already exists."""
        target.parent.create()
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise OSError(
                f"could not move {self} to {target}; is another writer at work?"
            )
