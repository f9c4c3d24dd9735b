"""Utilities for shipping this package to executors and accessing the cluster file system from Python workers."""

from __future__ import annotations

import io
import os
import threading
import zipfile
from pathlib import Path
from urllib.parse import quote
from weakref import WeakSet

from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import SparkSession

from scorelake.sources.folders import HadoopPath
from scorelake.sources.scratch import new_scratch_path

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make the library importable on the executors, whether or not it is installed there."""
    package_dir = Path(__file__).resolve().parents[1]
    with _ship_lock:
        # If the package isn't a directory, it was imported from an archive that Spark already distributes.
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        zip_path = HadoopPath(spark, f"{new_scratch_path(spark, package_dir.name)}.zip")
        zip_path.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(str(zip_path))
        _shipped_contexts.add(spark.sparkContext)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and path for use in a Python worker."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), os.path.normpath(path)
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )
