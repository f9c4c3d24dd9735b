"""Helpers for running this package's Arrow code in the executors' Python workers."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from scorelake.llm.columns import text_or_empty
from scorelake.llm.strings import GROUP_BYTES, iter_groups
from scorelake.sources.executors import ship_package

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * GROUP_BYTES
VECTORED_READS_SETTING = "parquet.hadoop.vectored.io.enabled"


def configure_workers(spark: SparkSession) -> None:
    """Ship the package and set defaults that limit off-heap memory use, without overriding existing session settings.

    Arrow batches are kept small. Spark's default is 64 MB, and a task holds several off-heap copies of each batch: in
    the Arrow vectors, the send buffer and the Python worker. Vectored reads are disabled because each thread serving
    one from a local Parquet file retains an off-heap buffer as large as a row group's text column.
    The settings are not restored afterwards, because Spark only reads them when an action runs.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    if all(
        spark.conf.get(prefix + VECTORED_READS_SETTING, None) is None
        for prefix in ("", "spark.hadoop.")
    ):
        spark.conf.set(VECTORED_READS_SETTING, "false")


@contextmanager
def lean_worker() -> Iterator[None]:
    """Garbage-collect earlier jobs' caches before a task, and release freed memory to the OS afterwards.

    Workers are reused and would otherwise stay at their peak memory usage. During the task, Arrow shares the system
    allocator with NumPy, so each can reuse memory the other has freed and their peaks don't add up.
    """
    gc.collect()
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(original_pool)
        original_pool.release_unused()
        # malloc_trim is only available, and only needed, on glibc.
        if malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
            malloc_trim(0)


def to_valid_utf8() -> Column:
    """Return the text as valid UTF-8 bytes, replacing malformed sequences with U+FFFD."""
    return make_valid_utf8(text_or_empty()).cast("binary")


def apply_in_workers(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
) -> Column:
    """Apply ``func`` to a non-null binary column as an Arrow UDF of ``return_type``, about a megabyte at a time.

    ``func`` is broadcast, so each worker unpickles it once and its caches persist across tasks.
    """
    configure_workers(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with lean_worker():
            yield from (
                broadcast_func.value(group)
                for batch in batches
                for group in iter_groups(batch)
            )

    # Mark as nondeterministic, or a filter on the result would be pushed down and evaluate the UDF twice.
    return arrow_udf(process_batches, return_type).asNondeterministic()(column)
