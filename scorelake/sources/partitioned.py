"""Partitioned Parquet writes that use concurrent output writers to avoid a sort."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

MAX_WRITERS_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# A task with more partition values than this falls back to sorting its remaining rows.
_MAX_CONCURRENT_WRITERS = 32

_active_writes: Counter[SparkSession] = Counter()
_active_writes_lock = threading.Lock()


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers, if disabled, until the session's last overlapping write finishes."""
    with _active_writes_lock:
        if overrides_conf := spark in _active_writes or not int(
            spark.conf.get(MAX_WRITERS_CONF_KEY)
        ):
            _active_writes[spark] += 1
            spark.conf.set(MAX_WRITERS_CONF_KEY, str(_MAX_CONCURRENT_WRITERS))
    try:
        yield
    finally:
        if overrides_conf:
            with _active_writes_lock:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(MAX_WRITERS_CONF_KEY)


def write_partitioned(df: DataFrame, partition_col: str, output_dir: object) -> None:
    """Write ``df`` as Parquet, partitioned by a low-cardinality column.

    By default each task buffers and sorts all its rows, which are about 100 times the size of the compressed input.
    With concurrent writers, it instead streams the rows into one open file per partition value.
    """
    with _enable_concurrent_writers(df.sparkSession):
        df.write.partitionBy(partition_col).parquet(str(output_dir))
