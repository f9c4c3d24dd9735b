"""Write a stream to tables with exactly-once semantics.

Spark replays the last micro-batch after a failure, with the same rows and batch ID. Writes are idempotent because each
one is labelled with that ID, and a table skips labels that it has already committed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

REFRESH_INTERVAL_SECONDS = 5 * 60

MAX_PARTITION_BYTES_CONF_KEY = "spark.sql.files.maxPartitionBytes"
_SMALL_SPLIT_BYTES = 8 << 20

# Takes a micro-batch and the label for its writes.
BatchHandler = Callable[[DataFrame, str], object]


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size so that each task can sort its partition in memory.

    Delivery rows expand to about 40 times their on-disk size in a sort, so Spark's default split would need gigabytes.
    """
    original_value = spark.conf.get(MAX_PARTITION_BYTES_CONF_KEY, None)
    split_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(MAX_PARTITION_BYTES_CONF_KEY)
    )
    if split_bytes <= _SMALL_SPLIT_BYTES:
        yield
        return
    spark.conf.set(MAX_PARTITION_BYTES_CONF_KEY, str(_SMALL_SPLIT_BYTES))
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(MAX_PARTITION_BYTES_CONF_KEY)
        else:
            spark.conf.set(MAX_PARTITION_BYTES_CONF_KEY, original_value)


def process_available_batches(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: object,
    output_mode: str = "append",
) -> None:
    """Process any data that has arrived since the offsets stored in ``checkpoint_dir``, then return."""
    sc = stream.sparkSession.sparkContext

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so labels are stable across restarts and unique per stream.
        handler(
            batch_df, f"{sc.getLocalProperty('sql.streaming.queryId')}-{batch_id:08d}"
        )

    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(availableNow=True)
    )
    writer.option("checkpointLocation", str(checkpoint_dir)).start().awaitTermination()
