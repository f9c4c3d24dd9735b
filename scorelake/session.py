"""SparkSession setup for the CLI. Job results do not depend on this configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Lookup tables too large to broadcast use a shuffle join; split skewed partitions even if that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Frequent refreshes produce small files; the 4 MB default would limit each task to 32 of them.
    "spark.sql.files.openCostInBytes": str(128 << 10),
    # A batch of whole documents must stay well under the 2 GB column vector limit.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Write valid and quarantined rows concurrently to avoid sorting by output partition first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Each refresh uses the same several hundred generated classes, so keep them cached between refreshes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, use the one configured by ``spark-submit``."""
    builder = SparkSession.builder.appName("scorelake").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
