"""Materialize intermediate results in the shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from scorelake.functions.expressions import named

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"
BROADCAST_LIMIT_CONF_KEY = "spark.scorelake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

_checkpoint_dir_lock = threading.Lock()


def _create_local_temp_dir(master: str) -> str:
    """Create a temporary directory that is deleted on process exit. Only supported in local mode."""
    if master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="scorelake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        configured_dir = (
            spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
        )
        checkpoint_dir = configured_dir or _create_local_temp_dir(sc.master)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def is_small(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the broadcast threshold."""
    return size_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT_CONF_KEY, str(DEFAULT_BROADCAST_BYTES))
    )


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if the size is within the threshold. Otherwise Spark shuffles and handles any skew."""
    return broadcast(df) if is_small(df.sparkSession, size_bytes) else df


@dataclass(frozen=True)
class MaterializedFrame:
    """A materialized DataFrame and the metrics observed while computing it."""

    rows: DataFrame
    count: int
    size_bytes: int
    measures: dict[str, Any]

    def lookup(self) -> DataFrame:
        """Return the DataFrame for the lookup side of a join, with a broadcast hint if it is small enough.

        Materializing an aggregate before a join helps even when it is too large to broadcast: Spark's skew join
        optimization applies only if both sides come directly from a shuffle.
        """
        return broadcast_if_small(self.rows, self.size_bytes)

    def totals(self, *key: str, **aggregates: str) -> DataFrame:
        """Aggregate by ``key`` for the lookup side of a join, using the input size as an upper bound on the result."""
        agg_df = self.rows.groupBy(*key).agg(*named(**aggregates))
        return (
            broadcast(agg_df)
            if is_small(self.rows.sparkSession, self.size_bytes)
            else save(agg_df).lookup()
        )


def _row_size_expr(schema: StructType) -> str:
    terms = [f"{8 * (len(schema) + 2)}L"]
    for field in schema:
        if isinstance(
            field.dataType, (StringType, BinaryType, StructType, ArrayType, MapType)
        ):
            terms.append(f"coalesce(octet_length(CAST(`{field.name}` AS string)), 0)")
    return " + ".join(terms)


def save(
    df: DataFrame, *, as_table: bool = False, **metric_exprs: str
) -> MaterializedFrame:
    """Materialize ``df`` and truncate its lineage, collecting row count, size and extra metrics in the same pass.

    Checkpointing is the faster default. ``as_table`` writes Parquet instead, which suits large results and iterative
    jobs: a checkpoint inherits its plan's size estimate, which grows without bound under repeated self-joins.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "saved")
    observation = Observation()
    observed_df = df.observe(
        observation,
        *named(
            _count="count(*)",
            _bytes=f"sum({_row_size_expr(df.schema)})",
            **metric_exprs,
        ),
    )
    if as_table:
        observed_df.write.parquet(path)
        materialized_df = spark.read.schema(df.schema).parquet(path)
    else:
        materialized_df = observed_df.checkpoint()
    metrics = dict(observation.get)
    return MaterializedFrame(
        materialized_df, metrics.pop("_count"), metrics.pop("_bytes") or 0, metrics
    )
