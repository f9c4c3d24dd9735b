"""Tests for Python worker batch sizes, read settings and memory allocation. All texts are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count

from scorelake.llm.workers import apply_in_workers, lean_worker, configure_workers

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_VECTORED_READS_CONF_KEY = "parquet.hadoop.vectored.io.enabled"


def _get_row_count_and_max_batch_size(spark):
    def get_batch_sizes(batch: pa.Array) -> pa.Array:
        return pa.array([batch.nbytes] * len(batch))

    texts_df = spark.range(1000, 3000, 1, 1).selectExpr(
        "binary(repeat(concat(id, ' '), 2000)) AS text"
    )
    full_length_df = texts_df.filter(
        apply_in_workers(spark, pc.binary_length, col("text"), "int") == 10_000
    )
    sizes_df = full_length_df.select(
        arrow_udf(get_batch_sizes, "long")("text").alias("size")
    )
    return sizes_df.agg(count("size"), F.max("size")).first()


def test_batches_of_long_texts_are_limited_to_a_few_megabytes(spark):
    row_count, max_batch_bytes = _get_row_count_and_max_batch_size(spark.newSession())
    assert row_count == 2000 and max_batch_bytes < 3 << 20


def test_respects_session_batch_size(spark, configure):
    configure(_BATCH_BYTES_CONF_KEY, 8 << 20)
    row_count, max_batch_bytes = _get_row_count_and_max_batch_size(spark)
    assert row_count == 2000 and 7 << 20 < max_batch_bytes < 9 << 20


@pytest.mark.parametrize(
    ("named", "wanted"),
    [
        (None, "false"),
        (_VECTORED_READS_CONF_KEY, "true"),
        (f"spark.hadoop.{_VECTORED_READS_CONF_KEY}", None),
    ],
)
def test_disables_vectored_reads_unless_configured_in_session(spark, named, wanted):
    session = spark.newSession()
    if named:
        session.conf.set(named, "true")
    configure_workers(session)
    assert session.conf.get(_VECTORED_READS_CONF_KEY, None) == wanted


def test_arrow_uses_system_allocator_during_task_and_restores_pool_on_failure():
    original_backend = pa.default_memory_pool().backend_name
    with pytest.raises(InterruptedError), lean_worker():
        assert pa.default_memory_pool().backend_name == "system"
        raise InterruptedError
    assert pa.default_memory_pool().backend_name == original_backend
