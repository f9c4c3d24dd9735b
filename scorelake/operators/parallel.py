"""Parallelism helpers: repartition CPU-heavy scans and run independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Splitting a small input further than this would only produce many small output files.
_MAX_TASKS_PER_SPLIT = 8
_MAX_CONCURRENT_JOBS = 32


def repartition_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan to use idle cores.

    JSON compresses about 20x, so a file that Spark plans as one small task can be expensive to parse. A scan that
    already uses more than half of the cores is returned unchanged, so large inputs are never shuffled. Call this before
    any join or aggregation, since getting the partition count would execute them.
    """
    num_splits = scan.rdd.getNumPartitions()
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(min(num_cores, num_splits * _MAX_TASKS_PER_SPLIT))
        if 0 < 2 * num_splits <= num_cores
        else scan
    )


@contextmanager
def job_starter(spark: SparkSession) -> Iterator[Callable[[Callable[[], Any]], Future]]:
    """Yield a function that submits a Spark job to a thread pool. Wait for all submitted jobs on exit."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        yield lambda job: pool.submit(inheritable_thread_target(spark)(job))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results. A failure is raised after all jobs finish."""
    with job_starter(spark) as submit:
        futures = [submit(job) for job in jobs]
    return [future.result() for future in futures]
