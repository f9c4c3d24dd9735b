"""Incremental, exactly-once ingestion of landing files into the raw table.

Each run lists the landing area and appends unclaimed file names to a claims table. That table's change feed drives
ingestion: each micro-batch reads only the files it lists, so replay after a failure is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from threading import Event
from time import monotonic

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from scorelake.plans.history import claimed_files, build_file_claims, load_claimed
from scorelake.sources.landing import Landing
from scorelake.sources.scratch import save
from scorelake.sources.tables import BASE_LOAD, make_load_name
from scorelake.sources.warehouse import Warehouse
from scorelake.streaming.feeds import consume_new_rows
from scorelake.streaming.runner import REFRESH_INTERVAL_SECONDS


def ingest_landed(landing: Landing, warehouse: Warehouse) -> None:
    """Ingest unclaimed files, regardless of age, into the raw table, its quarantine and the load history.

    Each file is claimed once, even if it fails to load. Overwriting it under the same name has no effect.
    """
    claims_table = claimed_files(warehouse)
    if warehouse.raw.has_load(BASE_LOAD) and not claims_table.has_load(BASE_LOAD):
        raise RuntimeError(
            f"the last bulk load of {warehouse.root} did not finish; run it again"
        )
    new_claims = save(
        build_file_claims(landing).join(claims_table.read(), "file_name", "left_anti")
    )
    if new_claims.count:
        claims_table.append(new_claims.rows)
    consume_new_rows(
        claims_table,
        "raw",
        lambda claims, label: load_claimed(
            claims, landing, warehouse, make_load_name(label)
        ),
    )


def watch_landing(
    landing: Landing,
    warehouse: Warehouse,
    interval_seconds: float = REFRESH_INTERVAL_SECONDS,
    stop_event: Event | None = None,
) -> None:
    """Poll for and ingest new files, every five minutes by default, until interrupted or ``stop_event`` is set."""
    stop_event = stop_event or Event()
    while not stop_event.is_set():
        next_start = monotonic() + interval_seconds
        ingest_landed(landing, warehouse)
        stop_event.wait(max(next_start - monotonic(), 0))


def backfill_raw(
    landing_path: str, warehouse: Warehouse, prefixes: Sequence[str]
) -> DataFrame:
    """Ingest ``prefixes`` in the given priority order and return the load history with a ``run_no`` per prefix."""
    for prefix in prefixes:
        ingest_landed(Landing(warehouse.spark, landing_path, prefix), warehouse)
    run_no = (
        array_position(lit(list(prefixes)), col("prefix")).cast("int").alias("run_no")
    )
    return warehouse.load_history.read().select(
        "file_name", run_no, "status", "raw_rows", "rejects", "first_reason"
    )
