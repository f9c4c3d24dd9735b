"""Load the clean layer by flattening documents and quarantining rows that lack a required value."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from scorelake.operators.constraints import with_missing_reason
from scorelake.operators.parallel import run_concurrently, repartition_scan
from scorelake.plans.documents import match_deliveries, match_details, match_players
from scorelake.schemas import CLEAN_DELIVERIES, CLEAN_MATCHES, CLEAN_PLAYERS
from scorelake.sources.tables import BASE_LOAD, Table, write_or_quarantine
from scorelake.sources.warehouse import Warehouse

# Only the innings are expensive enough to parse to justify repartitioning a small input.
_FLATTENERS = {
    CLEAN_MATCHES.name: match_details,
    CLEAN_PLAYERS.name: match_players,
    CLEAN_DELIVERIES.name: lambda raw: match_deliveries(repartition_scan(raw)),
}


def load_clean_table(
    raw: DataFrame, warehouse: Warehouse, table: Table, load: str = BASE_LOAD
) -> None:
    """Flatten ``raw`` into a clean table and its quarantine table. By default both are overwritten.

    Copies of a match are not deduplicated; their lineage columns distinguish them.
    """
    validated = with_missing_reason(
        _FLATTENERS[table.layout.name](raw), table.layout.required_columns
    )
    write_or_quarantine(validated, table, warehouse.quarantine(table), load)


def load_clean_layer(raw: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite all three clean tables."""
    load_jobs = [
        partial(load_clean_table, raw, warehouse, table)
        for table in warehouse.clean_tables
    ]
    run_concurrently(warehouse.spark, *load_jobs)
