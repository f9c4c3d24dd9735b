"""Build a warehouse from scratch, layer by layer. Each build overwrites its target tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from scorelake.operators.parallel import run_concurrently
from scorelake.plans.clean import load_clean_layer
from scorelake.plans.dimensions import load_dimensions
from scorelake.plans.facts import (
    batting_totals,
    delivery_fact_rows,
    aggregate_match_measures,
    with_match_keys,
)
from scorelake.plans.history import claimed_files, build_file_claims, load_claimed
from scorelake.quality.audit import audit_match_numbers, audit_star
from scorelake.sources.landing import Landing
from scorelake.sources.tables import BASE_LOAD, create_empty_df
from scorelake.sources.warehouse import CleanLayer, Warehouse

_SUCCESS_MARKER = "build-finished"


def build_raw(landing: Landing, warehouse: Warehouse) -> None:
    """Rebuild the raw table, its quarantine table and the load history from the landing area."""
    claims = build_file_claims(landing)
    load_claimed(claims, landing, warehouse, BASE_LOAD)
    claimed_files(warehouse).replace(claims)


def build_clean(landing: Landing, warehouse: Warehouse) -> None:
    """Rebuild the raw and clean layers, and record duplicate match numbers and orphan rows."""
    build_raw(landing, warehouse)
    load_clean_layer(warehouse.raw.read(), warehouse)
    audit_match_numbers(warehouse)


def build_star(clean: CleanLayer, warehouse: Warehouse) -> None:
    """Rebuild the dimensions, then both fact tables. The referee dimension is left empty as no fact references it."""
    matches, *_ = run_concurrently(
        warehouse.spark,
        lambda: aggregate_match_measures(
            clean.matches, batting_totals(clean.deliveries)
        ),
        lambda: load_dimensions(warehouse, clean.matches, clean.players),
        lambda: warehouse.referee_dim.replace(
            create_empty_df(warehouse.spark, warehouse.referee_dim.layout)
        ),
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.match_fact.replace(with_match_keys(matches, warehouse)),
        lambda: warehouse.delivery_fact.replace(
            delivery_fact_rows(clean.deliveries, warehouse)
        ),
    )


def build_warehouse(
    spark: SparkSession, landing_path: str, root: str, prefix: str = ""
) -> Warehouse:
    """Build every layer under ``root`` from the landing files that start with ``prefix``, and audit the star schema."""
    warehouse = Warehouse(spark, root)
    build_raw(Landing(spark, landing_path, prefix), warehouse)
    load_clean_layer(warehouse.raw.read(), warehouse)
    run_concurrently(
        spark,
        lambda: build_star(warehouse.clean_layer(), warehouse),
        lambda: audit_match_numbers(warehouse),
    )
    warehouse.raw.progress(_SUCCESS_MARKER).create()
    audit_star(warehouse)
    return warehouse


def is_build_incomplete(warehouse: Warehouse) -> bool:
    """Return whether a build overwrote the raw table but stopped before rebuilding the fact tables."""
    return (
        warehouse.raw.has_load(BASE_LOAD)
        and not warehouse.raw.progress(_SUCCESS_MARKER).exists()
    )
