"""Incrementally load newly landed files through every layer of a warehouse.

    landing -> raw -> matches, players, deliveries -> dimensions -> match fact -> delivery fact

No step keeps state in memory. The streams checkpoint their offsets, and the star schema steps insert only missing
rows, so a refresh that was interrupted at any point can be completed by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from concurrent.futures import Future
from functools import partial
from time import monotonic, sleep

from pyspark.sql import DataFrame, SparkSession

from scorelake.functions.expressions import named, quoted
from scorelake.operators.parallel import job_starter
from scorelake.operators.stacking import union_by_name, union_with_labels
from scorelake.plans.build import is_build_incomplete
from scorelake.sources.landing import Landing
from scorelake.sources.tables import Table
from scorelake.sources.warehouse import Warehouse
from scorelake.streaming.feeds import feed_clean_table
from scorelake.streaming.ingest import ingest_landed
from scorelake.streaming.runner import REFRESH_INTERVAL_SECONDS
from scorelake.streaming.star import (
    append_to_delivery_fact,
    extend_dimensions,
    extend_match_fact,
)

log = logging.getLogger(__name__)

# The steps in topological order, each with its upstream dependencies. Independent steps run concurrently. The delivery
# fact is computed in parallel with the match fact, but published after it.
PREREQUISITES = {
    "raw": (),
    "clean_matches": ("raw",),
    "clean_players": ("raw",),
    "clean_deliveries": ("raw",),
    "dimensions": ("clean_matches", "clean_players"),
    "match_fact": ("dimensions", "clean_deliveries"),
    "delivery_fact": ("dimensions", "clean_deliveries"),
}
STEPS = tuple(PREREQUISITES)

# The names of the loads that a refresh added, by table name.
LoadsByTable = Mapping[str, list[str]]


def get_refreshed_tables(warehouse: Warehouse) -> tuple[Table, ...]:
    """Return the tables for which a refresh reports new loads."""
    return (
        warehouse.raw,
        *warehouse.clean_tables,
        *warehouse.dimensions,
        *warehouse.facts,
    )


def _run_steps(
    landing: Landing, warehouse: Warehouse, selected_steps: Sequence[str]
) -> None:
    futures: dict[str, Future] = {}
    steps = {
        "raw": partial(ingest_landed, landing, warehouse),
        **{
            table.layout.name: partial(feed_clean_table, warehouse, table)
            for table in warehouse.clean_tables
        },
        "dimensions": partial(extend_dimensions, warehouse),
        "match_fact": partial(extend_match_fact, warehouse),
        "delivery_fact": lambda: append_to_delivery_fact(
            warehouse, after=futures["match_fact"]
        ),
    }

    def run_step(step: str) -> None:
        for prerequisite in PREREQUISITES[step]:
            futures[prerequisite].result()
        steps[step]()

    with job_starter(warehouse.spark) as submit:
        for step in selected_steps:
            futures[step] = submit(partial(run_step, step))
    for future in futures.values():
        future.result()


def refresh(
    spark: SparkSession,
    landing_path: str,
    root: str,
    prefix: str = "",
    through: str = STEPS[-1],
) -> LoadsByTable:
    """Refresh the warehouse under ``root`` once from the files that start with ``prefix``, up to the step ``through``.

    The warehouse may be empty, built, or previously refreshed. Existing rows and keys are immutable, so a later version
    of a match, or a later player with the same name, doesn't alter the facts that are already loaded.
    """
    warehouse = Warehouse(spark, root)
    if is_build_incomplete(warehouse):
        raise RuntimeError(
            f"the last build of {root} did not finish; build it again before refreshing"
        )
    existing_loads = {
        table: set(table.loads()) for table in get_refreshed_tables(warehouse)
    }
    _run_steps(
        Landing(spark, landing_path, prefix),
        warehouse,
        STEPS[: STEPS.index(through) + 1],
    )
    return {
        table.layout.name: sorted(set(table.loads()) - loads)
        for table, loads in existing_loads.items()
    }


def run_refresh_loop(
    spark: SparkSession,
    landing_path: str,
    root: str,
    prefix: str = "",
    every: int = REFRESH_INTERVAL_SECONDS,
) -> None:
    """Refresh at intervals of ``every`` seconds until interrupted. If a run overruns, the next starts immediately."""
    while True:
        next_start = monotonic() + every
        new_loads = refresh(spark, landing_path, root, prefix)
        log.info(
            "refreshed: %s",
            ", ".join(name for name, loads in new_loads.items() if loads)
            or "nothing new",
        )
        sleep(max(next_start - monotonic(), 0))


def count_added_rows(warehouse: Warehouse, **refreshes: LoadsByTable) -> DataFrame:
    """Return each table's current ``row_count``, plus one column per refresh with the number of rows it added."""
    dfs_by_table = {}
    for table in get_refreshed_tables(warehouse):
        name = table.layout.name
        dfs_by_column = {
            column: table.read(loads[name])
            for column, loads in refreshes.items()
            if loads[name]
        }
        dfs_by_column["row_count"] = table.read()
        dfs_by_table[(name,)] = union_by_name(
            df.selectExpr(f"{quoted(column)} AS part")
            for column, df in dfs_by_column.items()
        )
    count_exprs = {
        column: f"count_if(part = {quoted(column)})"
        for column in (*refreshes, "row_count")
    }
    return (
        union_with_labels(["table_name"], dfs_by_table)
        .groupBy("table_name")
        .agg(*named(**count_exprs))
    )
