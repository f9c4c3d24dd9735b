"""Backfill the fact tables by replaying history as a series of incremental loads."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from scorelake.functions.expressions import named
from scorelake.operators.stacking import union_by_name
from scorelake.plans import facts
from scorelake.plans.dimensions import (
    extend_dimension,
    load_dimensions,
    load_teams_and_players,
    team_members,
)
from scorelake.schemas import SIDES
from scorelake.sources.warehouse import Warehouse


def snapshots_at_cutoffs(
    cutoffs: Sequence[str], *tables: DataFrame
) -> Iterator[tuple[int, Sequence[DataFrame]]]:
    """Yield snapshots numbered from 1: the rows uploaded before each cutoff, followed by the full tables."""
    for refresh_no, cutoff in enumerate(cutoffs, start=1):
        is_before_cutoff = col("stg_modified_ts") < lit(cutoff).cast("timestamp_ntz")
        yield refresh_no, [df.filter(is_before_cutoff) for df in tables]
    yield len(cutoffs) + 1, tables


def backfill_match_fact(
    warehouse: Warehouse,
    headers: DataFrame,
    deliveries: DataFrame,
    cutoffs: Sequence[str],
) -> DataFrame:
    """Refresh the match fact at each cutoff, then with all data. Return the inserted rows with their ``refresh_no``."""
    inserted = []
    for refresh_no, (headers_snapshot, deliveries_snapshot) in snapshots_at_cutoffs(
        cutoffs, headers, deliveries
    ):
        load_dimensions(warehouse, headers_snapshot, put=extend_dimension)
        new_rows = facts.append_match_facts(
            warehouse, headers_snapshot, facts.batting_totals(deliveries_snapshot)
        )
        inserted.append(new_rows.withColumn("refresh_no", lit(refresh_no)))
    measures = [
        f"{name}_by_{side}"
        for side in SIDES
        for name in ("overs_played", "bowls_played", "wicket_lost")
    ]
    return facts.with_match_values(union_by_name(inserted), warehouse).select(
        *facts.MATCH_VALUES, "refresh_no", *measures
    )


def backfill_delivery_fact(
    warehouse: Warehouse,
    headers: DataFrame,
    roster: DataFrame,
    deliveries: DataFrame,
    cutoffs: Sequence[str],
) -> DataFrame:
    """Refresh the delivery fact at each cutoff, then with all data.

    Return totals of the inserted rows per match, team and refresh.
    """
    inserted = []
    for refresh_no, (
        headers_snapshot,
        roster_snapshot,
        deliveries_snapshot,
    ) in snapshots_at_cutoffs(cutoffs, headers, roster, deliveries):
        load_teams_and_players(
            warehouse,
            team_members(headers_snapshot),
            roster_snapshot,
            put=extend_dimension,
        )
        inserted.append(
            facts.append_delivery_facts(warehouse, deliveries_snapshot).withColumn(
                "refresh_no", lit(refresh_no)
            )
        )
    totals = named(
        fact_rows="count(*)",
        runs="coalesce(sum(runs), 0)",
        extra_runs="sum(extra_runs)",
    )
    per_team = (
        union_by_name(inserted)
        .groupBy("match_id", "team_id", "refresh_no")
        .agg(*totals)
    )
    return per_team.join(warehouse.team_dim.lookup(), "team_id").select(
        "match_id", "team_name", "refresh_no", "fact_rows", "runs", "extra_runs"
    )
