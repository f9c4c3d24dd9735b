"""Incrementally load the star schema, at a cost proportional to the new rows.

A row that can't be loaded yet may become eligible at any time, when a complete header, a missing team or a missing
player arrives. So the few pending rows of each clean table load are saved to a backlog, and the match keys of each
fact load are recorded. Later refreshes never rescan those loads.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from scorelake.operators.joins import restrict_to
from scorelake.operators.parallel import run_concurrently
from scorelake.operators.stacking import union_by_name
from scorelake.plans import facts
from scorelake.plans.dimensions import extend_dimension, load_dimensions
from scorelake.schemas import (
    CLEAN_DELIVERIES,
    CLEAN_MATCHES,
    CLEAN_PLAYERS,
    TableSpec,
    required,
)
from scorelake.sources.scratch import save
from scorelake.sources.tables import Table, make_load_name
from scorelake.sources.warehouse import Warehouse

_MATCH_KEY = "match_type_number"

LOADED_MATCHES = TableSpec(
    "loaded_matches", required(match_type_number="bigint"), sorted_by=_MATCH_KEY
)
PENDING_PLAYERS = CLEAN_PLAYERS.part("waiting_players", "country", "player_name")
PENDING_HEADERS = CLEAN_MATCHES.part(
    "waiting_headers", _MATCH_KEY, "first_team", "second_team", *facts.MATCH_VALUES
)
PENDING_TOTALS = replace(facts.BATTING_TOTALS, name="waiting_totals")
PENDING_DELIVERIES = replace(CLEAN_DELIVERIES, name="waiting_deliveries")

_Transform = Callable[[DataFrame], DataFrame]


class _DerivedTable:
    """A table with one append for each load of ``source``. It is reset when the source is replaced.

    ``transform`` maps source rows to the schema of ``spec``.
    """

    def __init__(
        self, source: Table, spec: TableSpec, transform: _Transform = lambda df: df
    ) -> None:
        self.table = Table(source.spark, source.progress("star"), spec)
        processed_loads = set(self.table.loads())
        self._fresh = {
            load: transform(source.read([load]))
            for load in source.loads()
            if make_load_name(load) not in processed_loads
        }

    def offered(self) -> DataFrame:
        """Return the union of the rows saved from earlier loads and all rows of the unprocessed loads."""
        return union_by_name([self.table.read(), *self._fresh.values()]).select(
            *self.table.layout.columns
        )

    def keep(self, select_rows: _Transform) -> None:
        """Apply ``select_rows`` to each unprocessed load and append the result."""
        for load, df in self._fresh.items():
            self.table.append(select_rows(df), load)


def _get_snapshot_label(*tables: Table) -> str:
    """Return a label that identifies the current contents of the given tables."""
    return "-".join(
        f"{table.current_version().name}.{len(table.loads())}" for table in tables
    )


def _append_to_fact(
    warehouse: Warehouse,
    fact: Table,
    build_rows: Callable[..., DataFrame],
    *backlogs: _DerivedTable,
    after: Future | None = None,
) -> None:
    """Build and append fact rows for backlog matches that aren't loaded yet, and keep the remaining rows pending."""
    snapshot_label = _get_snapshot_label(*warehouse.clean_tables)
    success_marker = warehouse.raw.progress(
        f"extended/{fact.layout.name}/{snapshot_label}"
    )
    if success_marker.exists():
        return

    def select_match_keys(df: DataFrame) -> DataFrame:
        return df.selectExpr(f"match_id AS {_MATCH_KEY}").distinct()

    loaded_matches = _DerivedTable(fact, LOADED_MATCHES)
    loaded_matches.keep(select_match_keys)
    candidate_dfs = [backlog.offered() for backlog in backlogs]
    keys_df = union_by_name(df.select(_MATCH_KEY) for df in candidate_dfs).distinct()
    if loaded_matches.table.loads():
        candidate_keys = save(keys_df)
        new_keys = save(
            candidate_keys.rows.join(
                loaded_matches.table.rows_with(candidate_keys, _MATCH_KEY),
                _MATCH_KEY,
                "left_anti",
            )
        )
        keys_df, candidate_dfs = new_keys.rows, [
            restrict_to(df, new_keys) for df in candidate_dfs
        ]

    appended_df = fact.write(
        build_rows(*candidate_dfs), make_load_name(snapshot_label), after
    )
    pending_keys = save(
        keys_df.join(select_match_keys(appended_df), _MATCH_KEY, "left_anti")
    )
    run_concurrently(
        warehouse.spark,
        partial(_DerivedTable(fact, LOADED_MATCHES).keep, select_match_keys),
        *[
            partial(backlog.keep, partial(restrict_to, keys=pending_keys))
            for backlog in backlogs
        ],
    )
    success_marker.create()


def extend_dimensions(warehouse: Warehouse) -> None:
    """Insert the dates, formats, venues, teams and players found in new headers and in new or pending roster rows."""
    success_marker = warehouse.raw.progress(
        f"extended/dimensions/{_get_snapshot_label(warehouse.clean_matches, warehouse.clean_players)}"
    )
    if success_marker.exists():
        return
    headers_df = _DerivedTable(warehouse.clean_matches, PENDING_HEADERS).offered()
    player_backlog = _DerivedTable(warehouse.clean_players, PENDING_PLAYERS)
    # Include the existing dates so that the date dimension has no gaps between them and the new matches.
    existing_dates_df = warehouse.date_dim.read().selectExpr("full_dt AS event_date")
    load_dimensions(
        warehouse,
        union_by_name([headers_df, existing_dates_df]),
        player_backlog.offered(),
        extend_dimension,
    )
    teams_df = warehouse.team_dim.lookup().selectExpr("team_name AS country")
    player_backlog.keep(lambda df: df.join(teams_df, "country", "left_anti"))
    success_marker.create()


def extend_match_fact(warehouse: Warehouse) -> None:
    """Append the new and pending matches that are now eligible and not yet in the fact table."""
    _append_to_fact(
        warehouse,
        warehouse.match_fact,
        lambda headers_df, totals_df: facts.with_match_keys(
            facts.aggregate_match_measures(headers_df, totals_df), warehouse
        ),
        # A header with a null in any of these columns can never become eligible.
        _DerivedTable(
            warehouse.clean_matches,
            PENDING_HEADERS,
            lambda df: df.dropna(subset=PENDING_HEADERS.columns),
        ),
        _DerivedTable(warehouse.clean_deliveries, PENDING_TOTALS, facts.batting_totals),
    )


def append_to_delivery_fact(warehouse: Warehouse, after: Future | None = None) -> None:
    """Append the eligible new and pending deliveries, publishing them once the future ``after`` completes."""
    build_rows = partial(facts.delivery_fact_rows, warehouse=warehouse)
    backlog = _DerivedTable(warehouse.clean_deliveries, PENDING_DELIVERIES)
    _append_to_fact(
        warehouse, warehouse.delivery_fact, build_rows, backlog, after=after
    )
