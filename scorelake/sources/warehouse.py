"""Warehouse tables, organized by layer under a root directory."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from scorelake import schemas
from scorelake.functions.expressions import named
from scorelake.operators.stacking import union_with_labels
from scorelake.sources.scratch import new_scratch_path
from scorelake.sources.tables import Table


class CleanLayer(NamedTuple):
    """DataFrames for the three clean tables, independent of storage location."""

    matches: DataFrame
    players: DataFrame
    deliveries: DataFrame


class Warehouse:
    """A catalog of the tables under ``root``. A table that was never written reads as empty."""

    def __init__(self, spark: SparkSession, root: object) -> None:
        self.spark = spark
        self.root = str(root)

        self.raw = self._table("raw", schemas.RAW)
        self.raw_rejects = self._table("quarantine", schemas.RAW_REJECTS)
        self.load_history = self._table("audit", schemas.LOAD_HISTORY)

        self.clean_matches = self._table("clean", schemas.CLEAN_MATCHES)
        self.clean_players = self._table("clean", schemas.CLEAN_PLAYERS)
        self.clean_deliveries = self._table("clean", schemas.CLEAN_DELIVERIES)

        self.date_dim = self._table("star", schemas.DATE_DIM)
        self.team_dim = self._table("star", schemas.TEAM_DIM)
        self.player_dim = self._table("star", schemas.PLAYER_DIM)
        self.venue_dim = self._table("star", schemas.VENUE_DIM)
        self.match_type_dim = self._table("star", schemas.MATCH_TYPE_DIM)
        self.referee_dim = self._table("star", schemas.REFEREE_DIM)
        self.match_fact = self._table("star", schemas.MATCH_FACT)
        self.delivery_fact = self._table("star", schemas.DELIVERY_FACT)

        self.match_number_problems = self._table("audit", schemas.MATCH_NUMBER_PROBLEMS)
        self.star_findings = self._table("audit", schemas.STAR_FINDINGS)

        self.clean_tables = (
            self.clean_matches,
            self.clean_players,
            self.clean_deliveries,
        )
        self.dimensions = (
            self.date_dim,
            self.team_dim,
            self.player_dim,
            self.venue_dim,
            self.match_type_dim,
        )
        self.facts = (self.match_fact, self.delivery_fact)
        self.star_tables = (*self.dimensions, self.referee_dim, *self.facts)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse under the session's checkpoint directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def _table(self, layer: str, layout: schemas.TableSpec) -> Table:
        return Table(self.spark, f"{self.root}/{layer}", layout)

    def quarantine(self, table: Table) -> Table:
        """Return the quarantine table that holds a clean table's rejected rows."""
        return self._table("quarantine", table.layout.quarantine())

    def tables(self) -> dict[str, Table]:
        """Return the tables that a build writes, keyed by name."""
        quarantine_tables = [self.raw_rejects, *map(self.quarantine, self.clean_tables)]
        audit_tables = [
            self.load_history,
            self.match_number_problems,
            self.star_findings,
        ]
        tables = [
            self.raw,
            *self.clean_tables,
            *self.star_tables,
            *quarantine_tables,
            *audit_tables,
        ]
        return {table.layout.name: table for table in tables}

    def clean_layer(self) -> CleanLayer:
        """Read the current snapshot of each clean table."""
        return CleanLayer(*(table.read() for table in self.clean_tables))


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` per table, including empty ones. Parquet counts come from footers."""
    union_df = union_with_labels(
        ["table_name"],
        {(name,): df.selectExpr("1 AS one") for name, df in tables.items()},
    )
    return union_df.groupBy("table_name").agg(*named(row_count="count(one)"))
