"""Apply late-arriving corrections to the corrected facts by replacing only the re-uploaded matches.

Each refresh appends its matches to both facts under a new version ID (``edition``), then upserts a small table that
maps each match to its current edition. Changes become visible only with that upsert's final rename, so a match is
updated atomically across both facts, and no existing file is rewritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from scorelake.functions.expressions import with_sql_columns, named
from scorelake.operators.joins import restrict_to
from scorelake.operators.stacking import union_by_name
from scorelake.plans.backfill import snapshots_at_cutoffs
from scorelake.plans.copies import rename_to_match_id
from scorelake.plans.corrected import CorrectedStar
from scorelake.schemas import (
    DOCUMENT_VERSION_ORDER,
    CORRECTED_DELIVERY_FACT,
    CORRECTED_MATCH_FACT,
    TableSpec,
    optional,
    required,
)
from scorelake.sources.keyed_tables import KeyedTable
from scorelake.sources.scratch import save
from scorelake.sources.tables import Table
from scorelake.sources.warehouse import CleanLayer, Warehouse

_COPY_TYPE = "struct<stg_modified_ts: timestamp_ntz, stg_file_name: string, stg_file_row_number: bigint>"
_EDITION = required(edition="string")

EDITIONS = TableSpec(
    "editions",
    required(match_id="bigint")
    + optional(header_copy=_COPY_TYPE, delivery_copy=_COPY_TYPE)
    + _EDITION,
    natural_key=("match_id",),
)


def _latest_copy_ids(clean: CleanLayer) -> DataFrame:
    tables = {"header_copy": clean.matches, "delivery_copy": clean.deliveries}
    versions = [
        rename_to_match_id(df)
        .select("match_id", *DOCUMENT_VERSION_ORDER)
        .distinct()
        .withColumn(name, struct(*DOCUMENT_VERSION_ORDER))
        for name, df in tables.items()
    ]
    return (
        union_by_name(versions)
        .groupBy("match_id")
        .agg(*named(**{name: f"max({name})" for name in tables}))
    )


class RestatedStar:
    """The two corrected fact tables in a warehouse's ``restated`` directory, using the corrected star's dimensions."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._spark = warehouse.spark
        self._corrected = CorrectedStar(warehouse)
        restated_dir = f"{warehouse.root}/restated"
        self._editions = KeyedTable(self._spark, restated_dir, EDITIONS)
        self._facts = [
            Table(
                self._spark, restated_dir, replace(spec, fields=spec.fields + _EDITION)
            )
            for spec in (CORRECTED_MATCH_FACT, CORRECTED_DELIVERY_FACT)
        ]

    def read(self) -> Sequence[DataFrame]:
        """Return a consistent snapshot of the match fact and the delivery fact."""
        current_editions = self._editions.read().select("match_id", "edition")
        return [
            fact.read()
            .join(current_editions, current_editions.columns, "left_semi")
            .drop("edition")
            for fact in self._facts
        ]

    def refresh(self, clean: CleanLayer) -> DataFrame:
        """Load matches whose latest header or deliveries aren't loaded yet, and return their ``match_id`` values."""
        pending = save(
            _latest_copy_ids(clean).subtract(self._editions.read().drop("edition"))
        )
        if pending.count:
            match_keys = replace(
                pending, rows=pending.rows.selectExpr("match_id AS match_type_number")
            )
            headers = restrict_to(clean.matches, match_keys)
            deliveries = restrict_to(clean.deliveries, match_keys)
            # A player can be resolved from any match's roster, so the rosters aren't filtered.
            changed = CleanLayer(headers, clean.players, deliveries)
            new_rows = self._corrected.match_rows(headers, deliveries)[
                0
            ], self._corrected.delivery_rows(changed)
            edition = lit(uuid.uuid4().hex)
            for fact, df in zip(self._facts, new_rows):
                fact.append(df.withColumn("edition", edition))
            self._editions.upsert(pending.rows.withColumn("edition", edition))
        return pending.rows.select("match_id")


def restate_after(star: RestatedStar, clean: CleanLayer, cutoff: str) -> DataFrame:
    """Refresh with data uploaded before ``cutoff``, then with all data, and report the changes per match."""
    (_, cutoff_snapshot), _ = snapshots_at_cutoffs([cutoff], *clean)
    first_refresh = with_sql_columns(
        star.refresh(CleanLayer(*cutoff_snapshot)), in_first="true"
    )
    totals_before = (
        star.read()[1]
        .groupBy("match_id")
        .agg(*named(balls_before="count(*)", runs_before="sum(runs + extras)"))
    )
    second_refresh = with_sql_columns(star.refresh(clean), in_second="true")
    matches, deliveries = star.read()
    aggregations = named(
        balls="count(*)", total_runs="sum(runs + extras)", wickets="sum(wickets)"
    )
    totals_after = deliveries.groupBy("match_id").agg(*aggregations)
    scores = matches.select(
        "match_id",
        *named(score_a="total_score_by_team_a", score_b="total_score_by_team_b"),
    )
    return (
        union_by_name(
            [first_refresh, second_refresh, totals_before, totals_after, scores]
        )
        .groupBy("match_id")
        .agg(
            *named(
                outcome="IF(max(in_second), IF(max(in_first), 'restated', 'inserted'), 'kept')",
                **{
                    name: f"coalesce(max({name}), 0)"
                    for name in (*totals_before.columns[1:], *totals_after.columns[1:])
                },
                score_a="max(score_a)",
                score_b="max(score_b)",
            )
        )
    )
