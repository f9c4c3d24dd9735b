"""Row counts and control totals per document, match and team, for reconciliation between layers or runs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorelake.functions.expressions import named
from scorelake.operators.stacking import counts_per_key
from scorelake.plans.copies import rename_to_match_id
from scorelake.schemas import NO_EVENT
from scorelake.sources.warehouse import Warehouse


def clean_rows_per_document(warehouse: Warehouse) -> DataFrame:
    """Return the roster row count, delivery row count and total batter runs for each loaded document."""
    document_key = ["stg_file_name", "stg_file_row_number"]
    clean = warehouse.clean_layer()
    roster_counts = clean.players.groupBy(*document_key).agg(
        *named(roster_count="count(*)")
    )
    delivery_totals = clean.deliveries.groupBy(*document_key).agg(
        *named(delivery_count="count(*)", batter_runs="sum(runs)")
    )
    return (
        clean.matches.select(*document_key, "match_type_number", "event_date")
        .join(roster_counts, document_key, "left")
        .join(delivery_totals, document_key, "left")
        .fillna(0, ["roster_count", "delivery_count", "batter_runs"])
    )


def facts_per_team(warehouse: Warehouse) -> DataFrame:
    """Aggregate the delivery fact by match and batting team. ``match_fact_rows`` is 0 if there is no match fact row."""
    aggregations = {
        "fact_rows": "count(*)",
        "runs": "coalesce(sum(runs), 0)",
        "extra_runs": "sum(extra_runs)",
        "wicket_rows": f"count_if(player_out != '{NO_EVENT}')",
    }
    team_totals = (
        warehouse.delivery_fact.read()
        .groupBy("match_id", "team_id")
        .agg(*named(**aggregations))
    )
    return (
        team_totals.join(
            warehouse.match_fact.read().groupBy("match_id").count(), "match_id", "left"
        )
        .join(warehouse.team_dim.lookup(), "team_id")
        .select(
            "match_id",
            "team_name",
            *aggregations,
            *named(match_fact_rows="coalesce(count, 0)"),
        )
    )


def rows_per_match(warehouse: Warehouse) -> DataFrame:
    """Return row counts in the three clean tables and both fact tables for each match in the clean layer."""
    count_columns = (
        "match_count",
        "roster_count",
        "delivery_count",
        "match_fact_rows",
        "delivery_fact_rows",
    )
    tables = [
        rename_to_match_id(table.read())
        for table in (*warehouse.clean_tables, *warehouse.facts)
    ]
    return counts_per_key("match_id", **dict(zip(count_columns, tables))).filter(
        "match_count > 0"
    )
