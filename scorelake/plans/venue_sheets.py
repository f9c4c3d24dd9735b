"""Populate the venue dimension's descriptive attributes from the text sheets that venues submit."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorelake.functions.expressions import (
    with_sql_columns,
    named,
    coalesce_na,
    named_struct_sql,
)
from scorelake.functions.text import (
    parse_coordinate,
    parse_digits,
    parse_flag,
    parse_iso_date,
    nullify_null_tokens,
)
from scorelake.operators.ordered import build_ordered_groups
from scorelake.operators.parallel import run_concurrently
from scorelake.plans.dimensions import get_max_key
from scorelake.schemas import VENUE_ATTRIBUTES, VENUE_DIM, TableSpec, optional, required
from scorelake.sources.tables import Table

SHEET_REJECTS = TableSpec(
    "venue_sheet_rejects",
    required(
        sheet_id="bigint",
        sent_ts="timestamp_ntz",
        column_name="string",
        reason="string",
    )
    + optional(value="string"),
)

_VENUE_KEY = list(VENUE_DIM.natural_key)
_ATTRIBUTES = [column.name for column in VENUE_ATTRIBUTES]
# Parsing expressions for the non-string attributes.
_CONVERSIONS = {
    "capacity": parse_digits("capacity", most=9),
    "flood_light": parse_flag("flood_light"),
    "established_dt": parse_iso_date("established_dt"),
    "latitude": parse_coordinate("latitude", limit=90),
    "longitude": parse_coordinate("longitude", limit=180),
}
# Aggregate expressions that select each attribute's latest valid value from the typed sheets.
LATEST_ATTRIBUTES = {
    name: f"max_by({name}, IF({name} IS NULL, NULL, struct(sent_ts, sheet_id)))"
    for name in _ATTRIBUTES
}


def _replace_null_tokens(sheets: DataFrame) -> DataFrame:
    return with_sql_columns(
        sheets,
        **{name: nullify_null_tokens(name) for name in (*_VENUE_KEY, *_ATTRIBUTES)},
    )


def cast_sheets(sheets: DataFrame) -> DataFrame:
    """Cast sheets with a venue name to the dimension's types. Invalid values become null; a missing city becomes NA."""
    return with_sql_columns(
        _replace_null_tokens(sheets).dropna(subset="venue_name"),
        city=coalesce_na("city"),
        **_CONVERSIONS,
    )


def find_sheet_errors(sheets: DataFrame) -> DataFrame:
    """Return one row for each sheet without a venue name and each value that fails to parse."""
    checks = [
        "'venue_name', venue_name, IF(venue_name IS NULL, 'missing_venue_name', NULL)"
    ] + [
        f"'{name}', {name}, IF({name} IS NOT NULL AND {parse_expr} IS NULL, 'invalid_value', NULL)"
        for name, parse_expr in _CONVERSIONS.items()
    ]
    unpivot_expr = (
        f"stack({len(checks)}, {', '.join(checks)}) AS (column_name, value, reason)"
    )
    return (
        _replace_null_tokens(sheets)
        .selectExpr("sheet_id", "sent_ts", unpivot_expr)
        .dropna(subset="reason")
        .distinct()
    )


def _merged(sheets: DataFrame, existing: DataFrame) -> DataFrame:
    incoming = (
        cast_sheets(sheets)
        .groupBy(*_VENUE_KEY)
        .agg(*named(sent=named_struct_sql(**LATEST_ATTRIBUTES)))
    )
    merged = with_sql_columns(
        existing.join(incoming, _VENUE_KEY, "full"),
        outcome="CASE WHEN venue_id IS NULL THEN 'inserted' WHEN sent IS NULL THEN 'kept' ELSE 'updated' END",
        **{name: f"coalesce(sent.{name}, {name})" for name in _ATTRIBUTES},
    )
    numbered = (
        build_ordered_groups(merged.drop("sent"), ["outcome"], _VENUE_KEY)
        .with_position("place")
        .rows
    )
    keyed = with_sql_columns(
        numbered,
        venue_id=f"coalesce(venue_id, {get_max_key(existing.select('venue_id'))} + place)",
    )
    return keyed.select("venue_id", *_VENUE_KEY, "outcome", *_ATTRIBUTES)


def merge_venue_sheets(
    sheets: DataFrame, venue_dim: Table, rejects: Table
) -> DataFrame:
    """Upsert the sheets received so far into the dimension, and overwrite ``rejects`` with their validation errors.

    Sheets can be incomplete or conflict, so each column independently takes its latest valid value. Returns every venue
    with an ``outcome`` of inserted, updated or kept. Existing surrogate keys are preserved and the merge is idempotent.
    """

    def upsert() -> DataFrame:
        merged = _merged(sheets, venue_dim.read())
        venue_dim.replace(merged)
        return merged

    return run_concurrently(
        venue_dim.spark, upsert, lambda: rejects.replace(find_sheet_errors(sheets))
    )[0]
