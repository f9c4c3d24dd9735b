"""Pre-load checks that validate source tables against the next layer's constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from scorelake.functions.expressions import with_sql_columns, named, quoted
from scorelake.operators.constraints import (
    foreign_key_report,
    null_report,
    primary_key_report,
    width_report,
)
from scorelake.operators.parallel import repartition_scan
from scorelake.operators.stacking import union_by_name, union_with_labels
from scorelake.plans.dimensions import team_members
from scorelake.plans.documents import (
    explode_deliveries,
    match_details,
    match_players,
    with_match_number,
)
from scorelake.plans.facts import PLAYER_ROLES
from scorelake.schemas import DELIVERY_FACT, SIDE_MEASURE_DIGITS
from scorelake.sources.scratch import save
from scorelake.sources.warehouse import CleanLayer

_MATCH_KEY = "match_type_number"
# Header columns that must be non-null for a match to be loaded into the star schema.
_STAR_REQUIRED_COLUMNS = (
    *("event_date", "first_team", "second_team", "match_type", "venue"),
    *("toss_winner", "toss_decision", "match_result"),
)


def count_missing_values(raw: DataFrame, headers: DataFrame) -> DataFrame:
    """Count nulls in each column required by the clean layer or the star schema.

    This only reports counts. Enforcement is in ``operators.constraints.require_non_null``, which runs on every table
    write.
    """
    checks = {
        "matches": (with_match_number(raw), [_MATCH_KEY]),
        "players": (match_players(raw), [_MATCH_KEY, "player_name"]),
        "deliveries": (
            explode_deliveries(repartition_scan(raw)),
            [_MATCH_KEY, "team_name", "over_no", *PLAYER_ROLES],
        ),
        "headers": (headers, _STAR_REQUIRED_COLUMNS),
    }
    return union_by_name(
        null_report(df, columns).selectExpr(
            f"{quoted(subject)} AS subject", "*", "null_rows = 0 AS passed"
        )
        for subject, (df, columns) in checks.items()
    )


def count_primary_key_violations(keys: Mapping[str, DataFrame]) -> DataFrame:
    """Count null and duplicate keys per table. ``keys`` maps each table name to a DataFrame of its key column."""
    report = primary_key_report(
        {(table, key_df.columns[0]): key_df for table, key_df in keys.items()}
    )
    return with_sql_columns(
        report.drop("column_name"), passed="null_keys = 0 AND repeated_keys = 0"
    )


def count_foreign_key_violations(
    clean: CleanLayer, calendar: DataFrame, teams: DataFrame, players: DataFrame
) -> DataFrame:
    """Count orphan rows that reference a match, team, player or date missing from the parent table."""
    match_keys = clean.matches.select(_MATCH_KEY)
    team_names = team_members(clean.matches)
    player_references = dict.fromkeys(PLAYER_ROLES, clean.players.select("player_name"))
    references = {
        "roster_rows": (clean.players, {_MATCH_KEY: match_keys, "country": team_names}),
        "delivery_rows": (
            clean.deliveries,
            {_MATCH_KEY: match_keys, "team_name": team_names, **player_references},
        ),
        "match_headers": (
            clean.matches,
            {"toss_winner": team_names, "winner": team_names, "event_date": calendar},
        ),
        "known_players": (players, {"team_id": teams.select("team_id")}),
    }
    foreign_keys = {
        (table, column): (child_df.select(column), parent_df)
        for table, (child_df, parents) in references.items()
        for column, parent_df in parents.items()
    }
    return foreign_key_report(foreign_keys).withColumnsRenamed(
        {"table_name": "child_table", "column_name": "child_column"}
    )


def count_width_violations(deliveries: DataFrame) -> DataFrame:
    """Count measures and strings that exceed the precision or length declared by the fact tables."""
    measures = {
        "overs_played": "max(over_no)",
        "bowls_played": "count(*)",
        "extra_bowls_played": "sum(extras)",
        "extra_runs_scored": "sum(extra_runs)",
        "total_score": "sum(runs + extra_runs)",
        "wicket_lost": "count(player_out)",
    }
    team_totals = (
        deliveries.fillna(0).groupBy(_MATCH_KEY, "team_name").agg(*named(**measures))
    )
    max_digits = {name: SIDE_MEASURE_DIGITS[name] for name in measures}
    return union_by_name(
        [
            width_report(team_totals, max_digits),
            width_report(deliveries, DELIVERY_FACT.widths),
        ]
    )


def compute_layer_stats(raw: DataFrame, clean: CleanLayer) -> DataFrame:
    """Return row, distinct match and source file counts and the match date range for each raw and clean table."""
    tables = {
        "raw_matches": match_details(raw).select(
            _MATCH_KEY, "stg_file_name", *named(own_date="event_date")
        ),
        "match_headers": clean.matches.select(_MATCH_KEY, "stg_file_name"),
        "roster_rows": clean.players.select(_MATCH_KEY, "stg_file_name"),
        "delivery_rows": clean.deliveries.select(_MATCH_KEY, "stg_file_name"),
    }
    counts_by_table = {
        (name,): df.groupBy(*df.columns).count() for name, df in tables.items()
    }
    header_dates = clean.matches.groupBy(_MATCH_KEY).agg(
        *named(earliest="min(event_date)", latest="max(event_date)")
    )
    counts_with_dates = union_with_labels(["table_name"], counts_by_table).join(
        save(header_dates).lookup(), _MATCH_KEY, "left"
    )
    return counts_with_dates.groupBy("table_name").agg(
        *named(
            row_count="coalesce(sum(count), 0)",
            match_count=f"count(DISTINCT {_MATCH_KEY})",
            file_count="count(DISTINCT stg_file_name)",
            first_date="min(IF(table_name = 'raw_matches', own_date, earliest))",
            last_date="max(IF(table_name = 'raw_matches', own_date, latest))",
        )
    )
