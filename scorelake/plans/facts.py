"""Build the match and delivery fact tables.

Neither table deduplicates its input: every copy of a match and every delivery row of a ball is counted. Matches with no
winner or city are excluded, and players are joined on name alone. Existing reports depend on these figures. The
``corrected`` module builds facts that count each ball once, and the ``quality`` package reports the differences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorelake.functions.expressions import with_sql_columns, named, named_struct_sql
from scorelake.operators.joins import join_dimension, apply_lookups, restrict_to
from scorelake.plans.copies import rename_to_match_id
from scorelake.schemas import (
    MEASURE_DIGITS,
    NO_EVENT,
    SIDES,
    UNKNOWN_KEY,
    TableSpec,
    optional,
    required,
)
from scorelake.sources.scratch import save
from scorelake.sources.tables import Table
from scorelake.sources.warehouse import Warehouse

# The match fact uses the same over limit and balls per over for every match format.
DEFAULT_OVERS = 50
BALLS_PER_OVER = 6

# Columns that define the grain of the match fact.
MATCH_VALUES = (
    *("match_id", "event_date", "team_a", "team_b", "match_type", "venue", "city"),
    *("toss_winner", "toss_decision", "match_result", "winner"),
)
# Match fact foreign key -> (dimension table, {match column: dimension column}).
MATCH_KEYS = {
    "date_id": ("date_dim", {"event_date": "full_dt"}),
    "match_type_id": ("match_type_dim", {"match_type": "match_type"}),
    "venue_id": ("venue_dim", {"venue": "venue_name", "city": "city"}),
    "team_a_id": ("team_dim", {"team_a": "team_name"}),
    "team_b_id": ("team_dim", {"team_b": "team_name"}),
    "toss_winner_team_id": ("team_dim", {"toss_winner": "team_name"}),
    "winner_team_id": ("team_dim", {"winner": "team_name"}),
}
PLAYER_ROLES = ("bowler", "batter", "non_striker")
_DELIVERY_EVENTS = ("extra_type", "player_out", "player_out_kind")

BATTING_TOTALS = TableSpec(
    "batting_totals",
    required(
        match_type_number="bigint",
        team_name="string",
        last_over="bigint",
        lines="bigint",
        wickets="bigint",
    )
    + optional(runs="bigint", extras="bigint", extra_runs="bigint"),
)


def with_sides(headers: DataFrame) -> DataFrame:
    """Rename the match key and team columns. ``team_a`` is listed first but did not necessarily bat first."""
    return rename_to_match_id(headers).withColumnsRenamed(
        {"first_team": "team_a", "second_team": "team_b"}
    )


def _match_dimensions(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {
        name: getattr(warehouse, name).lookup()
        for name in {name for name, _ in MATCH_KEYS.values()}
    }


def with_match_keys(
    matches: DataFrame, warehouse: Warehouse, how: str = "inner"
) -> DataFrame:
    """Add the date, match type, venue and four team keys. An inner join drops matches that fail any lookup."""
    dimensions = _match_dimensions(warehouse)
    for foreign_key, (dim_name, natural_keys) in MATCH_KEYS.items():
        dim_key = getattr(warehouse, dim_name).layout.key
        matches = join_dimension(
            matches,
            dimensions[dim_name],
            on=natural_keys,
            take={foreign_key: dim_key},
            how=how,
        )
    return matches


def with_match_values(facts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Join match facts to their dimensions to add the natural key columns for each foreign key."""
    dimensions = _match_dimensions(warehouse)
    for foreign_key, (dim_name, natural_keys) in MATCH_KEYS.items():
        dim_key = getattr(warehouse, dim_name).layout.key
        facts = join_dimension(
            facts, dimensions[dim_name], on={foreign_key: dim_key}, take=natural_keys
        )
    return facts


def _side_measures(side: str) -> dict[str, str]:
    """Return SQL for one side's measures, equivalent to joining every header copy to every delivery row of the match.

    Other teams' rows contribute 0 to this side, so an all-null sum stays null only if no other team batted.
    """
    totals_col = f"{side}_totals"
    fallback = f"IF({totals_col} IS NULL OR batting_teams > 1, 0L, NULL)"

    def scale_by_copies(field: str) -> str:
        return f"coalesce({totals_col}.{field} * copies, {fallback})"

    measures = {
        "overs_played": f"greatest({totals_col}.last_over, {fallback})",
        "bowls_played": scale_by_copies("lines"),
        "extra_bowls_played": scale_by_copies("extras"),
        "extra_runs_scored": scale_by_copies("extra_runs"),
        "fours": "0",
        "sixes": "0",
        "total_score": f"{scale_by_copies('runs')} + {scale_by_copies('extra_runs')}",
        "wicket_lost": scale_by_copies("wickets"),
    }
    return {f"{name}_by_{side}": sql for name, sql in measures.items()}


def batting_totals(deliveries: DataFrame) -> DataFrame:
    """Aggregate deliveries by match and team, without deduplicating, into the totals the match fact needs."""
    sums = {name: f"sum({name})" for name in ("runs", "extras", "extra_runs")}
    agg_exprs = named(
        last_over="CAST(max(over_no) AS bigint)",
        lines="count(*)",
        wickets="count(player_out)",
        **sums,
    )
    return deliveries.groupBy("match_type_number", "team_name").agg(*agg_exprs)


def aggregate_match_measures(headers: DataFrame, totals: DataFrame) -> DataFrame:
    """Build match fact rows without dimension keys: one per distinct, complete header of a match with deliveries.

    ``totals`` is the output of ``batting_totals``, computed over all deliveries or as partial aggregates per batch.
    Headers are also counted before the join, so multiple copies of a match scale the measures without a row fan-out.
    """
    sums = {
        name: f"sum({name})"
        for name in ("lines", "wickets", "runs", "extras", "extra_runs")
    }
    agg_exprs = named(totals=named_struct_sql(last_over="max(last_over)", **sums))
    team_totals = save(
        rename_to_match_id(totals).groupBy("match_id", "team_name").agg(*agg_exprs)
    )
    complete_headers = (
        with_sides(headers)
        .groupBy(*MATCH_VALUES)
        .agg(*named(copies="count(*)"))
        .dropna()
    )
    matches = complete_headers.join(
        team_totals.totals("match_id", batting_teams="count(*)"), "match_id"
    )
    for side in SIDES:
        join_keys = {"match_id": "match_id", side: "team_name"}
        matches = join_dimension(
            matches,
            team_totals.lookup(),
            on=join_keys,
            take={f"{side}_totals": "totals"},
            how="left",
        )
        matches = with_sql_columns(matches, **_side_measures(side))
    constants = {
        "referee_id": UNKNOWN_KEY,
        "total_overs": DEFAULT_OVERS,
        "balls_per_over": BALLS_PER_OVER,
    }
    return with_sql_columns(
        matches, **{name: str(value) for name, value in constants.items()}
    )


def delivery_fact_rows(deliveries: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add team and player keys. Unmatched rows are dropped; a player name found in two teams duplicates the row."""
    teams = warehouse.team_dim.lookup()
    players = warehouse.player_dim.lookup()

    def with_keys(df: DataFrame) -> DataFrame:
        df = join_dimension(
            df, teams, on={"team_name": "team_name"}, take={"team_id": "team_id"}
        )
        for role in PLAYER_ROLES:
            df = join_dimension(
                df, players, on={role: "player_name"}, take={f"{role}_id": "player_id"}
            )
        return df

    filled = rename_to_match_id(deliveries).fillna(
        {"extra_runs": 0, **dict.fromkeys(_DELIVERY_EVENTS, NO_EVENT)}
    )
    return apply_lookups(
        filled,
        ["team_name", *PLAYER_ROLES],
        with_keys,
        can_broadcast_players(warehouse),
    )


def can_broadcast_players(warehouse: Warehouse) -> bool:
    """Return whether the team and player dimensions are both small enough to broadcast."""
    return warehouse.team_dim.is_small() and warehouse.player_dim.is_small()


def filter_new_matches(fact_table: Table, df: DataFrame) -> DataFrame:
    """Return rows for matches not yet in the fact table, using an anti join on distinct match numbers."""
    if not fact_table.loads():
        return df
    existing_keys = (
        fact_table.read().selectExpr("match_id AS match_type_number").distinct()
    )
    new_keys = (
        df.select("match_type_number")
        .distinct()
        .join(existing_keys, "match_type_number", "left_anti")
    )
    return restrict_to(df, save(new_keys))


def append_match_facts(
    warehouse: Warehouse, headers: DataFrame, totals: DataFrame
) -> DataFrame:
    """Append facts for new matches and return the inserted rows. Existing matches are never updated."""
    matches = aggregate_match_measures(
        headers, filter_new_matches(warehouse.match_fact, totals)
    )
    return warehouse.match_fact.append(with_match_keys(matches, warehouse))


def append_delivery_facts(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Atomically append delivery facts for new matches and return the inserted rows."""
    new_deliveries = filter_new_matches(warehouse.delivery_fact, deliveries)
    return warehouse.delivery_fact.append(delivery_fact_rows(new_deliveries, warehouse))


def denormalise_match_facts(facts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return match facts with natural keys in place of their surrogate keys."""
    measures = ("referee_id", "total_overs", "balls_per_over", *MEASURE_DIGITS)
    return with_match_values(facts, warehouse).select(*MATCH_VALUES, *measures)


def denormalise_delivery_facts(facts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return delivery facts with names in place of surrogate keys, plus each player's team from the dimension."""
    teams = warehouse.team_dim.lookup()
    players = warehouse.player_dim.lookup()

    def with_names(df: DataFrame) -> DataFrame:
        df = join_dimension(
            df, teams, on={"team_id": "team_id"}, take={"team_name": "team_name"}
        )
        for role in PLAYER_ROLES:
            player_key = f"{role}_id"
            team_key = f"{role}_team_id"
            df = join_dimension(
                df,
                players,
                on={player_key: "player_id"},
                take={role: "player_name", team_key: "team_id"},
            )
            df = join_dimension(
                df, teams, on={team_key: "team_id"}, take={f"{role}_team": "team_name"}
            )
        return df

    foreign_keys = ["team_id", *[f"{role}_id" for role in PLAYER_ROLES]]
    enriched = apply_lookups(
        facts, foreign_keys, with_names, can_broadcast_players(warehouse)
    )
    player_columns = [
        column for role in PLAYER_ROLES for column in (role, f"{role}_team")
    ]
    return enriched.select(
        "match_id",
        "team_name",
        *player_columns,
        "over_no",
        "runs",
        "extra_runs",
        *_DELIVERY_EVENTS,
    )
