"""Extract the members of the six dimensions and assign their surrogate keys."""

from __future__ import annotations

import datetime
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, explode, lit, nullif, split

from scorelake.functions.expressions import named, coalesce_na
from scorelake.operators.joins import join_dimension
from scorelake.operators.ordered import build_ordered_groups, with_surrogate_keys
from scorelake.operators.parallel import run_concurrently
from scorelake.plans.documents import OFFICIAL_ROLES, match_officials
from scorelake.sources.tables import Table, create_empty_df
from scorelake.sources.warehouse import Warehouse

# Dimension load strategy: load_dimension (full refresh) or extend_dimension (incremental).
Loader = Callable[[Table, DataFrame], DataFrame]


def load_dimension(dimension: Table, members: DataFrame) -> DataFrame:
    """Overwrite the dimension with ``members`` and return it. Surrogate keys start at 1, in natural key order."""
    layout = dimension.layout
    return dimension.replace(
        with_surrogate_keys(members, layout.key, layout.natural_key)
    )


def extend_dimension(
    dimension: Table, members: DataFrame, keys_in_use: DataFrame | None = None
) -> DataFrame:
    """Append new members to the dimension and return the inserted rows. Existing rows and keys never change.

    New keys are greater than both the existing keys and ``keys_in_use``, the keys that other tables still reference.
    """
    layout = dimension.layout
    existing_df = dimension.read()
    reserved_keys = (
        existing_df.select(layout.key)
        if keys_in_use is None
        else existing_df.select(layout.key).union(keys_in_use)
    )
    new_members = build_ordered_groups(
        members.join(existing_df, list(layout.natural_key), "left_anti"),
        (),
        layout.natural_key,
    )
    if not new_members.count:
        return create_empty_df(dimension.spark, layout)
    return dimension.append(
        new_members.with_position(layout.key, after=get_max_key(reserved_keys)).rows
    )


def get_max_key(keys: DataFrame) -> int:
    """Return the maximum of a single-column DataFrame, or 0 if it has no positive values."""
    max_row = keys.toDF("key").filter("key > 0").orderBy(desc("key")).first()
    return max_row.key if max_row else 0


def create_days_df(
    spark: SparkSession, days: Iterable[datetime.date | str]
) -> DataFrame:
    """Create a DataFrame with a ``day`` column from dates or yyyy-mm-dd strings."""
    date_array = split(nullif(lit(",".join(map(str, days))), lit("")), ",").cast(
        "array<date>"
    )
    return spark.range(1).select(explode(date_array).alias("day"))


def match_date_range(headers: DataFrame) -> DataFrame:
    """Return every date from the first match to the last, inclusive, so that all match dates are covered."""
    return headers.agg(
        *named(days="sequence(min(event_date), max(event_date))")
    ).selectExpr("explode(days) AS day")


def date_members(days: DataFrame) -> DataFrame:
    """Return the distinct dates of a single-column DataFrame with calendar attributes. Weeks start on Monday (day 1)."""
    distinct_dates = days.toDF("full_dt").dropna().distinct()
    return distinct_dates.select(
        "full_dt",
        *named(
            **{
                part: f"{part}(full_dt)"
                for part in (
                    "day",
                    "month",
                    "year",
                    "quarter",
                    "dayofmonth",
                    "dayofyear",
                )
            },
            dayofweek="weekday(full_dt) + 1",
            dayofweekname="dayname(full_dt)",
            isweekend=is_weekend("full_dt"),
        ),
    )


def is_weekend(date_expr: str) -> str:
    return f"weekday({date_expr}) >= 5"


def team_members(headers: DataFrame) -> DataFrame:
    """Return the distinct team names in the headers. Names are case- and whitespace-sensitive."""
    return (
        headers.selectExpr("stack(2, first_team, second_team) AS team_name")
        .dropna()
        .distinct()
    )


def player_members(roster: DataFrame, teams: DataFrame) -> DataFrame:
    """Return distinct players by team key and name, skipping unknown teams. A name in two teams counts as two players."""
    distinct_players = roster.select("country", "player_name").distinct()
    return join_dimension(
        distinct_players,
        teams,
        on={"country": "team_name"},
        take={"team_id": "team_id"},
    ).drop("country")


def venue_members(headers: DataFrame) -> DataFrame:
    """Return the distinct venue and city pairs, using NA for a missing city."""
    return (
        headers.select(*named(venue_name="venue", city=coalesce_na("city")))
        .dropna()
        .distinct()
    )


def match_type_members(headers: DataFrame) -> DataFrame:
    """Return the distinct match types in the headers."""
    return headers.select("match_type").dropna().distinct()


def referee_members(raw: DataFrame) -> DataFrame:
    """Return one row per distinct official and role."""
    return (
        match_officials(raw)
        .unpivot([], list(OFFICIAL_ROLES), "referee_type", "referee_name")
        .dropna()
        .distinct()
    )


def load_teams_and_players(
    warehouse: Warehouse,
    teams: DataFrame,
    roster: DataFrame,
    put: Loader = load_dimension,
) -> DataFrame:
    """Load teams before players, since a player's natural key includes the team key. Return the players written."""
    put(warehouse.team_dim, teams)
    return put(
        warehouse.player_dim, player_members(roster, warehouse.team_dim.lookup())
    )


def load_dimensions(
    warehouse: Warehouse,
    headers: DataFrame,
    roster: DataFrame | None = None,
    put: Loader = load_dimension,
) -> None:
    """Load the date, match type, venue and team dimensions, plus the player dimension if a roster is given."""

    def load_teams() -> None:
        if roster is None:
            put(warehouse.team_dim, team_members(headers))
        else:
            load_teams_and_players(warehouse, team_members(headers), roster, put)

    run_concurrently(
        warehouse.spark,
        load_teams,
        lambda: put(warehouse.date_dim, date_members(match_date_range(headers))),
        lambda: put(warehouse.match_type_dim, match_type_members(headers)),
        lambda: put(warehouse.venue_dim, venue_members(headers)),
    )


def extend_players(
    team_dim: Table, player_dim: Table, headers: DataFrame, roster: DataFrame
) -> DataFrame:
    """Append new teams, then new players, and return the inserted players with a ``team_is_new`` flag.

    A new team never reuses a key referenced by an existing player, even if that player's team row is missing.
    """
    new_teams = extend_dimension(
        team_dim, team_members(headers), keys_in_use=player_dim.read().select("team_id")
    )
    teams = team_dim.lookup()
    new_players = with_team_names(
        extend_dimension(player_dim, player_members(roster, teams)), teams
    )
    joined_df = join_dimension(
        new_players,
        new_teams,
        on={"team_id": "team_id"},
        take={"new_team": "team_name"},
        how="left",
    )
    return joined_df.select(
        *new_players.columns, *named(team_is_new="new_team IS NOT NULL")
    )


def with_team_names(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Add ``team_name`` to player dimension rows."""
    return players.join(teams, "team_id").select(
        "player_id", "team_id", "team_name", "player_name"
    )
