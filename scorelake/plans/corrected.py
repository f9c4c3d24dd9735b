"""Build corrected fact tables, with matches and balls deduplicated and players resolved by both team and name.

Rows with a missing dimension member, and matches without a winner, are retained with the unknown key (0).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorelake.functions.expressions import with_sql_columns, coalesce_na
from scorelake.functions.text import parse_digits
from scorelake.operators.joins import join_dimension, apply_lookups
from scorelake.operators.parallel import run_concurrently
from scorelake.operators.stacking import union_by_name
from scorelake.plans.balls import BALL_KEY, latest_balls, totals_by_team
from scorelake.plans.copies import latest_headers
from scorelake.plans.dimensions import (
    extend_dimension,
    load_dimensions,
    load_teams_and_players,
    team_members,
)
from scorelake.plans.facts import (
    BALLS_PER_OVER,
    MATCH_KEYS,
    MATCH_VALUES,
    PLAYER_ROLES,
    can_broadcast_players,
    with_match_keys,
    with_sides,
)
from scorelake.schemas import (
    CORRECTED_DELIVERY_FACT,
    CORRECTED_MATCH_FACT,
    MEASURE_DIGITS,
    NOT_AVAILABLE,
    SIDES,
    UNKNOWN_KEY,
)
from scorelake.sources.scratch import save
from scorelake.sources.tables import Table
from scorelake.sources.warehouse import CleanLayer, Warehouse

_SIDE_MEASURES = {
    "overs_played": "CAST(max(over_no) AS bigint)",
    "bowls_played": "count_if(is_legal)",
    "extra_bowls_played": "count_if(NOT is_legal)",
    "extra_runs_scored": "sum(extras)",
    "fours": "count_if(runs = 4)",
    "sixes": "count_if(runs = 6)",
    "total_score": "sum(score)",
    "wicket_lost": "sum(wickets)",
}
# The header's over limit, parsed as a number.
OVER_LIMIT = parse_digits("overs", most=3)
# The bowling team, derived from the ball's batting team and the header's two teams.
_BOWLING_TEAM = "CASE team_name WHEN first_team THEN second_team WHEN second_team THEN first_team END"
# Map team and player name columns to their foreign key columns in the delivery fact.
_TEAM_KEYS = {"team_name": "team_id", "bowling_team": "bowling_team_id"}
_PLAYER_KEYS = {role: f"{role}_id" for role in PLAYER_ROLES}
_READABLE_COLUMNS = (
    *BALL_KEY,
    "over_no",
    *_TEAM_KEYS,
    *_PLAYER_KEYS,
    "runs",
    "extras",
    "wickets",
    "is_legal",
)


def compute_match_measures(headers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return one row per match with its latest copy's attributes, actual over limit and eight measures per side."""
    matches = latest_headers(with_sides(headers), *MATCH_VALUES[1:], "overs")
    measure_exprs = {
        f"{name}_by_{side}": f"coalesce(by_team[{side}].{name}, 0)"
        for side in SIDES
        for name in _SIDE_MEASURES
    }
    joined_df = matches.join(
        totals_by_team(latest_balls(deliveries), **_SIDE_MEASURES), "match_id", "left"
    )
    return with_sql_columns(
        joined_df, city=coalesce_na("city"), total_overs=OVER_LIMIT, **measure_exprs
    ).drop("by_team", "overs")


class CorrectedStar:
    """The corrected match and delivery fact tables, stored in the warehouse's ``corrected`` directory.

    They use separate dimensions, which also include teams found only in rosters or deliveries. Adding those members
    to the main star schema would change which rows its fact tables retain.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.spark = warehouse.spark
        self._own = Warehouse(self.spark, f"{warehouse.root}/corrected")
        self.dimensions = self._own.dimensions
        self.match_fact = Table(
            self.spark, f"{self._own.root}/star", CORRECTED_MATCH_FACT
        )
        self.delivery_fact = Table(
            self.spark, f"{self._own.root}/star", CORRECTED_DELIVERY_FACT
        )

    def tables(self) -> dict[str, Table]:
        """Return the fact and dimension tables, keyed by names that don't collide with the main star schema's."""
        facts = {
            table.layout.name: table for table in (self.match_fact, self.delivery_fact)
        }
        return facts | {
            f"{table.layout.name}_corrected": table for table in self.dimensions
        }

    def match_rows(
        self, headers: DataFrame, deliveries: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Extend the dimensions and return the match fact rows, plus the same matches before surrogate key lookup."""
        match_measures, _ = run_concurrently(
            self.spark,
            lambda: save(compute_match_measures(headers, deliveries)).rows,
            lambda: load_dimensions(self._own, headers, put=extend_dimension),
        )
        keyed_df = with_match_keys(
            with_sql_columns(
                match_measures, winner=f"nullif(winner, '{NOT_AVAILABLE}')"
            ),
            self._own,
            how="left",
        )
        filled_df = keyed_df.fillna(UNKNOWN_KEY, list(MATCH_KEYS)).fillna(
            NOT_AVAILABLE, ["toss_decision", "match_result"]
        )
        return (
            with_sql_columns(
                filled_df,
                referee_id=str(UNKNOWN_KEY),
                balls_per_over=str(BALLS_PER_OVER),
            ),
            match_measures,
        )

    def load_match_fact(self, headers: DataFrame, deliveries: DataFrame) -> DataFrame:
        """Overwrite the match fact and return its rows with natural keys, including those stored as the unknown key."""
        fact_df, match_measures = self.match_rows(headers, deliveries)
        self.match_fact.replace(fact_df)
        attribute_columns = [
            name for name in MATCH_VALUES if not name.startswith("toss_")
        ]
        return match_measures.select(*attribute_columns, "total_overs", *MEASURE_DIGITS)

    def delivery_rows(self, clean: CleanLayer) -> DataFrame:
        """Extend the team and player dimensions, and return rows for the delivery fact."""
        roster_teams = clean.players.selectExpr("country AS team_name")
        teams = union_by_name(
            [
                team_members(clean.matches),
                roster_teams,
                clean.deliveries.select("team_name"),
            ]
        ).distinct()
        balls, _ = run_concurrently(
            self.spark,
            lambda: latest_balls(clean.deliveries),
            lambda: load_teams_and_players(
                self._own, teams, clean.players, extend_dimension
            ),
        )
        match_teams = latest_headers(clean.matches, "first_team", "second_team")
        enriched_df = with_sql_columns(
            balls.join(match_teams, "match_id", "left"), bowling_team=_BOWLING_TEAM
        ).select(*_READABLE_COLUMNS)
        if can_broadcast_players(self._own):
            return self._with_keys(enriched_df)
        # These rows are read twice, and materializing them is cheaper than recomputing them.
        return apply_lookups(
            save(enriched_df, as_table=True).rows,
            [*_TEAM_KEYS, *_PLAYER_KEYS],
            self._with_keys,
            False,
        )

    def load_delivery_fact(self, clean: CleanLayer) -> DataFrame:
        """Overwrite the delivery fact and return the stored rows with surrogate keys resolved to names."""
        fact_df = self.delivery_fact.replace(self.delivery_rows(clean))
        key_columns = [*(_TEAM_KEYS | _PLAYER_KEYS).values()]
        return apply_lookups(
            fact_df, key_columns, self._with_names, can_broadcast_players(self._own)
        ).select(*_READABLE_COLUMNS)

    def _with_keys(self, balls: DataFrame) -> DataFrame:
        teams = self._own.team_dim.lookup()
        players = self._own.player_dim.lookup()
        for name, key in _TEAM_KEYS.items():
            balls = join_dimension(
                balls, teams, on={name: "team_name"}, take={key: "team_id"}, how="left"
            )
        for role, key in _PLAYER_KEYS.items():
            team_key = "bowling_team_id" if role == "bowler" else "team_id"
            join_keys = {team_key: "team_id", role: "player_name"}
            balls = join_dimension(
                balls, players, on=join_keys, take={key: "player_id"}, how="left"
            )
        return balls.fillna(UNKNOWN_KEY, [*_TEAM_KEYS.values(), *_PLAYER_KEYS.values()])

    def _with_names(self, fact_df: DataFrame) -> DataFrame:
        teams = self._own.team_dim.lookup()
        players = self._own.player_dim.lookup()
        for name, key in _TEAM_KEYS.items():
            fact_df = join_dimension(
                fact_df,
                teams,
                on={key: "team_id"},
                take={name: "team_name"},
                how="left",
            )
        for role, key in _PLAYER_KEYS.items():
            fact_df = join_dimension(
                fact_df,
                players,
                on={key: "player_id"},
                take={role: "player_name"},
                how="left",
            )
        return fact_df
