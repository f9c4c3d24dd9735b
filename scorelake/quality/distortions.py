"""Report discrepancies in the uncorrected fact tables: dropped matches, join fan-out and inflated scores."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorelake.functions.expressions import with_sql_columns, concat_sorted_names, named
from scorelake.operators.joins import join_dimension
from scorelake.operators.parallel import run_concurrently
from scorelake.plans.balls import with_previous_line
from scorelake.plans.copies import rename_to_match_id, latest_copy_rows
from scorelake.plans.dimensions import team_members
from scorelake.schemas import DOCUMENT_VERSION_COLUMNS
from scorelake.sources.scratch import save


def find_dropped_matches(headers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the documents that can't be loaded into the match fact, with a flag for each missing input."""
    teams, delivery_counts = run_concurrently(
        headers.sparkSession,
        lambda: save(team_members(headers)).lookup(),
        lambda: save(
            rename_to_match_id(deliveries).groupBy("match_id").count()
        ).lookup(),
    )
    matches = (
        rename_to_match_id(headers).distinct().join(delivery_counts, "match_id", "left")
    )
    for role in ("toss_winner", "winner"):
        matches = join_dimension(
            matches,
            teams,
            on={role: "team_name"},
            take={f"{role}_team": "team_name"},
            how="left",
        )
    flags = {
        "no_date": "event_date IS NULL",
        "no_team": "first_team IS NULL OR second_team IS NULL",
        "no_format": "match_type IS NULL",
        "no_venue": "venue IS NULL",
        "no_city": "city IS NULL",
        "no_toss": "toss_decision IS NULL OR toss_winner_team IS NULL",
        "no_winner": "match_result IS NULL OR winner_team IS NULL",
        "no_deliveries": "count IS NULL",
    }
    flagged = matches.select(
        *DOCUMENT_VERSION_COLUMNS,
        "match_id",
        *named(**flags, delivery_count="coalesce(count, 0)"),
    )
    return flagged.filter(" OR ".join(flags))


def find_ambiguous_player_names(roster: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return player names listed under multiple teams, with the count of delivery rows that fan out in a name join."""
    roster_entries = (
        rename_to_match_id(roster)
        .select("player_name", "match_id", "country")
        .distinct()
    )
    ambiguous_names = (
        roster_entries.select("player_name", "country")
        .distinct()
        .groupBy("player_name")
        .agg(*named(team_count="count(*)", teams=concat_sorted_names("country")))
        .filter("team_count > 1")
    )
    match_counts = (
        roster_entries.groupBy("player_name", "match_id")
        .count()
        .groupBy("player_name")
        .agg(*named(matches="count(*)", shared_matches="count_if(count > 1)"))
    )
    distinct_players_expr = "stack(3, bowler, nullif(batter, bowler), IF(non_striker IN (bowler, batter), NULL, non_striker))"
    delivery_counts = (
        with_sql_columns(deliveries, player_name=distinct_players_expr)
        .groupBy("player_name")
        .agg(*named(delivery_count="count(*)"))
    )
    return (
        ambiguous_names.join(match_counts, "player_name")
        .join(delivery_counts, "player_name", "left")
        .fillna(0, ["delivery_count"])
    )


def measure_score_inflation(deliveries: DataFrame) -> DataFrame:
    """Compare each team's score over all stored rows, the latest version's rows and that version's distinct balls."""
    team_key = ["match_id", "team_name"]
    filled_deliveries = deliveries.fillna(0, ["runs", "extras", "extra_runs"])
    stored_scores = (
        rename_to_match_id(filled_deliveries)
        .groupBy(*team_key)
        .agg(*named(stored_score="sum(runs + extra_runs)"))
    )
    score_exprs = {
        "copy_score": "sum(IF(previous_line <=> line_no, 0, runs + extra_runs))",
        "ball_score": "sum(IF(previous_line IS NULL, runs + extras, 0))",
    }
    latest_scores = (
        with_previous_line(latest_copy_rows(filled_deliveries))
        .groupBy(*team_key)
        .agg(*named(**score_exprs))
    )
    return with_sql_columns(
        stored_scores.join(latest_scores, team_key, "left").fillna(
            0, list(score_exprs)
        ),
        excess_from_copies="stored_score - copy_score",
        excess_from_lines="copy_score - ball_score",
    )
