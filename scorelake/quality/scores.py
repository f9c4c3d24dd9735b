"""Consistency checks on the run totals, rosters and result of the latest version of each match."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorelake.functions.expressions import with_sql_columns, named
from scorelake.operators.parallel import run_concurrently
from scorelake.plans.balls import BALL_KEY, latest_balls, totals_by_team
from scorelake.plans.copies import latest_copy_rows, latest_headers
from scorelake.schemas import NOT_AVAILABLE


def find_arithmetic_errors(deliveries_df: DataFrame) -> DataFrame:
    """Return one row per ball and violated rule: missing runs, an incorrect total or extras, or a sequence gap."""
    expected_ball_no = "lag(ball_no, 1, 0) OVER (PARTITION BY match_id, innings_no ORDER BY ball_no) + 1L"
    balls_df = with_sql_columns(
        latest_balls(deliveries_df),
        next_in_line=expected_ball_no,
        own_sum="recorded_runs + recorded_extras",
    )
    # Rule name -> (violation condition, expected value, recorded value).
    rules = {
        "missing_runs": ("own_sum IS NULL OR recorded_total IS NULL", "NULL", "NULL"),
        "wrong_total": ("recorded_total != own_sum", "own_sum", "recorded_total"),
        "wrong_extras": (
            "recorded_extras != itemised_extras",
            "itemised_extras",
            "recorded_extras",
        ),
        "gap": ("ball_no != next_in_line", "next_in_line", "ball_no"),
    }
    stack_args = ", ".join(
        f"IF({is_violated}, '{problem}', NULL), CAST({expected} AS bigint), CAST({recorded} AS bigint)"
        for problem, (is_violated, expected, recorded) in rules.items()
    )
    invalid_df = balls_df.filter(
        " OR ".join(is_violated for is_violated, _, _ in rules.values())
    )
    violations_df = invalid_df.selectExpr(
        *BALL_KEY, f"stack({len(rules)}, {stack_args}) AS (problem, expected, recorded)"
    )
    return violations_df.dropna(subset="problem")


def find_roster_gaps(deliveries_df: DataFrame, roster_df: DataFrame) -> DataFrame:
    """Find batters missing from the batting team's roster and bowlers missing from an opponent's, with ball counts.

    ``team_name`` is the batting team in both cases. ``problem`` is no_sheet, wrong_team or not_listed.
    """
    latest_deliveries_df, latest_roster_df = run_concurrently(
        deliveries_df.sparkSession,
        lambda: latest_copy_rows(deliveries_df),
        lambda: latest_copy_rows(roster_df),
    )
    player_teams_df = latest_roster_df.groupBy("match_id", "player_name").agg(
        *named(teams="collect_set(country)")
    )
    teams_map_expr = "map_from_entries(collect_list(struct(player_name, teams)))"
    joined_df = latest_deliveries_df.join(
        player_teams_df.groupBy("match_id").agg(*named(teams_of=teams_map_expr)),
        "match_id",
        "left",
    )

    # Player column -> (duty, condition that the player is on the expected roster).
    roles = {
        "batter": ("batting", "array_contains(teams_of[batter], team_name)"),
        "non_striker": ("batting", "array_contains(teams_of[non_striker], team_name)"),
        "bowler": (
            "bowling",
            "array_size(array_remove(teams_of[bowler], team_name)) > 0",
        ),
    }
    stack_args = ", ".join(
        f"""{role}, '{duty}', CASE WHEN {is_listed} THEN NULL WHEN teams_of IS NULL THEN 'no_sheet'
            WHEN teams_of[{role}] IS NULL THEN 'not_listed' ELSE 'wrong_team' END"""
        for role, (duty, is_listed) in roles.items()
    )
    invalid_df = joined_df.filter(
        f"({' AND '.join(is_listed for _, is_listed in roles.values())}) IS NOT TRUE"
    )
    gaps_df = invalid_df.selectExpr(
        *BALL_KEY,
        "team_name",
        f"stack({len(roles)}, {stack_args}) AS (player_name, duty, problem)",
    )
    player_key = ("match_id", "team_name", "player_name", "duty")
    counts_df = (
        gaps_df.dropna()
        .groupBy(*player_key, "problem")
        .agg(*named(balls="count(DISTINCT innings_no, ball_no)"))
    )
    return counts_df.select(*player_key, "balls", "problem")


def find_result_mismatches(
    headers_df: DataFrame, deliveries_df: DataFrame
) -> DataFrame:
    """Find matches whose recorded winner or tie is inconsistent with their teams or scores, or cannot be validated.

    Limited-overs scores cover the first two innings. Later innings are a tie-break, checked only when a winner is
    recorded and the scores are level. ``teams_unknown`` flags matches without two distinct teams; ``score_unknown``
    flags those where a team has no balls under its name as spelled in the header. A rain rule or an awarded match
    can explain some of the other problems; the rest indicate missing balls.
    """
    result_cols = ("first_team", "second_team", "winner", "match_result")
    matches_df = latest_headers(headers_df, *result_cols, "match_type", "overs")
    subtotal_exprs = {
        "opening": "sum(IF(innings_no <= 2, score, NULL))",
        "further": "sum(IF(innings_no > 2, score, NULL))",
    }
    team_totals_df = totals_by_team(
        latest_balls(deliveries_df), whole="sum(score)", **subtotal_exprs
    )
    is_limited_overs = "coalesce(match_type != 'Test', overs IS NOT NULL)"
    totals_by_side = {side: f"by_team[{side}_team]" for side in ("first", "second")}
    scores_df = matches_df.join(team_totals_df, "match_id", "left").select(
        "match_id",
        *result_cols,
        *named(
            **{
                f"{side}_score": f"IF({is_limited_overs}, {totals}.opening, {totals}.whole)"
                for side, totals in totals_by_side.items()
            }
        ),
        *named(
            **{
                f"{side}_tie_break": f"IF({is_limited_overs}, {totals}.further, NULL)"
                for side, totals in totals_by_side.items()
            }
        ),
    )
    has_winner = f"winner != '{NOT_AVAILABLE}'"
    winner_sign = "IF(winner = first_team, 1, -1)"
    problem_expr = f"""CASE
        WHEN {has_winner} AND (winner IN (first_team, second_team)) IS NOT TRUE THEN 'winner_not_listed'
        WHEN (first_team != second_team) IS NOT TRUE THEN 'teams_unknown'
        WHEN first_score IS NULL OR second_score IS NULL THEN 'score_unknown'
        WHEN {has_winner} AND {winner_sign} * (first_score - second_score) < 0 THEN 'winner_scored_less'
        WHEN first_score != second_score THEN IF(match_result = 'Tie', 'tie_not_level', NULL)
        WHEN {has_winner} AND ({winner_sign} * (first_tie_break - second_tie_break) > 0) IS NOT TRUE
            THEN 'winner_only_level'
    END"""
    return with_sql_columns(
        scores_df.filter(f"{has_winner} OR match_result = 'Tie'"), problem=problem_expr
    ).dropna(subset="problem")
