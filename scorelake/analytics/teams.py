"""Team, competition and venue statistics, computed from the latest version of each match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scorelake.analytics.innings import run_rate_sql
from scorelake.functions.expressions import with_sql_columns, named
from scorelake.operators.ordered import build_ordered_groups
from scorelake.plans.balls import latest_balls, totals_by_team
from scorelake.plans.copies import (
    latest_valid_matches,
    explode_team_sides,
    latest_headers,
)
from scorelake.plans.dimensions import is_weekend
from scorelake.schemas import NOT_AVAILABLE
from scorelake.sources.scratch import save


def head_to_head(headers: DataFrame) -> DataFrame:
    """Aggregate results by team pair and format. ``team_a`` is the team whose name sorts first."""
    matchups = with_sql_columns(
        latest_valid_matches(
            headers, "match_type", "match_result", "event_date"
        ).fillna({"match_type": NOT_AVAILABLE}),
        team_a="least(first_team, second_team)",
        team_b="greatest(first_team, second_team)",
        is_won="(winner IN (first_team, second_team)) IS TRUE",
    )
    return matchups.groupBy("team_a", "team_b", "match_type").agg(
        *named(
            matches="count(*)",
            wins_a="count_if(winner = team_a)",
            wins_b="count_if(winner = team_b)",
            ties="count_if(NOT is_won AND match_result = 'Tie')",
            undecided="count_if(NOT is_won AND match_result IS DISTINCT FROM 'Tie')",
            first_date="min(event_date)",
            last_date="max(event_date)",
        )
    )


def _with_standings_rank(team_stats: DataFrame, event_keys: Sequence[str]) -> DataFrame:
    """Rank teams by points, then wins. The window sorts only each event's distinct scores, regardless of team count."""
    stats_df = save(team_stats).rows
    score_keys = [*event_keys, "points", "won"]
    running_count_sql = f"sum(count) OVER (PARTITION BY {', '.join(event_keys)} ORDER BY points DESC, won DESC)"
    standings = (
        stats_df.groupBy(*score_keys)
        .count()
        .select(
            *score_keys,
            *named(standing=f"CAST({running_count_sql} - count + 1 AS int)"),
        )
    )
    return stats_df.join(save(standings).lookup(), score_keys)


def event_standings(headers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Build the points table per competition, season and gender: two points for a win, one if there is no winner."""
    event_keys = ("event_name", "season", "gender")
    matches = (
        latest_valid_matches(headers, *event_keys)
        .dropna(subset="event_name")
        .fillna(NOT_AVAILABLE, ["season", "gender"])
    )
    batting_totals = totals_by_team(
        latest_balls(deliveries), runs="sum(score)", legal_balls="count_if(is_legal)"
    )
    rate_exprs = {
        rate_col: run_rate_sql(
            f"sum(by_team[{team_col}].runs)", f"sum(by_team[{team_col}].legal_balls)"
        )
        for rate_col, team_col in (
            ("run_rate_for", "team_name"),
            ("run_rate_against", "opponent"),
        )
    }
    team_stats = (
        explode_team_sides(matches.join(batting_totals, "match_id", "left"))
        .groupBy(*event_keys, "team_name")
        .agg(
            *named(
                played="count(*)",
                won="count_if(winner = team_name)",
                lost="count_if(winner = opponent)",
                **rate_exprs,
            )
        )
    )
    standings = _with_standings_rank(
        with_sql_columns(
            team_stats, shared="played - won - lost", points="played + won - lost"
        ),
        event_keys,
    )
    return standings.select(
        *event_keys,
        "team_name",
        "played",
        "won",
        "lost",
        "shared",
        "points",
        "standing",
        *rate_exprs,
    )


def win_streaks(headers: DataFrame) -> DataFrame:
    """Compute the longest and current win streak per team and gender, excluding matches without a date."""
    team_keys = ["team_name", "gender"]
    dated_matches = (
        latest_valid_matches(headers, "gender", "event_date")
        .dropna(subset="event_date")
        .fillna({"gender": NOT_AVAILABLE})
    )
    results = explode_team_sides(dated_matches).select(
        *team_keys, "event_date", "match_id", *named(is_win="winner <=> team_name")
    )
    # Gaps and islands: wins with the same running count of non-wins belong to one streak.
    with_streak_ids = (
        build_ordered_groups(results, team_keys, ["event_date", "match_id"])
        .with_running_sums(breaks="IF(is_win, 0, 1)")
        .rows
    )
    win_date_sql = "IF(is_win, event_date, NULL)"
    streaks = with_streak_ids.groupBy(*team_keys, "breaks").agg(
        *named(
            matches="count(*)",
            wins="count_if(is_win)",
            first_win=f"min({win_date_sql})",
            last_win=f"max({win_date_sql})",
        )
    )
    earliest_longest_sql = "min(struct(-wins AS rank, breaks, first_win, last_win))"
    return streaks.groupBy(*team_keys).agg(
        *named(
            matches="sum(matches)",
            longest_streak="max(wins)",
            streak_start=f"{earliest_longest_sql}.first_win",
            streak_end=f"{earliest_longest_sql}.last_win",
            current_streak="max_by(wins, breaks)",
        )
    )


def venue_toss_profile(headers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Aggregate toss decisions, the toss winner's win rate and first-innings scores by venue and format."""
    group_keys = ("venue", "city", "match_type")
    matches = latest_headers(
        headers, *group_keys, "toss_winner", "toss_decision", "winner"
    ).dropna(subset="venue")
    first_innings_scores = (
        latest_balls(deliveries)
        .filter("innings_no = 1")
        .groupBy("match_id")
        .agg(*named(opening="sum(score)"))
    )
    is_decided = f"toss_winner IS NOT NULL AND winner != '{NOT_AVAILABLE}'"
    return (
        matches.fillna(NOT_AVAILABLE, list(group_keys))
        .join(first_innings_scores, "match_id", "left")
        .groupBy(*group_keys)
        .agg(
            *named(
                matches="count(*)",
                chose_bat="count_if(toss_decision = 'Bat')",
                chose_field="count_if(toss_decision = 'Field')",
                decided=f"count_if({is_decided})",
                toss_win_share=f"try_divide(count_if({is_decided} AND toss_winner = winner), count_if({is_decided}))",
                mean_first_score="avg(opening)",
                top_first_score="max(opening)",
            )
        )
    )


def scoring_rollup(headers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Roll up scoring by format, year and quarter. ``depth`` is the number of columns a row is grouped by."""
    match_aggregates = {
        "balls": "count(*)",
        "total_runs": "sum(score)",
        "wickets": "sum(wickets)",
    }
    match_totals = (
        latest_balls(deliveries).groupBy("match_id").agg(*named(**match_aggregates))
    )
    matches = with_sql_columns(
        latest_headers(headers, "match_type", "event_date")
        .join(match_totals, "match_id", "left")
        .fillna(0, list(match_aggregates)),
        event_year="year(event_date)",
        event_quarter="quarter(event_date)",
    )
    rollup_keys = ("match_type", "event_year", "event_quarter")
    rollup_aggregates = {
        "matches": "count(*)",
        "weekend_matches": f"count_if({is_weekend('event_date')})",
        **{name: f"sum({name})" for name in match_aggregates},
        "runs_per_ball": "try_divide(sum(total_runs), sum(balls))",
    }
    rollup_df = matches.rollup(*rollup_keys).agg(
        *named(
            depth=f"{len(rollup_keys)} - bit_count(grouping_id())", **rollup_aggregates
        )
    )
    return rollup_df.select("depth", *rollup_keys, *rollup_aggregates)
