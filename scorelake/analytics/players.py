"""Player statistics across matches, using the latest copy of each match. Players are identified by exact name."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorelake.analytics.innings import (
    BOWLING_AGGREGATES,
    aggregate_batting_innings,
    run_rate_sql,
)
from scorelake.functions.expressions import with_sql_columns, named, coalesce_na
from scorelake.functions.json_values import as_string, parse_json_strict
from scorelake.operators.ordered import build_ordered_groups
from scorelake.operators.stacking import union_by_name
from scorelake.plans.balls import BALL_KEY, INNINGS_KEY, latest_balls
from scorelake.plans.copies import latest_copy_rows, latest_headers, with_format
from scorelake.schemas import TableSpec, optional, required

PLAYER_TEAM_HISTORY = TableSpec(
    "player_team_history",
    required(player_name="string", spell_no="int", team_name="string", matches="bigint")
    + required(valid_from="date", last_played="date")
    + optional(valid_to="date"),
)

_FORM_MATCHES = 5
_FORM_DAYS = 365


def career_batting(deliveries: DataFrame, headers: DataFrame) -> DataFrame:
    """Return career batting statistics per team, player and format."""
    innings = with_format(
        aggregate_batting_innings(latest_copy_rows(deliveries), "team_name"), headers
    )
    return innings.groupBy("team_name", "player_name", "match_type").agg(
        *named(
            innings="count(*)",
            outs="count(dismissal)",
            runs="sum(runs)",
            balls_faced="sum(balls_faced)",
            highest="max(runs)",
            fifties="count_if(runs BETWEEN 50 AND 99)",
            hundreds="count_if(runs >= 100)",
            average="try_divide(sum(runs), count(dismissal))",
            strike_rate="try_divide(100 * sum(runs), sum(balls_faced))",
        )
    )


def career_bowling(deliveries: DataFrame, headers: DataFrame) -> DataFrame:
    """Return career statistics per bowler and format. Best figures are chosen by most wickets, then fewest runs."""
    innings = (
        latest_balls(deliveries)
        .groupBy(*INNINGS_KEY, "bowler")
        .agg(*named(**BOWLING_AGGREGATES))
    )
    best_figures_expr = "min(struct(-wickets AS rank, runs_conceded))"
    return (
        with_format(innings, headers)
        .groupBy("bowler", "match_type")
        .agg(
            *named(
                innings="count(*)",
                **{name: f"sum({name})" for name in BOWLING_AGGREGATES},
                best_wickets="max(wickets)",
                best_runs=f"{best_figures_expr}.runs_conceded",
                average="try_divide(sum(runs_conceded), sum(wickets))",
                economy=run_rate_sql("sum(runs_conceded)", "sum(legal_balls)"),
            )
        )
    )


def fielding_credits(deliveries: DataFrame) -> DataFrame:
    """Count each fielder's catches, stumpings and run-outs. Caught and bowled (no fielder listed) credits the bowler."""
    dismissals = (
        latest_copy_rows(deliveries)
        .dropna(subset="player_out")
        .groupBy(*BALL_KEY, "player_out")
        .agg(
            *named(
                line="min(struct(line_no, player_out_kind AS kind, player_out_fielders AS fielders, bowler))"
            )
        )
        .select("match_id", "line.*")
    )
    names_expr = f"transform(elements, entry -> {as_string('entry.name')})"
    fielders_expr = f"IF(kind = 'caught and bowled', array(bowler), array_distinct(array_compact({names_expr})))"
    predicates = {
        "catches": "kind IN ('caught', 'caught and bowled')",
        "stumpings": "kind = 'stumped'",
        "run_outs": "kind = 'run out'",
    }
    parsed = parse_json_strict(
        dismissals.filter(" OR ".join(predicates.values())),
        "fielders",
        "struct<name: variant>",
    )
    credits = parsed.selectExpr("*", f"explode({fielders_expr}) AS fielder")
    count_exprs = {
        name: f"count_if({predicate})" for name, predicate in predicates.items()
    }
    return credits.groupBy("fielder").agg(
        *named(**count_exprs, matches="count(DISTINCT match_id)")
    )


def matchups(deliveries: DataFrame) -> DataFrame:
    """Return each batter's statistics against each bowler they have faced."""
    return (
        latest_balls(deliveries)
        .groupBy("batter", "bowler")
        .agg(
            *named(
                matches="count(DISTINCT match_id)",
                balls="count(*)",
                runs="sum(runs)",
                dots="count_if(runs = 0 AND extras = 0)",
                boundaries="count_if(runs IN (4, 6))",
                dismissals="count_if(array_contains(bowler_victims, batter))",
                runs_per_ball="sum(runs) / count(*)",
            )
        )
    )


def estimated_matchups(deliveries: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Estimate distinct matches, batters and batter-bowler pairs per batting team and overall, across all match copies.

    HyperLogLog sketches are built per team and merged for the overall row; 15 bits give an error of about 0.6%.
    """
    hll_keys = {
        "matches": "match_type_number",
        "batters": "xxhash64(batter)",
        "matchups": "xxhash64(batter, bowler)",
    }
    sketches = {
        name: f"hll_sketch_agg({expr}, {precision_bits})"
        for name, expr in hll_keys.items()
    }
    per_team = deliveries.groupBy("team_name").agg(
        *named(row_count="count(*)", **sketches)
    )
    scoped = per_team.selectExpr(
        "row_count",
        *hll_keys,
        "stack(2, 'team', team_name, 'all', '*') AS (scope, team_name)",
    )
    default_row = deliveries.sparkSession.sql(
        "SELECT 'all' AS scope, '*' AS team_name, 0L AS row_count"
    )
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg({name}, true))" for name in hll_keys
    }
    return (
        union_by_name([scoped, default_row])
        .groupBy("scope", "team_name")
        .agg(*named(row_count="sum(row_count)", **estimates))
    )


def _with_event_date(per_match: DataFrame, headers: DataFrame) -> DataFrame:
    return per_match.join(latest_headers(headers, "event_date").dropna(), "match_id")


def rolling_form(deliveries: DataFrame, headers: DataFrame) -> DataFrame:
    """Return each batter's five-match moving average, trailing-year runs and career runs after every dated match."""
    scores = _with_event_date(
        latest_balls(deliveries)
        .groupBy("match_id", "batter")
        .agg(*named(runs="sum(runs)")),
        headers,
    )
    career = (
        build_ordered_groups(scores, ["batter"], ["event_date", "match_id"])
        .with_running_sums(match_no="1", career_runs="runs")
        .with_previous(previous_date="event_date")
        .with_previous(_FORM_MATCHES, runs_before="career_runs")
    )
    # There is at most one row per batter and calendar day, which bounds the window size.
    year_window = f"PARTITION BY batter ORDER BY event_date RANGE BETWEEN {_FORM_DAYS - 1} PRECEDING AND CURRENT ROW"
    daily_runs = career.rows.groupBy("batter", "event_date").agg(
        *named(day_runs="sum(runs)")
    )
    rolling_runs = daily_runs.select(
        "batter", "event_date", *named(year_runs=f"sum(day_runs) OVER ({year_window})")
    )
    return career.rows.join(rolling_runs, ["batter", "event_date"]).select(
        *("batter", "match_id", "event_date", "runs", "career_runs"),
        *named(
            last_five_average=f"(career_runs - coalesce(runs_before, 0)) / least(match_no, {_FORM_MATCHES})",
            year_runs="year_runs",
            days_since_last="datediff(event_date, previous_date)",
        ),
    )


def run_leaders(deliveries: DataFrame, headers: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` run scorers per season, format and gender. Tied players share a rank and are all included.

    Spark applies the rank limit in each task before the shuffle, which avoids moving a whole season into one partition.
    """
    group_cols = ("season", "match_type", "gender")
    scores = (
        latest_balls(deliveries)
        .groupBy("match_id", "team_name", "batter")
        .agg(*named(runs="sum(runs)"))
    )
    totals = (
        scores.join(latest_headers(headers, *group_cols), "match_id")
        .groupBy(
            *named(**{name: coalesce_na(name) for name in group_cols}),
            "team_name",
            "batter",
        )
        .agg(*named(runs="sum(runs)", matches="count(*)"))
    )
    ranked = with_sql_columns(
        totals,
        run_rank=f"rank() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY runs DESC)",
    )
    return ranked.filter(f"run_rank <= {top:d}")


def team_history(roster: DataFrame, headers: DataFrame) -> DataFrame:
    """Build SCD Type 2 team spells per player name. Each is valid until the next begins; rejoining starts a new one."""
    lineups = (
        latest_copy_rows(roster)
        .select("match_id", "player_name", *named(team_name="country"))
        .distinct()
    )
    appearances = (
        build_ordered_groups(
            _with_event_date(lineups, headers),
            ["player_name"],
            ["event_date", "match_id", "team_name"],
        )
        .with_previous(previous_team="team_name")
        .with_running_sums(spell_no="IF(team_name = previous_team, 0, 1)")
    )
    spells = appearances.rows.groupBy(
        "player_name", *named(spell_no="CAST(spell_no AS int)"), "team_name"
    ).agg(
        *named(
            matches="count(*)",
            valid_from="min(event_date)",
            last_played="max(event_date)",
        )
    )
    end_dates = spells.select(
        "player_name", *named(spell_no="spell_no - 1", valid_to="valid_from")
    )
    return spells.join(end_dates, ["player_name", "spell_no"], "left")
