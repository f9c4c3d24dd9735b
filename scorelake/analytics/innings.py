"""Innings-level scorecards and summaries, computed from the latest copy of each match.

Window partitions cover one innings of one source document, so their size is bounded, and they reuse the single shuffle
that co-located that document's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorelake.functions.expressions import with_sql_columns, named
from scorelake.plans.balls import (
    INNINGS_KEY,
    SCORECARD_EXTRAS,
    collapse_to_balls,
    latest_balls,
)
from scorelake.plans.copies import latest_copy_rows, with_format
from scorelake.plans.facts import BALLS_PER_OVER

_BALL_WINDOW = "PARTITION BY match_id, innings_no ORDER BY ball_no"
_OVER_WINDOW = "PARTITION BY match_id, innings_no ORDER BY over_no"

# Aggregate expressions for the batter on strike and for the bowler. Byes and leg byes are not charged to the bowler.
BATTING_AGGREGATES = {
    "runs": "sum(runs)",
    "balls_faced": "count_if(NOT is_wide)",
    "fours": "count_if(runs = 4)",
    "sixes": "count_if(runs = 6)",
}
BOWLING_AGGREGATES = {
    "legal_balls": "count_if(is_legal)",
    "runs_conceded": "sum(runs + wides + noballs)",
    "wickets": "sum(array_size(bowler_victims))",
}

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def run_rate_sql(runs_expr: str, legal_balls_expr: str) -> str:
    """Return a SQL expression for runs per six legal balls, which is null when there are no legal balls."""
    return f"try_divide({BALLS_PER_OVER} * {runs_expr}, {legal_balls_expr})"


def innings_summary(deliveries: DataFrame) -> DataFrame:
    """Return the score, wickets, legal balls, run rate and extras by type for each innings."""
    return (
        latest_balls(deliveries)
        .groupBy(*INNINGS_KEY, "team_name")
        .agg(
            *named(
                total_runs="sum(score)",
                wickets="sum(wickets)",
                legal_balls="count_if(is_legal)",
                run_rate=run_rate_sql("sum(score)", "count_if(is_legal)"),
                **{extra_type: f"sum({extra_type})" for extra_type in SCORECARD_EXTRAS},
                other_extras=f"sum(itemised_extras - {' - '.join(SCORECARD_EXTRAS)})",
            )
        )
    )


def over_progression(deliveries: DataFrame) -> DataFrame:
    """Return each over's cumulative score, five-over rolling runs and, in a chase, the lead at the same over."""
    by_over = latest_balls(deliveries).groupBy(*INNINGS_KEY, "over_no")
    first_innings_cumsum = "sum(IF(innings_no = 1, over_runs, 0)) OVER (PARTITION BY match_id ORDER BY over_no)"
    return with_sql_columns(
        by_over.agg(*named(over_runs="sum(score)", over_wickets="sum(wickets)")),
        runs_so_far=f"sum(over_runs) OVER ({_OVER_WINDOW})",
        wickets_so_far=f"sum(over_wickets) OVER ({_OVER_WINDOW})",
        last_five_runs=f"sum(over_runs) OVER ({_OVER_WINDOW} RANGE BETWEEN 4 PRECEDING AND CURRENT ROW)",
        ahead_by=f"IF(innings_no = 2, sum(over_runs) OVER ({_OVER_WINDOW}) - {first_innings_cumsum}, NULL)",
    )


def aggregate_batting_innings(lines: DataFrame, *extra_keys: str) -> DataFrame:
    """Return batting figures, ``arrival`` order and ``dismissal`` per innings and player who came to the crease.

    Balls are pre-aggregated by batting pair, so only those few rows are exploded into the striker, the non-striker
    and any dismissed players.
    """
    by_pair = collapse_to_balls(lines).groupBy(
        *INNINGS_KEY, *extra_keys, "batter", "non_striker"
    )
    totals = by_pair.agg(
        *named(
            first_ball="min(ball_no)",
            outs="flatten(collect_list(dismissals))",
            **BATTING_AGGREGATES,
        )
    )
    roles_expr = "posexplode(array(batter, non_striker) || outs.player_out) AS (role, player_name)"
    per_player = (
        totals.selectExpr("*", roles_expr)
        .groupBy(*INNINGS_KEY, *extra_keys, "player_name")
        .agg(
            *named(
                arrival="min(IF(role < 2, 2L * first_ball + role, NULL))",
                **{
                    name: f"sum(IF(role = 0, {name}, 0))" for name in BATTING_AGGREGATES
                },
                dismissal="max(get(outs, role - 2))",
            )
        )
    )
    if extra_keys:
        innings_dismissal_expr = (
            "max(dismissal) OVER (PARTITION BY match_id, innings_no, player_name)"
        )
        per_player = with_sql_columns(per_player, dismissal=innings_dismissal_expr)
    return per_player.dropna(subset="arrival")


def batting_card(deliveries: DataFrame) -> DataFrame:
    """Return each batter's position, runs, balls, boundaries and dismissal, including batters who faced no balls."""
    return aggregate_batting_innings(latest_copy_rows(deliveries)).select(
        *INNINGS_KEY,
        "player_name",
        *named(
            batting_position="row_number() OVER (PARTITION BY match_id, innings_no ORDER BY arrival)"
        ),
        *BATTING_AGGREGATES,
        *named(is_out="dismissal IS NOT NULL", how_out="dismissal.player_out_kind"),
    )


def bowling_card(deliveries: DataFrame) -> DataFrame:
    """Return legal balls, maidens, runs conceded, wickets and economy per innings and bowler."""
    overs = (
        latest_balls(deliveries)
        .groupBy(*INNINGS_KEY, "bowler", "over_no")
        .agg(*named(**BOWLING_AGGREGATES))
    )
    return overs.groupBy(*INNINGS_KEY, "bowler").agg(
        *named(
            legal_balls="sum(legal_balls)",
            maidens=f"count_if(legal_balls >= {BALLS_PER_OVER} AND runs_conceded = 0)",
            runs_conceded="sum(runs_conceded)",
            wickets="sum(wickets)",
            economy=run_rate_sql("sum(runs_conceded)", "sum(legal_balls)"),
        )
    )


def partnerships(deliveries: DataFrame) -> DataFrame:
    """Group consecutive balls with the same two batters into partnerships. A pair reunited later starts a new one."""
    paired = with_sql_columns(
        latest_balls(deliveries),
        player_a="least(batter, non_striker)",
        player_b="greatest(batter, non_striker)",
    )
    same_pair = " AND ".join(
        f"{name} = lag({name}) OVER ({_BALL_WINDOW})"
        for name in ("player_a", "player_b")
    )
    window = f"{_BALL_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    numbered = with_sql_columns(
        with_sql_columns(paired, opens=f"IF({same_pair}, 0, 1)"),
        partnership_no=f"CAST(sum(opens) OVER ({window}) AS int)",
    )
    return numbered.groupBy(*INNINGS_KEY, "partnership_no", "player_a", "player_b").agg(
        *named(
            first_ball="min(ball_no)",
            balls="count(*)",
            total_runs="sum(score)",
            runs_a="sum(IF(batter = player_a, runs, 0))",
            runs_b="sum(IF(batter = player_b, runs, 0))",
            ended_by_wicket="max_by(wickets > 0, ball_no)",
        )
    )


def score_quantiles(deliveries: DataFrame, headers: DataFrame) -> DataFrame:
    """Estimate the p10, p50, p90 and p99 scores per format and innings number using a fixed-size sketch."""
    scores = with_format(
        latest_balls(deliveries).groupBy(*INNINGS_KEY).agg(*named(score="sum(score)")),
        headers,
    )
    percentiles = f"percentile_approx(score, array({', '.join(map(str, _QUANTILES.values()))}), {_QUANTILE_ACCURACY})"
    quantile_exprs = {
        name: f"{percentiles}[{index}]" for index, name in enumerate(_QUANTILES)
    }
    return scores.groupBy("match_type", "innings_no").agg(
        *named(innings="count(*)", **quantile_exprs)
    )
