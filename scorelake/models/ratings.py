"""Opponent-adjusted team and player ratings, fitted by fixed-point iteration.

Both models first aggregate matches or balls to one row per pair of opponents. Each iteration joins those pairs to the
current ratings and aggregates them, so the sum for a team or player with many opponents is distributed across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorelake.functions.expressions import with_sql_columns, named
from scorelake.operators.joins import join_dimension
from scorelake.operators.stacking import union_by_name
from scorelake.plans.balls import latest_balls
from scorelake.plans.copies import latest_valid_matches, explode_team_sides, with_format
from scorelake.sources.scratch import save

# Smoothing prior: every player starts as if they had scored or conceded this many runs exactly at par.
PRIOR_RUNS = 30
# Team strengths are joined twice per iteration; checkpointing to a table at this interval resets Spark's size estimate.
_CHECKPOINT_INTERVAL = 7


def fit_team_strengths(headers: DataFrame, iterations: int = 20) -> DataFrame:
    """Fit Bradley-Terry strengths: a team of strength s beats one of strength t with probability s / (s + t).

    Uses the minorise-maximise (MM) update (Hunter, Annals of Statistics, 2004). Every team gets a prior of one win and
    one loss against an opponent of strength 1, which fixes the scale and keeps unbeaten and winless teams finite.
    """
    games = explode_team_sides(
        latest_valid_matches(headers).filter("winner IN (first_team, second_team)")
    )
    count_exprs = named(games="count(*)", wins="count_if(winner = team_name)")
    matchups = save(games.groupBy("team_name", "opponent").agg(*count_exprs)).rows
    update_exprs = named(
        games="sum(games)",
        wins="sum(wins)",
        strength="(sum(wins) + 1) / (2 / (max(own) + 1) + sum(games / (own + other)))",
    )

    rated_matchups = with_sql_columns(matchups, own="1D", other="1D")
    for iteration in range(1, iterations):
        strengths = save(
            rated_matchups.groupBy("team_name").agg(*update_exprs),
            as_table=iteration % _CHECKPOINT_INTERVAL == 0,
        ).lookup()
        rated_matchups = join_dimension(
            matchups, strengths, on={"team_name": "team_name"}, take={"own": "strength"}
        )
        rated_matchups = join_dimension(
            rated_matchups,
            strengths,
            on={"opponent": "team_name"},
            take={"other": "strength"},
        )
    return rated_matchups.groupBy("team_name").agg(*update_exprs)


def _aggregate_matchups(deliveries: DataFrame, headers: DataFrame) -> DataFrame:
    """Aggregate balls and runs per batter, bowler and format. ``par`` is the expected runs at the format's average."""
    per_match = latest_balls(deliveries).groupBy("match_id", "batter", "bowler")
    match_totals = with_format(
        per_match.agg(*named(balls="count(*)", runs="sum(greatest(runs, 0))")), headers
    )
    sum_exprs = {"balls": "sum(balls)", "runs": "sum(runs)"}
    by_format = save(
        match_totals.groupBy("batter", "bowler", "match_type").agg(*named(**sum_exprs))
    )
    with_rates = by_format.rows.join(
        by_format.totals("match_type", rate="sum(runs) / sum(balls)"), "match_type"
    )
    return save(
        with_rates.select("batter", "bowler", *sum_exprs, *named(par="balls * rate")),
        as_table=True,
    ).rows


def fit_player_factors(
    deliveries: DataFrame, headers: DataFrame, iterations: int = 10
) -> DataFrame:
    """Fit a multiplicative model: expected runs per ball = format par * batter factor * bowler factor.

    A factor above 1 means more runs than par: good for a batter, bad for a bowler. The two roles are refitted in turn.
    """
    matchups = _aggregate_matchups(deliveries, headers)
    update_exprs = named(
        balls="sum(balls)",
        runs="sum(runs)",
        factor=f"(sum(runs) + {PRIOR_RUNS}) / ({PRIOR_RUNS} + sum(par * opposing))",
    )

    factors_by_role = {}
    rated_matchups = with_sql_columns(matchups, opposing="1D")
    for role in ("batter", "bowler") * iterations:
        factors_by_role[role] = save(
            rated_matchups.groupBy(*named(player_name=role)).agg(*update_exprs)
        )
        rated_matchups = join_dimension(
            matchups,
            factors_by_role[role].lookup(),
            on={role: "player_name"},
            take={"opposing": "factor"},
        )
    return union_by_name(
        factors.rows.selectExpr(
            "player_name", f"'{role}' AS duty", "balls", "runs", "factor"
        )
        for role, factors in factors_by_role.items()
    )
