"""Validate ratings against brute force, approximations against exact values, and forecasts on held-out matches."""

from __future__ import annotations

import datetime
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel

from scorelake.analytics import expected_sql as reports_sql
from scorelake.analytics import queries as reports
from scorelake.models import expected_sql, forecasts, queries, styles
from scorelake.schemas import CLEAN_DELIVERIES, CLEAN_MATCHES
from scorelake.sources.tables import Table
from tests.support.comparison import assert_matches_sql, connect
from tests.support.rows import create_df, header, line, values


@pytest.fixture(scope="module")
def large(data_root) -> str:
    return str(data_root / "sf0.1")


def _query_duckdb(data_dir, sql) -> pd.DataFrame:
    return connect(data_dir).sql(sql).df()


def test_team_strengths_match_reference_implementation(spark, awkward_data):
    games = connect(awkward_data).sql(expected_sql.DECIDED_GAMES).fetchall()
    strengths = {team: 1.0 for game in games for team in game}
    for _ in range(20):
        strengths = {
            team: (1 + sum(winner == team for winner, _ in games))
            / (
                2 / (strength + 1)
                + sum(
                    1 / (strengths[a] + strengths[b])
                    for a, b in games
                    if team in (a, b)
                )
            )
            for team, strength in strengths.items()
        }
    actual = queries.team_strength_ratings(spark, str(awkward_data)).collect()
    assert {row.team_name: row.strength for row in actual} == pytest.approx(
        strengths, rel=1e-9
    )
    assert (sum(row.games for row in actual), sum(row.wins for row in actual)) == (
        2 * len(games),
        len(games),
    )


def test_player_factors_match_reference_implementation(spark, awkward_data):
    balls = _query_duckdb(awkward_data, expected_sql.BALLS_WITH_PAR).assign(
        opposing=1.0
    )
    expected = {}
    for role in ("batter", "bowler") * 10:
        grouped = balls.assign(expected=balls.par * balls.opposing).groupby(role)
        factors = (grouped.runs.sum() + 30) / (30 + grouped.expected.sum())
        balls["opposing"] = balls[role].map(factors)
        expected |= {
            (name, role): (
                grouped.size()[name],
                grouped.runs.sum()[name],
                factors[name],
            )
            for name in factors.index
        }
    actual = queries.adjusted_player_ratings(spark, str(awkward_data)).collect()
    assert len(actual) == len(expected)
    for name, role, *metrics in actual:
        assert metrics == pytest.approx(expected[name, role], rel=1e-9)


def test_similar_batter_distances_match_brute_force(spark, large):
    batters = (
        _query_duckdb(large, expected_sql.BATTING_STYLES)
        .set_index("batter")
        .sort_index()
    )
    shares = batters[list(styles.SHARE_CONDITIONS)].to_numpy()
    expected_distances = np.sort(
        np.linalg.norm(shares[:, None] - shares[None], axis=2)
    )[:, 1:6]
    actual = (
        queries.similar_batters(spark, large)
        .toPandas()
        .sort_values(["batter", "peer_rank"])
    )
    assert (actual.batter != actual.peer).all()
    assert actual.distance.to_numpy() == pytest.approx(
        expected_distances.ravel(), abs=1e-12
    )


def test_four_style_clusters_explain_two_thirds_of_variance(spark, large, tmp_path):
    clustered_df = queries.batter_style_clusters(spark, large, str(tmp_path))
    assert_matches_sql(
        clustered_df.drop("style_group"), expected_sql.BATTING_STYLES, large
    )
    actual = clustered_df.toPandas()
    shares = actual[list(styles.SHARE_CONDITIONS)]
    residuals = shares - shares.groupby(actual.style_group).transform("mean")
    assert (residuals**2).sum().sum() <= 0.33 * (
        (shares - shares.mean()) ** 2
    ).sum().sum()
    assert values(
        Table(spark, tmp_path, styles.STYLE_CENTRES).read(), "style_group"
    ) == [0, 1, 2, 3]


def test_batters_with_identical_styles_share_a_cluster(spark, tmp_path):
    rows = [
        line(ball, 1, match_id, batter=str(match_id))
        for match_id in range(3)
        for ball in range(1, 31)
    ]
    styles_df = styles.compute_batting_styles(create_df(spark, CLEAN_DELIVERIES, rows))
    assert (
        values(
            styles.cluster_styles(
                styles_df, Table(spark, tmp_path, styles.STYLE_CENTRES)
            ),
            "style_group",
        )
        == [0] * 3
    )


def test_chase_probabilities_are_accurate_on_held_out_matches(spark, large, tmp_path):
    scored_df = queries.chase_win_probability(spark, large, str(tmp_path))
    assert_matches_sql(
        scored_df.drop("win_probability"), expected_sql.SCORED_CHASES, large
    )
    predictions = scored_df.toPandas()
    brier_score = ((predictions.win_probability - predictions.chaser_won) ** 2).mean()
    assert predictions.win_probability.between(0, 1).all()
    assert brier_score <= 0.16
    assert Table(
        spark, tmp_path, forecasts.HELD_OUT_ERROR
    ).read().first().error == pytest.approx(brier_score)
    assert LogisticRegressionModel.load(str(tmp_path / "model")).numFeatures == len(
        forecasts.CHASE_FEATURES
    )


def test_halfway_forecast_beats_mean_baseline_on_held_out_matches(
    spark, large, tmp_path
):
    scored_df = queries.first_innings_forecast(spark, large, str(tmp_path))
    held_out_sql = (
        f"FROM ({expected_sql.FIRST_INNINGS_AT_HALFWAY}) WHERE NOT is_training"
    )
    assert_matches_sql(
        scored_df.drop("predicted_runs"),
        f"SELECT match_id, halfway_runs, final_runs {held_out_sql}",
        large,
    )
    innings = _query_duckdb(large, expected_sql.FIRST_INNINGS_AT_HALFWAY)
    results = scored_df.toPandas().merge(innings[["match_id", "over_limit"]])
    baseline = results.over_limit.map(
        innings[innings.is_training].groupby("over_limit").final_runs.mean()
    )
    assert (results.predicted_runs >= results.halfway_runs).all()
    assert (results.predicted_runs - results.final_runs).abs().mean() <= 0.85 * (
        baseline - results.final_runs
    ).abs().mean()
    assert LinearRegressionModel.load(str(tmp_path / "model")).numFeatures == len(
        forecasts.HALFWAY_FEATURES
    )


def _make_short_matches(
    spark,
    num_training: int,
    winner: str = "North",
    last_over_runs: int = 1,
    innings_no: int = 1,
):
    """Build two-over training matches and held-out match 0, with configurable runs in one innings' last over."""
    rng = random.Random(4)
    winners = [rng.choice(["North", "South"]) for _ in range(num_training)]
    headers = [
        header(match_id, overs="2", winner=won_by)
        for match_id, won_by in enumerate(winners, start=1)
    ]
    headers.append(
        header(0, overs="2", winner=winner, event_date=datetime.date(2024, 1, 1))
    )
    delivery_rows = [
        line(ball, rng.choice([0, 1, 4]), match_id, innings_no=innings, team_name=team)
        for match_id in range(num_training + 1)
        for innings, team in ((1, "North"), (2, "South"))
        for ball in range(1, 13)
    ]
    for row in delivery_rows:
        if (row["match_type_number"], row["innings_no"], row["over_no"]) == (
            0,
            innings_no,
            2,
        ):
            row["runs"] = last_over_runs
    return create_df(spark, CLEAN_MATCHES, headers), create_df(
        spark, CLEAN_DELIVERIES, delivery_rows
    )


def test_forecasts_do_not_leak_future_deliveries_or_match_result(spark, tmp_path):
    predictions = []
    for last_over_runs, winner in ((0, "North"), (6, "South")):
        halfway_dfs, chase_dfs = (
            _make_short_matches(spark, 25, winner, last_over_runs, innings)
            for innings in (1, 2)
        )
        halfway = forecasts.first_innings_forecast(
            *halfway_dfs, str(tmp_path / winner / "halfway")
        )
        chase = forecasts.chase_win_probability(
            *chase_dfs, str(tmp_path / winner / "chase")
        )
        predictions.append(
            [
                *values(chase.where("over_no = 1"), "win_probability"),
                *values(halfway, "predicted_runs"),
            ]
        )
    assert predictions[0] == pytest.approx(predictions[1], rel=1e-6)


@pytest.mark.parametrize("earlier", [0, 1])
def test_forecasts_stay_in_range_with_minimal_training_data(spark, tmp_path, earlier):
    input_dfs = _make_short_matches(spark, earlier)
    probabilities = values(
        forecasts.chase_win_probability(*input_dfs, str(tmp_path / "chase")),
        "win_probability",
    )
    (forecast,) = forecasts.first_innings_forecast(
        *input_dfs, str(tmp_path / "halfway")
    ).collect()
    assert len(probabilities) == 2 and all(
        0 <= probability <= 1 for probability in probabilities
    )
    assert forecast.halfway_runs <= forecast.predicted_runs < 100


def test_approx_distinct_counts_are_within_five_percent(spark, large):
    exact = {
        row[:2]: row[2:]
        for row in connect(large).sql(reports_sql.EXACT_DISTINCT_MATCHUPS).fetchall()
    }
    actual = {
        row[:2]: row[2:]
        for row in values(reports.approx_distinct_matchups(spark, large))
    }
    assert actual.keys() == exact.keys()
    for group_key, (row_count, *distinct_counts) in exact.items():
        assert actual[group_key][0] == row_count
        assert actual[group_key][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_approx_quantiles_are_observed_scores_within_rank_tolerance(spark, large):
    groups = (
        _query_duckdb(large, reports_sql.INNINGS_SCORES)
        .groupby(["match_type", "innings_no"])
        .score
    )
    actual = values(reports.approx_innings_quantiles(spark, large))
    assert len(actual) == groups.ngroups
    for match_type, innings_no, innings_count, *quantiles in actual:
        scores = sorted(groups.get_group((match_type, innings_no)))
        assert innings_count == len(scores)
        for probability, value in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank for rank, score in enumerate(scores, start=1) if score == value
            ]
            assert (
                min(abs(rank - probability * innings_count) for rank in ranks)
                <= 0.01 * innings_count + 1
            )
