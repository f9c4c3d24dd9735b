"""Test reports and audits against hand-calculated values. All names and scores are synthetic."""

from __future__ import annotations

import pytest

from scorelake.analytics import innings, players, teams
from scorelake.plans.documents import flatten_at_path
from scorelake.quality.scores import (
    find_arithmetic_errors,
    find_result_mismatches,
    find_roster_gaps,
)
from scorelake.quality.versions import classify_copies
from scorelake.schemas import CLEAN_DELIVERIES, CLEAN_MATCHES, CLEAN_PLAYERS, RAW
from tests.support.documents import make_sample_match, make_raw_row
from tests.support.rows import create_df, header, line, make_lineage, listing, values


@pytest.fixture(scope="module")
def deliveries(spark):
    """Di bowls 4, a wide, a no-ball with two byes, 6 and a catch. Em then bowls a maiden that ends in a run-out."""
    caught = {
        "player_out": "Ana",
        "player_out_kind": "caught",
        "player_out_fielders": '[{"name": "Em"}]',
    }
    run_out = {
        "player_out": "Cy",
        "player_out_kind": "run out",
        "player_out_fielders": '[{"name":"Di"},{"name":"Em"}]',
    }
    second_over = {"over_no": 2, "bowler": "Em", "batter": "Bo", "non_striker": "Cy"}
    rows = [
        line(1, 4),
        line(2, extras=1, total=1, extra_type="wides", extra_runs=1),
        line(3, extras=3, total=3, extra_type="byes", extra_runs=2),
        line(3, extras=3, total=3, extra_type="noballs", extra_runs=1, line_no=2),
        line(4, 6),
        line(5, **caught),
        *[line(ball, **second_over) for ball in range(6, 11)],
        line(11, **second_over, **run_out),
    ]
    stale_row = line(1, 99, **make_lineage("old.json", day=0))
    return create_df(spark, CLEAN_DELIVERIES, [*rows, *rows[:6], stale_row])


def test_innings_summary_and_progression(deliveries):
    assert values(innings.innings_summary(deliveries)) == [
        (1, 1, "North", 14, 2, 9, 6 * 14 / 9, 1, 1, 2, 0, 0)
    ]
    overs_df = innings.over_progression(deliveries)
    assert values(
        overs_df, "over_no", "over_runs", "runs_so_far", "wickets_so_far"
    ) == [(1, 14, 14, 1), (2, 0, 14, 2)]


def test_batting_card_includes_batter_dismissed_without_facing_a_ball(deliveries):
    assert values(innings.batting_card(deliveries)) == [
        (1, 1, "Ana", 1, 10, 4, 1, 1, True, "caught"),
        (1, 1, "Bo", 2, 0, 6, 0, 0, False, None),
        (1, 1, "Cy", 3, 0, 0, 0, 0, True, "run out"),
    ]


def test_bowling_card_excludes_byes_and_run_outs(deliveries):
    assert values(innings.bowling_card(deliveries)) == [
        (1, 1, "Di", 3, 0, 12, 1, 24.0),
        (1, 1, "Em", 6, 1, 0, 0, 0.0),
    ]


def test_partnerships(deliveries):
    assert values(innings.partnerships(deliveries)) == [
        (1, 1, 1, "Ana", "Bo", 1, 5, 14, 10, 0, True),
        (1, 1, 2, "Bo", "Cy", 6, 6, 0, 0, 0, True),
    ]


def test_career_batting_and_bowling_stats(spark, deliveries):
    headers_df = create_df(spark, CLEAN_MATCHES, [header()])
    batting_df = players.career_batting(deliveries, headers_df)
    assert values(
        batting_df,
        "player_name",
        "match_type",
        "innings",
        "outs",
        "highest",
        "average",
        "strike_rate",
    ) == [
        ("Ana", "T20", 1, 1, 10, 10.0, 250.0),
        ("Bo", "T20", 1, 0, 0, None, 0.0),
        ("Cy", "T20", 1, 1, 0, 0.0, None),
    ]
    bowling = values(
        players.career_bowling(deliveries, headers_df),
        "bowler",
        "best_wickets",
        "best_runs",
        "average",
    )
    assert bowling == [("Di", 1, 12, 12.0), ("Em", 0, 0, None)]


def test_standings_streaks_and_head_to_head(spark, deliveries):
    winners = ["North", "North", "NA", "South", "North"]
    headers = [
        header(match_id, winner=winner) for match_id, winner in enumerate(winners, 1)
    ]
    headers[2]["match_result"] = "Tie"
    headers_df = create_df(
        spark,
        CLEAN_MATCHES,
        [*headers, header(1, winner="South", **make_lineage("old.json", day=0))],
    )
    dates = [row["event_date"] for row in headers]

    assert [
        row[3:] for row in values(teams.event_standings(headers_df, deliveries))
    ] == [
        ("North", 5, 3, 1, 1, 7, 1, 6 * 14 / 9, None),
        ("South", 5, 1, 3, 1, 3, 2, None, 6 * 14 / 9),
    ]
    assert values(teams.win_streaks(headers_df)) == [
        ("North", "female", 5, 2, dates[0], dates[1], 1),
        ("South", "female", 5, 1, dates[3], dates[3], 0),
    ]
    assert values(teams.head_to_head(headers_df)) == [
        ("North", "South", "T20", 5, 3, 1, 1, 0, dates[0], dates[4])
    ]


def test_fielding_credits_ignore_malformed_fielder_lists(spark, deliveries):
    malformed_json = [
        '[{"name":"X"}] junk',
        '[{"name":"X"}]]',
        '{"name":"X"}',
        '[{"name":"X"}',
        None,
    ]
    catches = [
        line(
            ball,
            number=2,
            player_out="Ana",
            player_out_kind="caught",
            player_out_fielders=fielders_json,
        )
        for ball, fielders_json in enumerate(malformed_json)
    ]
    credits_df = players.fielding_credits(
        deliveries.union(create_df(spark, CLEAN_DELIVERIES, catches))
    )
    assert values(credits_df) == [("Di", 0, 0, 1, 1), ("Em", 1, 0, 1, 1)]


def test_detects_arithmetic_errors(spark, deliveries):
    row_after_gap = line(5, 0, 2, extras=2, total=2, extra_type="byes", extra_runs=1)
    invalid_rows = [line(1, None, 2), line(2, 4, 2, total=5), row_after_gap]
    assert values(
        find_arithmetic_errors(
            deliveries.union(create_df(spark, CLEAN_DELIVERIES, invalid_rows))
        )
    ) == [
        (2, 1, 1, "missing_runs", None, None),
        (2, 1, 2, "wrong_total", 4, 5),
        (2, 1, 5, "gap", 3, 5),
        (2, 1, 5, "wrong_extras", 1, 2),
    ]


def test_detects_roster_gaps(spark, deliveries):
    roster_df = create_df(
        spark,
        CLEAN_PLAYERS,
        [listing("Ana"), listing("Bo"), listing("Di"), listing("Em", "South")],
    )
    assert values(find_roster_gaps(deliveries, roster_df)) == [
        (1, "North", "Cy", "batting", 6, "not_listed"),
        (1, "North", "Di", "bowling", 5, "wrong_team"),
    ]


def test_results_are_validated_against_main_and_tie_break_innings_separately(spark):
    tie = {"match_result": "Tie", "winner": "NA"}
    # Each case is (header overrides, innings scores with North batting first, expected problem).
    cases = [
        ({}, [9, 8], None),
        ({}, [8, 9], "winner_scored_less"),
        (tie, [144, 144, 18, 9], None),
        (tie, [144, 143, 0, 1], "tie_not_level"),
        ({}, [144, 144, 18, 9], None),
        ({}, [144, 144, 9, 18], "winner_only_level"),
        ({"match_type": "Test", "overs": None}, [100, 200, 300, 100], None),
        ({"second_team": None, "winner": "South"}, [1, 2], "winner_not_listed"),
        ({"second_team": None}, [2, 1], "teams_unknown"),
        ({"second_team": "SOUTH"}, [2, 1], "score_unknown"),
        ({"match_result": "No Result", "winner": "NA"}, [], None),
    ]
    headers = [
        header(match_id, **overrides)
        for match_id, (overrides, _, _) in enumerate(cases)
    ]
    rows = [
        line(1, runs, match_id, innings_no=i + 1, team_name=("North", "South")[i % 2])
        for match_id, (_, scores, _) in enumerate(cases)
        for i, runs in enumerate(scores)
    ]
    mismatches_df = find_result_mismatches(
        create_df(spark, CLEAN_MATCHES, headers),
        create_df(spark, CLEAN_DELIVERIES, rows),
    )
    assert values(mismatches_df, "match_id", "problem") == [
        (match_id, case[2]) for match_id, case in enumerate(cases) if case[2]
    ]


def test_copy_is_classified_against_all_previous_copies(spark, at_any_size):
    copies = [
        ("A", "South"),
        ("B", "West"),
        ("A", "South"),
        ("C", "South"),
        ("D", "West"),
        ("E", None),
        ("F", None),
    ]
    headers = [
        header(
            second_team=opponent,
            **make_lineage(day=day) | {"stg_file_hashkey": file_hash},
        )
        for day, (file_hash, opponent) in enumerate(copies)
    ]
    classified_df = classify_copies(
        create_df(spark, CLEAN_MATCHES, [*headers, headers[0]])
    )
    assert [row[1:] for row in values(classified_df, "copy_no", "kind", "reloads")] == [
        *[
            ("original", 1),
            ("other_match", 0),
            ("resend", 0),
            ("revision", 0),
            ("revision", 0),
        ],
        *[("other_match", 0), ("revision", 0)],
    ]


def test_flatten_distinguishes_dotted_keys_from_nested_fields(spark):
    raw_df = create_df(
        spark,
        RAW,
        [make_raw_row(make_sample_match(odd={"a.b": 1, "a": {"b": 2}, 'q"': 3}))],
    )
    assert values(flatten_at_path(raw_df, "info.odd", levels=2), "value", "path") == [
        ("1", 'info.odd["a.b"]'),
        ("2", "info.odd.a.b"),
        ("3", 'info.odd["q"""]'),
    ]
