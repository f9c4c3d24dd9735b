"""End-to-end build tests on a sample match and its variants, with hand-calculated expected values."""

from __future__ import annotations

import datetime

import pytest

from scorelake.analytics.matches import batter_scorecard, team_totals, venues_per_city
from scorelake.cli import main
from scorelake.plans.build import build_warehouse
from scorelake.plans.corrected import CorrectedStar
from scorelake.plans.dimensions import referee_members
from scorelake.plans.documents import flatten_at_path
from scorelake.plans.reconciliation import clean_rows_per_document, rows_per_match
from scorelake.quality.audit import audit_match_numbers, check_constraints
from scorelake.schemas import SIDE_MEASURE_DIGITS
from scorelake.sources.warehouse import Warehouse
from scorelake.streaming.refresh import refresh
from tests.support.documents import make_sample_match, write_landing_file
from tests.support.rows import values

PLAIN, TIED, NO_CITY, SHORT, ONE_INNINGS, UNPLAYED, RESENT, NO_BOWLER = range(1, 9)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> Warehouse:
    landing_dir = tmp_path_factory.mktemp("landing")
    no_bowler_match = make_sample_match(NO_BOWLER)
    no_bowler_match["innings"][0]["overs"][0]["deliveries"][0]["bowler"] = "null"
    no_bowler_match["innings"][0]["overs"][0]["deliveries"][2].update(
        extras={}, wickets=[]
    )
    write_landing_file(landing_dir, "plain.json", make_sample_match(PLAIN))
    write_landing_file(landing_dir, "resent.json", make_sample_match(RESENT))
    variants = [
        make_sample_match(
            TIED, outcome={"result": "tie"}, event={"stage": "Final", "match_number": 7}
        ),
        make_sample_match(NO_CITY, city="", event={}, dates=["2024-01-02"]),
        make_sample_match(SHORT, overs=20, match_type="T20"),
        make_sample_match(ONE_INNINGS)
        | {"innings": make_sample_match()["innings"][:1]},
        make_sample_match(UNPLAYED) | {"innings": []},
        make_sample_match(RESENT),
        no_bowler_match,
        make_sample_match("n/a"),
    ]
    write_landing_file(landing_dir, "variants.json.gz", variants)
    return build_warehouse(
        spark, str(landing_dir), str(tmp_path_factory.mktemp("warehouse"))
    )


def _get_side_measures(fact_df, match_id, side):
    return values(
        fact_df.filter(f"match_id = {match_id}"),
        *[f"{name}_by_{side}" for name in SIDE_MEASURE_DIGITS],
    )


def test_parses_match_headers(built):
    headers_df = built.clean_matches.read().filter(f"match_type_number <= {NO_CITY}")
    columns = (
        "match_stage",
        "event_date",
        "overs",
        "city",
        "match_result",
        "winner",
        "toss_decision",
    )
    assert values(headers_df, "match_type_number", *columns) == [
        (
            PLAIN,
            "Final",
            datetime.date(2023, 12, 31),
            "50",
            "Port",
            "Result Declared",
            "North Isle",
            "Bat",
        ),
        (TIED, "7", datetime.date(2023, 12, 31), "50", "Port", "Tie", "NA", "Bat"),
        (
            NO_CITY,
            "NA",
            datetime.date(2024, 1, 2),
            "50",
            None,
            "Result Declared",
            "North Isle",
            "Bat",
        ),
    ]


def test_explodes_delivery_into_one_row_per_extra_and_wicket(built):
    df = built.clean_deliveries.read().filter(
        f"match_type_number = {PLAIN} AND innings_no = 2 AND ball_no IN (3, 5)"
    )
    assert values(
        df, "ball_no", "line_no", "over_no", "extra_type", "extra_runs", "player_out"
    ) == [
        (3, 1, 1, "byes", 2, "Bo"),
        (3, 2, 1, "noballs", 1, "Bo"),
        (5, 1, 2, None, None, "Ana"),
        (5, 2, 2, None, None, "Cy"),
    ]


def test_reconciles_row_counts_across_layers(built):
    assert values(rows_per_match(built)) == [
        (PLAIN, 1, 6, 10, 1, 10),
        (TIED, 1, 6, 10, 0, 10),
        (NO_CITY, 1, 6, 10, 0, 10),
        (SHORT, 1, 6, 10, 1, 10),
        (ONE_INNINGS, 1, 6, 3, 1, 3),
        (UNPLAYED, 1, 6, 0, 0, 0),
        (RESENT, 2, 12, 20, 1, 20),
        (NO_BOWLER, 1, 6, 9, 1, 9),
    ]
    counts_df = clean_rows_per_document(built).filter("stg_file_name = 'plain.json'")
    assert values(counts_df, "roster_count", "delivery_count", "batter_runs") == [
        (6, 10, 15)
    ]


def test_quarantines_incomplete_rows_after_numbering(built):
    assert values(built.quarantine(built.clean_matches).read(), "reason") == [
        "missing_match_type_number"
    ]
    quarantined_df = (
        built.quarantine(built.clean_deliveries)
        .read()
        .filter(f"match_type_number = {NO_BOWLER}")
    )
    assert values(quarantined_df, "ball_no", "reason") == [(1, "missing_bowler")]
    valid_df = built.clean_deliveries.read().filter(
        f"match_type_number = {NO_BOWLER} AND innings_no = 1"
    )
    assert values(valid_df, "ball_no") == [2, 3]


def test_builds_dimensions(built):
    date_rows = values(built.date_dim.read())
    assert date_rows[0] == (
        1,
        datetime.date(2023, 12, 31),
        31,
        12,
        2023,
        4,
        7,
        31,
        365,
        "Sun",
        True,
    )
    assert [row[-2:] for row in date_rows[1:]] == [("Mon", False), ("Tue", False)]
    assert values(built.team_dim.read()) == [(1, "North Isle"), (2, "Southland")]
    nulls = [None] * 13
    assert values(built.venue_dim.read()) == [
        (1, "Quay Oval", "NA", *nulls),
        (2, "Quay Oval", "Port", *nulls),
    ]
    assert built.referee_dim.read().count() == 0
    assert values(referee_members(built.raw.read()), "referee_name") == [
        "Ref",
        "Tv",
        "U1",
        "U2",
    ]


def test_match_fact_aggregates_rows_without_deduplication(built):
    fact_df = built.match_fact.read()
    assert (len(fact_df.columns), len(built.delivery_fact.read().columns)) == (29, 11)
    assert _get_side_measures(fact_df, PLAIN, "team_a") == [(2, 7, 7, 4, 0, 0, 16, 4)]
    assert _get_side_measures(fact_df, PLAIN, "team_b") == [(1, 3, 0, 0, 0, 0, 3, 1)]
    assert _get_side_measures(fact_df, RESENT, "team_a") == [
        (2, 28, 28, 16, 0, 0, 64, 16)
    ]
    assert _get_side_measures(fact_df, ONE_INNINGS, "team_a") == [(0,) * 8]
    assert _get_side_measures(fact_df, ONE_INNINGS, "team_b") == [
        (1, 3, 0, None, 0, 0, None, 1)
    ]
    assert set(values(fact_df, "referee_id", "total_overs", "balls_per_over")) == {
        (0, 50, 6)
    }


def test_corrected_facts_deduplicate_deliveries_and_share_dimensions(built):
    clean = built.clean_layer()
    corrected = CorrectedStar(built)
    corrected.load_match_fact(clean.matches, clean.deliveries)
    initial_dim_rows = {
        row for table in corrected.dimensions for row in values(table.read())
    }
    delivery_fact_df = corrected.load_delivery_fact(clean)

    fact_df = corrected.match_fact.read()
    assert values(fact_df, "match_id") == list(range(1, 9))
    assert (
        _get_side_measures(fact_df, PLAIN, "team_a")
        == _get_side_measures(fact_df, RESENT, "team_a")
        == [(2, 3, 2, 4, 1, 1, 15, 3)]
    )
    assert values(fact_df.filter("winner_team_id = 0"), "match_id") == [TIED]
    assert values(fact_df.filter("total_overs = 20"), "match_id") == [SHORT]
    assert delivery_fact_df.filter(f"match_id = {RESENT}").count() == 8
    assert initial_dim_rows < {
        row for table in corrected.dimensions for row in values(table.read())
    }


def test_reports_filter_by_match_or_city(built):
    headers_df, _, deliveries_df = built.clean_layer()
    scores = values(
        batter_scorecard(deliveries_df, PLAIN), "list_position", "batter", "score"
    )
    assert scores == [(1, "Ana", 12), (2, "Di", 2), (3, "Fi", 1)]
    totals = values(team_totals(deliveries_df, PLAIN), "team_name", "total_score")
    assert totals == [("North Isle", 16), ("Southland", None)]
    assert team_totals(deliveries_df, 404).count() == 0
    assert values(venues_per_city(headers_df, city="Port")) == [
        ("Port", 1, "Quay Oval")
    ]
    assert venues_per_city(headers_df, min_venues=2).count() == 0


def test_violations_are_recorded_without_blocking_the_build(built):
    assert values(built.match_number_problems.read()) == [
        (RESENT, "repeated", 2, 12, 20)
    ]
    violations_df = built.star_findings.read().filter("violations > 0")
    assert values(violations_df, "table_name", "column_name", "rule", "violations") == [
        ("delivery_fact", "match_id", "foreign_key", 20),
        ("match_fact", "referee_id", "foreign_key", 5),
    ]


def test_rows_without_header_are_reported_as_orphans(spark, built):
    warehouse = Warehouse.scratch(spark)
    warehouse.clean_players.replace(
        built.clean_players.read().filter(f"match_type_number = {PLAIN}")
    )
    assert values(audit_match_numbers(warehouse)) == [(PLAIN, "orphaned", 0, 6, 0)]
    violations_df = check_constraints(warehouse.clean_tables).filter("violations > 0")
    assert values(violations_df) == [
        ("clean_players", "match_type_number", "foreign_key", 6, 6)
    ]


def test_flattens_documents_at_any_json_path(built):
    raw_df = built.raw.read().filter("stg_file_name = 'plain.json'")
    assert values(
        flatten_at_path(raw_df, "info.players", levels=1), "key", "json_type"
    ) == [
        ("North Isle", "array"),
        ("Southland", "array"),
    ]
    delivery_path = "innings[1].overs[0].deliveries[2]"
    assert values(
        flatten_at_path(raw_df, delivery_path, levels=4, outer=False),
        "path",
        "key",
        "index",
        "value",
    ) == [(f"{delivery_path}.wickets[0].fielders[0]", "fielders", 0, '{"name":"Em"}')]
    assert values(
        flatten_at_path(raw_df, "info.absent", levels=1), "path", "value"
    ) == [("info.absent", None)]
    with pytest.raises(ValueError, match="starts with"):
        flatten_at_path(raw_df, "players", levels=1)


def test_cli_reads_existing_warehouse(spark, built, tmp_path, capsys):
    main(
        [
            "query",
            "team_totals",
            built.root,
            "--match-number",
            str(PLAIN),
            "--output",
            str(tmp_path / "totals"),
        ]
    )
    assert values(spark.read.parquet(str(tmp_path / "totals")), "batter_runs") == [
        3,
        12,
    ]
    main(
        [
            "sql",
            built.root,
            "SELECT max(team_name) FROM match_fact JOIN team_dim ON winner_team_id = team_id",
        ]
    )
    assert "North Isle" in capsys.readouterr().out
    main(
        [
            "sql",
            built.root,
            "SELECT max(as_text(info:officials.tv_umpires[0])) FROM raw_documents",
        ]
    )
    assert "Tv|" in capsys.readouterr().out
    main(["audit", built.root, "--show", "1"])
    assert "delivery_fact" in capsys.readouterr().out
    with pytest.raises(FileNotFoundError):
        main(["audit", str(tmp_path / "mistyped")])


def test_cli_builds_corrected_star_schema(built, capsys):
    main(["correct", built.root])
    main(
        ["sql", built.root, "SELECT 'balls: ' || count(*) FROM delivery_fact_corrected"]
    )
    assert "balls: 50" in capsys.readouterr().out


def test_cli_restates_facts_and_repairs_keys(spark, built, tmp_path, capsys):
    main(["restate", built.root])
    main(
        ["sql", built.root, "SELECT 'balls: ' || count(*) FROM delivery_fact_restated"]
    )
    assert "balls: 50" in capsys.readouterr().out
    main(["repair", built.root, str(tmp_path / "repaired")])
    match_numbers = values(
        Warehouse(spark, tmp_path / "repaired").clean_matches.read(),
        "match_type_number",
    )
    assert match_numbers == sorted(
        set(values(built.clean_matches.read(), "match_type_number"))
    )
