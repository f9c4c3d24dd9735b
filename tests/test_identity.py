"""Tests for player and venue entity resolution, using synthetic data with known ground truth."""

from __future__ import annotations

import datetime
import random
from itertools import combinations, product

from scorelake import schemas
from scorelake.identity.players import person_careers, resolve_players
from scorelake.identity.queries import (
    resolved_careers,
    teammate_components,
    venue_alias_resolution,
)
from scorelake.identity.venues import build_venue_dimension, resolve_venues
from scorelake.plans.expected_sql import LATEST, STAR
from scorelake.sources.warehouse import CleanLayer
from tests.support.comparison import connect
from tests.support.graphs import reference_connected_components
from tests.support.rows import create_df, header, line, make_lineage, listing, values


def _group_entries_by_id(rows) -> list[set]:
    """Group ``(id, *entry)`` rows into one set of entries per ID."""
    groups = {}
    for entity_id, *entry in rows:
        groups.setdefault(entity_id, set()).add(" / ".join(entry))
    return sorted(groups.values(), key=sorted)


def test_merges_players_across_spellings_and_transfers_but_not_namesakes(
    spark, at_any_size
):
    other_teams = {"first_team": "East", "second_team": "West"}
    headers = [
        header(1),
        header(2),
        header(3, gender=None),
        header(4, **other_teams, season="2023"),
        header(
            5,
            **other_teams,
            event_name="Hill Shield",
            event_date=header(1)["event_date"],
        ),
        header(6, gender="male"),
        header(7, **other_teams),
    ]
    roster = [
        listing(name, "North", number)
        for name in ("Ána", "Bo", "Cy", "Em", "Fi", "Gu")
        for number in (1, 2)
    ]
    roster += [
        listing("Di", "South XI", 1),
        listing("Ána", "North", 3),
        listing("Bo", "East", 4),
    ]
    roster += [
        listing("Cy", "East", 5),
        listing("Em", "South", 1),
        listing("Fi", "North", 6),
        listing("Gu", "West", 7),
    ]
    orphan_row = line(runs=6, number=8, batter="Ána")
    clean = CleanLayer(
        create_df(spark, schemas.CLEAN_MATCHES, headers),
        create_df(spark, schemas.CLEAN_PLAYERS, roster * 2),
        create_df(
            spark,
            schemas.CLEAN_DELIVERIES,
            [line(runs=4, batter="ANA ", team_name="north"), orphan_row],
        ),
    )

    identities_df = resolve_players(clean)
    rows = identities_df.collect()
    assert _group_entries_by_id(
        (row.person_id, row.player_name, row.team_name, row.gender) for row in rows
    ) == [
        {"ANA  / north / female", "Ána / North / female", "Ána / North / NA"},
        {
            "Bo / East / female",
            "Bo / North / female",
            "Bo / north / female",
            "Bo / North / NA",
        },
        {"Cy / East / female"},
        {"Cy / North / female"},
        {"Di / NA / NA", "Di / South / female", "Di / South XI / female"},
        {"Em / North / female"},
        {"Em / South / female"},
        {"Fi / North / female"},
        {"Fi / North / male"},
        {"Gu / North / female"},
        {"Gu / West / female"},
    ]
    assert {row.person_name for row in rows if not row.has_namesake} == {
        "Ána",
        "Bo",
        "Di",
    }
    careers_df = person_careers(clean, identities_df).select(
        "person_name", "matches", "runs", "legal_balls", "runs_conceded"
    )
    assert values(careers_df) == [("Di", 2, 0, 2, 10), ("Ána", 2, 10, 0, 0)]


def _precision_and_recall(true_ids: dict, pred_ids: dict) -> tuple[float, float]:
    """Return the pairwise precision and recall of the predicted entity IDs."""
    true_pairs, pred_pairs = (
        {(a, b) for a, b in combinations(true_ids, 2) if ids[a] == ids[b]}
        for ids in (true_ids, pred_ids)
    )
    return len(true_pairs & pred_pairs) / len(pred_pairs), len(
        true_pairs & pred_pairs
    ) / len(true_pairs)


def _resolve_person_ids(spark, headers, roster):
    tables = zip(
        (schemas.CLEAN_MATCHES, schemas.CLEAN_PLAYERS, schemas.CLEAN_DELIVERIES),
        (headers, roster, []),
    )
    rows = resolve_players(
        CleanLayer(*(create_df(spark, *table) for table in tables))
    ).collect()
    return {(row.player_name, row.team_name): row.person_id for row in rows}


def test_namesake_keeps_person_id_after_transfer(spark):
    headers = [header(1), header(2, season="2023", second_team="West")]
    appearances = [("North", 1), ("North", 2), ("South", 1), ("West", 2)]
    person_ids = _resolve_person_ids(
        spark, headers, [listing("Ana", *appearance) for appearance in appearances]
    )
    assert (
        person_ids["Ana", "South"]
        == person_ids["Ana", "West"]
        != person_ids["Ana", "North"]
    )


def test_player_resolution_reaches_90_percent_precision_and_recall(spark):
    """Resolve a generated league of 40 teams and 450 players over six seasons.

    A third of the players share a name. Each season, about 20% transfer and 10% do not play.
    """
    rng = random.Random(3)
    teams = [f"Club {number}" for number in range(40)]
    headers, roster, true_ids = [], [], {}
    for season, pair in product(range(6), range(20)):
        match_teams = {
            "first_team": teams[2 * pair],
            "second_team": teams[2 * pair + 1],
        }
        headers.append(
            header(20 * season + pair, season=str(2020 + season), **match_teams)
        )
    for person_id in range(450):
        name = f"Né {person_id % 375}"
        team_idx = rng.randrange(40)
        for season in range(6):
            team_idx = rng.randrange(40) if rng.random() < 0.2 else team_idx
            spelling = rng.choice(
                [name] * 8 + [name.upper(), name.replace("é", "e") + " "]
            )
            if rng.random() < 0.9:
                roster.append(
                    listing(spelling, teams[team_idx], 20 * season + team_idx // 2)
                )
                true_ids.setdefault((spelling, teams[team_idx]), person_id)
    assert (
        min(
            _precision_and_recall(true_ids, _resolve_person_ids(spark, headers, roster))
        )
        >= 0.9
    )


def test_resolved_career_totals_reconcile_with_deliveries(spark, awkward_data):
    actual_df = resolved_careers(spark, str(awkward_data)).selectExpr(
        "sum(runs)", "sum(legal_balls)"
    )
    expected = (
        connect(awkward_data)
        .sql(f"{LATEST} SELECT sum(runs), sum(is_legal::INT) FROM balls")
        .fetchall()
    )
    assert values(actual_df) == expected


def test_merges_venues_only_with_matching_evidence(spark):
    venues = [
        *[("Quay Oval", "Port")] * 3,
        ("QUAY OVAL ", "Port"),
        ("Quay Oval, Port", None),
        ("Quay Oval", None),
        ("Sponsor Arena", "Port"),
        ("Top Field", "Hill"),
        ("Top Field", "Dale"),
        ("Top Field", None),
        ("Top Field No 2", "Hill"),
    ]
    headers = [
        header(number, venue=venue, city=city)
        for number, (venue, city) in enumerate(venues)
    ]
    headers.append(
        header(0, venue="Harbour Ground", **make_lineage("renamed.json", day=9))
    )
    headers.append(
        header(
            7, venue="Top Field No 2", city="Hill", **make_lineage("moved.json", day=9)
        )
    )
    base = {
        "sent_ts": datetime.datetime(2024, 1, 1),
        "city": "Port",
        "latitude": "1.5",
        "longitude": "2.5",
    }
    sheets = [
        base | {"sheet_id": 1, "venue_name": "Quay Oval"},
        base | {"sheet_id": 2, "venue_name": "Sponsor Arena"},
    ]
    sheets_df = create_df(
        spark,
        schemas.VENUE_SHEETS,
        [sheets[0] | {"capacity": "900"}, sheets[1] | {"curator": "Jo"}],
    )
    existing = [
        (30, "Quay Oval", "Port"),
        (20, "Quay Oval", "NA"),
        (5, "Old Yard", "Port"),
    ]
    existing = create_df(
        spark,
        schemas.VENUE_DIM,
        [dict(zip(("venue_id", "venue_name", "city"), row)) for row in existing],
    )

    aliases_df = resolve_venues(
        create_df(spark, schemas.CLEAN_MATCHES, headers), sheets_df, existing
    )

    quay_aliases_df = aliases_df.filter("venue_id = 20")
    assert values(quay_aliases_df, "venue_name", "city", "relation") == [
        ("Harbour Ground", "Port", "other_name"),
        ("QUAY OVAL ", "Port", "spelling"),
        ("Quay Oval", "NA", "no_city"),
        ("Quay Oval", "Port", "main"),
        ("Quay Oval, Port", "NA", "spelling"),
        ("Sponsor Arena", "Port", "other_name"),
    ]
    assert values(
        build_venue_dimension(aliases_df, sheets_df),
        "venue_id",
        "venue_name",
        "city",
        "capacity",
        "curator",
    ) == [
        (5, "Old Yard", "Port", None, None),
        (20, "Quay Oval", "Port", 900, "Jo"),
        (31, "Top Field No 2", "Hill", None, None),
        (32, "Top Field", "Dale", None, None),
        (33, "Top Field", "Hill", None, None),
        (34, "Top Field", "NA", None, None),
    ]


def _resolve_ground_ids(spark, match_venues, sheet_venues):
    """Map each (venue name, city) pair to its resolved venue ID.

    ``match_venues`` holds (name, city) for each match header, and ``sheet_venues`` holds (name, city, latitude)
    for each venue sheet.
    """
    headers = [
        header(number, venue=venue, city=city)
        for number, (venue, city) in enumerate(match_venues)
    ]
    base = {"sent_ts": datetime.datetime(2024, 1, 1), "longitude": "1"}
    columns = ("sheet_id", "venue_name", "city", "latitude")
    sheets = [
        base | dict(zip(columns, (sheet_id, *row)))
        for sheet_id, row in enumerate(sheet_venues)
    ]
    tables = zip(
        (schemas.CLEAN_MATCHES, schemas.VENUE_SHEETS, schemas.VENUE_DIM),
        (headers, sheets, []),
    )
    rows = resolve_venues(*(create_df(spark, *table) for table in tables)).collect()
    return {(row.venue_name, row.city): row.venue_id for row in rows}


def test_ignores_placeholder_coordinates_and_does_not_parse_ground_number_as_city(
    spark,
):
    sheet_venues = [
        ("Quay", "Port", "1"),
        ("Top", "Hill", "1"),
        ("Low", "Dale", "1"),
        ("Far", None, "1"),
    ]
    ids = _resolve_ground_ids(
        spark,
        [
            ("Park, No 2", None),
            ("Park, No 2", "Port"),
            ("Park", None),
            ("Park", "Port"),
        ],
        sheet_venues,
    )
    assert len(set(ids.values())) == 6
    assert (
        ids["Park, No 2", "NA"]
        == ids["Park, No 2", "Port"]
        != ids["Park", "Port"]
        == ids["Park", "NA"]
    )


def test_venue_resolution_reaches_90_percent_precision_and_recall(spark):
    """Resolve 200 generated venues with three aliases each.

    10% of the venues share a name, and about 10% have placeholder coordinates.
    """
    rng = random.Random(4)
    true_ids = {}
    sheet_venues = []
    for venue_id in range(200):
        name = f"Café Oval {venue_id % 190}"
        city = f"Town {venue_id // 3}"
        aliases = [
            (name.upper(), city),
            (f"{name}, {city}", city),
            (f"{name}, {city}", "NA"),
            (name, "NA"),
        ]
        entries = [
            (name, city),
            *rng.sample([*aliases, (f"Arena {venue_id}", city)], 3),
        ]
        latitude = str(venue_id / 4 + 2) if rng.random() < 0.9 else "1"
        true_ids |= dict.fromkeys(entries, venue_id)
        sheet_venues += [(*entry, latitude) for entry in entries if rng.random() < 0.8]
    assert (
        min(
            _precision_and_recall(
                true_ids, _resolve_ground_ids(spark, true_ids, sheet_venues)
            )
        )
        >= 0.9
    )


def test_every_sample_venue_resolves_to_exactly_one_canonical_venue(spark, data_root):
    aliases = venue_alias_resolution(spark, str(data_root / "sf0.01")).collect()
    alias_keys = [(row.venue_name, row.city) for row in aliases]
    assert len(alias_keys) == len(set(alias_keys))
    assert set(alias_keys) >= set(
        connect(data_root / "sf0.01").sql(STAR["venue_dim"]).fetchall()
    )
    canonical_ids = [row.venue_id for row in aliases if row.relation == "main"]
    assert sorted(canonical_ids) == sorted({row.venue_id for row in aliases})


def test_teammate_components_match_brute_force_reference(spark, data_root):
    rosters_sql = "SELECT country, list(player_name) FROM roster_rows GROUP BY match_type_number, country"
    rosters = connect(data_root / "sf0.01").sql(rosters_sql).fetchall()
    expected = [
        (name, min(component), len(component), team_count)
        for component in reference_connected_components(
            players for _, players in rosters
        )
        for team_count in [
            len({team for team, players in rosters if players[0] in component})
        ]
        for name in component
    ]
    assert values(teammate_components(spark, str(data_root / "sf0.01"))) == sorted(
        expected
    )
