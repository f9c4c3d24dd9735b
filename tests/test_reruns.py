"""Incremental loads preserve existing rows and keys, and reruns are idempotent."""

from __future__ import annotations

import datetime
import json

from scorelake import schemas
from scorelake.plans import dimensions
from scorelake.plans.backfill import backfill_delivery_fact, backfill_match_fact
from scorelake.plans.raw import load_raw_incremental
from scorelake.plans.revisions import CurrentDocuments
from scorelake.plans.venue_sheets import SHEET_REJECTS, merge_venue_sheets
from scorelake.sources.tables import Table
from scorelake.sources.warehouse import Warehouse
from tests.support.crashes import crashing_once_per_table
from tests.support.documents import make_sample_match, make_raw_row
from tests.support.rows import create_df, header, line, make_lineage, listing, values


def test_date_dim_from_literal_list_assigns_new_keys_above_existing_max(spark):
    date_dim = Warehouse.scratch(spark).date_dim

    def make_date_members(*dates):
        return dimensions.date_members(dimensions.create_days_df(spark, dates))

    dimensions.load_dimension(
        date_dim,
        make_date_members("2024-03-02", datetime.date(2024, 3, 1), "2024-03-02"),
    )
    for expected_count in (1, 0):
        assert (
            dimensions.extend_dimension(
                date_dim, make_date_members("2024-02-29", "2024-03-01")
            ).count()
            == expected_count
        )
    assert dimensions.extend_dimension(date_dim, make_date_members()).count() == 0
    assert values(date_dim.read(), "date_id", "dayofyear") == [
        (1, 61),
        (2, 62),
        (3, 60),
    ]


def test_new_team_does_not_reuse_team_id_of_orphaned_player(spark):
    warehouse = Warehouse.scratch(spark)
    warehouse.team_dim.replace(
        create_df(spark, schemas.TEAM_DIM, [{"team_id": 4, "team_name": "North"}])
    )
    orphan = {"player_id": 9, "team_id": 5, "player_name": "Ana"}
    warehouse.player_dim.replace(create_df(spark, schemas.PLAYER_DIM, [orphan]))
    matches_df = create_df(spark, schemas.CLEAN_MATCHES, [header()])
    players_df = create_df(
        spark,
        schemas.CLEAN_PLAYERS,
        [listing("Ana", "North"), listing("Ana", "South"), listing("Bo", "X")],
    )
    for expected_rows in (
        [(10, 4, "North", "Ana", False), (11, 6, "South", "Ana", True)],
        [],
    ):
        assert (
            values(
                dimensions.extend_players(
                    warehouse.team_dim, warehouse.player_dim, matches_df, players_df
                )
            )
            == expected_rows
        )


def test_fact_backfill_is_idempotent(spark):
    warehouse = Warehouse.scratch(spark)
    late_lineage = make_lineage("late.json", day=90)
    matches_df = create_df(
        spark,
        schemas.CLEAN_MATCHES,
        [header(1), header(1, **late_lineage), header(2, **late_lineage)],
    )
    players_df = create_df(
        spark,
        schemas.CLEAN_PLAYERS,
        [listing("Ana"), listing("Bo"), listing("Di", "South")],
    )
    deliveries_df = create_df(
        spark,
        schemas.CLEAN_DELIVERIES,
        [
            line(runs=4),
            line(runs=6, **late_lineage),
            line(runs=1, number=2, **late_lineage),
        ],
    )

    match_fact_df = backfill_match_fact(
        warehouse, matches_df, deliveries_df, ["2023-01-01"]
    )
    delivery_fact_df = backfill_delivery_fact(
        warehouse, matches_df, players_df, deliveries_df, ["2023-01-01"]
    )
    assert values(
        match_fact_df, "match_id", "refresh_no", "bowls_played_by_team_a"
    ) == [(1, 1, 1), (2, 2, 1)]
    assert values(delivery_fact_df, "match_id", "refresh_no", "runs") == [
        (1, 1, 4),
        (2, 2, 1),
    ]
    assert backfill_match_fact(warehouse, matches_df, deliveries_df, []).count() == 0
    assert (
        backfill_delivery_fact(
            warehouse, matches_df, players_df, deliveries_df, []
        ).count()
        == 0
    )


def test_incremental_load_ingests_files_once_and_retries_corrected_rejects(spark):
    warehouse = Warehouse.scratch(spark)
    valid_json = json.dumps(make_sample_match())

    def load_files(day, **bodies):
        modified_ts = datetime.datetime(2024, 1, day)
        files = [
            {"file_name": name, "modified_ts": modified_ts, "body": body}
            for name, body in bodies.items()
        ]
        inserted_df = load_raw_incremental(
            create_df(spark, schemas.LANDED_FILES, files),
            warehouse.raw,
            warehouse.raw_rejects,
        )
        return values(inserted_df, "stg_file_name")

    assert load_files(1, a=valid_json, b=valid_json[:-1]) == ["a"]
    assert load_files(1, a=valid_json, b=valid_json[:-1]) == []
    assert load_files(2, a=valid_json, b=valid_json) == ["b"]
    assert values(warehouse.raw_rejects.read(), "stg_file_name") == ["b"]


def test_incremental_load_preserves_rejects_after_crash_between_table_writes(spark):
    warehouse = Warehouse.scratch(spark)
    landed_file = {
        "file_name": "a",
        "modified_ts": datetime.datetime(2024, 1, 1),
        "body": json.dumps([make_sample_match(), 7]),
    }
    files_df = create_df(spark, schemas.LANDED_FILES, [landed_file])
    with crashing_once_per_table() as crash:
        crash.run_until_it_passes(
            lambda: load_raw_incremental(files_df, warehouse.raw, warehouse.raw_rejects)
        )
    assert crash.tables == {"raw", "raw_rejects"}
    assert (
        warehouse.raw.read().count(),
        values(warehouse.raw_rejects.read(), "reason"),
    ) == (1, ["not_object"])


def test_document_merge_keeps_highest_revision_and_is_idempotent(spark, tmp_path):
    def make_duplicated_raw_df(*specs):
        rows = [
            make_raw_row(
                make_sample_match(match_id, venue=name)
                | {"meta": {"revision": revision}},
                name=name,
                day=day,
            )
            for match_id, revision, name, day in specs
        ]
        return create_df(spark, schemas.RAW, rows * 2)

    current_docs = CurrentDocuments(spark, str(tmp_path))
    current_docs.merge(make_duplicated_raw_df((1, 2, "a", 1), (2, "n/a", "b", 5)))
    updates_df = make_duplicated_raw_df(
        (1, 1, "stale", 9),
        (2, "1", "revised", 2),
        (3, 1, "new", 1),
        (None, 1, "keyless", 1),
    )
    assert values(current_docs.merge(updates_df), "match_id", "outcome") == [
        (1, "kept"),
        (2, "updated"),
        (3, "inserted"),
    ]
    rows_before_rerun = values(current_docs.table.read())
    assert values(current_docs.merge(updates_df), "outcome") == ["kept"] * 3

    assert values(current_docs.table.read()) == rows_before_rerun
    venues_df = current_docs.table.read().selectExpr(
        "match_id", "get_json_object(info, '$.venue')"
    )
    assert values(venues_df) == [(1, "a"), (2, "revised"), (3, "new")]
    assert values(current_docs.quarantine.read(), "stg_file_name") == ["keyless"] * 2


def test_venue_merge_keeps_latest_valid_value_per_column_and_is_idempotent(
    spark, tmp_path
):
    venue_dim = Warehouse(spark, tmp_path).venue_dim
    rejects = Table(spark, tmp_path, SHEET_REJECTS)
    existing_venue = {"venue_id": 8, "venue_name": "Quay", "city": "NA", "pitch": "Mat"}
    venue_dim.replace(create_df(spark, schemas.VENUE_DIM, [existing_venue]))
    sheets = [
        {"venue_name": "Quay", "capacity": "100", "curator": "Jo"},
        {"venue_name": "Quay", "city": "null", "capacity": "lots", "curator": "Kit"},
        {"venue_name": "", "capacity": "5"},
        {"venue_name": "Top", "city": "Hill"},
    ]
    rows = [
        {"sheet_id": sheet_id, "sent_ts": datetime.datetime(2024, 1, 1), **sheet}
        for sheet_id, sheet in enumerate(sheets)
    ]
    for _ in range(2):
        merge_venue_sheets(
            create_df(spark, schemas.VENUE_SHEETS, rows), venue_dim, rejects
        )
        venue_rows = values(
            venue_dim.read(), "venue_id", "venue_name", "capacity", "curator", "pitch"
        )
        assert venue_rows == [
            (8, "Quay", 100, "Kit", "Mat"),
            (9, "Top", None, None, None),
        ]
        rejected_rows = values(rejects.read(), "sheet_id", "reason", "value")
        assert rejected_rows == [
            (1, "invalid_value", "lots"),
            (2, "missing_venue_name", None),
        ]
