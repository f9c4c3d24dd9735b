"""Test warehouse refreshes: incremental, after a bulk build, with no new data, and after stops and crashes."""

from __future__ import annotations

from pathlib import Path

import pytest

from scorelake.cli import main
from scorelake.plans.build import build_warehouse
from scorelake.plans.facts import denormalise_delivery_facts, denormalise_match_facts
from scorelake.plans.reconciliation import rows_per_match
from scorelake.sources.warehouse import Warehouse
from scorelake.streaming import refresh as refreshing
from scorelake.streaming.refresh import count_added_rows, refresh
from tests.support.crashes import crashing_once_per_table
from tests.support.documents import make_sample_match, write_landing_file
from tests.support.rows import values


def _make_match_with_new_members() -> dict:
    """Build a match with a new team that sorts first, and a new venue, format and date."""
    document = make_sample_match(
        2, venue="Top Field", match_type="T20", dates=["2023-12-29"]
    )
    document["info"]["teams"] = ["North Isle", "Eastholm"]
    document["info"]["toss"]["winner"] = "Eastholm"
    document["info"]["players"] = {
        "North Isle": ["Ana", "Bo", "Cy"],
        "Eastholm": ["Gu"],
    }
    return document


def _snapshot_warehouse(warehouse: Warehouse) -> list:
    """Return the warehouse contents with facts denormalised, since surrogate keys depend on load order."""
    return [
        *[
            values(table.read())
            for table in (warehouse.raw, warehouse.raw_rejects, *warehouse.clean_tables)
        ],
        values(warehouse.quarantine(warehouse.clean_deliveries).read()),
        values(denormalise_match_facts(warehouse.match_fact.read(), warehouse)),
        values(denormalise_delivery_facts(warehouse.delivery_fact.read(), warehouse)),
    ]


def _get_dimension_members(warehouse: Warehouse) -> set:
    return {
        (table.layout.name, row)
        for table in warehouse.dimensions
        for row in values(table.read())
    }


@pytest.fixture(scope="module")
def waves():
    return {
        "first.json": [make_sample_match(1), make_sample_match(None)],
        "second.json.gz": [_make_match_with_new_members(), "stray"],
    }


@pytest.fixture(scope="module")
def built_at_once(spark, tmp_path_factory, waves):
    landing = tmp_path_factory.mktemp("landing")
    for name, content in waves.items():
        write_landing_file(landing, name, content)
    return _snapshot_warehouse(
        build_warehouse(spark, str(landing), str(tmp_path_factory.mktemp("warehouse")))
    )


def test_incremental_load_matches_bulk_build_and_preserves_keys(
    spark, tmp_path, waves, built_at_once
):
    landing = tmp_path / "landing"
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    write_landing_file(landing, "first.json", waves["first.json"])
    first = refresh(spark, str(landing), warehouse.root)
    initial_members = _get_dimension_members(warehouse)
    write_landing_file(landing, "second.json.gz", waves["second.json.gz"])
    second = refresh(spark, str(landing), warehouse.root)
    noop = refresh(spark, str(landing), warehouse.root)

    assert _snapshot_warehouse(warehouse) == built_at_once
    assert initial_members < _get_dimension_members(warehouse)
    assert not any(noop.values())
    added = {
        name: counts
        for name, *counts in values(
            count_added_rows(warehouse, first=first, second=second, idle=noop)
        )
    }
    assert (added["date_dim"], added["player_dim"], added["match_fact"]) == (
        [1, 2, 0, 3],
        [6, 1, 0, 7],
        [1, 1, 0, 2],
    )


def test_refresh_after_bulk_build_does_not_update_existing_facts(spark, tmp_path):
    landing = tmp_path / "landing"
    write_landing_file(
        landing, "bulk.json", [make_sample_match(1), make_sample_match(3, city=None)]
    )
    warehouse = build_warehouse(spark, str(landing), str(tmp_path / "warehouse"))
    write_landing_file(
        landing,
        "later.json",
        [make_sample_match(1), make_sample_match(2), make_sample_match(3)],
    )
    refresh(spark, str(landing), warehouse.root)
    assert values(rows_per_match(warehouse)) == [
        (1, 2, 12, 20, 1, 10),
        (2, 1, 6, 10, 1, 10),
        (3, 2, 12, 20, 1, 10),
    ]


def test_late_arriving_players_resolve_pending_deliveries_without_rescan(
    spark, tmp_path
):
    landing = tmp_path / "landing"
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    write_landing_file(
        landing, "no sheets.json", make_sample_match(1, players={}, city=None)
    )
    (load,) = refresh(spark, str(landing), warehouse.root)["clean_deliveries"]
    assert values(
        rows_per_match(warehouse), "match_fact_rows", "delivery_fact_rows"
    ) == [(0, 0)]

    # Corrupt these files so that any attempt to reread them fails the test.
    for parquet_file in Path(
        warehouse.clean_deliveries.current_version().location, load
    ).rglob("*.parquet"):
        parquet_file.write_bytes(b"not Parquet")
    write_landing_file(
        landing, "sheets only.json", make_sample_match(1) | {"innings": []}
    )
    refresh(spark, str(landing), warehouse.root)

    assert values(
        warehouse.match_fact.read(), "bowls_played_by_team_a", "total_score_by_team_a"
    ) == [(7, 16)]
    assert warehouse.delivery_fact.read().count() == 10


def test_refresh_processes_pending_rows_without_reading_previous_loads(spark, tmp_path):
    landing = tmp_path / "landing"
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    early_arriving_match = make_sample_match(3, outcome={"winner": "Eastholm"})
    early_arriving_match["info"]["players"]["Eastholm"] = ["Hal"]
    write_landing_file(
        landing, "first.json", [make_sample_match(1), early_arriving_match]
    )
    refresh(spark, str(landing), warehouse.root)

    # Corrupt these files so that any attempt to reread them fails the test.
    for table in (warehouse.raw, *warehouse.clean_tables, *warehouse.facts):
        for parquet_file in Path(table.current_version().location).glob(
            "added-*/**/*.parquet"
        ):
            parquet_file.write_bytes(b"not Parquet")
    write_landing_file(
        landing, "second.json", [make_sample_match(1), _make_match_with_new_members()]
    )
    added = refresh(spark, str(landing), warehouse.root)

    assert values(warehouse.match_fact.read(added["match_fact"]), "match_id") == [2, 3]
    assert set(
        values(warehouse.delivery_fact.read(added["delivery_fact"]), "match_id")
    ) == {2}
    assert values(warehouse.player_dim.read(added["player_dim"]), "player_name") == [
        "Gu",
        "Hal",
    ]


def test_refresh_completes_prefix_filtered_build_after_compaction(
    tmp_path, spark, waves, built_at_once
):
    landing = tmp_path / "landing"
    root = str(tmp_path / "warehouse")
    for name, content in waves.items():
        write_landing_file(landing, name, content)
    assert values(
        build_warehouse(spark, str(landing), root, "fir").load_history.read(),
        "file_name",
    ) == ["first.json"]
    main(["compact", root])
    refresh(spark, str(landing), root)
    assert _snapshot_warehouse(Warehouse(spark, root)) == built_at_once


def test_crash_before_each_table_commit_causes_no_data_loss_or_duplicates(
    spark, tmp_path, waves, built_at_once
):
    landing = tmp_path / "landing"
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    for name, content in waves.items():
        write_landing_file(landing, name, content)
    with crashing_once_per_table() as crash:
        crash.run_until_it_passes(lambda: refresh(spark, str(landing), warehouse.root))
    assert {
        "raw",
        "raw_rejects",
        "clean_deliveries",
        "player_dim",
        "match_fact",
        "delivery_fact",
    } <= crash.tables
    assert _snapshot_warehouse(warehouse) == built_at_once


def test_refresh_stops_after_requested_step(spark, tmp_path):
    write_landing_file(tmp_path / "landing", "match.json", make_sample_match())
    added = refresh(
        spark,
        str(tmp_path / "landing"),
        str(tmp_path / "warehouse"),
        through="clean_matches",
    )
    assert [name for name, loads in added.items() if loads] == ["raw", "clean_matches"]


def test_refreshes_start_five_minutes_apart(monkeypatch):
    sleep_durations = []

    def fake_sleep(seconds):
        sleep_durations.append(seconds)
        if len(sleep_durations) == 2:
            raise KeyboardInterrupt

    monkeypatch.setattr(refreshing, "refresh", lambda *args: {})
    monkeypatch.setattr(refreshing, "sleep", fake_sleep)
    with pytest.raises(KeyboardInterrupt):
        refreshing.run_refresh_loop(None, "landing", "warehouse")
    assert sleep_durations == pytest.approx([300, 300], abs=1)
