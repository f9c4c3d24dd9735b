"""Tests that key repair shuffles only the rows it must compare. All names and scores are synthetic."""

from __future__ import annotations

from scorelake.plans.key_repair import repair_match_keys
from scorelake.schemas import CLEAN_DELIVERIES, CLEAN_MATCHES, CLEAN_PLAYERS
from scorelake.sources.tables import Table
from scorelake.sources.warehouse import CleanLayer, Warehouse
from tests.support.plans import capture_explain_output
from tests.support.rows import create_df, header, line, make_lineage, values


def _run_key_repair(spark, headers, deliveries):
    tables = (
        (CLEAN_MATCHES, headers),
        (CLEAN_PLAYERS, []),
        (CLEAN_DELIVERIES, deliveries),
    )
    repaired = Warehouse.scratch(spark)
    fixtures_df = repair_match_keys(
        CleanLayer(*(create_df(spark, *table) for table in tables)), repaired
    )
    return fixtures_df, repaired.clean_deliveries.read()


def test_rewrites_unique_rows_without_shuffle(spark, monkeypatch):
    written_dfs, original_replace = {}, Table.replace

    def spy_replace(table, df):
        written_dfs[table.layout.name] = df
        return original_replace(table, df)

    monkeypatch.setattr(Table, "replace", spy_replace)
    revision_lineage = make_lineage("later.json", day=2)
    deliveries = [
        line(runs=1),
        line(runs=2, number=2),
        line(runs=6, number=2, **revision_lineage),
    ]
    _, repaired_df = _run_key_repair(
        spark, [header(1), header(2), header(2, **revision_lineage)], deliveries
    )
    assert values(repaired_df, "match_type_number", "runs") == [(1, 1), (2, 6)]
    assert "Exchange hashpartitioning" not in capture_explain_output(
        written_dfs[CLEAN_DELIVERIES.name], "simple"
    )


def test_removes_duplicates_but_keeps_rows_with_hash_collisions(spark, at_any_size):
    resend_lineage = make_lineage("again.json", day=2)
    duplicates = [line(runs=4)] * 3 + [line(runs=4, **resend_lineage)]
    # Hashing skips nulls, so these two distinct rows collide.
    collisions = [
        line(runs=None, extras=1, total=1, number=2),
        line(runs=1, extras=None, total=1, number=2),
    ]
    fixtures_df, repaired_df = _run_key_repair(
        spark,
        [header(1), header(1, **resend_lineage), header(2)],
        duplicates + collisions,
    )
    assert values(
        fixtures_df, "match_id", "revisions", "resends", "delivery_count"
    ) == [(1, 0, 1, 1), (2, 0, 0, 2)]
    assert values(repaired_df, "match_type_number", "runs", "extras") == [
        (1, 4, 0),
        (2, 1, None),
        (2, None, 1),
    ]
