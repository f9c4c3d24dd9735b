"""Tests for compaction, key repair and restatement. All names and scores are synthetic."""

from __future__ import annotations

import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from scorelake.plans import compaction
from scorelake.plans.key_repair import copy_map, repair_match_keys
from scorelake.plans.restatement import RestatedStar
from scorelake.schemas import CLEAN_DELIVERIES, CLEAN_MATCHES, CLEAN_PLAYERS, RAW
from scorelake.sources.warehouse import CleanLayer, Warehouse
from tests.support.crashes import crashing_once_per_table
from tests.support.rows import create_df, header, line, make_lineage, listing, values


def _make_clean_layer(spark, *tables):
    return CleanLayer(
        *(
            create_df(spark, *table)
            for table in zip((CLEAN_MATCHES, CLEAN_PLAYERS, CLEAN_DELIVERIES), tables)
        )
    )


def test_compaction_preserves_rows_and_writes_sorted_files_without_splitting_matches(
    spark, monkeypatch
):
    table = Warehouse.scratch(spark).clean_deliveries
    for day in (1, 2):
        deliveries = [
            line(runs=None, number=number, **make_lineage(day=day))
            for number in range(60, 0, -day)
        ]
        table.append(create_df(spark, CLEAN_DELIVERIES, deliveries * 2))
    rows_before = values(table.read())
    target_bytes = table.current_version().size_bytes() // 3

    with monkeypatch.context() as checksum_patch, pytest.raises(
        RuntimeError, match="differ"
    ):
        checksum_patch.setattr(compaction, "_checksum", lambda df: df.inputFiles())
        compaction.compact(table)
    assert len(table.loads()) == 2
    report = values(compaction.compact_tables({"lines": table}, target_bytes))

    paths = Path(table.current_version().location).rglob("*.parquet")
    keys_per_file = sorted(pq.read_table(path)[0].to_pylist() for path in paths)
    assert len(keys_per_file) > 2 and sum(keys_per_file, []) == sorted(
        row[0] for row in rows_before
    )
    file_no_by_key = {
        key: file_no for file_no, keys in enumerate(keys_per_file, 1) for key in keys
    }
    assert report == [
        ("lines", n, 2 - n % 2, 4 - n % 2 * 2, 2 - n % 2, file_no_by_key[n])
        for n in range(1, 61)
    ]
    assert values(table.read()) == rows_before
    table.append(create_df(spark, CLEAN_DELIVERIES, [line()]))
    assert table.read().count() == len(rows_before) + 1


@pytest.mark.parametrize("n_files", [1, 2])
def test_compaction_sorts_large_file_in_small_runs_and_merges_them_in_order(
    spark, monkeypatch, n_files
):
    table = Warehouse.scratch(spark).clean_deliveries
    match_numbers = [i * 7 % 200 for i in range(600)]
    table.append(
        create_df(
            spark, CLEAN_DELIVERIES, [line(number=number) for number in match_numbers]
        )
    )
    run_sizes = []
    original_write_runs = compaction._write_runs

    def spy_write_runs(*args):
        runs = original_write_runs(*args)
        run_sizes.extend(pq.read_metadata(run.location).num_rows for run in runs)
        return runs

    monkeypatch.setattr(compaction, "_write_runs", spy_write_runs)
    compaction.compact(
        table, table.current_version().size_bytes() // n_files + 1, run_rows=50
    )

    paths = Path(table.current_version().location).rglob("*.parquet")
    keys_per_file = sorted(pq.read_table(path)[0].to_pylist() for path in paths)
    assert len(keys_per_file) == n_files and sum(keys_per_file, []) == sorted(
        match_numbers
    )
    assert sum(len(set(keys)) for keys in keys_per_file) == 200
    assert sum(run_sizes) == 600 and max(run_sizes) <= 75


def test_key_repair_keeps_latest_revision_of_each_fixture_and_ignores_resends(spark):
    # Match number 1 has an original, its revision, a resend of the original, a different match, and a headerless copy.
    sources = [
        make_lineage(name, day)
        for day, name in enumerate(["first", "revised", "resent", "other", "lost"])
    ]
    existing_id = 10**12 + 1
    headers = [
        header(**sources[0]),
        header(first_team="South", second_team="North", **sources[1]),
        header(**sources[2]),
    ]
    headers += [
        header(gender=None, **sources[3]),
        header(match_type_number=existing_id),
    ]
    roster = [listing("Ana", **lineage) for lineage in sources] * 2
    deliveries = [
        line(runs=runs, **lineage) for runs, lineage in zip([4, 6, 4, 1, 2], sources)
    ]
    repaired = Warehouse.scratch(spark)

    fixtures_df = repair_match_keys(
        _make_clean_layer(spark, headers * 2, roster, deliveries), repaired
    )

    new_id = 2 * 10**12 + 1
    assert values(
        fixtures_df,
        "fixture_no",
        "match_id",
        "revisions",
        "resends",
        "stg_file_name",
        "roster_count",
    ) == [
        (1, 1, 1, 1, "revised", 1),
        (1, existing_id, 0, 0, "a.json", 0),
        (2, new_id, 0, 0, "other", 1),
    ]
    assert values(repaired.clean_deliveries.read(), "match_type_number", "runs") == [
        (1, 6),
        (new_id, 1),
    ]
    assert values(
        copy_map(repaired).read().filter("match_type_number = 1"),
        "stg_file_name",
        "match_id",
        "kind",
    ) == [
        *[
            ("first", 1, "original"),
            ("other", new_id, "original"),
            ("resent", 1, "resend"),
            ("revised", 1, "revision"),
        ]
    ]
    assert values(
        repaired.quarantine(repaired.clean_deliveries).read(), "runs", "reason"
    ) == [(2, "no_header")]


def test_restatement_atomically_replaces_only_revised_match_in_both_fact_tables(spark):
    def read_facts():
        match_fact_df, delivery_fact_df = star.read()
        scores = values(match_fact_df, "match_id", "team_a_id", "total_score_by_team_a")
        return scores, values(delivery_fact_df, "match_id", "batter_id", "runs")

    star = RestatedStar(Warehouse.scratch(spark))
    headers = [header(1), header(2)]
    roster = [listing("Ana", number=2)]
    deliveries = [line(1, 4), line(2, 1), line(1, 2, number=2)]
    star.refresh(_make_clean_layer(spark, headers, roster, deliveries))
    initial_facts = ([(1, 1, 5), (2, 1, 2)], [(1, 1, 1), (1, 1, 4), (2, 1, 2)])

    revised = _make_clean_layer(
        spark,
        headers,
        roster,
        [*deliveries, line(1, 6, **make_lineage("late.json", day=9))],
    )
    with crashing_once_per_table() as injector, pytest.raises(OSError):
        injector.tables |= {"match_fact_corrected", "delivery_fact_corrected"}
        star.refresh(revised)
    assert read_facts() == initial_facts
    assert [values(star.refresh(revised)) for _ in range(2)] == [[1], []]
    assert read_facts() == ([(1, 1, 6), (2, 1, 2)], [(1, 1, 6), (2, 1, 2)])
