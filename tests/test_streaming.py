"""Streaming results match the full-table result regardless of micro-batch boundaries or crashes."""

from __future__ import annotations

import pytest

from scorelake.schemas import RAW
from scorelake.sources.tables import Table
from scorelake.sources.warehouse import Warehouse
from scorelake.streaming import expected_sql, queries
from scorelake.streaming.dedup import DocumentDeduplicator
from scorelake.streaming.feeds import ReceiptLog, consume_new_rows
from scorelake.streaming.scores import SEEN_LINES
from tests.support.awkward import EdgeCaseDataGenerator
from tests.support.comparison import assert_matches_sql
from tests.support.crashes import crashing_once_per_table
from tests.support.documents import make_sample_match, make_raw_row
from tests.support.rows import (
    add_parquet_file,
    create_df,
    header,
    line,
    make_lineage,
    values,
)

STREAMING_QUERY_NAMES = [
    name
    for name in dir(queries)
    if name.startswith("stream_") and hasattr(expected_sql, name.upper())
]


@pytest.mark.parametrize("name", STREAMING_QUERY_NAMES)
def test_out_of_order_batches_with_crashes_match_expected_sql(spark, tmp_path, name):
    """Rows are in random order, so deliveries and document versions span batches and older versions arrive late."""
    data_dir = tmp_path / "data"
    tables = EdgeCaseDataGenerator(seed=2).tables()

    def run_query():
        return getattr(queries, name)(
            spark, str(data_dir), state_dir=str(tmp_path / "state")
        )

    for table, rows in tables.items():
        add_parquet_file(data_dir, table, rows[::2])
    run_query()
    for table, rows in tables.items():
        add_parquet_file(data_dir, table, rows[1::2])
    with crashing_once_per_table() as crash:
        crash.run_until_it_passes(run_query)

    assert crash.tables
    assert_matches_sql(run_query(), getattr(expected_sql, name.upper()), data_dir)


def test_newer_version_retracts_team_totals_and_stale_version_is_ignored(
    spark, tmp_path
):
    versions = [("North", 4, 2), ("South", 6, 3), ("West", 1, 1)]
    totals = []
    for team, runs, day in versions:
        add_parquet_file(
            tmp_path,
            "delivery_rows",
            [line(runs=runs, team_name=team, **make_lineage(day=day))],
        )
        totals += values(
            queries.stream_current_team_totals(
                spark, str(tmp_path), str(tmp_path / "state")
            )
        )
    assert totals == [
        ("North", 1, 1, 4, 0),
        ("South", 1, 1, 6, 0),
        ("South", 1, 1, 6, 0),
    ]


@pytest.mark.parametrize(
    "query", [queries.stream_current_team_totals, queries.stream_match_scoreboard]
)
def test_backlog_is_sorted_in_small_partitions_and_session_conf_is_restored(
    spark, tmp_path, configure, query
):
    """With an 8 MB open cost per file, the session config would pack all four files into one partition."""
    for name, value in {
        "maxPartitionBytes": "128m",
        "openCostInBytes": "8m",
        "minPartitionNum": 1,
    }.items():
        configure(f"spark.sql.files.{name}", value)
    add_parquet_file(tmp_path, "match_headers", [header()])
    for ball in range(1, 5):
        add_parquet_file(tmp_path, "delivery_rows", [line(ball, runs=6)])
    (scores,) = values(query(spark, str(tmp_path), str(tmp_path / "state")))
    assert 24 in scores
    assert len(Table(spark, tmp_path / "state", SEEN_LINES).read().inputFiles()) == 4
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "128m"


def test_duplicate_document_is_emitted_only_once(spark, tmp_path):
    original = make_raw_row(make_sample_match(1), name="a.json")
    other = make_raw_row(make_sample_match(2), name="b.json")
    for rows in (
        [original, original],
        [original | {"stg_file_name": "again.json"}, other],
    ):
        add_parquet_file(tmp_path, "raw_matches", rows)
        queries.stream_document_dedup(spark, str(tmp_path), str(tmp_path / "state"))
    deduplicated_df = DocumentDeduplicator(
        spark, str(tmp_path / "state")
    ).documents.read()
    assert values(deduplicated_df, "stg_file_name", "info") == [
        ("a.json", original["info"]),
        ("b.json", other["info"]),
    ]


def test_consumers_track_independent_offsets_and_idle_without_new_rows(spark, tmp_path):
    raw_table = Warehouse(spark, tmp_path).raw
    receipt_log = ReceiptLog(raw_table, str(tmp_path / "receipts"))
    batches = []
    for name in ("a.json", "b.json", None):
        if name:
            raw_table.append(
                create_df(
                    spark, RAW, [make_raw_row(make_sample_match(), name=name)] * 2
                )
            )
        consume_new_rows(
            raw_table,
            "watcher",
            lambda batch_df, label: batches.append(values(batch_df, "stg_file_name")),
        )
        receipt_log.receive("prompt")
    receipt_log.receive("lagging")

    assert batches == [["a.json"] * 2, ["b.json"] * 2]
    assert values(
        receipt_log.per_file(["prompt", "lagging"]).drop("last_modified_ts")
    ) == [
        (consumer, name, 2, 1)
        for consumer in ("lagging", "prompt")
        for name in ("a.json", "b.json")
    ]
