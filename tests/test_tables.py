"""Tests for atomic table writes and the shared checkpoint directory for intermediate results."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from scorelake.schemas import TableSpec, optional, required
from scorelake.sources.datasets import read_table
from scorelake.sources.keyed_tables import KeyedTable
from scorelake.sources.scratch import (
    BROADCAST_LIMIT_CONF_KEY,
    CHECKPOINT_DIR_CONF_KEY,
    save,
    get_checkpoint_dir,
)
from scorelake.sources.tables import BASE_LOAD, Table, WorkingCopy, write_or_quarantine
from tests.support.rows import create_df, values

SCORES = TableSpec(
    "scores", required(name="string") + optional(runs="bigint"), natural_key=("name",)
)


@pytest.fixture
def scores(spark):
    return lambda **runs: create_df(
        spark, SCORES, [{"name": name, "runs": value} for name, value in runs.items()]
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path, SCORES)


def test_unwritten_table_is_empty_with_declared_schema(table):
    assert table.read().dtypes == [("name", "string"), ("runs", "bigint")]
    assert table.read().count() == 0


def test_replace_overwrites_rows_and_preserves_reader_snapshots(table, scores):
    table.replace(scores(a=1))
    table.append(scores(b=2))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("runs > 1"))
    assert values(table.read()) == [("b", 2)]
    assert values(snapshot_df) == [("a", 1), ("b", 2)]


def test_labelled_append_is_idempotent(table, scores):
    table.append(scores(a=1), "first")
    assert values(table.append(scores(a=9), "first")) == [("a", 1)]
    table.append(scores(a=1))
    assert values(table.read()) == [("a", 1), ("a", 1)]


def test_rows_are_cast_and_null_filled_to_match_declared_schema(spark, table):
    table.append(spark.sql("SELECT '4' AS runs, 7 AS name, true AS unlisted"))
    table.append(spark.sql("SELECT 'b' AS name"))
    assert values(table.read()) == [("7", 4), ("b", None)]


def test_null_in_required_column_aborts_entire_write(spark, table, scores):
    table.replace(scores(a=1))
    invalid_df = spark.range(0, 40, 1, 4).selectExpr("nullif(id, 39) AS name")
    for write in (table.append, table.replace):
        with pytest.raises(Exception, match="scores.name is required"):
            write(invalid_df)
    assert values(table.read()) == [("a", 1)]


def test_nothing_is_committed_when_validation_fails(spark, tmp_path, table, scores):
    quarantine = Table(spark, tmp_path, SCORES.quarantine())
    df = scores(a=1, b=2).selectExpr("*", "IF(runs > 1, 'too many', NULL) AS reason")

    def fail_validation(row_count):
        raise ValueError(f"{row_count} rows")

    with pytest.raises(ValueError, match="2 rows"):
        write_or_quarantine(df, table, quarantine, BASE_LOAD, fail_validation)
    assert table.loads() == quarantine.loads() == []
    write_or_quarantine(df, table, quarantine, BASE_LOAD)
    assert (values(table.read()), values(quarantine.read())) == (
        [("a", 1)],
        [("b", 2, "too many")],
    )


def test_working_copy_stores_only_its_own_changes(spark, tmp_path, scores):
    working_copy = WorkingCopy(scores(a=1), tmp_path, SCORES)
    working_copy.append(scores(b=2))
    assert values(working_copy.read(), "name") == ["a", "b"]
    assert values(Table(spark, tmp_path, SCORES).read(), "name") == ["b"]
    working_copy.replace(scores(c=3))
    assert values(working_copy.read(), "name") == ["c"]


def test_upserts_keep_one_row_per_key_across_compaction(
    spark, tmp_path, scores, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "FOLD_AFTER", 3)
    table = KeyedTable(spark, tmp_path, SCORES)
    table.upsert(scores(a=1, b=1), "1")
    table.upsert(scores(b=2, c=2), "2")
    table.upsert(scores(b=3), "3")
    assert values(table.read()) == [("a", 1), ("b", 3), ("c", 2)]
    for _ in range(2):
        table.accumulate(scores(a=10, d=4), "4")
    assert values(table.read()) == [("a", 11), ("b", 3), ("c", 2), ("d", 4)]


def test_broadcast_hint_is_applied_only_within_size_limit(table, scores, configure):
    table.replace(scores(abcde=1))
    materialized = save(table.read(), most="max(runs)")
    assert (materialized.count, materialized.measures) == (1, {"most": 1})
    for limit, expect_broadcast in ((1 << 20, True), (5, False)):
        configure(BROADCAST_LIMIT_CONF_KEY, limit)
        for lookup_df in (table.lookup(), materialized.lookup()):
            assert (
                "broadcast" in lookup_df._jdf.queryExecution().analyzed().toString()
            ) == expect_broadcast


def test_intermediate_results_use_configured_checkpoint_dir(spark, scores):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF_KEY)
    assert checkpoint_dir in save(scores(a=1), as_table=True).rows.inputFiles()[0]
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://somewhere:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF_KEY):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_missing_input_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="delivery_rows"):
        read_table(spark, str(tmp_path), "delivery_rows")
