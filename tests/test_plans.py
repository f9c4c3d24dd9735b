"""Test the physical plan properties that determine whether a job scales to 1000x the data."""

from __future__ import annotations

import re

import pytest

from scorelake.analytics import queries as reports
from scorelake.analytics.innings import innings_summary
from scorelake.operators.pruning import MAX_IN_LIST_KEYS, build_pruning_filter
from scorelake.plans import documents
from scorelake.plans.build import build_star
from scorelake.plans.copies import latest_copy_rows
from scorelake.plans.corrected import CorrectedStar
from scorelake.plans.facts import delivery_fact_rows, denormalise_delivery_facts
from scorelake.plans.queries import raw_preview
from scorelake.plans.raw import split_documents
from scorelake.quality import queries as audits
from scorelake.schemas import CLEAN_DELIVERIES
from scorelake.sources.datasets import read_clean_layer, read_table
from scorelake.sources.scratch import BROADCAST_LIMIT_CONF_KEY, save
from scorelake.sources.tables import Table
from scorelake.sources.warehouse import Warehouse
from scorelake.streaming.star import LOADED_MATCHES
from tests.support.rows import create_df, line, values
from tests.support.settings import LARGE_SCALE_CONF


@pytest.fixture(scope="module")
def data(data_root) -> str:
    return str(data_root / "sf0.01")


def _get_formatted_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def _count_shuffles(df) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", _get_formatted_plan(df), re.MULTILINE))


def test_files_are_parsed_once_and_split_without_a_shuffle(spark, data):
    df = split_documents(read_table(spark, data, "landing_files"))
    assert (_count_shuffles(df), _get_formatted_plan(df).count("parseJson(")) == (0, 1)
    assert "json_tuple" not in _get_formatted_plan(df)


@pytest.mark.parametrize(
    ("flatten", "roots"),
    [
        (documents.match_details, 1),
        (documents.match_players, 1),
        (documents.match_deliveries, 2),
    ],
)
def test_flattening_parses_only_required_roots_without_python_udfs(
    spark, data, flatten, roots
):
    df = flatten(read_table(spark, data, "raw_matches"))
    assert (_count_shuffles(df), _get_formatted_plan(df).count("parseJson(")) == (
        0,
        roots,
    )
    assert "Python" not in _get_formatted_plan(df)


def test_match_number_filter_is_pushed_down_and_columns_are_pruned(spark, data):
    plan = _get_formatted_plan(reports.team_totals(spark, data, match_number=4667))
    assert "EqualTo(match_type_number,4667)" in plan
    assert (
        "ReadSchema: struct<match_type_number:bigint,team_name:string,runs:bigint,extra_runs:bigint>"
        in plan
    )


@pytest.mark.parametrize(
    "report",
    [
        reports.innings_summary,
        reports.over_progression,
        reports.bowling_card,
        reports.partnerships,
    ],
)
def test_innings_reports_shuffle_deliveries_once(spark, data, report):
    assert _count_shuffles(report(spark, data)) == 1


def _count_ball_level_shuffles(df) -> int:
    """Count the shuffles whose input is at ball or delivery-line grain."""
    return len(
        re.findall(
            r"^\(\d+\) Exchange\nInput .*\b(ball_no|over_no)#",
            _get_formatted_plan(df),
            re.MULTILINE,
        )
    )


@pytest.mark.parametrize(
    "report",
    [
        reports.partnerships,
        reports.batting_card,
        audits.delivery_arithmetic_audit,
        audits.roster_gap_audit,
    ],
)
def test_ball_reports_scan_and_shuffle_deliveries_once_at_any_scale(
    spark, data, at_any_size, report
):
    df = report(spark, data)
    assert (
        _count_ball_level_shuffles(df),
        _get_formatted_plan(df).count("delivery_rows.parquet"),
    ) == (1, 1)


def test_latest_copy_rows_match_with_and_without_broadcast(
    spark, awkward_data, configure
):
    deliveries_df = read_table(spark, str(awkward_data), "delivery_rows")
    broadcast_df = latest_copy_rows(deliveries_df)
    configure(BROADCAST_LIMIT_CONF_KEY, -1)
    no_broadcast_df = latest_copy_rows(deliveries_df)
    assert (no_broadcast_df.schema, values(no_broadcast_df)) == (
        broadcast_df.schema,
        values(broadcast_df),
    )


def test_delivery_fact_key_and_name_lookups_each_shuffle_once_without_broadcast(
    spark, data, configure
):
    clean = read_clean_layer(spark, data)
    warehouse = Warehouse.scratch(spark)
    build_star(clean, warehouse)
    configure(BROADCAST_LIMIT_CONF_KEY, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert (
        _count_ball_level_shuffles(delivery_fact_rows(clean.deliveries, warehouse)) == 1
    )
    assert (
        _count_ball_level_shuffles(
            denormalise_delivery_facts(warehouse.delivery_fact.read(), warehouse)
        )
        == 1
    )
    assert (
        _count_ball_level_shuffles(CorrectedStar(warehouse).delivery_rows(clean)) == 1
    )
    assert (
        _count_ball_level_shuffles(CorrectedStar(warehouse).load_delivery_fact(clean))
        == 1
    )


def test_top_ten_applies_partial_rank_limit_before_shuffle(spark, data):
    assert re.search(
        r"rank\(.*\), 10, Partial",
        _get_formatted_plan(reports.season_run_leaders(spark, data)),
    )


def test_delivery_key_lookup_avoids_shuffle_with_small_dimensions(
    spark, data, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    clean = read_clean_layer(spark, data)
    warehouse = Warehouse.scratch(spark)
    build_star(clean, warehouse)
    assert _count_shuffles(delivery_fact_rows(clean.deliveries, warehouse)) == 0


def test_skewed_partition_is_split_when_lookup_is_too_large_to_broadcast(
    spark, configure
):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "40",
    }
    for key, value in (LARGE_SCALE_CONF | skew_conf).items():
        configure(key, value)
    balls = save(
        spark.range(0, 300_000, 1, 8).selectExpr(
            "IF(id % 3 = 0, 0, id % 5000) AS batter", "hash(id) AS runs"
        )
    )
    joined_df = balls.rows.join(balls.totals("batter", best="max(runs)"), "batter").agg(
        {"runs": "max", "best": "max"}
    )
    joined_df.collect()
    assert "skew=true" in _get_formatted_plan(joined_df)


def test_small_key_set_is_pushed_down_to_large_table_scan(spark, configure):
    configure(BROADCAST_LIMIT_CONF_KEY, 1000)
    table = Warehouse.scratch(spark).clean_deliveries
    table.replace(
        create_df(
            spark, CLEAN_DELIVERIES, [line(number=match_id) for match_id in range(9)]
        )
    )
    filtered_df = table.rows_with(
        save(spark.range(3, 5).toDF("match_type_number")), "match_type_number"
    )
    assert "In(match_type_number, [3,4])" in _get_formatted_plan(filtered_df)
    assert values(filtered_df, "match_type_number") == [3, 4]


def test_large_key_set_is_pushed_down_as_ranges_that_skip_gaps(
    spark, tmp_path, configure
):
    configure(BROADCAST_LIMIT_CONF_KEY, 1000)
    table = Table(spark, tmp_path, LOADED_MATCHES)
    table.replace(
        spark.range(0, 200_000, 1, 1).selectExpr(
            "id * 7919 % 200000 AS match_type_number"
        )
    )
    assert [row[0] for row in table.read().take(3)] == [0, 1, 2]

    keys = save(
        spark.range(170_000, 195_000).union(spark.range(5, 7)).toDF("match_type_number")
    )
    assert (
        table.read().filter(build_pruning_filter(keys, "match_type_number")).count()
        == keys.count
        > MAX_IN_LIST_KEYS
    )
    filtered_df = table.rows_with(keys, "match_type_number")
    assert "GreaterThanOrEqual(match_type_number,170000)" in _get_formatted_plan(
        filtered_df
    )
    assert filtered_df.count() == keys.count


def test_deduplication_handles_skew_from_many_copies_and_reloads(spark, at_any_size):
    over_df = create_df(
        spark, CLEAN_DELIVERIES, [line(ball, runs=1) for ball in range(1, 7)]
    )
    reloads_df = over_df.selectExpr("*", "explode(sequence(1, 20000)) AS again").drop(
        "again"
    )
    copies_df = over_df.drop("match_type_number", "stg_file_row_number").selectExpr(
        "*",
        "2L AS match_type_number",
        "explode(sequence(1L, 20000L)) AS stg_file_row_number",
    )
    df = reloads_df.unionByName(copies_df)
    assert latest_copy_rows(df).count() == 12
    assert values(innings_summary(df), "match_id", "total_runs") == [(1, 6), (2, 6)]


def test_preview_returns_ten_stored_rows_and_prunes_innings_column(spark, data):
    preview_df = raw_preview(spark, data)
    stored_rows = values(read_table(spark, data, "raw_matches"), *preview_df.columns)
    preview_rows = values(preview_df)
    assert len(preview_rows) == 10 and all(
        preview_rows.count(row) <= stored_rows.count(row) for row in preview_rows
    )
    assert "innings" not in _get_formatted_plan(preview_df)
