"""Test scan pruning for micro-batches that touch many matches. All names and scores are synthetic."""

from __future__ import annotations

import re

import pytest

from scorelake.operators.pruning import MAX_IN_LIST_KEYS
from scorelake.sources.scratch import BROADCAST_LIMIT_CONF_KEY
from scorelake.sources.tables import Table
from scorelake.streaming import queries
from tests.support.plans import capture_explain_output
from tests.support.rows import add_parquet_file, header, line, make_lineage, values

# The JVM does not JIT-compile methods above this bytecode size, however often they run.
_MAX_COMPILED_BYTES = 8000
_NON_CONTIGUOUS_KEYS = range(0, 3 * (MAX_IN_LIST_KEYS + 1), 3)


@pytest.fixture
def scan_method_bytes(monkeypatch, configure):
    """Record the codegen method sizes of scans that look up affected matches in a large state table."""
    configure(BROADCAST_LIMIT_CONF_KEY, 1000)
    configure("spark.sql.adaptive.enabled", "false")
    sizes, original_rows_with = [], Table.rows_with

    def rows_with_spy(*args):
        df = original_rows_with(*args)
        sizes.extend(
            map(
                int,
                re.findall(
                    r"maxMethodCodeSize:(\d+)", capture_explain_output(df, "codegen")
                ),
            )
        )
        return df

    monkeypatch.setattr(Table, "rows_with", rows_with_spy)
    return sizes


def test_scoreboard_scan_of_non_contiguous_keys_stays_under_jit_limit(
    spark, tmp_path, scan_method_bytes
):
    add_parquet_file(tmp_path, "match_headers", map(header, _NON_CONTIGUOUS_KEYS))
    add_parquet_file(
        tmp_path,
        "delivery_rows",
        [line(runs=match_id % 7, number=match_id) for match_id in _NON_CONTIGUOUS_KEYS],
    )
    scores = values(
        queries.stream_match_scoreboard(spark, str(tmp_path)), "match_id", "first_score"
    )
    assert scores == [(match_id, match_id % 7) for match_id in _NON_CONTIGUOUS_KEYS]
    assert max(scan_method_bytes) < _MAX_COMPILED_BYTES


def test_team_totals_scan_of_non_contiguous_keys_stays_under_jit_limit(
    spark, tmp_path, scan_method_bytes
):
    for day, runs in ((1, 4), (2, 6)):
        add_parquet_file(
            tmp_path,
            "delivery_rows",
            [
                line(1, runs, match_id, **make_lineage(day=day))
                for match_id in _NON_CONTIGUOUS_KEYS
            ],
        )
        totals = values(
            queries.stream_current_team_totals(
                spark, str(tmp_path), str(tmp_path / "state")
            )
        )
        assert totals == [
            (
                "North",
                len(_NON_CONTIGUOUS_KEYS),
                len(_NON_CONTIGUOUS_KEYS),
                runs * len(_NON_CONTIGUOUS_KEYS),
                0,
            )
        ]
    assert max(scan_method_bytes) < _MAX_COMPILED_BYTES
