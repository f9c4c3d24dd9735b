"""Incrementally maintain scores from streams of clean rows.

A batch may contain part of a ball, duplicates, or a newer or older version of a match that arrived years earlier, so a
running sum alone is not reliable. Each job stores the few columns it needs from every delivery line in a Parquet state
table, recomputes the matches affected by a batch from that table, and upserts only what changed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scorelake.functions.expressions import with_sql_columns, named
from scorelake.operators.stacking import union_by_name
from scorelake.plans.balls import collapse_to_balls, latest_balls, totals_by_team
from scorelake.plans.copies import rename_to_match_id, all_copy_rows, with_copy_id
from scorelake.schemas import (
    CLEAN_DELIVERIES,
    CLEAN_MATCHES,
    DOCUMENT_VERSION_ORDER,
    TableSpec,
    optional,
    required,
)
from scorelake.sources.keyed_tables import KeyedTable
from scorelake.sources.scratch import save
from scorelake.sources.tables import Table
from scorelake.streaming.runner import process_available_batches, small_splits

_MATCH_KEY = "match_type_number"
_MATCH_VERSION_KEY = (_MATCH_KEY, *DOCUMENT_VERSION_ORDER)
_SIDES = ("first", "second")
_TEAM_METRICS = {
    "matches": "1L",
    "balls": "count(*)",
    "total_runs": "sum(score)",
    "wickets": "sum(wickets)",
}
_DELIVERY_LINE_COLUMNS = (
    "innings_no",
    "ball_no",
    "line_no",
    "team_name",
    "runs",
    "extras",
    "player_out",
)

SEEN_LINES = CLEAN_DELIVERIES.part(
    "seen_lines", *_MATCH_VERSION_KEY, *_DELIVERY_LINE_COLUMNS, sorted_by=_MATCH_KEY
)
SEEN_HEADERS = CLEAN_MATCHES.part(
    "seen_headers",
    *_MATCH_VERSION_KEY,
    "first_team",
    "second_team",
    "winner",
    sorted_by=_MATCH_KEY,
)
SCOREBOARD = TableSpec(
    "scoreboard",
    required(
        match_id="bigint",
        stg_file_name="string",
        stg_file_row_number="bigint",
        stg_modified_ts="timestamp_ntz",
    )
    + optional(first_team="string", second_team="string", winner="string")
    + required(
        first_score="bigint",
        first_wickets="bigint",
        second_score="bigint",
        second_wickets="bigint",
    ),
    natural_key=("match_id", *DOCUMENT_VERSION_ORDER),
)
TEAM_TOTALS = TableSpec(
    "team_totals",
    required(team_name="string", **dict.fromkeys(_TEAM_METRICS, "bigint")),
    natural_key=("team_name",),
)
TEAM_ADJUSTMENTS = TableSpec(
    "team_adjustments",
    required(match_type_number="bigint") + TEAM_TOTALS.fields,
    sorted_by=_MATCH_KEY,
)


def build_scoreboard_rows(headers_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return both teams' runs and wickets for each match version that has a header."""
    totals_df = totals_by_team(
        collapse_to_balls(all_copy_rows(lines_df)),
        "copy",
        score="sum(score)",
        wickets="sum(wickets)",
    )
    metric_exprs = {
        f"{side}_{metric}": f"coalesce(by_team[{side}_team].{metric}, 0)"
        for side in _SIDES
        for metric in ("score", "wickets")
    }
    versions_df = with_copy_id(headers_df.distinct())
    return with_sql_columns(
        versions_df.join(totals_df, ["match_id", "copy"], "left"), **metric_exprs
    ).select(*SCOREBOARD.columns)


class Scoreboard:
    """Joins the header and delivery streams into a table under ``root`` with one row per document.

    Either side may arrive arbitrarily late. Deliveries are buffered in their state table until their header arrives.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root
        self.headers = Table(spark, root, SEEN_HEADERS)
        self.lines = Table(spark, root, SEEN_LINES)
        self.table = KeyedTable(spark, root, SCOREBOARD)

    def update(self, header_stream: DataFrame, delivery_stream: DataFrame) -> DataFrame:
        """Process both streams and return the scoreboard. They run sequentially because the table is single-writer."""
        for stream, state_table in (
            (delivery_stream, self.lines),
            (header_stream, self.headers),
        ):
            checkpoint_dir = f"{self.root}/progress/{state_table.layout.name}"
            with small_splits(stream.sparkSession):
                process_available_batches(
                    stream.select(*state_table.layout.columns),
                    partial(self._add, state_table),
                    checkpoint_dir,
                )
        return self.table.read()

    def _add(self, state_table: Table, batch_df: DataFrame, label: str) -> None:
        appended_df = state_table.append(batch_df, label)
        if self.headers.loads():
            affected_keys = save(appended_df.select(*_MATCH_VERSION_KEY).distinct())
            headers_df, lines_df = (
                table.rows_with(affected_keys, _MATCH_KEY)
                for table in (self.headers, self.lines)
            )
            self.table.upsert(build_scoreboard_rows(headers_df, lines_df), label)


class CurrentTeamTotals:
    """Maintains per-team totals under ``root``, counting only the latest version of each match.

    For each affected match and team, a batch records the delta between the match's current contribution and its
    previous adjustments. A newer version therefore retracts an older one, and a stale version produces no adjustment.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root
        self.lines = Table(spark, root, SEEN_LINES)
        self.adjustments = Table(spark, root, TEAM_ADJUSTMENTS)
        self.table = KeyedTable(spark, root, TEAM_TOTALS)

    def update(self, delivery_stream: DataFrame) -> DataFrame:
        """Process the available delivery rows and return the totals of teams with at least one counted ball."""
        with small_splits(delivery_stream.sparkSession):
            process_available_batches(
                delivery_stream.select(*SEEN_LINES.columns),
                self._add,
                f"{self.root}/progress",
            )
        return self.table.read().filter("balls > 0")

    def _add(self, batch_df: DataFrame, label: str) -> None:
        affected_keys = save(
            self.lines.append(batch_df, label).select(_MATCH_KEY).distinct()
        )
        group_keys = ("match_id", "team_name")
        current_df = (
            latest_balls(self.lines.rows_with(affected_keys, _MATCH_KEY))
            .groupBy(*group_keys)
            .agg(*named(**_TEAM_METRICS))
        )
        previous_df = rename_to_match_id(
            self.adjustments.rows_with(affected_keys, _MATCH_KEY)
        )
        retractions_df = with_sql_columns(
            previous_df, **{name: f"-{name}" for name in _TEAM_METRICS}
        )
        deltas_df = (
            union_by_name([current_df, retractions_df])
            .groupBy(*group_keys)
            .agg(*named(**{name: f"sum({name})" for name in _TEAM_METRICS}))
        )
        changed_df = deltas_df.filter(
            " OR ".join(f"{name} != 0" for name in _TEAM_METRICS)
        )
        self.table.accumulate(
            self.adjustments.append(
                with_sql_columns(changed_df, match_type_number="match_id"), label
            ),
            label,
        )
