"""Collapse delivery lines to one row per ball.

The clean layer has one line per extra and wicket of a ball, each repeating the ball's runs, and a reload duplicates
whole lines. Statistics that must count each ball once build on this module.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorelake.functions.expressions import (
    with_sql_columns,
    named,
    in_list_sql,
    named_struct_sql,
)
from scorelake.plans.copies import latest_copy_rows
from scorelake.schemas import CLEAN_DELIVERIES

# Extras that require the ball to be bowled again, and extras that have their own scorecard column.
ILLEGAL_EXTRAS = ("wides", "noballs")
SCORECARD_EXTRAS = ("wides", "noballs", "byes", "legbyes")
# Dismissal types credited to the bowler.
BOWLER_WICKETS = (
    "bowled",
    "caught",
    "caught and bowled",
    "lbw",
    "stumped",
    "hit wicket",
)

INNINGS_KEY = ("match_id", "innings_no")
BALL_KEY = (*INNINGS_KEY, "ball_no")

_BALL_WINDOW = "PARTITION BY match_id, copy, innings_no, ball_no ORDER BY line_no"
_FULL_BALL_WINDOW = (
    f"{_BALL_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
)
# Aggregates over all lines of a ball. None of them is affected by duplicate lines.
_BALL_AGGREGATES = {
    "is_wide": "max(extra_type <=> 'wides')",
    "is_illegal": f"max(({in_list_sql('extra_type', ILLEGAL_EXTRAS)}) IS TRUE)",
    "players_out": "collect_set(player_out)",
    "dismissals": "collect_set(IF(player_out IS NULL, NULL, struct(player_out, ball_no, line_no, player_out_kind)))",
    "bowler_victims": f"collect_set(IF({in_list_sql('player_out_kind', BOWLER_WICKETS)}, player_out, NULL))",
    "items": "collect_set(IF(extra_type IS NULL OR extra_runs IS NULL, NULL, struct(extra_type, extra_runs)))",
    **{
        kind: f"max(IF(extra_type = '{kind}', extra_runs, NULL))"
        for kind in SCORECARD_EXTRAS
    },
}
_FIRST_LINE_COLUMNS = ("over_no", "team_name", "bowler", "batter", "non_striker")
_RUN_COLUMNS = ("runs", "extras", "total")


def with_previous_line(lines: DataFrame) -> DataFrame:
    """Add ``previous_line``, which is null on a ball's first row and equals ``line_no`` on a duplicate row."""
    return with_sql_columns(lines, previous_line=f"lag(line_no) OVER ({_BALL_WINDOW})")


def collapse_to_balls(lines: DataFrame) -> DataFrame:
    """Collapse the output of ``latest_copy_rows`` or ``all_copy_rows`` to one row per copy and ball.

    Players and run values come from the ball's first line, with null run values filled with 0; ``recorded_*`` preserve
    the nulls, and ``score`` is runs plus extras. ``is_wide``, ``is_legal``, ``dismissals``, the ``wickets`` count,
    ``bowler_victims``, the runs per scorecard extra and the ``itemised_extras`` total are aggregated over all lines.

    Spark prunes unused output columns, so ``lines`` may omit their inputs. Nearly every ball has a single line, so a
    window is much cheaper here than a grouped aggregation, which would barely reduce the row count.
    """
    missing_columns = {
        field.name: field.type
        for field in CLEAN_DELIVERIES.fields
        if field.name not in lines.columns
    }
    padded = with_sql_columns(
        lines,
        **{name: f"CAST(NULL AS {dtype})" for name, dtype in missing_columns.items()},
    )
    window_exprs = {
        name: f"{aggregate} OVER ({_FULL_BALL_WINDOW})"
        for name, aggregate in _BALL_AGGREGATES.items()
    }
    first_lines = with_sql_columns(with_previous_line(padded), **window_exprs).filter(
        "previous_line IS NULL"
    )

    has_larger_extra = "exists(items, other -> other.extra_type = item.extra_type AND other.extra_runs > item.extra_runs)"
    metrics = named(
        **{name: f"coalesce({name}, 0)" for name in (*_RUN_COLUMNS, *SCORECARD_EXTRAS)},
        **{f"recorded_{name}": name for name in _RUN_COLUMNS},
        score="coalesce(runs, 0) + coalesce(extras, 0)",
        is_legal="NOT is_illegal",
        wickets="CAST(array_size(players_out) AS bigint)",
        itemised_extras=f"aggregate(items, 0L, (so_far, item) -> so_far + IF({has_larger_extra}, 0, item.extra_runs))",
    )
    return first_lines.select(
        *BALL_KEY,
        "copy",
        *_FIRST_LINE_COLUMNS,
        "is_wide",
        "dismissals",
        "bowler_victims",
        *metrics,
    )


def latest_balls(deliveries: DataFrame) -> DataFrame:
    """Return one row per ball from the latest copy of each match."""
    return collapse_to_balls(latest_copy_rows(deliveries))


def totals_by_team(balls: DataFrame, *group_by: str, **totals: str) -> DataFrame:
    """Aggregate per match and ``group_by`` into ``by_team``, a small map of batting team to a struct of ``totals``."""
    per_team = balls.groupBy("match_id", *group_by, "team_name").agg(
        *named(totals=named_struct_sql(**totals))
    )
    by_team = "map_from_entries(collect_list(struct(team_name, totals)))"
    return per_team.groupBy("match_id", *group_by).agg(*named(by_team=by_team))
