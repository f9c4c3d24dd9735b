"""Classify and diff the document versions (copies) loaded for each match number."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorelake.functions.expressions import named, named_struct_sql
from scorelake.operators.ordered import build_ordered_groups
from scorelake.plans.balls import BALL_KEY
from scorelake.plans.copies import rename_to_match_id
from scorelake.schemas import DOCUMENT_VERSION_COLUMNS, DOCUMENT_VERSION_ORDER
from scorelake.sources.scratch import save


def classify_copies(headers_df: DataFrame) -> DataFrame:
    """Classify each match version against all earlier ones (``kind``) and count its exact duplicates (``reloads``).

    The first version is the ``original``, previously seen content is a ``resend``, and new content for a previously
    seen date and teams is a ``revision``. Anything else is an ``other_match``: a match number collision. These need a
    new number, because every report that uses the latest version drops the earlier match.
    """
    key_exprs = {
        "content": "struct(stg_file_hashkey, stg_file_row_number)",
        "fixture": "struct(event_date, sort_array(array(first_team, second_team)) AS teams)",
    }
    versions_df = (
        rename_to_match_id(headers_df)
        .groupBy("match_id", *DOCUMENT_VERSION_ORDER, *named(**key_exprs))
        .agg(*named(reloads="count(*) - 1"))
    )
    numbered_versions = save(
        build_ordered_groups(versions_df, ["match_id"], DOCUMENT_VERSION_ORDER)
        .with_position("copy_no")
        .rows
    )
    joined_df = numbered_versions.rows
    for key in key_exprs:
        first_seen_df = numbered_versions.totals(
            "match_id", key, **{f"first_with_{key}": "min(copy_no)"}
        )
        joined_df = joined_df.join(first_seen_df, ["match_id", key])
    kind_expr = """CASE
        WHEN copy_no = 1 THEN 'original'
        WHEN copy_no > first_with_content THEN 'resend'
        WHEN copy_no > first_with_fixture THEN 'revision'
        ELSE 'other_match'
    END"""
    return joined_df.select(
        "match_id",
        *named(copy_no="CAST(copy_no AS int)"),
        *DOCUMENT_VERSION_COLUMNS,
        *named(kind=kind_expr),
        "reloads",
    )


def diff_copies(deliveries_df: DataFrame) -> DataFrame:
    """Count the balls added, removed and changed between consecutive versions of each match."""
    keyed_df = rename_to_match_id(deliveries_df)
    version_key = ["match_id", *DOCUMENT_VERSION_ORDER]
    versions_df = (
        build_ordered_groups(
            keyed_df.select(*version_key).distinct(),
            ["match_id"],
            DOCUMENT_VERSION_ORDER,
        )
        .with_position("copy_no")
        .rows
    )
    successors_df = versions_df.select(
        "match_id", *named(copy_no="copy_no - 1", has_next="true")
    )
    versions_to_diff = save(
        versions_df.join(successors_df, ["match_id", "copy_no"], "left").filter(
            "copy_no > 1 OR has_next"
        )
    )

    ball_struct = named_struct_sql(
        **{
            name: name
            for name in ("team_name", "over_no", "bowler", "batter", "non_striker")
        },
        **{name: f"coalesce({name}, 0)" for name in ("runs", "extras", "total")},
    )
    # Each version appears in up to two diffs: as the later side of its own and the earlier side of the next version's.
    stack_expr = "stack(2, IF(copy_no > 1, copy_no, NULL), true, IF(has_next, copy_no + 1, NULL), false) AS (step, is_later)"
    stacked_df = keyed_df.join(versions_to_diff.lookup(), version_key).selectExpr(
        *BALL_KEY, "line_no", f"{ball_struct} AS play", stack_expr
    )
    ball_pairs_df = (
        stacked_df.filter("step IS NOT NULL")
        .groupBy(*BALL_KEY, *named(copy_no="step"))
        .agg(
            *named(
                later="min_by(play, IF(is_later, line_no, NULL))",
                earlier="min_by(play, IF(is_later, NULL, line_no))",
            )
        )
    )
    diff_exprs = {
        "balls_added": "count_if(earlier IS NULL)",
        "balls_removed": "count_if(later IS NULL)",
        "balls_changed": "count_if(later != earlier)",
        "runs_change": "sum(coalesce(later.total, 0) - coalesce(earlier.total, 0))",
    }
    diffs_df = ball_pairs_df.groupBy("match_id", "copy_no").agg(*named(**diff_exprs))
    return diffs_df.join(versions_to_diff.lookup(), ["match_id", "copy_no"]).select(
        "match_id", *named(copy_no="CAST(copy_no AS int)"), "stg_file_name", *diff_exprs
    )
