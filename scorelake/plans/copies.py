"""Select the latest copy (document version) of each match.

The clean layer retains every revision, resend and reload. In each table, the latest copy of a match is determined by
upload time, with ties broken by file name and then position in the file, all descending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, struct

from scorelake.functions.expressions import with_sql_columns, named, coalesce_na
from scorelake.operators.ranking import max_row_per_key
from scorelake.schemas import DOCUMENT_VERSION_ORDER, LINEAGE_COLUMNS
from scorelake.sources.scratch import MaterializedFrame, is_small, save

# Skew threshold. A match only exceeds this row count if it has been resent or reloaded many times.
_MAX_ROWS_PER_MATCH = 100_000


def rename_to_match_id(df: DataFrame) -> DataFrame:
    """Rename the clean layer's ``match_type_number`` to ``match_id``, as used in the star schema and reports."""
    return df.withColumnRenamed("match_type_number", "match_id")


def with_copy_id(df: DataFrame) -> DataFrame:
    """Rename the key to ``match_id`` and add ``copy``, a document identifier that sorts from oldest to newest."""
    return rename_to_match_id(df).withColumn("copy", struct(*DOCUMENT_VERSION_ORDER))


def latest_headers(headers: DataFrame, *columns: str) -> DataFrame:
    """Return ``match_id`` and ``columns`` from the latest header of each match."""
    return max_row_per_key(
        rename_to_match_id(headers), ["match_id"], DOCUMENT_VERSION_ORDER, columns
    ).select("match_id", *columns)


def latest_valid_matches(headers: DataFrame, *columns: str) -> DataFrame:
    """Return ``match_id``, both teams, ``winner`` and ``columns`` from each latest header with two distinct teams."""
    return latest_headers(
        headers, "first_team", "second_team", "winner", *columns
    ).filter("first_team != second_team")


def explode_team_sides(matches: DataFrame) -> DataFrame:
    """Expand each match into one row per team, adding ``team_name`` and ``opponent``."""
    stack_expr = "stack(2, first_team, second_team, second_team, first_team) AS (team_name, opponent)"
    return matches.selectExpr("*", stack_expr)


def with_format(df: DataFrame, headers: DataFrame) -> DataFrame:
    """Join on ``match_id`` to add the latest header's ``match_type``, defaulting to NA."""
    joined_df = df.join(latest_headers(headers, "match_type"), "match_id", "left")
    return with_sql_columns(joined_df, match_type=coalesce_na("match_type"))


def _copies_per_match(df: DataFrame) -> MaterializedFrame:
    """Materialize each match's ``latest`` copy and its revision and skew flags, using only the key and lineage columns."""
    copy_row_counts = with_copy_id(
        df.groupBy("match_type_number", *DOCUMENT_VERSION_ORDER).count()
    )
    agg_exprs = named(
        latest="max(copy)",
        is_revised="count(*) > 1",
        is_flooded=f"sum(count) > {_MAX_ROWS_PER_MATCH}",
    )
    return save(
        copy_row_counts.groupBy("match_id").agg(*agg_exprs),
        flooded="count_if(is_flooded)",
        revised_bytes="coalesce(sum(IF(is_revised, 64 + octet_length(latest.stg_file_name), 0)), 0)",
    )


def _prefilter_skewed_matches(
    df: DataFrame, match_stats: MaterializedFrame, predicate: str
) -> DataFrame:
    """Filter and deduplicate skewed matches before the shuffle. For other matches, doing so afterwards is cheaper."""
    df = with_copy_id(df).drop(*LINEAGE_COLUMNS)
    if not match_stats.measures["flooded"]:
        return df
    skewed_matches = save(
        match_stats.rows.filter("is_flooded").select("match_id", "latest")
    ).lookup()
    deduplicated_df = (
        df.join(skewed_matches, "match_id").filter(predicate).drop("latest").distinct()
    )
    return df.join(skewed_matches, "match_id", "left_anti").union(deduplicated_df)


def all_copy_rows(df: DataFrame) -> DataFrame:
    """Return the roster or delivery rows of all copies, partitioned by ``match_id`` and ``copy``."""
    return _prefilter_skewed_matches(df, _copies_per_match(df), "true").repartition(
        "match_id", "copy"
    )


def latest_copy_rows(df: DataFrame) -> DataFrame:
    """Return the roster or delivery rows of each match's latest copy, partitioned by ``match_id``.

    The rows are shuffled once, so downstream groupings that include ``match_id`` need no further shuffle. ``copy`` is
    set to a constant. Superseded rows are dropped before the shuffle if the revised matches are small enough to
    broadcast, and just after it otherwise. Duplicate rows may remain, so callers must deduplicate them.
    """
    match_stats = _copies_per_match(df)
    df = _prefilter_skewed_matches(df, match_stats, "copy = latest")
    revised_matches = match_stats.rows.filter("is_revised").select("match_id", "latest")
    is_latest = "latest IS NULL OR latest = copy"
    if is_small(df.sparkSession, match_stats.measures["revised_bytes"]):
        latest_df = (
            df.join(broadcast(revised_matches), "match_id", "left")
            .filter(is_latest)
            .repartition("match_id")
        )
    else:
        latest_df = (
            df.repartition("match_id")
            .join(revised_matches.hint("shuffle_hash"), "match_id", "left")
            .filter(is_latest)
        )
    return latest_df.drop("latest").withColumn("copy", lit(0))
