"""Repair match keys in the clean tables so that each real match appears once, with a unique match number.

Copies with the same match number, date, format, gender and teams form one *fixture*. A later copy is a resend if its
rows in all three tables equal those of an earlier copy, and a revision otherwise. The latest copy that is not a resend
is retained for each fixture, so resending an old file does not undo a correction.

Full rows are shuffled only for match numbers that need comparing: those with multiple copies or duplicate rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    expr,
    sha2,
    sort_array,
    struct,
    to_json,
)

from scorelake.functions.expressions import with_sql_columns, named
from scorelake.operators.joins import skew_safe_join, restrict_to
from scorelake.operators.ordered import build_ordered_groups
from scorelake.operators.parallel import run_concurrently
from scorelake.operators.stacking import counts_per_key, union_by_name
from scorelake.quality.audit import audit_match_numbers
from scorelake.schemas import (
    CLEAN_MATCHES,
    DOCUMENT_VERSION_COLUMNS,
    DOCUMENT_VERSION_ORDER,
    LINEAGE_COLUMNS,
    TableSpec,
    required,
)
from scorelake.sources.scratch import MaterializedFrame, save
from scorelake.sources.tables import Table
from scorelake.sources.warehouse import CleanLayer, Warehouse

_MATCH_KEY = "match_type_number"
_COPY_KEY = [_MATCH_KEY, *DOCUMENT_VERSION_ORDER]
_FIXTURE_KEY = [_MATCH_KEY, "fixture"]
# Allocate new IDs from the first block of this size unused by the input, to avoid colliding with future match numbers.
_ID_BLOCK_SIZE = 10**12

COPY_MAP = TableSpec(
    "copy_map",
    CLEAN_MATCHES.part("", *_COPY_KEY).fields
    + required(match_id="bigint", kind="string"),
)


def _find_duplicate_candidates(rows: DataFrame) -> MaterializedFrame:
    """Return match numbers with duplicate row hashes. A hash collision only costs an extra exact comparison."""
    hashes = rows.select(
        _MATCH_KEY, F.hash(*rows.drop("stg_file_hashkey").columns).alias("row_hash")
    )
    return save(
        hashes.groupBy(*hashes.columns)
        .count()
        .filter("count > 1")
        .select(_MATCH_KEY)
        .distinct()
    )


def _filter_by_match_numbers(
    rows: DataFrame, match_numbers: MaterializedFrame, how: str = "left_semi"
) -> DataFrame:
    return rows.join(
        match_numbers.lookup().toDF("listed"), expr(f"{_MATCH_KEY} <=> listed"), how
    )


def _deduplicate(rows: DataFrame, repeating: MaterializedFrame) -> DataFrame:
    """Deduplicate rows whose match number is in ``repeating``. Other rows skip the deduplication shuffle."""
    return (
        _filter_by_match_numbers(rows, repeating, "left_anti").union(
            _filter_by_match_numbers(rows, repeating).distinct()
        )
        if repeating.count
        else rows
    )


def _content_digests(
    rows: DataFrame, name: str, repeating: MaterializedFrame
) -> DataFrame:
    """Hash each copy's distinct rows, excluding lineage. A copy is one document, so the collected list is bounded."""
    payload = struct(*rows.drop(*LINEAGE_COLUMNS, _MATCH_KEY).columns)
    deduplicated = _deduplicate(rows.drop("stg_file_hashkey"), repeating).repartition(
        *_COPY_KEY
    )
    return deduplicated.groupBy(*_COPY_KEY).agg(
        sha2(to_json(sort_array(collect_list(payload))), 256).alias(name)
    )


def _summarise_copies(
    clean: CleanLayer, repeating: Sequence[MaterializedFrame]
) -> MaterializedFrame:
    """Return one row per copy found in any clean table.

    ``fixture`` is set if the copy has a header. ``content`` holds digests if its match number has multiple copies.
    """
    fixture = "struct(event_date, match_type, gender, sort_array(array(first_team, second_team)) AS teams)"
    multi_copy_keys = save(
        clean.matches[_COPY_KEY]
        .distinct()
        .groupBy(_MATCH_KEY)
        .count()
        .filter("count > 1")
        .select(_MATCH_KEY)
    )
    frames = [
        clean.matches.select(*_COPY_KEY, *named(fixture=fixture)),
        *[rows[_COPY_KEY].distinct() for rows in (clean.players, clean.deliveries)],
        *map(
            _content_digests,
            [_filter_by_match_numbers(rows, multi_copy_keys) for rows in clean],
            clean._fields,
            repeating,
        ),
    ]
    digests = ", ".join(f"max({name}) AS {name}" for name in clean._fields)
    copies = (
        union_by_name(frames)
        .groupBy(*_COPY_KEY)
        .agg(*named(fixture="max(fixture)", content=f"struct({digests})"))
    )
    return save(
        with_sql_columns(copies, copy=f"struct({', '.join(DOCUMENT_VERSION_ORDER)})")
    )


def _first_free_id(copies: DataFrame) -> int:
    used_blocks = copies.selectExpr(
        f"greatest({_MATCH_KEY} DIV {_ID_BLOCK_SIZE}, 0) AS block"
    ).distinct()
    return (
        used_blocks.selectExpr("block + 1 AS block")
        .subtract(used_blocks)
        .agg(F.min("block"))
        .first()[0]
        or 1
    ) * _ID_BLOCK_SIZE


def _numbered(fixtures: DataFrame, first_free_id: int) -> DataFrame:
    """Assign each fixture a ``match_id``. The first fixture per match number keeps it; the rest get new IDs."""
    ranked = (
        build_ordered_groups(fixtures, [_MATCH_KEY], ["first"])
        .with_position("fixture_no")
        .rows
    )
    ordered_groups = build_ordered_groups(
        with_sql_columns(ranked, is_first="fixture_no = 1"),
        ["is_first"],
        [_MATCH_KEY, "fixture_no"],
    )
    numbered = ordered_groups.with_position("new_id", after=first_free_id).rows
    return save(
        with_sql_columns(numbered, match_id=f"IF(is_first, {_MATCH_KEY}, new_id)")
    ).rows


def _changes(copies: DataFrame, fixtures: DataFrame) -> MaterializedFrame:
    """Return the copies to drop (``is_dropped``) or rekey with a new ``match_id``."""
    mapped_copies = copies[_COPY_KEY].join(
        fixtures.select(_MATCH_KEY, "kept.*", "match_id"), _COPY_KEY, "left"
    )
    return save(
        with_sql_columns(mapped_copies, is_dropped="match_id IS NULL").filter(
            f"is_dropped OR match_id != {_MATCH_KEY}"
        )
    )


def _rewrite_table(
    rows: DataFrame,
    repeating: MaterializedFrame,
    changes: MaterializedFrame,
    headerless: MaterializedFrame,
    table: Table,
    quarantine: Table,
) -> None:
    flagged = skew_safe_join(
        _deduplicate(rows.dropna(subset=_COPY_KEY), repeating),
        changes,
        _COPY_KEY,
        "left",
    )
    table.replace(
        flagged.filter("is_dropped IS NOT TRUE").withColumn(
            _MATCH_KEY, coalesce("match_id", _MATCH_KEY)
        )
    )
    quarantine.replace(
        with_sql_columns(restrict_to(rows, headerless), reason="'no_header'")
    )


def copy_map(warehouse: Warehouse) -> Table:
    """Return the audit table that maps each copy with a header to its fixture's ``match_id``.

    The ``kind`` column classifies the copy as an original, revision or resend.
    """
    return Table(warehouse.spark, f"{warehouse.root}/audit", COPY_MAP)


def repair_match_keys(clean: CleanLayer, target: Warehouse) -> DataFrame:
    """Write the retained copies to a separate warehouse's clean layer and validate its keys.

    Rows are deduplicated, and rows from copies without a header are quarantined. Returns one row per fixture.
    """
    duplicate_candidates = run_concurrently(
        target.spark, *[partial(_find_duplicate_candidates, rows) for rows in clean]
    )
    copies = _summarise_copies(clean, duplicate_candidates).rows
    copies_with_header = copies.dropna(subset="fixture")
    versions = save(
        copies_with_header.groupBy(*_FIXTURE_KEY, "content").agg(
            *named(sent="min(copy)", copies="count(*)")
        )
    )
    agg_exprs = named(
        first="min(sent)",
        kept="max(sent)",
        revisions="count(*) - 1",
        resends="sum(copies - 1)",
    )
    fixtures = _numbered(
        versions.rows.groupBy(*_FIXTURE_KEY).agg(*agg_exprs), _first_free_id(copies)
    )

    mapped_copies = skew_safe_join(
        copies_with_header,
        save(versions.rows.join(fixtures, _FIXTURE_KEY)),
        [*_FIXTURE_KEY, "content"],
    )
    kind_expr = "CASE copy WHEN first THEN 'original' WHEN sent THEN 'revision' ELSE 'resend' END"
    changes = _changes(copies, fixtures)
    headerless = save(copies.filter("fixture IS NULL")[_COPY_KEY])
    run_concurrently(
        target.spark,
        partial(
            copy_map(target).replace, with_sql_columns(mapped_copies, kind=kind_expr)
        ),
        *[
            partial(
                _rewrite_table,
                rows,
                match_numbers,
                changes,
                headerless,
                table,
                target.quarantine(table),
            )
            for rows, match_numbers, table in zip(
                clean, duplicate_candidates, target.clean_tables
            )
        ],
    )
    if violation_count := audit_match_numbers(target).count():
        raise RuntimeError(
            f"{violation_count} match numbers are still repeated or lack a header"
        )

    repaired_layer = target.clean_layer()
    counts = counts_per_key(
        _MATCH_KEY,
        roster_count=repaired_layer.players,
        delivery_count=repaired_layer.deliveries,
    )
    return fixtures.join(
        counts.withColumnRenamed(_MATCH_KEY, "match_id"), "match_id", "left"
    ).select(
        _MATCH_KEY,
        *named(fixture_no="int(fixture_no)"),
        *("match_id", "fixture.event_date", "revisions", "resends"),
        *[f"kept.{name}" for name in DOCUMENT_VERSION_COLUMNS],
        *named(
            roster_count="coalesce(roster_count, 0)",
            delivery_count="coalesce(delivery_count, 0)",
        ),
    )
