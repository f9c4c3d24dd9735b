"""Joins between a large table and a smaller one that avoid shuffling the large side where possible."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, struct

from scorelake.operators.ordered import max_rows_per_task
from scorelake.sources.scratch import MaterializedFrame, is_small, save

# Caps the broadcast list of hot keys. Any key left out holds less than 1 / _MAX_SALTED_KEYS of the rows.
_MAX_SALTED_KEYS = 100_000


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    on: Mapping[str, str],
    take: Mapping[str, str],
    how: str = "inner",
) -> DataFrame:
    """Join a role-playing ``dimension``, aliasing its columns for one role.

    ``on`` maps join keys in ``rows`` to dimension columns, and ``take`` maps output column names to dimension columns.
    Null keys never match. The same dimension can be joined in any number of roles.
    """
    aliased = dimension.selectExpr(
        *[f"`{source}` AS `{alias}`" for alias, source in {**on, **take}.items()]
    )
    return rows.join(aliased, list(on), how)


def skew_safe_join(
    rows: DataFrame,
    lookup: MaterializedFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join without sending all rows of a hot key to one task.

    A small lookup is broadcast. Otherwise hot keys are salted by source partition ID, and their lookup rows are
    replicated for each salt. If each key's ``count`` is already known, pass it as ``sizes`` to skip a scan of ``rows``.
    """
    spark, join_keys = rows.sparkSession, list(join_keys)
    if is_small(spark, lookup.size_bytes):
        return rows.join(lookup.lookup(), join_keys, how)
    sizes = rows.groupBy(*join_keys).count() if sizes is None else sizes
    salt_counts = sizes.selectExpr(
        *join_keys, f"ceil(count / {max_rows_per_task(spark)}) AS _salts"
    ).filter("_salts > 1")
    hot_keys = save(salt_counts.orderBy(desc("_salts")).limit(_MAX_SALTED_KEYS))
    if not hot_keys.count:
        return rows.join(lookup.rows, join_keys, how)

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined = df.join(broadcast(hot_keys.rows), join_keys, "left").fillna(
            {"_salts": 1}
        )
        return joined.withColumn("_salt", expr(salt_expr)).drop("_salts")

    replicated = add_salt(lookup.rows, "explode(sequence(0, _salts - 1))")
    return (
        add_salt(rows, "spark_partition_id() % _salts")
        .join(replicated, [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def apply_lookups(
    rows: DataFrame,
    columns: Sequence[str],
    lookup_fn: Callable[[DataFrame], DataFrame],
    all_broadcast: bool,
) -> DataFrame:
    """Apply ``lookup_fn``, a chain of lookups that read only ``columns``, shuffling ``rows`` at most once.

    Each non-broadcast lookup would add a shuffle. Unless all are broadcast, they are applied to the distinct
    combinations of ``columns``, which have no hot keys, and the result is joined back once.
    """
    if all_broadcast:
        return lookup_fn(rows)
    composite_key = struct(*columns).alias("_combination")
    resolved = (
        lookup_fn(rows.select(*columns).distinct())
        .select(composite_key, "*")
        .drop(*columns)
    )
    return skew_safe_join(
        rows.select(composite_key, "*"), save(resolved, as_table=True), ["_combination"]
    ).drop("_combination")


def restrict_to(rows: DataFrame, keys: MaterializedFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys`` on all columns of ``keys``.

    A small key set is broadcast to avoid a shuffle. If it is empty, ``rows`` is not scanned.
    """
    return (
        rows.join(keys.lookup(), keys.rows.columns, "left_semi")
        if keys.count
        else rows.limit(0)
    )
