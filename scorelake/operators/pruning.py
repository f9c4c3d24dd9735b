"""Bounded-size pushdown predicates that let a Parquet scan skip data outside a set of keys."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from scorelake.operators.ordered import build_ordered_groups
from scorelake.sources.scratch import MaterializedFrame

MAX_IN_LIST_KEYS = 20_000
# Spark also evaluates the ranges on every row, inside the single method that codegen emits for the scan. With many more
# ranges, that method exceeds the JVM's 8,000-byte JIT limit and the whole scan is interpreted.
MAX_RANGES = 16


def build_pruning_filter(keys: MaterializedFrame, column: str) -> str:
    """Build a SQL predicate matching every value of a non-null integer column of ``keys``, which must not be empty.

    Small key sets use an IN list. Larger ones are covered by ranges that exclude the widest gaps between values.
    """
    values = keys.rows.selectExpr(f"{column} AS number").distinct()
    if keys.count <= MAX_IN_LIST_KEYS:
        return f"{column} IN ({', '.join(f'{value:d}L' for (value,) in sorted(values.collect()))})"
    lagged = (
        build_ordered_groups(values, (), ["number"])
        .with_previous(previous="number")
        .rows
    )
    gap = expr("double(number) - double(previous)")
    # The minimum value has a null gap and starts the first range.
    starts = sorted(lagged.orderBy(gap.desc_nulls_first()).limit(MAX_RANGES).collect())
    ends = [previous for _, previous in starts[1:]] + [
        values.agg(F.max("number")).first()[0]
    ]
    return " OR ".join(
        f"{column} >= {start:d}L AND {column} <= {end:d}L"
        for (start, _), end in zip(starts, ends)
    )
