"""Small helpers for writing projections and aggregates as named Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from scorelake.schemas import NOT_AVAILABLE


def named(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg``: ``named(runs="sum(runs)")`` is ``sum(runs) AS runs``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def with_sql_columns(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns, each given as a SQL expression over the existing ones."""
    return rows.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def named_struct_sql(**expressions: str) -> str:
    """Return SQL for a struct with the given named fields."""
    return f"struct({', '.join(f'{expression} AS `{name}`' for name, expression in expressions.items())})"


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def in_list_sql(expression: str, values: Iterable[str]) -> str:
    """Return a SQL ``IN`` predicate that tests an expression against string literals."""
    return f"{expression} IN ({', '.join(map(quoted, values))})"


def coalesce_na(expression: str) -> str:
    """Return SQL that replaces a null string with the NA placeholder."""
    return f"coalesce({expression}, '{NOT_AVAILABLE}')"


def concat_sorted_names(expression: str) -> str:
    """Return a SQL aggregate that joins a group's strings in code point order, separated by pipes."""
    return f"array_join(sort_array(collect_list({expression})), ' | ')"
