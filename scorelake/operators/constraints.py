"""Table constraint checks. A null in a required column fails the write; key and width violations are only reported."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from scorelake.functions.expressions import with_sql_columns, named, quoted
from scorelake.operators.stacking import aggregate_by_label, union_by_name
from scorelake.schemas import TableSpec

# Identifies a checked column as (table, column).
ColumnName = tuple[str, str]
_LABELS = ("table_name", "column_name")


def require_non_null(
    df: DataFrame, columns: Sequence[str], table_name: str
) -> DataFrame:
    """Add a lazy check that raises on a null in ``columns``, so a downstream write fails before it commits.

    The check needs no extra pass over the data and also works on streaming DataFrames.
    """
    messages = {
        name: quoted(f"{table_name}.{name} is required, but a row has no value")
        for name in columns
    }
    return with_sql_columns(
        df,
        **{
            name: f"coalesce(`{name}`, raise_error({message}))"
            for name, message in messages.items()
        },
    )


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast to the declared schema, fill missing columns with typed nulls and enforce NOT NULL on required columns."""
    column_refs = {name: f"`{name}`" for name in df.columns}
    casts = [
        f"CAST({column_refs.get(field.name, 'NULL')} AS {field.type}) AS `{field.name}`"
        for field in spec.fields
    ]
    return require_non_null(df.selectExpr(*casts), spec.required_columns, spec.name)


def with_missing_reason(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``reason``: ``missing_<column>`` for the first of ``columns`` that is null, or null for a complete row."""
    branches = " ".join(
        f"WHEN `{name}` IS NULL THEN 'missing_{name}'" for name in columns
    )
    return with_sql_columns(df, reason=f"CASE {branches} END")


def null_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report ``rows_checked`` and ``null_rows`` for each column."""
    null_flags = df.select(*named(**{name: f"`{name}` IS NULL" for name in columns}))
    metrics = {
        name: {"rows_checked": "count(*)", "null_rows": f"count_if(`{name}`)"}
        for name in columns
    }
    return aggregate_by_label(null_flags, "column_name", metrics)


def width_report(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Count the non-null values that exceed each column's width limit (characters for strings, digits for numbers)."""
    dtypes = dict(df.dtypes)
    string_exprs = {
        name: (
            f"`{name}`"
            if dtypes[name] == "string"
            else f"replace(CAST(`{name}` AS string), '-')"
        )
        for name in limits
    }
    widths = df.select(
        *named(**{name: f"length({expr})" for name, expr in string_exprs.items()})
    )
    metrics = {
        name: {
            "width_limit": str(limit),
            "values_checked": f"count(`{name}`)",
            "violations": f"count_if(`{name}` > {limit})",
            "widest": f"max(`{name}`)",
        }
        for name, limit in limits.items()
    }
    return aggregate_by_label(widths, "column_name", metrics)


def _count_values(checks: Mapping[ColumnName, Sequence[DataFrame]]) -> DataFrame:
    """Count rows per checked column and value, flagging the null value with ``is_null``.

    ``own_rows`` counts rows in the column's first DataFrame and ``parent_rows`` in the optional second one.

    All columns share one shuffle. Map-side aggregation means that a value on billions of rows is shuffled only once
    per task. Columns are identified by an integer index instead of their names until after the aggregation.
    """
    value_dfs = []
    for check_index, dfs in enumerate(checks.values()):
        for side, column_df in enumerate(dfs):
            name, dtype = column_df.dtypes[0]
            tag_exprs = (
                f"{check_index} AS part",
                f"{side} AS side",
                f"`{name}` IS NULL AS is_null",
            )
            value_dfs.append(
                column_df.selectExpr(*tag_exprs, f"`{name}` AS `as_{dtype}`")
            )
    unioned = union_by_name(value_dfs)
    grouped = unioned.groupBy(*unioned.drop("side").columns)
    counts = grouped.agg(
        *named(own_rows="count_if(side = 0)", parent_rows="count_if(side = 1)")
    )
    placeholders = unioned.sparkSession.range(0, len(checks), 1, 1).select(
        *named(part="CAST(id AS int)", is_null="true", own_rows="0L", parent_rows="0L")
    )
    label_literals = {
        label: ", ".join(quoted(name[i]) for name in checks)
        for i, label in enumerate(_LABELS)
    }
    return with_sql_columns(
        union_by_name([counts, placeholders]),
        **{
            label: f"elt(part + 1, {literals})"
            for label, literals in label_literals.items()
        },
    )


def primary_key_report(keys: Mapping[ColumnName, DataFrame]) -> DataFrame:
    """Report null and duplicate primary keys. Each key is passed as a single-column DataFrame."""
    counts = _count_values({name: [key_df] for name, key_df in keys.items()})
    per_value = with_sql_columns(counts, keyed_rows="IF(is_null, 0, own_rows)")
    return per_value.groupBy(*_LABELS).agg(
        *named(
            rows_checked="sum(own_rows)",
            null_keys="sum(own_rows - keyed_rows)",
            repeated_keys="count_if(keyed_rows > 1)",
            surplus_rows="sum(greatest(keyed_rows - 1, 0))",
            most_rows="max(keyed_rows)",
        )
    )


def foreign_key_report(
    foreign_keys: Mapping[ColumnName, tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Report orphaned non-null foreign keys. Each key is a (child, parent) pair of single-column DataFrames."""
    per_value = with_sql_columns(
        _count_values(foreign_keys), children="IF(is_null, 0, own_rows)"
    )
    return per_value.groupBy(*_LABELS).agg(
        *named(
            rows_checked="sum(children)",
            orphan_rows="sum(IF(parent_rows = 0, children, 0))",
            orphan_values="count_if(parent_rows = 0 AND children > 0)",
        )
    )
