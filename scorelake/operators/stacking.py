"""Union DataFrames or combine metrics so that they can share a single aggregation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from scorelake.functions.expressions import named, quoted, named_struct_sql


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_by_name(dfs[:mid]).unionByName(
        union_by_name(dfs[mid:]), allowMissingColumns=True
    )


def union_with_labels(
    label_columns: Sequence[str], dfs_by_labels: Mapping[tuple[str, ...], DataFrame]
) -> DataFrame:
    """Union DataFrames, tagging each with its labels.

    Each input also gets a placeholder row, null except for its labels, so that grouping by label includes empty inputs.
    """
    labelled = [
        df.selectExpr(
            *[
                f"{quoted(label)} AS {name}"
                for name, label in zip(label_columns, labels)
            ],
            "*",
        )
        for labels, df in dfs_by_labels.items()
    ]
    values = ", ".join(
        f"({', '.join(map(quoted, labels))})" for labels in dfs_by_labels
    )
    placeholders = labelled[0].sparkSession.sql(
        f"VALUES {values} AS labels({', '.join(label_columns)})"
    )
    return union_by_name([*labelled, placeholders.coalesce(1)])


def counts_per_key(key: str, **tables: DataFrame) -> DataFrame:
    """Return each value of ``key`` found in any table, with one row count column per table."""
    unioned = union_by_name(
        table.selectExpr(key, f"{i} AS source")
        for i, table in enumerate(tables.values())
    )
    return unioned.groupBy(key).agg(
        *named(**{name: f"count_if(source = {i})" for i, name in enumerate(tables)})
    )


def aggregate_by_label(
    df: DataFrame, label_column: str, metrics: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Return one row per label with that label's named aggregates, all computed in a single pass over ``df``."""
    structs = [
        named_struct_sql(**{label_column: quoted(label)}, **agg_exprs)
        for label, agg_exprs in metrics.items()
    ]
    return df.agg(*named(reports=f"array({', '.join(structs)})")).selectExpr(
        "inline(reports)"
    )
