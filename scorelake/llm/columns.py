"""Column helpers that isolate an operator's intermediate columns from the caller's columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, replace, struct

# The ASCII whitespace characters that separate words.
WHITE_SPACE = " \t\n\v\f\r"


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def remove_characters(text: Column, characters: str) -> Column:
    """Remove ``characters`` from ``text``. A byte-wise pass per character is faster than one ``translate`` or regex."""
    return reduce(lambda acc, character: replace(acc, lit(character)), characters, text)


def carried(rows: DataFrame, column_names: Sequence[str] | None = None) -> Column:
    """Pack the given columns (all by default) into a ``carried`` struct to avoid name collisions."""
    quoted = [
        f"`{name.replace('`', '``')}`"
        for name in (rows.columns if column_names is None else column_names)
    ]
    return struct(*quoted).alias("carried")


def unpack_carried_columns(rows: DataFrame, **results: Column) -> DataFrame:
    """Select the fields of ``carried`` followed by ``results``, which replace any fields of the same name."""
    passthrough = [
        name
        for name in rows.schema["carried"].dataType.names
        if name.lower() not in results
    ]
    return rows.select(
        *[col("carried")[name].alias(name) for name in passthrough],
        *[value.alias(name) for name, value in results.items()],
    )


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once for each row and add its fields as columns."""
    nested = rows.select(carried(rows), struct_col.alias("result"))
    return unpack_carried_columns(
        nested,
        **{
            name: col("result")[name] for name in nested.schema["result"].dataType.names
        },
    )
