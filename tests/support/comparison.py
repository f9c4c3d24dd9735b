"""Helpers for comparing Spark and DuckDB results as multisets of rows."""

from __future__ import annotations

import json
import math
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from scorelake.sources.datasets import TABLE_SPECS


def connect(data_dir: object) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SPECS:
        path = Path(f"{data_dir}/{name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def _normalize_value(column: str, value: object) -> object:
    if isinstance(value, Decimal) and value == int(value):
        return int(value)
    if column == "player_out_fielders" and value is not None:
        return json.dumps(json.loads(value), sort_keys=True)
    return value


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        [_normalize_value(name, value) for value in table[name].to_pylist()]
        for name in table.column_names
    ]
    return sorted(
        zip(*columns),
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def assert_same_rows(found: pa.Table, wanted: pa.Table) -> None:
    assert (
        found.column_names == wanted.column_names
    ), f"{found.column_names} != {wanted.column_names}"
    for actual_row, expected_row in zip(_sorted_rows(found), _sorted_rows(wanted)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert (
        found.num_rows == wanted.num_rows
    ), f"{found.num_rows} rows != {wanted.num_rows}"


def assert_matches_sql(found: DataFrame, sql: str, data_dir: object) -> None:
    assert_same_rows(found.toArrow(), connect(data_dir).sql(sql).to_arrow_table())
