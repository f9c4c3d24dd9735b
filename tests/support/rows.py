"""Factories for small test tables. All names and scores are synthetic."""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from scorelake.schemas import TableSpec
from scorelake.sources.datasets import TABLE_SPECS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,6)": pa.decimal128(10, 6),
}


def to_arrow(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        [(column.name, _ARROW_TYPES[column.type]) for column in spec.fields]
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_df(
    spark: SparkSession, spec: TableSpec, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the schema of ``spec``. Columns missing from a row are null."""
    return spark.createDataFrame(to_arrow(spec, rows), spec.ddl)


def add_parquet_file(data_dir: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Add one Parquet file to a table in ``data_dir``."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow(TABLE_SPECS[table], rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the rows as a sorted list of tuples, or of plain values for a single column."""
    selected_df = df.select(*columns) if columns else df
    rows = sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )
    return [row[0] for row in rows] if len(selected_df.columns) == 1 else rows


def make_lineage(name: str = "a.json", day: int = 1, position: int = 1) -> dict:
    modified_ts = datetime.datetime(2022, 12, 1) + datetime.timedelta(days=day)
    return {
        "stg_file_name": name,
        "stg_file_row_number": position,
        "stg_file_hashkey": f"hash of {name}",
        "stg_modified_ts": modified_ts,
    }


def header(number: int = 1, **changes: object) -> dict:
    return {
        "match_type_number": number,
        "event_name": "Island Cup",
        "match_stage": "NA",
        "event_date": datetime.date(2022, 1, 1) + datetime.timedelta(days=number),
        "match_type": "T20",
        "season": "2022",
        "team_type": "club",
        "overs": "20",
        "city": "Port",
        "venue": "Quay Oval",
        "gender": "female",
        "first_team": "North",
        "second_team": "South",
        "match_result": "Result Declared",
        "winner": "North",
        "toss_winner": "South",
        "toss_decision": "Bat",
        **make_lineage(),
        **changes,
    }


def listing(
    player: str, team: str = "North", number: int = 1, **changes: object
) -> dict:
    return {
        "match_type_number": number,
        "country": team,
        "player_name": player,
        **make_lineage(),
        **changes,
    }


def line(
    ball: int = 1, runs: int | None = 0, number: int = 1, **changes: object
) -> dict:
    return {
        "match_type_number": number,
        "innings_no": 1,
        "ball_no": ball,
        "line_no": 1,
        "team_name": "North",
        "over_no": (ball + 5) // 6,
        "bowler": "Di",
        "batter": "Ana",
        "non_striker": "Bo",
        "runs": runs,
        "extras": 0,
        "total": runs,
        **make_lineage(),
        **changes,
    }
