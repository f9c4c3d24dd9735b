"""Read the input tables for the named queries from a data directory.

A data directory stores each table as ``<name>.parquet``, either a file or a directory. A warehouse root can also be
used as a data directory for the tables it contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorelake import schemas
from scorelake.sources.folders import HadoopPath
from scorelake.sources.scratch import new_scratch_path
from scorelake.sources.tables import WorkingCopy, stream_parquet
from scorelake.sources.warehouse import CleanLayer, Warehouse

TABLE_SPECS = {
    "landing_files": schemas.LANDED_FILES,
    "raw_matches": schemas.RAW,
    "match_headers": schemas.CLEAN_MATCHES,
    "roster_rows": schemas.CLEAN_PLAYERS,
    "delivery_rows": schemas.CLEAN_DELIVERIES,
    "known_teams": schemas.TEAM_DIM,
    "known_players": schemas.PLAYER_DIM,
    "known_venues": schemas.VENUE_DIM,
    "venue_sheets": schemas.VENUE_SHEETS,
    "calendar_days": schemas.CALENDAR_DAYS,
}


def _resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> HadoopPath:
    parquet_path = HadoopPath(spark, f"{data_dir}/{name}.parquet")
    if parquet_path.exists():
        return parquet_path
    warehouse_table = getattr(Warehouse(spark, data_dir), TABLE_SPECS[name].name, None)
    if warehouse_table is None or not warehouse_table.loads():
        raise FileNotFoundError(f"{data_dir} holds no table {name}")
    return warehouse_table.current_version()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Raise ``FileNotFoundError`` if it does not exist."""
    path = _resolve_table_path(spark, data_dir, name).glob
    return spark.read.schema(TABLE_SPECS[name].ddl).parquet(
        path, recursiveFileLookup=True
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_clean_layer(spark: SparkSession, data_dir: str) -> CleanLayer:
    """Read the match header, roster and delivery tables."""
    return CleanLayer(
        *read_tables(spark, data_dir, "match_headers", "roster_rows", "delivery_rows")
    )


def create_working_copy(spark: SparkSession, data_dir: str, name: str) -> WorkingCopy:
    """Create a writable copy of a table. Writes go to shared scratch storage, leaving the data directory unchanged."""
    return WorkingCopy(
        read_table(spark, data_dir, name),
        new_scratch_path(spark, "copy"),
        TABLE_SPECS[name],
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream. Uses a glob pattern because the file source requires a plain path to be a directory."""
    path = _resolve_table_path(spark, data_dir, name)
    return stream_parquet(
        spark, f"{path.parent.glob}/{{{path.name}}}", TABLE_SPECS[name]
    )
