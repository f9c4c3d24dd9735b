"""Streaming jobs exposed as named queries. Each processes all available input and returns its output.

``state_dir`` holds a job's tables and checkpoints. Reuse it to process only the Parquet files added since the last
run. If it is omitted, the job starts with empty state in a new scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorelake.sources.datasets import stream_table
from scorelake.sources.scratch import new_scratch_path
from scorelake.sources.tables import Table
from scorelake.sources.warehouse import Warehouse
from scorelake.streaming.arrivals import ArrivalMonitor
from scorelake.streaming.dedup import DocumentDeduplicator
from scorelake.streaming.feeds import make_append_handler
from scorelake.streaming.runner import process_available_batches
from scorelake.streaming.scores import CurrentTeamTotals, Scoreboard


def _folder(spark: SparkSession, state_dir: str | None) -> str:
    return state_dir or new_scratch_path(spark, "stream")


def _flatten_arrivals(
    warehouse: Warehouse, clean_table: Table, data_dir: str
) -> DataFrame:
    raw_stream = stream_table(warehouse.spark, data_dir, "raw_matches")
    process_available_batches(
        raw_stream,
        make_append_handler(warehouse, clean_table),
        clean_table.progress("raw_matches"),
    )
    return clean_table.read()


def stream_match_details(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Append a typed match row for each raw document as it arrives."""
    warehouse = Warehouse(spark, _folder(spark, state_dir))
    return _flatten_arrivals(warehouse, warehouse.clean_matches, data_dir)


def stream_match_players(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Append the roster rows of each raw document as it arrives."""
    warehouse = Warehouse(spark, _folder(spark, state_dir))
    return _flatten_arrivals(warehouse, warehouse.clean_players, data_dir)


def stream_match_deliveries(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Append the delivery rows of each raw document as it arrives."""
    warehouse = Warehouse(spark, _folder(spark, state_dir))
    return _flatten_arrivals(warehouse, warehouse.clean_deliveries, data_dir)


def stream_arrival_windows(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Count incoming files, bytes and malformed files per five-minute window."""
    return ArrivalMonitor(spark, _folder(spark, state_dir)).update(
        stream_table(spark, data_dir, "landing_files")
    )


def stream_document_dedup(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Deduplicate documents and return the number of arrivals and distinct file names for each."""
    return DocumentDeduplicator(spark, _folder(spark, state_dir)).update(
        stream_table(spark, data_dir, "raw_matches")
    )


def stream_match_scoreboard(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Join the header and delivery streams into a scoreboard per document."""
    headers = stream_table(spark, data_dir, "match_headers")
    deliveries = stream_table(spark, data_dir, "delivery_rows")
    return Scoreboard(spark, _folder(spark, state_dir)).update(headers, deliveries)


def stream_current_team_totals(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Maintain per-team totals as new match revisions supersede earlier ones."""
    return CurrentTeamTotals(spark, _folder(spark, state_dir)).update(
        stream_table(spark, data_dir, "delivery_rows")
    )
