"""File arrival metrics for the landing area, aggregated by refresh interval."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window

from scorelake.functions.expressions import named
from scorelake.functions.json_values import parse_json_strict
from scorelake.operators.parallel import repartition_scan
from scorelake.schemas import TableSpec, required
from scorelake.sources.keyed_tables import KeyedTable
from scorelake.streaming.runner import (
    REFRESH_INTERVAL_SECONDS,
    process_available_batches,
)

_ARRIVAL_METRICS = {
    "files": "count(*)",
    "gzipped_files": "count_if(endswith(file_name, '.gz'))",
    "body_bytes": "sum(octet_length(body))",
    "malformed_files": "count_if(NOT is_json)",
}
ARRIVAL_WINDOWS = TableSpec(
    "arrival_windows",
    required(window_start="timestamp_ntz", **dict.fromkeys(_ARRIVAL_METRICS, "bigint")),
    natural_key=("window_start",),
)


def aggregate_arrivals_by_window(files_df: DataFrame) -> DataFrame:
    """Count files, gzipped files, bytes and malformed files per five-minute tumbling window of upload time."""
    windowed = parse_json_strict(files_df, "body").groupBy(
        window("modified_ts", f"{REFRESH_INTERVAL_SECONDS} seconds")
    )
    return windowed.agg(*named(**_ARRIVAL_METRICS)).selectExpr(
        "window.start AS window_start", *_ARRIVAL_METRICS
    )


class ArrivalMonitor:
    """Maintains a table of windowed arrival metrics under ``root``.

    Files can arrive years late and must still count toward their event-time window, so no watermark is safe. State
    is stored in the table instead: each batch's metrics are added to the totals of the affected windows.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root
        self.windows = KeyedTable(spark, root, ARRIVAL_WINDOWS)

    def update(self, file_stream: DataFrame) -> DataFrame:
        """Process all available files in the stream and return the metrics for every window."""
        process_available_batches(file_stream, self._add, f"{self.root}/progress")
        return self.windows.read()

    def _add(self, batch_df: DataFrame, label: str) -> None:
        self.windows.accumulate(
            aggregate_arrivals_by_window(repartition_scan(batch_df)), label
        )
