"""Change feeds that deliver a table's appended rows exactly once to each independent consumer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scorelake.functions.expressions import with_sql_columns, named, quoted
from scorelake.operators.stacking import union_by_name
from scorelake.plans.clean import load_clean_table
from scorelake.schemas import DOCUMENT_VERSION_ORDER, TableSpec, required
from scorelake.sources.tables import Table, make_load_name
from scorelake.sources.warehouse import Warehouse
from scorelake.streaming.runner import BatchHandler, process_available_batches

RECEIPTS = TableSpec(
    "receipts",
    required(
        stg_file_name="string",
        stg_file_row_number="bigint",
        stg_modified_ts="timestamp_ntz",
        received="bigint",
    ),
)


def consume_new_rows(table: Table, consumer: str, handler: BatchHandler) -> None:
    """Call ``handler`` on the rows appended to ``table`` since the consumer's last checkpoint.

    Consumers progress independently, and a lagging consumer catches up on its next run. Overwriting the table resets
    all of its feeds.
    """
    # Starting a stream lists all of the table's files, so skip it if there are no new loads.
    caught_up_marker = table.progress(f"caught-up/{consumer}/{len(table.loads())}")
    if not caught_up_marker.exists():
        process_available_batches(
            table.appended_rows(), handler, table.progress(f"consumers/{consumer}")
        )
        caught_up_marker.create()


def make_append_handler(warehouse: Warehouse, clean_table: Table) -> BatchHandler:
    """Create a batch handler that flattens raw rows into ``clean_table`` using the same logic as the bulk load."""
    return lambda raw, label: load_clean_table(
        raw, warehouse, clean_table, make_load_name(label)
    )


def feed_clean_table(warehouse: Warehouse, clean_table: Table) -> None:
    """Incrementally load new rows from the warehouse's raw table into ``clean_table``."""
    consume_new_rows(
        warehouse.raw,
        clean_table.layout.name,
        make_append_handler(warehouse, clean_table),
    )


class ReceiptLog:
    """An audit log under ``root`` of the raw rows each consumer has received, used to reconcile consumers."""

    def __init__(self, raw: Table, root: str) -> None:
        self.raw = raw
        self.root = root

    def _of(self, consumer: str) -> Table:
        return Table(self.raw.spark, f"{self.root}/{consumer}", RECEIPTS)

    def receive(self, consumer: str) -> None:
        """Consume new raw rows as ``consumer`` and record the receipts."""

        def record_receipts(batch_df: DataFrame, label: str) -> None:
            self._of(consumer).append(
                batch_df.groupBy(*DOCUMENT_VERSION_ORDER).agg(
                    *named(received="count(*)")
                ),
                label,
            )

        consume_new_rows(self.raw, consumer, record_receipts)

    def per_file(self, consumers: Sequence[str]) -> DataFrame:
        """Return the received row count, distinct document count and latest upload time per consumer and file."""
        receipts_df = union_by_name(
            with_sql_columns(self._of(consumer).read(), consumer=quoted(consumer))
            for consumer in consumers
        )
        return receipts_df.groupBy("consumer", "stg_file_name").agg(
            *named(
                rows_seen="sum(received)",
                documents="count(DISTINCT stg_file_row_number, stg_modified_ts)",
                last_modified_ts="max(stg_modified_ts)",
            )
        )
