"""Streaming deduplication of documents whose files are reloaded or resent under another name."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from scorelake.functions.expressions import with_sql_columns, named
from scorelake.plans.documents import with_match_number
from scorelake.schemas import (
    LINEAGE,
    LINEAGE_COLUMNS,
    RAW,
    TableSpec,
    optional,
    required,
)
from scorelake.sources.scratch import save
from scorelake.sources.tables import Table
from scorelake.streaming.runner import process_available_batches

# A document is identified by content hash and position in the file. Revisions have a different hash and are kept.
_DEDUP_KEY = ["stg_file_hashkey", "stg_file_row_number"]

UNIQUE_DOCUMENTS = TableSpec("unique_documents", RAW.fields)
DOCUMENT_ARRIVALS = TableSpec(
    "sightings",
    LINEAGE
    + optional(match_type_number="bigint")
    + required(filed_under="bigint", arrivals="bigint"),
    sorted_by="filed_under",
)


class DocumentDeduplicator:
    """Deduplicates a raw stream into ``documents`` and records every arrival in ``sightings``.

    Duplicates must be detected however late they arrive, so deduplication state never expires. It is kept in a table
    to avoid an unbounded state store. Hashes have no locality, so the table is sorted by match number, which lets each
    batch read only the arrival records for its own matches.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.documents = Table(spark, root, UNIQUE_DOCUMENTS)
        self.sightings = Table(spark, root, DOCUMENT_ARRIVALS)

    def update(self, raw_stream: DataFrame) -> DataFrame:
        """Process all available raw rows and return each document's earliest upload and arrival count."""
        process_available_batches(raw_stream, self._add, f"{self.root}/progress")
        arrivals_by_file = (
            self.sightings.read()
            .groupBy(*_DEDUP_KEY, "stg_file_name")
            .agg(
                *named(
                    earliest="min(struct(stg_modified_ts, stg_file_name, match_type_number))",
                    arrivals="sum(arrivals)",
                )
            )
        )
        return arrivals_by_file.groupBy(*_DEDUP_KEY).agg(
            *named(
                first_file_name="min(earliest).stg_file_name",
                first_modified_ts="min(earliest).stg_modified_ts",
                match_type_number="min(earliest).match_type_number",
                arrivals="sum(arrivals)",
                file_names="count(*)",
            )
        )

    def _add(self, batch_df: DataFrame, label: str) -> None:
        # Spark keeps only the first row per document in each task before the shuffle, so duplicates are dropped map-side.
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(_DEDUP_KEY)} ORDER BY stg_modified_ts, stg_file_name)"
        deduped_df = with_sql_columns(batch_df, arrival_no=row_number_expr).filter(
            "arrival_no = 1"
        )
        counts_df = (
            with_match_number(batch_df)
            .groupBy(*LINEAGE_COLUMNS, "match_type_number")
            .agg(*named(arrivals="count(*)"))
        )
        arrivals = save(
            with_sql_columns(counts_df, filed_under="coalesce(match_type_number, 0)")
        )
        prior_arrivals_df = self.sightings.rows_with(
            replace(arrivals, rows=arrivals.rows.select("filed_under")), "filed_under"
        )
        # Write documents first, so a replayed batch cannot drop unwritten documents by matching its own arrivals.
        self.documents.append(
            deduped_df.join(prior_arrivals_df, _DEDUP_KEY, "left_anti"), label
        )
        self.sightings.append(arrivals.rows, label)
