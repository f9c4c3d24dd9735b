"""Maintain a current-document table with the highest revision of each match, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorelake.functions.expressions import with_sql_columns, named
from scorelake.operators.joins import restrict_to
from scorelake.operators.parallel import run_concurrently
from scorelake.operators.ranking import max_row_per_key
from scorelake.plans.copies import rename_to_match_id
from scorelake.plans.documents import with_match_number, with_meta
from scorelake.schemas import (
    DOCUMENT_VERSION_COLUMNS,
    DOCUMENT_VERSION_ORDER,
    RAW,
    TableSpec,
    required,
)
from scorelake.sources.keyed_tables import KeyedTable
from scorelake.sources.scratch import save
from scorelake.sources.tables import Table

CURRENT_DOCUMENTS = TableSpec(
    "current_documents",
    required(match_id="bigint", revision="bigint") + RAW.fields,
    natural_key=("match_id",),
)
# A match's highest-ranked document is current. Revision sorts first, so a late-arriving older one can't replace it.
_RANK_COLUMNS = ("revision", *DOCUMENT_VERSION_ORDER)


class CurrentDocuments:
    """The current-document table under ``root``, and the quarantine table for documents without a match number."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.table = KeyedTable(spark, root, CURRENT_DOCUMENTS)
        self.quarantine = Table(spark, root, CURRENT_DOCUMENTS.quarantine())

    def merge(self, raw: DataFrame) -> DataFrame:
        """Upsert raw rows, keeping the highest-ranked document per match. The merge is idempotent.

        Returns every match in the table with its current document's revision and lineage, and an ``outcome`` of
        inserted, updated or kept. Ranking uses only those columns; JSON payloads are moved only for upserted documents.
        """
        documents = rename_to_match_id(with_meta(with_match_number(raw))).fillna(
            {"revision": 0}
        )
        documents = documents.select(*CURRENT_DOCUMENTS.columns)
        outcomes, _ = run_concurrently(
            self.spark,
            lambda: self._upsert(documents.filter("match_id IS NOT NULL")),
            lambda: self._set_aside(documents.filter("match_id IS NULL")),
        )
        return outcomes

    def _upsert(self, documents: DataFrame) -> DataFrame:
        rank_expr = f"struct({', '.join(_RANK_COLUMNS)})"
        incoming = max_row_per_key(documents, ["match_id"], _RANK_COLUMNS).select(
            "match_id", *named(offered=rank_expr)
        )
        existing = self.table.read().select("match_id", *named(stored=rank_expr))
        compared = with_sql_columns(
            incoming.join(existing, "match_id", "full"),
            best="greatest(offered, stored)",
            outcome="CASE WHEN stored IS NULL THEN 'inserted' WHEN offered > stored THEN 'updated' ELSE 'kept' END",
        )
        outcomes = save(compared.select("match_id", "best.*", "outcome")).rows

        upsert_keys = save(outcomes.filter("outcome != 'kept'").drop("outcome"))
        if upsert_keys.count:
            # Exact reloads produce duplicate rows. Spark deduplicates them within each task before the shuffle.
            row_number_expr = (
                "row_number() OVER (PARTITION BY match_id ORDER BY stg_file_hashkey)"
            )
            self.table.upsert(
                with_sql_columns(
                    restrict_to(documents, upsert_keys), repeat_no=row_number_expr
                ).filter("repeat_no = 1")
            )
        return outcomes.select(
            "match_id", "revision", *DOCUMENT_VERSION_COLUMNS, "outcome"
        )

    def _set_aside(self, documents: DataFrame) -> None:
        new_rejects = documents.join(
            self.quarantine.read().select(*DOCUMENT_VERSION_ORDER).distinct(),
            list(DOCUMENT_VERSION_ORDER),
            "left_anti",
        )
        self.quarantine.append(
            with_sql_columns(new_rejects, reason="'missing_match_id'")
        )
