"""Filter out documents flagged by deduplication without materializing an intermediate copy of the corpus."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, expr

from scorelake.llm.columns import carried, unpack_carried_columns
from scorelake.sources.scratch import save

# All operators treat rows with the same key as exact duplicates.
_ROW_KEY = "struct(doc_id, xxhash64(text), xxhash64(1, text)) AS row_key"


def filter_kept_rows(
    documents: DataFrame, mark_fn: Callable[[DataFrame, list[str]], DataFrame]
) -> DataFrame:
    """Return the original rows that ``mark_fn(documents, passthrough_columns)`` flags as ``kept``.

    Only the keys of dropped rows are joined back, which avoids shuffling the corpus as long as they can be broadcast.
    """
    marked = mark_fn(documents.selectExpr("doc_id", "text", _ROW_KEY), ["row_key"])
    flags_by_key = marked.groupBy("row_key").agg(
        bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay")
    )
    dropped_keys = save(
        flags_by_key.filter("NOT all_stay"), repeated="count_if(one_stays)"
    )

    keyed_documents = documents.select(carried(documents), expr(_ROW_KEY))
    retained = keyed_documents.join(dropped_keys.lookup(), "row_key", "left_anti")
    if dropped_keys.measures["repeated"]:
        duplicates = keyed_documents.join(
            dropped_keys.lookup().filter("one_stays"), "row_key", "left_semi"
        )
        retained = retained.union(duplicates.dropDuplicates(["row_key"]))
    return unpack_carried_columns(retained)
