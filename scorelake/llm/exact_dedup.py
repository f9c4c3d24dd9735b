"""Exact deduplication with skew-safe salted aggregation, using only DataFrame operations.

Texts are duplicates if they are identical after removing ASCII whitespace. The digest only identifies candidates: every
step that merges rows also groups or joins on the full content, so a hash collision can't merge different texts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    sha2,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from scorelake.llm.columns import (
    WHITE_SPACE,
    carried,
    unpack_carried_columns,
    text_or_empty,
    remove_characters,
)
from scorelake.llm.survivors import filter_kept_rows
from scorelake.operators.joins import skew_safe_join
from scorelake.sources.scratch import save

NUM_SALTS = 4096


def _normalized_content() -> Column:
    return remove_characters(text_or_empty(), WHITE_SPACE)


def _entries(
    documents: DataFrame,
    columns: Sequence[str] | None,
    salts: int,
    digest: Callable[[Column], Column],
) -> DataFrame:
    """Materialize the rows with a unique sort key, ``standing``. Only rows that share a digest retain ``content``."""
    texts = documents.select(
        carried(documents, columns),
        "text",
        "doc_id",
        digest(_normalized_content()).alias("digest"),
    )
    duplicate_digests = save(texts.groupBy("digest").count().filter("count > 1"))
    # The materialized row id breaks ties between identical rows, so exactly one of them is kept.
    sort_key = struct(
        (-char_length(text_or_empty())).alias("brevity"),
        isnull("doc_id").alias("has_no_id"),
        "doc_id",
        monotonically_increasing_id().alias("row"),
    )
    entries = (
        skew_safe_join(
            texts, duplicate_digests, ["digest"], "left", sizes=duplicate_digests.rows
        )
        .withColumn("content", _normalized_content())
        .select(
            "carried",
            "digest",
            sort_key.alias("standing"),
            sha2("content", 256).alias("text_sha256"),
            when(col("count") > 1, col("content")).alias("content"),
            # Use one salt per partition so its duplicates combine map-side into a single row before the shuffle.
            (spark_partition_id() % salts).alias("salt"),
        )
    )
    return save(entries, as_table=True).rows


def _aggregate_duplicate_groups(candidates: DataFrame) -> DataFrame:
    """Return the ``winner`` and ``group_size`` of each duplicate group, with one row per salt the group occurs under.

    The first aggregation deduplicates within each task and then merges each salted group; the second receives at most
    one row per salt. However many duplicates a text has, no single task receives them all.
    """
    salted_groups = candidates.groupBy("digest", "salt", "content").agg(
        F.min("standing").alias("winner"), count("*").alias("group_size")
    )
    groups = salted_groups.groupBy("digest", "content").agg(
        F.min("winner").alias("winner"),
        F.sum("group_size").alias("group_size"),
        collect_list("salt").alias("salts"),
    )
    return groups.withColumn("salt", explode("salts")).drop("salts")


def mark_exact_copies(
    documents: DataFrame,
    columns: Sequence[str] | None = None,
    salts: int = NUM_SALTS,
    digest: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    """Return each row's ``columns`` (all by default) with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Exactly one row per duplicate group is kept: the one with the most code points, whitespace included, then the lowest
    ``doc_id`` (nulls last), with remaining ties broken arbitrarily. Null, empty and blank texts form one group. The
    SHA-256 is computed on the text with whitespace removed.
    """
    entries = _entries(documents, columns, salts, digest)
    candidates = entries.filter("content IS NOT NULL")
    groups = save(_aggregate_duplicate_groups(candidates), as_table=True)
    unique_rows = entries.filter("content IS NULL").withColumns(
        {"winner": col("standing"), "group_size": lit(1)}
    )
    return unpack_carried_columns(
        candidates.join(groups.lookup(), ["digest", "salt", "content"]).unionByName(
            unique_rows
        ),
        keep_id=col("winner.doc_id"),
        group_size=col("group_size"),
        kept=expr("standing.row = winner.row"),
        text_sha256=col("text_sha256"),
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows that ``mark_exact_copies`` marks as kept, unchanged."""
    return filter_kept_rows(documents, mark_exact_copies)
