"""Near-duplicate clustering with SimHash (Charikar, 2002).

Text is split on ASCII whitespace, with A to Z lower-cased. Shingles are space-joined word n-grams, including
duplicates; a text with fewer than n words is a single shingle. A fingerprint bit is set if it is set in more than half
of the shingles' XXH64 hashes. A text with no words has fingerprint 0, which is clustered like any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)
from xxhash import xxh64_intdigest

from scorelake.llm.columns import carried, unpack_carried_columns, text_or_empty
from scorelake.llm.strings import as_bytes
from scorelake.llm.survivors import filter_kept_rows
from scorelake.llm.vantage import find_close_pairs
from scorelake.llm.workers import apply_in_workers
from scorelake.operators.components import with_component
from scorelake.operators.joins import skew_safe_join
from scorelake.sources.scratch import save

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4

_SEED = 42
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_BYTE_BIN_OFFSETS = 256 * np.arange(8)


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
    )
    hashes = np.array([xxh64_intdigest(shingle, _SEED) for shingle in shingles], "<u8")
    # Building a histogram for each of the eight bytes is faster than counting 64 bits individually.
    counts = np.bincount(
        (hashes.view(np.uint8).reshape(-1, 8) + _BYTE_BIN_OFFSETS).ravel(),
        minlength=8 * 256,
    )
    return np.packbits(
        2 * (counts.reshape(8, 256) @ _BYTE_BITS) > len(hashes), bitorder="little"
    ).tobytes()


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        np.frombuffer(
            b"".join(
                _compute_fingerprint(text, shingle_words) for text in as_bytes(texts)
            ),
            "<i8",
        )
    )


def fingerprint(spark: SparkSession, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of the ``text`` column as a signed 64-bit integer."""
    return apply_in_workers(
        spark,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        text_or_empty().cast("binary"),
        "long",
    )


def _cluster_by_fingerprint(
    documents: DataFrame,
    columns: Sequence[str] | None,
    shingle_words: int,
    max_distance: int,
) -> DataFrame:
    """Add each row's sort key (``standing``) and its cluster's minimum (``leader``), searching each fingerprint once."""
    sort_key = struct(
        isnull("doc_id").alias("has_no_id"),
        "doc_id",
        monotonically_increasing_id().alias("row"),
    )
    fingerprint_col = fingerprint(documents.sparkSession, shingle_words).alias(
        "fingerprint"
    )
    fingerprinted = documents.select(
        carried(documents, columns), sort_key.alias("standing"), fingerprint_col
    )
    records = save(fingerprinted, as_table=True).rows

    vertices = save(
        records.groupBy("fingerprint").agg(
            F.min("standing").alias("leader"), count("*").alias("size")
        )
    )
    edges = find_close_pairs(vertices.rows, max_distance, spanning=True)
    members = save(with_component(vertices.rows, "fingerprint", edges)).rows
    clusters = members.groupBy("component").agg(
        F.min("leader").alias("leader"), F.sum("size").alias("size")
    )
    duplicates = skew_safe_join(
        members.select("fingerprint", "component"),
        save(clusters.filter("size > 1")),
        ["component"],
    )
    return skew_safe_join(
        records, save(duplicates.drop("component")), ["fingerprint"], "left"
    ).withColumns(
        {"leader": coalesce("leader", "standing"), "size": coalesce("size", lit(1))}
    )


def group_near_copies(
    documents: DataFrame,
    columns: Sequence[str] | None = None,
    shingle_words: int = SHINGLE_WORDS,
    most_differing_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``columns`` (all by default) with ``fingerprint``, ``component_id``, ``group_size`` and ``kept`` added.

    Clusters are the connected components of fingerprints within Hamming distance ``most_differing_bits``; the search
    is exact. ``component_id`` is the cluster's smallest ``doc_id``, and is null only if all its ids are null. Exactly
    one row per cluster is marked as kept, even if the row with that id is duplicated.
    """
    return unpack_carried_columns(
        _cluster_by_fingerprint(documents, columns, shingle_words, most_differing_bits),
        fingerprint=col("fingerprint"),
        component_id=col("leader.doc_id"),
        group_size=col("size"),
        kept=expr("standing.row = leader.row"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    most_differing_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Drop near-duplicates, returning the rows that ``group_near_copies`` marks as kept, unchanged."""
    mark_duplicates = partial(
        group_near_copies,
        shingle_words=shingle_words,
        most_differing_bits=most_differing_bits,
    )
    return filter_kept_rows(documents, mark_duplicates)
