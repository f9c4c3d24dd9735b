"""Pipeline that turns raw documents into packed training sequences.

Every stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
return documents and pass extra columns through unchanged, regardless of their names. Texts are processed in full, and
empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, crc32

from scorelake.llm.exact_dedup import drop_exact_duplicates
from scorelake.llm.language import fit_language_model, filter_by_language_score
from scorelake.llm.packing import cut_pieces, place_pieces
from scorelake.llm.queries import is_held_out, read_corpus, load_word_encoder
from scorelake.llm.simhash import drop_near_duplicates
from scorelake.llm.suffix_dedup import WINDOW_WORDS, remove_repeats
from scorelake.llm.tokens import with_token_ids
from scorelake.sources.scratch import save


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents without a confident prediction.

    Texts that are null, contain no letters or tie between languages are dropped. A null ``lang`` excludes a document
    from training but not from the output. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_language_score(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace. Keep the longest, breaking ties by lowest id.

    Null, empty and blank texts are treated as equal. Null ids sort last, and identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    Texts with no words form a single cluster. Null ids sort last, and identical rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove remaining duplicate spans, drop documents with no other content and recompute ``n_chars``.

    A span qualifies if it has at least 400 bytes or more than 50 words. Null, empty and shorter texts are unchanged.
    Identical rows count as duplicates of each other.
    """
    return remove_repeats(docs, window_words=WINDOW_WORDS).withColumn(
        "n_chars", char_length("text").cast("long")
    )


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, their checksum and its position in a packed sequence.

    A null or empty text yields a chunk containing only the end-of-text token. Duplicate rows are each packed, and ties
    in length are broken by id.
    """
    return place_pieces(
        cut_pieces(with_token_ids(docs, load_word_encoder())).withColumn(
            "ids_crc32", crc32("ids")
        )
    )


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("simhash_dedup", simhash_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output as Parquet to the shared scratch directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), as_table=True).rows
    return docs
