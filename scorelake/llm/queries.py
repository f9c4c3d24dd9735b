"""Queries that run each corpus operator with its production settings on the tables in a data directory.

Tokenizer files are loaded from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from scorelake.llm import byte_bpe, language, packing, quality
from scorelake.llm.chat import rotate_perspectives
from scorelake.llm.exact_dedup import mark_exact_copies
from scorelake.llm.licenses import scan_licenses
from scorelake.llm.simhash import group_near_copies
from scorelake.llm.suffix_dedup import report_repeats
from scorelake.llm.token_files import read_token_files, write_token_files
from scorelake.llm.tokens import TOKEN_ID_DTYPE, DocumentEncoder, with_token_ids
from scorelake.sources.folders import HadoopPath
from scorelake.sources.scratch import is_small, new_scratch_path

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
END_ID = 1

_N_TOKENS = f"length(ids) DIV {TOKEN_ID_DTYPE.itemsize} AS n_tokens"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a table from the data directory, repartitioning small single-file tables to use all cores."""
    path = HadoopPath(spark, f"{data_dir}/{table}.parquet")
    df = spark.read.parquet(path.glob)
    is_small_file = path.is_file() and is_small(spark, path.size_bytes())
    return (
        df.repartition(spark.sparkContext.defaultParallelism) if is_small_file else df
    )


def _vocabulary_file(filename: str, tokenizer_dir: str | None) -> Path:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return Path(directory, filename)


def load_word_encoder(tokenizer_dir: str | None = None) -> DocumentEncoder:
    path = _vocabulary_file(WORD_VOCABULARY, tokenizer_dir)
    return DocumentEncoder.from_file(path, END_ID, word_by_word=True, uncased=True)


def is_held_out() -> Column:
    """Flag the third of documents held out from training, by hash of ``doc_id``. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence, offset and token id checksum of every document piece."""
    pieces = packing.cut_pieces(
        with_token_ids(read_corpus(spark, data_dir), load_word_encoder(tokenizer_dir))
    )
    return packing.place_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's offset, length and checksum."""
    path = new_scratch_path(spark, "tokens")
    write_token_files(
        read_corpus(spark, data_dir), load_word_encoder(tokenizer_dir), path
    )
    return read_token_files(spark, path).selectExpr(
        "doc_id", "start", _N_TOKENS, "crc32(ids) AS ids_crc32"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace differences."""
    return mark_exact_copies(read_corpus(spark, data_dir), ["doc_id"])


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of the token ids and the decoded bytes."""
    tokenizer = byte_bpe.ByteBpe.from_file(
        _vocabulary_file(BYTE_VOCABULARY, tokenizer_dir)
    )
    decoded = byte_bpe.decode_ids(
        byte_bpe.encode_texts(read_corpus(spark, data_dir), tokenizer), tokenizer
    )
    digests = ["sha2(ids, 256) AS ids_sha256", "sha2(decoded, 256) AS decoded_sha256"]
    return decoded.selectExpr("doc_id", _N_TOKENS, *digests)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license notices and its most restrictive license."""
    return scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id", "license", "category", "coverage", "notices"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the held-out set."""
    documents = read_corpus(spark, data_dir)
    predictions = language.identify_languages(
        documents, language.fit_language_model(documents.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failure bits, and results under the base and standard policies."""
    metrics = quality.write_quality_metrics(
        read_corpus(spark, data_dir), new_scratch_path(spark, "ledger")
    )
    flagged = quality.apply_policy(metrics).withColumn(
        "base_failed", ~quality.BASE_POLICY.keeps()
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return flagged.select(*leading_cols, *flagged.drop(*leading_cols).columns)


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words removed solely by each rule of each quality policy."""
    return quality.ablate_rules(
        quality.write_quality_metrics(
            read_corpus(spark, data_dir), new_scratch_path(spark, "ledger")
        )
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation from each speaker's perspective, with loss masks."""
    return rotate_perspectives(
        read_corpus(spark, data_dir, "conversations"), speaker="role"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in duplicate 400-byte substrings, with a digest of the remaining text.

    ``n_passage_bytes`` counts the bytes in repeated passages of over 50 words, even those too short to be removed.
    """
    return report_repeats(
        read_corpus(spark, data_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "aggregate(spans, bigint(length(remaining)), (total, span) -> total + span.end - span.start) AS n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(remaining, 256) AS kept_sha256",
        "aggregate(word_spans, 0L, (total, span) -> total + span.end - span.start) AS n_passage_bytes",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ``doc_id`` in its cluster, linked by Hamming distance <= 4."""
    clustered = group_near_copies(read_corpus(spark, data_dir), ["doc_id"])
    return clustered.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


QUERIES = (
    *(predicted_languages, quality_verdicts, quality_ablations, license_notices),
    *(exact_copies, near_copies, repeated_passages),
    *(byte_bpe_round_trip, token_file_round_trip, best_fit_packing, chat_perspectives),
)
