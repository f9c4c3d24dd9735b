"""Store a tokenised corpus as indexed binary files of patched frame-of-reference (PFOR) blocks.

A token directory contains ``data``, with the token files, and ``manifest``, a Parquet table that lists them in corpus
order. Each task attempt writes to unique file names. The manifest is written last and references only the files from
successful attempts. The file layout is little-endian throughout::

    blocks            see ``pfor``; blocks can span document boundaries
    block offsets     64 bits per block, plus the end offset of the last
    document offsets  64 bits per document, plus the end offset of the last, measured in tokens
    document ids      64 bits each
    id null mask      1 byte per document
    trailer           block count and document count, 64 bits each, then 8 magic bytes
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from scorelake.llm.pfor import BLOCK_IDS, PERCENTILE, decode_blocks, encode_blocks
from scorelake.llm.strings import (
    GROUP_BYTES,
    flatten_binary,
    group_bounds,
    lengths_to_offsets,
    unflatten_binary,
)
from scorelake.llm.tokens import TOKEN_ID_DTYPE, DocumentEncoder
from scorelake.llm.workers import to_valid_utf8
from scorelake.operators.ordered import build_ordered_groups
from scorelake.sources.executors import resolve_filesystem, ship_package
from scorelake.sources.folders import HadoopPath

FILE_TOKENS = 64 << 20

_MAGIC = b"PFORIDS1"
_TRAILER = struct.Struct("<QQ8s")
_INDEX = np.dtype("<i8")
_STATS_SCHEMA = "n_tokens long, n_documents long, n_bytes long"
_WRITE_RESULT_SCHEMA = f"id_range long, serial long, file string, {_STATS_SCHEMA}"
_MANIFEST_SCHEMA = f"file string, start long, {_STATS_SCHEMA}"
_READ_TOKENS = 1 << 19

# Document ids and token ids for a group of documents.
_DocumentGroup = tuple[pa.Array, pa.Array]


def _write_file(
    sink: pa.NativeFile,
    groups: Iterable[_DocumentGroup],
    file_tokens: int,
    percentile: float,
) -> dict[str, int]:
    """Write document groups until the file reaches ``file_tokens`` tokens, and return its stats for the manifest."""
    block_sizes = []
    doc_lengths = []
    doc_id_chunks = []
    pending, n_tokens = np.empty(0, TOKEN_ID_DTYPE), 0

    def write_blocks(token_ids: np.ndarray) -> None:
        if len(token_ids):
            data, sizes = encode_blocks(token_ids, percentile)
            sink.write(data)
            block_sizes.append(sizes)

    for group_doc_ids, encoded in groups:
        token_ids, offsets = flatten_binary(encoded, TOKEN_ID_DTYPE)
        doc_id_chunks.append(group_doc_ids)
        doc_lengths.append(np.diff(offsets))
        pending = np.concatenate([pending, token_ids])
        full_blocks, pending = np.split(
            pending, [len(pending) - len(pending) % BLOCK_IDS]
        )
        write_blocks(full_blocks)
        n_tokens += len(token_ids)
        if n_tokens >= file_tokens:
            break
    write_blocks(pending)

    doc_ids = pa.concat_arrays(doc_id_chunks)
    block_starts = lengths_to_offsets(np.concatenate(block_sizes))
    for index in (
        block_starts,
        lengths_to_offsets(np.concatenate(doc_lengths)),
        doc_ids.fill_null(0).to_numpy(),
    ):
        sink.write(index.astype(_INDEX))
    sink.write(doc_ids.is_null().to_numpy(zero_copy_only=False))
    sink.write(_TRAILER.pack(len(block_starts) - 1, len(doc_ids), _MAGIC))
    return {"n_tokens": n_tokens, "n_documents": len(doc_ids), "n_bytes": sink.tell()}


class TokenFile:
    """Random-access reader for one token file. Opening it reads only the indexes."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        trailer_offset = source.size() - _TRAILER.size
        if trailer_offset < 0 or not (
            trailer := source.read_at(_TRAILER.size, trailer_offset)
        ).endswith(_MAGIC):
            raise ValueError("not a token file, or one that was cut off")
        n_blocks, n_documents, _ = _TRAILER.unpack(trailer)
        n_entries = n_blocks + 2 * n_documents + 2
        footer_size = n_entries * _INDEX.itemsize + n_documents
        footer = source.read_at(footer_size, trailer_offset - footer_size)
        indexes = np.split(
            np.frombuffer(footer, _INDEX, n_entries),
            [n_blocks + 1, n_blocks + n_documents + 2],
        )
        self._block_starts, self.document_starts, doc_ids = indexes
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(footer, bool, offset=footer_size - n_documents)
        )

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions ``[start, end)``, decoding only the blocks that contain them."""
        if not 0 <= start < end <= self.document_starts[-1]:
            raise IndexError(f"the file has no ids {start} to {end}")
        offsets = self._block_starts[start // BLOCK_IDS : (end - 1) // BLOCK_IDS + 2]
        data = np.frombuffer(
            self._source.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return decode_blocks(data, offsets[:-1] - offsets[0])[start % BLOCK_IDS :][
            : end - start
        ]


def write_token_files(
    documents: DataFrame,
    encoder: DocumentEncoder,
    path: str,
    percentile: float = PERCENTILE,
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Tokenise all documents and write them to a new token directory, in ascending order of ``doc_id``.

    Null ids sort first, ties are broken by text hash, and duplicate rows are kept. Documents never span files. Empty
    input produces an empty manifest. Texts are shuffled before encoding, so sampling for the range partitioning does
    not run the tokenizer. Executors write through ``pyarrow.fs``, which must support the path's scheme.
    """
    spark = documents.sparkSession
    output_dir = HadoopPath(spark, path)
    if output_dir.exists():
        raise FileExistsError(f"{output_dir} exists already")
    data_uri = str((output_dir / "data").create())
    ship_package(spark)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, data_dir = resolve_filesystem(data_uri)
        partition_id = TaskContext.get().partitionId()
        groups = (
            (
                batch["doc_id"].take(np.arange(start, end)),
                broadcast_encoder.value(batch["text"][start:end]),
            )
            for batch in batches
            for start, end in group_bounds(
                flatten_binary(batch["text"])[1], min(GROUP_BYTES, file_tokens)
            )
        )
        for file_index, first_group in enumerate(groups):
            name = f"{partition_id:06}-{file_index:04}-{uuid.uuid4().hex}.pfor"
            with file_system.open_output_stream(f"{data_dir}/{name}") as sink:
                stats = _write_file(
                    sink, chain([first_group], groups), file_tokens, percentile
                )
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "id_range": partition_id,
                        "serial": file_index,
                        "file": name,
                        **stats,
                    }
                ]
            )

    texts = documents.select(col("doc_id").cast("long"), to_valid_utf8().alias("text"))
    sort_keys = [col("doc_id"), xxhash64("text")]
    file_stats = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _WRITE_RESULT_SCHEMA)
    )
    running_totals = (
        build_ordered_groups(file_stats, (), ["id_range", "serial"])
        .with_running_sums(so_far="n_tokens")
        .rows
    )
    manifest = running_totals.selectExpr(
        "file", "so_far - n_tokens AS start", "n_tokens", "n_documents", "n_bytes"
    )
    manifest.write.parquet(str(output_dir / "manifest"))


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per ``file`` with its corpus offset ``start``, ``n_tokens``, ``n_documents`` and ``n_bytes``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(
        (HadoopPath(spark, path) / "manifest").glob
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a token directory as one row per document: ``doc_id``, ``start`` (corpus token offset) and ``ids``."""
    data_uri = str(HadoopPath(spark, path) / "data")
    ship_package(spark)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, data_dir = resolve_filesystem(data_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{data_dir}/{entry['file']}") as source:
                reader = TokenFile(source)
                for start, end in group_bounds(reader.document_starts, _READ_TOKENS):
                    offsets = reader.document_starts[start : end + 1]
                    token_ids = unflatten_binary(
                        reader.read(offsets[0], offsets[-1]), offsets - offsets[0]
                    )
                    corpus_offsets = entry["start"] + offsets[:-1]
                    yield pa.record_batch(
                        {
                            "doc_id": reader.doc_ids[start:end],
                            "start": corpus_offsets,
                            "ids": token_ids,
                        }
                    )

    files = read_manifest(spark, path).select("file", "start")
    return files.repartition(max(files.count(), 1)).mapInArrow(
        read_files, "doc_id long, start long, ids binary"
    )
