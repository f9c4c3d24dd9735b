"""Compact a clean table's small loads into fewer files sorted by match."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, isnull, xxhash64

from scorelake.functions.expressions import named, quoted
from scorelake.operators.ordered import with_surrogate_keys
from scorelake.operators.parallel import run_concurrently
from scorelake.operators.stacking import union_by_name
from scorelake.schemas import DOCUMENT_VERSION_ORDER
from scorelake.sources.folders import HadoopPath
from scorelake.sources.scratch import save, new_scratch_path
from scorelake.sources.tables import BASE_LOAD, Table

FILE_BYTES = 256 << 20
# Target number of rows per sort task. With Parquet compression, one output file may hold 50 times as many.
RUN_ROWS = 1_000_000

_MATCH = "match_type_number"


def _checksum(rows: DataFrame) -> tuple:
    """Return an order-independent checksum: the row count and the sum of row hashes."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*rows.columns, *map(isnull, rows.columns))
    return tuple(rows.agg(F.count("*"), F.sum(row_hash.cast("decimal(38, 0)"))).first())


def _write_file_per_task(rows: DataFrame, folder: HadoopPath) -> None:
    rows.write.option("maxRecordsPerFile", 0).parquet(str(folder))


def _write_runs(rows: DataFrame, count: int, folder: HadoopPath) -> list[HadoopPath]:
    """Write up to ``count`` sorted files, range-partitioned by match, and return their paths in match order."""
    _write_file_per_task(
        rows.repartitionByRange(count, _MATCH).sortWithinPartitions(
            _MATCH, *DOCUMENT_VERSION_ORDER
        ),
        folder,
    )
    part_files = [name for name in folder.names() if name.startswith("part-")]
    return [
        folder / name
        for name in sorted(part_files, key=lambda name: int(name.split("-")[1]))
    ]


def _concatenate_runs(
    table: Table, runs: Sequence[HadoopPath], folder: HadoopPath
) -> None:
    """Concatenate adjacent sorted runs into a single file, preserving their order."""
    rows = union_by_name(
        table.spark.read.schema(table.layout.ddl).parquet(run.glob) for run in runs
    )
    _write_file_per_task(rows.coalesce(1), folder)


def compact(
    table: Table, file_bytes: int = FILE_BYTES, run_rows: int = RUN_ROWS
) -> None:
    """Rewrite a table into sorted files of about ``file_bytes``, range-partitioned by match.

    A single-match report then reads only one file. The new files replace the old ones atomically, and only if the
    checksums match; later appends are unaffected. Files with more than ``run_rows`` rows are sorted in multiple runs,
    one task per run, so each task's shuffle read and sort size is independent of the target file size.
    """
    rows, staging_dir = table.read(), table.staging()
    num_files = table.current_version().size_bytes() // file_bytes + 1
    runs_per_file = math.ceil(rows.count() / (num_files * run_rows))
    if runs_per_file <= 1:
        _write_runs(rows, num_files, staging_dir)
    else:
        runs = _write_runs(
            rows,
            num_files * runs_per_file,
            HadoopPath(table.spark, new_scratch_path(table.spark, "runs")),
        )
        run_batches = enumerate(batched(runs, runs_per_file))
        run_concurrently(
            table.spark,
            *[
                partial(_concatenate_runs, table, batch, staging_dir / f"range-{i:06d}")
                for i, batch in run_batches
            ],
        )
    compacted_df = table.spark.read.schema(table.layout.ddl).parquet(
        staging_dir.glob, recursiveFileLookup=True
    )
    old_checksum, new_checksum = run_concurrently(
        table.spark, partial(_checksum, rows), partial(_checksum, compacted_df)
    )
    if old_checksum != new_checksum:
        raise RuntimeError(
            f"the rewritten rows of {table.layout.name} differ from the stored ones"
        )
    table.publish(staging_dir, BASE_LOAD)


def _compact_and_describe(name: str, table: Table, file_bytes: int) -> DataFrame:
    load_expr = r"regexp_extract(input_file_name(), r'.*/v\d+/([^/]+)/')"
    match_loads = table.read().select(_MATCH, *named(load=load_expr)).distinct()
    load_counts = match_loads.groupBy(_MATCH).agg(*named(loads_before="count(*)"))
    compact(table, file_bytes)
    copy_row_counts = (
        table.read()
        .withColumn("file", input_file_name())
        .groupBy(_MATCH, "file", *DOCUMENT_VERSION_ORDER)
        .count()
    )
    match_stats = save(
        copy_row_counts.groupBy(_MATCH, "file").agg(
            *named(row_count="sum(count)", copies="count(*)")
        )
    ).rows
    file_numbers = with_surrogate_keys(
        match_stats.groupBy("file").agg(*named(first_match=f"min({_MATCH})")),
        "file_no",
        ["first_match"],
    )
    return (
        match_stats.join(save(file_numbers).lookup(), "file")
        .join(load_counts, _MATCH)
        .select(
            *named(table_name=quoted(name), match_id=_MATCH),
            *("loads_before", "row_count", "copies"),
            *named(file_no="int(file_no)"),
        )
    )


def compact_tables(
    tables: Mapping[str, Table], file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Compact the tables and return the previous load count and new file number for each table and match."""
    jobs = [
        partial(_compact_and_describe, name, table, file_bytes)
        for name, table in tables.items()
    ]
    return union_by_name(run_concurrently(next(iter(tables.values())).spark, *jobs))
