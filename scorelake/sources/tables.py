"""Versioned Parquet tables with atomic writes.

Each write goes to a staging directory and is then renamed into place as one *load*::

    <table>/v000002/base/            rows from the latest overwrite
    <table>/v000002/added-<name>/    one directory per subsequent append

Readers see the highest version. Appending under an existing load name is a no-op, so retried steps and micro-batches
are idempotent. Nothing is deleted: earlier versions remain available to active readers. This requires a single writer
per table and a file system with atomic directory renames.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from scorelake.operators.constraints import conform_to_schema
from scorelake.operators.joins import restrict_to
from scorelake.operators.pruning import build_pruning_filter
from scorelake.schemas import TableSpec
from scorelake.sources.folders import HadoopPath
from scorelake.sources.partitioned import write_partitioned
from scorelake.sources.scratch import MaterializedFrame, is_small

BASE_LOAD = "base"
_APPEND_PREFIX = "added-"
# Estimated ratio of in-memory to on-disk size. The default broadcast threshold therefore allows 8 MB of Parquet.
_DECODED_BYTES_PER_STORED_BYTE = 8
# Subdirectory of a load that holds rejected rows until they are published to quarantine. Hidden from readers.
_REJECTED_DIR = "_refused"


def make_load_name(label: str | None = None) -> str:
    """Build the load name for an append. For idempotency, pass a label that is stable across retries."""
    return _APPEND_PREFIX + (label or uuid.uuid4().hex)


def create_empty_df(spark: SparkSession, layout: TableSpec) -> DataFrame:
    """Create a DataFrame with the table's schema that the optimizer recognizes as empty."""
    return spark.sql(
        f"SELECT inline(CAST(NULL AS array<struct<{layout.ddl}>>)) LIMIT 0"
    )


class Table:
    """A versioned Parquet table defined by ``layout`` and stored at ``<parent_dir>/<layout.name>``."""

    def __init__(
        self, spark: SparkSession, parent_dir: object, layout: TableSpec
    ) -> None:
        self.spark = spark
        self.layout = layout
        self.path = f"{parent_dir}/{layout.name}"

    @cached_property
    def _folder(self) -> HadoopPath:
        return HadoopPath(self.spark, self.path)

    def _version_number(self) -> int:
        return max(
            (
                int(name[1:])
                for name in self._folder.names()
                if re.fullmatch(r"v\d+", name)
            ),
            default=0,
        )

    def _version(self, number: int) -> HadoopPath:
        return self._folder / f"v{number:06d}"

    def current_version(self) -> HadoopPath:
        """Return the directory of the latest table version."""
        return self._version(self._version_number())

    def loads(self) -> list[str]:
        """Return the names of the published loads in the current version."""
        return [
            name
            for name in self.current_version().names()
            if name == BASE_LOAD or name.startswith(_APPEND_PREFIX)
        ]

    def has_load(self, load_name: str) -> bool:
        return (self.current_version() / load_name).exists()

    def progress(self, name: str) -> HadoopPath:
        """Return a path for progress state that is valid until the table is next overwritten."""
        return self.current_version() / f"_progress/{name}"

    def read(self, load_names: Sequence[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of the given loads. Later writes are not visible in the result."""
        version_dir = self.current_version()
        directories = (
            [version_dir]
            if load_names is None
            else [version_dir / load_name for load_name in load_names]
        )
        paths = [directory.glob for directory in directories if directory.exists()]
        if not paths:
            return create_empty_df(self.spark, self.layout)
        return self.spark.read.schema(self.layout.ddl).parquet(
            *paths, recursiveFileLookup=True
        )

    def is_small(self) -> bool:
        """Return whether the table's estimated in-memory size is within the broadcast threshold."""
        return is_small(
            self.spark,
            self.current_version().size_bytes() * _DECODED_BYTES_PER_STORED_BYTE,
        )

    def lookup(self) -> DataFrame:
        """Read the table for the lookup side of a join, with a broadcast hint if it is small enough."""
        return broadcast(self.read()) if self.is_small() else self.read()

    def rows_with(self, keys: MaterializedFrame, pruning_col: str) -> DataFrame:
        """Return the rows that match ``keys``.

        For large tables, the keys' values or ranges in the integer column ``pruning_col`` are pushed down to the scan
        so that Parquet can skip non-matching row groups and pages.
        """
        df = self.read()
        if keys.count and not self.is_small():
            df = df.filter(build_pruning_filter(keys, pruning_col))
        return restrict_to(df, keys)

    def appended_rows(self) -> DataFrame:
        """Stream the rows appended since the table was last overwritten."""
        return stream_parquet(
            self.spark, f"{self.current_version().glob}/{_APPEND_PREFIX}*", self.layout
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as stored."""
        return self.write(rows, BASE_LOAD)

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``rows`` unless a load with this label already exists, and return the load's stored rows."""
        return self.write(rows, make_load_name(label))

    def needs(self, load_name: str) -> bool:
        """Return whether the load needs to be written. Always true for an overwrite."""
        return load_name == BASE_LOAD or not self.has_load(load_name)

    def write(
        self, rows: DataFrame, load_name: str, dependency: Future | None = None
    ) -> DataFrame:
        """Cast ``rows`` to the table schema and write them, failing the whole load if a required value is null.

        The rows are staged immediately, but published only after ``dependency``, if given, has succeeded.
        """
        if self.needs(load_name):
            staging_dir = self.staging()
            rows = conform_to_schema(rows, self.layout)
            sort_col = self.layout.sorted_by
            (rows.sortWithinPartitions(sort_col) if sort_col else rows).write.parquet(
                str(staging_dir)
            )
            if dependency:
                dependency.result()
            self.publish(staging_dir, load_name)
        return self.read([load_name])

    def staging(self) -> HadoopPath:
        """Return a unique staging path that is hidden from readers."""
        return self._folder / f"_staging/{uuid.uuid4().hex}"

    def publish(self, staging_dir: HadoopPath, load_name: str) -> None:
        """Commit a staged write with an atomic rename."""
        if load_name == BASE_LOAD:
            version_dir = self.staging()
            staging_dir.move_to(version_dir / BASE_LOAD)
            version_dir.move_to(self._version(self._version_number() + 1))
        else:
            staging_dir.move_to(self.current_version() / load_name)


class WorkingCopy(Table):
    """A zero-copy clone of ``original`` that stores only subsequent writes."""

    def __init__(
        self, original: DataFrame, parent_dir: object, layout: TableSpec
    ) -> None:
        super().__init__(original.sparkSession, parent_dir, layout)
        self._original = original.select(*layout.columns)

    def read(self, load_names: Sequence[str] | None = None) -> DataFrame:
        stored = super().read(load_names)
        return (
            stored
            if load_names is not None or self.has_load(BASE_LOAD)
            else self._original.unionByName(stored)
        )

    def lookup(self) -> DataFrame:
        """Read the table and leave the join strategy to Spark, since the original's size is unknown."""
        return self.read()


def write_or_quarantine(
    rows: DataFrame,
    table: Table,
    quarantine: Table,
    load_name: str,
    validate_count: Callable[[int], None] | None = None,
) -> None:
    """Write rows with a null ``reason`` to ``table`` and the rest to ``quarantine`` in a single pass.

    ``validate_count`` receives the staged row count before publishing and can raise to abort the load. Rejected rows
    are committed inside the table's load and then moved to quarantine, so a failure in between cannot lose them.
    """
    if table.needs(load_name):
        column_types = {
            field.name: field.type
            for field in table.layout.fields + quarantine.layout.fields
        }
        cast_exprs = [
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in column_types.items()
        ]
        staging_dir = table.staging()
        write_partitioned(
            rows.selectExpr(*cast_exprs, "reason IS NULL AS kept"), "kept", staging_dir
        )
        if validate_count:
            validate_count(
                table.spark.read.schema("reason string")
                .parquet(staging_dir.glob, recursiveFileLookup=True)
                .count()
            )
        (staging_dir / "kept=false").create().move_to(staging_dir / _REJECTED_DIR)
        table.publish(staging_dir, load_name)
    publish_pending_quarantine(table, quarantine, [load_name])


def publish_pending_quarantine(
    table: Table, quarantine: Table, load_names: Iterable[str]
) -> None:
    """Move any rejected rows remaining in the given loads of ``table`` to ``quarantine``."""
    for load_name in load_names:
        if (
            rejected_dir := table.current_version() / load_name / _REJECTED_DIR
        ).exists():
            quarantine.publish(rejected_dir, load_name)


# By default, file streams ignore files over a week older than the newest one seen, but matches can arrive years late.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "1000000d"}
# Split larger backlogs into multiple micro-batches so that a failure reprocesses at most one batch.
_MAX_BYTES_PER_BATCH = 256 << 30


def stream_parquet(spark: SparkSession, path_glob: str, layout: TableSpec) -> DataFrame:
    """Stream rows from existing and new Parquet files and directories that match ``path_glob``."""
    reader = spark.readStream.schema(layout.ddl).options(
        **UNLIMITED_FILE_AGE_OPTIONS, maxBytesPerTrigger=_MAX_BYTES_PER_BATCH
    )
    return reader.parquet(path_glob, recursiveFileLookup=True)
