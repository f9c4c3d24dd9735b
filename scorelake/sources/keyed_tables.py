"""Keyed tables with merge-on-read upserts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from scorelake.functions.expressions import with_sql_columns, named
from scorelake.operators.stacking import union_by_name
from scorelake.schemas import TableSpec, required
from scorelake.sources.tables import Table, make_load_name


class KeyedTable:
    """A table with one row per key. Upserts write only changed rows, and reads filter out superseded ones."""

    # Compact into a new version once this many loads have accumulated, to keep reads cheap.
    FOLD_AFTER = 64

    def __init__(
        self, spark: SparkSession, parent_dir: object, layout: TableSpec
    ) -> None:
        self.layout = layout
        self._changes = Table(
            spark,
            parent_dir,
            replace(layout, fields=layout.fields + required(change_no="int")),
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        df = self._changes.read()
        if len(self._changes.loads()) > 1:
            key_cols = self.layout.natural_key
            latest_changes = (
                df.filter("change_no > 0").groupBy(*key_cols).agg(F.max("change_no"))
            )
            latest_changes = latest_changes.toDF(
                *[f"later_{name}" for name in (*key_cols, "change_no")]
            )
            is_superseded = " AND ".join(
                [
                    *[f"{name} = later_{name}" for name in key_cols],
                    "change_no < later_change_no",
                ]
            )
            df = df.join(latest_changes, expr(is_superseded), "left_anti")
        return df.drop("change_no")

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which must have unique keys."""
        self._changes.replace(rows.withColumn("change_no", lit(0)))

    def upsert(self, rows: DataFrame, label: str | None = None) -> None:
        """Upsert ``rows``, which must have unique keys. Does nothing if ``label`` was already applied."""
        load_name = make_load_name(label)
        if (
            self._changes.needs(load_name)
            and len(self._changes.loads()) >= self.FOLD_AFTER
        ):
            self.replace(self.read())
        changes_df = rows.withColumn("change_no", lit(len(self._changes.loads())))
        self._changes.write(changes_df, load_name)

    def accumulate(self, increments: DataFrame, label: str) -> None:
        """Add ``increments`` to the stored totals for each key. All non-key columns must be numeric."""
        key_cols = self.layout.natural_key
        sum_exprs = {
            name: f"sum({name})" for name in self.layout.columns if name not in key_cols
        }
        grouped = union_by_name(
            [
                with_sql_columns(
                    increments.select(*self.layout.columns), is_new="true"
                ),
                self.read(),
            ]
        ).groupBy(*key_cols)
        self.upsert(
            grouped.agg(*named(**sum_exprs, is_touched="bool_or(is_new)")).filter(
                "is_touched"
            ),
            label,
        )
