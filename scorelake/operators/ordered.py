"""Row numbers, running sums and lagged values within groups that may be too large for one task.

A window function sends each group to a single task. When any group is too large, the rows are first range-partitioned
by the sort order into *blocks*. Windows then run within each block, and the results are combined with values carried
over from the group's preceding blocks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, spark_partition_id

from scorelake.functions.expressions import with_sql_columns, named, named_struct_sql
from scorelake.sources.scratch import save

BLOCK_ROWS_SETTING = "spark.scorelake.blockRows"
DEFAULT_BLOCK_ROWS = 100_000
# Caps the block count, and therefore the broadcast carry-over rows. Past this limit, blocks get larger instead.
_MAX_BLOCKS = 20_000

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows in ascending order of a sort key unique within each group. Create with ``build_ordered_groups``."""

    blocked: DataFrame
    group: tuple[str, ...]
    order: tuple[str, ...]
    count: int
    is_cut: bool

    @property
    def rows(self) -> DataFrame:
        return self.blocked.drop("_block")

    def with_position(self, name: str, after: int = 0) -> OrderedGroups:
        """Add a row number within each group, starting at ``after + 1``."""
        numbered = self.with_running_sums(**{name: "1"}).blocked
        return replace(
            self,
            blocked=(
                with_sql_columns(numbered, **{name: f"{name} + {after}"})
                if after
                else numbered
            ),
        )

    def with_running_sums(self, **exprs: str) -> OrderedGroups:
        """Add running sums of non-null expressions within each group, including the current row."""
        window_exprs = {
            name: f"sum({expr}) OVER ({self._in_block} {_CUMULATIVE_FRAME})"
            for name, expr in exprs.items()
        }
        if not self.is_cut:
            return replace(self, blocked=with_sql_columns(self.blocked, **window_exprs))
        return self._across_blocks(
            self.blocked,
            per_block={name: f"sum({expr})" for name, expr in exprs.items()},
            carried={
                name: f"sum({name}) OVER ({self._over_blocks} {_PRECEDING_FRAME})"
                for name in exprs
            },
            results={
                name: f"{sql} + coalesce(_carried.{name}, 0)"
                for name, sql in window_exprs.items()
            },
        )

    def with_previous(self, offset: int = 1, **exprs: str) -> OrderedGroups:
        """Add values lagged by ``offset`` rows. The first ``offset`` rows of each group get null."""
        window_exprs = {
            name: f"lag({expr}, {offset}) OVER ({self._in_block})"
            for name, expr in exprs.items()
        }
        if not self.is_cut:
            return replace(self, blocked=with_sql_columns(self.blocked, **window_exprs))
        # Carry over each block's last rows. A block may be shorter than the offset, so concatenate several tails.
        desc_window = f"PARTITION BY {self._part} ORDER BY {', '.join(f'{name} DESC' for name in self.order)}"
        tails = with_sql_columns(
            self.blocked, _from_end=f"row_number() OVER ({desc_window})"
        ).filter(f"_from_end <= {offset}")
        preceding_blocks = (
            f"{self._over_blocks} ROWS BETWEEN {offset} PRECEDING AND 1 PRECEDING"
        )
        row_number = f"row_number() OVER ({self._in_block})"
        carried_row = f"try_element_at(_carried.tail, {row_number} - {offset + 1})"
        return self._across_blocks(
            tails,
            per_block={
                "tail": f"sort_array(collect_list({named_struct_sql(_from_end='_from_end', **exprs)}), false)"
            },
            carried={"tail": f"flatten(collect_list(tail) OVER ({preceding_blocks}))"},
            results={
                name: f"IF({row_number} <= {offset}, {carried_row}.{name}, {sql})"
                for name, sql in window_exprs.items()
            },
        )

    @property
    def _part(self) -> str:
        return ", ".join([*self.group, "_block"])

    @property
    def _in_block(self) -> str:
        return f"PARTITION BY {self._part} ORDER BY {', '.join(self.order)}"

    @property
    def _over_blocks(self) -> str:
        return f"PARTITION BY {', '.join(self.group) or 'true'} ORDER BY _block"

    def _across_blocks(
        self,
        df: DataFrame,
        per_block: dict[str, str],
        carried: dict[str, str],
        results: dict[str, str],
    ) -> OrderedGroups:
        """Compute ``results`` using aggregates carried over from each group's preceding blocks.

        Only a block's first group can have preceding blocks, so at most one row per block is broadcast.
        """
        partition_key = f"struct({self._part})"
        carry_over = (
            df.groupBy(*self.group, "_block")
            .agg(*named(**per_block))
            .select(
                *named(
                    _part=partition_key,
                    _carried=named_struct_sql(**carried),
                    _continues=f"row_number() OVER ({self._over_blocks}) > 1",
                )
            )
            .filter("_continues")
        )
        joined = self.blocked.join(
            broadcast(carry_over), F.expr(f"{partition_key} = _part"), "left"
        )
        return replace(
            self, blocked=with_sql_columns(joined, **results).drop(*carry_over.columns)
        )


def max_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum group size to process in a single task."""
    return int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))


def build_ordered_groups(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> OrderedGroups:
    """Materialize ``df`` for ordered window operations. An empty ``group_by`` treats all rows as one group."""
    max_block_rows = max_rows_per_task(df.sparkSession)
    materialized = save(df.withColumn("_block", lit(0)))
    max_group_size = materialized.count
    if group_by and max_group_size > max_block_rows:
        max_group_size = (
            materialized.rows.groupBy(*group_by).count().agg(F.max("count")).first()[0]
        )
    if max_group_size <= max_block_rows:
        return OrderedGroups(
            materialized.rows,
            tuple(group_by),
            tuple(order_by),
            materialized.count,
            is_cut=False,
        )
    return split_into_blocks(materialized.rows, materialized.count, group_by, order_by)


def split_into_blocks(
    df: DataFrame, row_count: int, group_by: Sequence[str], order_by: Sequence[str]
) -> OrderedGroups:
    """Range-partition an already materialized DataFrame of ``row_count`` rows into blocks.

    Call this directly when a group is known to be large, to skip the two passes in ``build_ordered_groups``.
    """
    spark = df.sparkSession
    num_blocks = max(
        math.ceil(row_count / max_rows_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )
    # Range boundaries are sampled, so materialize the block assignment before anything depends on it.
    partitioned = df.repartitionByRange(
        min(num_blocks, _MAX_BLOCKS), *group_by, *order_by
    )
    materialized = save(
        partitioned.withColumn("_block", spark_partition_id()), as_table=True
    )
    return OrderedGroups(
        materialized.rows, tuple(group_by), tuple(order_by), row_count, is_cut=True
    )


def with_surrogate_keys(
    members: DataFrame, key_column: str, order_by: Sequence[str]
) -> DataFrame:
    """Assign distinct rows sequential surrogate keys from 1, sorted by ``order_by`` regardless of partitioning."""
    return build_ordered_groups(members, (), order_by).with_position(key_column).rows
