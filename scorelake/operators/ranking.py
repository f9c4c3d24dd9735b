"""Select the top-ranked row of each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def max_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the ``order_by`` and ``value_columns`` of the row that sorts last by ``order_by`` for each key.

    Ties are broken by ``value_columns``. This uses an aggregation rather than a window, so each task shuffles only one
    candidate per key regardless of skew.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*order_by, *value_columns)).alias("_best"))
        .select(*keys, "_best.*")
    )
