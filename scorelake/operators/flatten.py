"""Flatten JSON with an unknown schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scorelake.functions.expressions import named

# Quote keys that are empty or contain path syntax, so that info["a.b"] is distinct from info.a.b.
_MEMBER_STEP = r"""IF(child_key RLIKE r'\A[^.\[\]"]+\z',
    '.' || child_key, '["' || replace(child_key, '"', '""') || '"]')"""


def flatten(df: DataFrame, levels: int = 1, outer: bool = False) -> DataFrame:
    """Explode the variant column ``value`` into one row per object member or array element, ``levels`` deep.

    ``df`` must also have a ``path`` column, which is extended at each level. The added ``key`` and ``index`` columns
    hold the last member name and last zero-based array index on the path. Rows with nothing to explode are dropped,
    or kept unchanged if ``outer`` is set.
    """
    tvf = df.sparkSession.tvf
    explode = tvf.variant_explode_outer if outer else tvf.variant_explode
    passthrough_columns = [name for name in df.columns if name not in ("path", "value")]
    df = df.select("*", *named(key="CAST(NULL AS string)", index="CAST(NULL AS int)"))
    for _ in range(levels):
        children = explode(col("value").outer()).toDF("child_at", "child_key", "child")
        df = df.lateralJoin(children).select(
            *passthrough_columns,
            *named(
                path=f"path || coalesce({_MEMBER_STEP}, '[' || child_at || ']', '')",
                key="coalesce(child_key, key)",
                index="coalesce(IF(child_key IS NULL, child_at, NULL), index)",
                value="coalesce(child, value)",
            ),
        )
    return df
