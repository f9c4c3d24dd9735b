"""Track which landing files have been ingested into the raw table and the load status of each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from scorelake.functions.expressions import with_sql_columns, named
from scorelake.operators.stacking import union_by_name
from scorelake.plans.raw import NO_DOCUMENTS, load_raw
from scorelake.schemas import LISTED_FILES, TableSpec, required
from scorelake.sources.landing import Landing
from scorelake.sources.tables import Table
from scorelake.sources.warehouse import Warehouse

CLAIMED_FILES = TableSpec(
    "claimed_files", LISTED_FILES.fields + required(prefix="string")
)


def claimed_files(warehouse: Warehouse) -> Table:
    """Return the table of files and bundles claimed by any run, with their prefixes. A rebuild resets it."""
    return Table(warehouse.spark, warehouse.raw.progress("landing"), CLAIMED_FILES)


def build_file_claims(landing: Landing) -> DataFrame:
    """Build a claim record for every file under the landing prefix."""
    return landing.landed().withColumn("prefix", lit(landing.prefix))


def _file_load_outcomes(raw: DataFrame, rejects: DataFrame) -> DataFrame:
    """Return row counts and load status per file. Every file read has at least one row in ``raw`` or ``rejects``."""
    is_reject = f"reason != '{NO_DOCUMENTS}'"
    by_file = union_by_name([raw, rejects]).groupBy(
        *named(file_name="stg_file_name", modified_ts="stg_modified_ts")
    )
    file_stats = by_file.agg(
        *named(
            raw_rows="count_if(reason IS NULL)",
            rejects=f"count_if({is_reject})",
            first_reason=f"min_by(reason, IF({is_reject}, stg_file_row_number, NULL))",
        )
    )
    status = f"IF(rejects = 0, IF(raw_rows = 0, '{NO_DOCUMENTS}', 'loaded'), IF(raw_rows = 0, 'failed', 'partial'))"
    return with_sql_columns(file_stats, status=status)


def load_claimed(
    claims: DataFrame, landing: Landing, warehouse: Warehouse, load_id: str
) -> None:
    """Read only the claimed files, and write their documents, their rejects and one load history entry per file."""
    load_raw(landing.read(claims), warehouse.raw, warehouse.raw_rejects, load_id)
    outcomes = _file_load_outcomes(
        warehouse.raw.read([load_id]), warehouse.raw_rejects.read([load_id])
    )
    warehouse.load_history.write(
        outcomes.join(claims.select("file_name", "prefix"), "file_name", "left"),
        load_id,
    )
