"""Load landing files into the raw layer: one row per document, with its three root fields verbatim plus lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation

from scorelake.functions.expressions import with_sql_columns, named
from scorelake.functions.json_source import (
    extract_raw_elements,
    extract_raw_member,
    extract_raw_members,
)
from scorelake.functions.json_values import (
    ANY_ARRAY,
    ANY_OBJECT,
    MAX_STRING_LENGTH,
    parse_json_strict,
)
from scorelake.operators.joins import restrict_to
from scorelake.operators.parallel import repartition_scan
from scorelake.schemas import LINEAGE_COLUMNS, JSON_ROOT_KEYS
from scorelake.sources.landing import TOO_LARGE
from scorelake.sources.scratch import save
from scorelake.sources.tables import (
    BASE_LOAD,
    Table,
    publish_pending_quarantine,
    make_load_name,
    write_or_quarantine,
)

# File-level rejection reasons. Like read errors, they are recorded with row number 0.
MALFORMED = "malformed"
NO_DOCUMENTS = "no_documents"

_ROOT_SCHEMA = f"struct<meta: {ANY_OBJECT}, info: variant, innings: {ANY_ARRAY}>"


def _with_records(files: DataFrame) -> DataFrame:
    """Parse each file into a ``records`` array of root fields and source text. An invalid file yields one record."""
    parsed = parse_json_strict(
        (
            files
            if "fault" in files.columns
            else with_sql_columns(files, fault="string(NULL)")
        ),
        "body",
        _ROOT_SCHEMA,
    )
    has_elements = "array_size(elements) > 0"
    return parsed.select(
        *named(
            stg_file_name="file_name",
            stg_file_hashkey="content_hash",
            stg_modified_ts="modified_ts",
            # The parser gives no failure reason, so input that may exceed its limits isn't classified as malformed.
            file_fault=f"""CASE
                WHEN fault IS NOT NULL THEN fault
                WHEN NOT is_json THEN IF(octet_length(body) > {MAX_STRING_LENGTH}, '{TOO_LARGE}', '{MALFORMED}')
                WHEN NOT {has_elements} THEN '{NO_DOCUMENTS}'
            END""",
            roots=f"IF({has_elements}, elements, array(root))",
            text=f"IF({has_elements}, {extract_raw_elements('body', 'array_size(elements)')}, array(body))",
        )
    ).selectExpr("* EXCEPT (roots, text)", "arrays_zip(roots, text) AS records")


def _split_records(files: DataFrame) -> DataFrame:
    validated = with_sql_columns(
        files.selectExpr(
            "* EXCEPT (records)", "posexplode_outer(records) AS (position, record)"
        ),
        stg_file_row_number="IF(file_fault IS NULL, position + 1L, 0L)",
        reason="""CASE
            WHEN file_fault IS NOT NULL THEN file_fault
            WHEN record.roots IS NULL THEN 'not_object'
            WHEN record.roots.meta IS NULL THEN 'bad_meta'
            WHEN record.roots.info IS NULL OR is_variant_null(record.roots.info) THEN 'bad_info'
            WHEN record.roots.innings IS NULL THEN 'bad_innings'
        END""",
    )
    root_exprs = {
        key: f"IF(reason IS NULL, {extract_raw_member('record.text', 'members', key)}, NULL)"
        for key in JSON_ROOT_KEYS
    }
    return with_sql_columns(
        validated,
        members=f"IF(reason IS NULL, {extract_raw_members('record.text')}, NULL)",
    ).select(
        *named(**root_exprs),
        *LINEAGE_COLUMNS,
        "reason",
        *named(rejected_text="IF(reason IS NULL, NULL, record.text)"),
    )


def split_documents(files: DataFrame) -> DataFrame:
    """Return one row per document with the raw table's columns, plus ``reason`` and ``rejected_text`` for rejects.

    A file contains one document or an array of them. Each document is validated independently, but a file that isn't
    exactly one JSON value is rejected entirely rather than partially loaded.
    """
    return _split_records(_with_records(files))


def load_raw(
    files: DataFrame, raw: Table, rejects: Table, load_name: str = BASE_LOAD
) -> None:
    """Write valid documents to ``raw`` and invalid records to ``rejects``. By default both are overwritten.

    Nothing is published unless the loaded and rejected row counts add up to the number of records read.
    """
    observation = Observation()

    def reconcile_counts(written_count: int) -> None:
        read_count = observation.get["records"] or 0
        if written_count != read_count:
            raise RuntimeError(
                f"read {read_count} records, but loaded and rejected {written_count}"
            )

    parsed = _with_records(files).observe(
        observation, *named(records="sum(array_size(records))")
    )
    write_or_quarantine(
        _split_records(parsed), raw, rejects, load_name, reconcile_counts
    )


def filter_new_files(files: DataFrame, raw: DataFrame, rejects: DataFrame) -> DataFrame:
    """Return the files whose names aren't in the raw table. A rejected file is retried only if it is re-uploaded."""
    loaded = raw.selectExpr("stg_file_name AS file_name").distinct()
    rejected = rejects.selectExpr(
        "stg_file_name AS file_name", "stg_modified_ts AS modified_ts"
    ).distinct()
    return files.join(loaded, loaded.columns, "left_anti").join(
        rejected, rejected.columns, "left_anti"
    )


def load_raw_incremental(files: DataFrame, raw: Table, rejects: Table) -> DataFrame:
    """Append new files to ``raw`` and return the inserted rows. Joins compare only file metadata, never contents."""
    publish_pending_quarantine(raw, rejects, set(raw.loads()) - set(rejects.loads()))
    new_files = filter_new_files(
        files.select("file_name", "modified_ts"), raw.read(), rejects.read()
    )
    load_name = make_load_name()
    load_raw(
        restrict_to(repartition_scan(files), save(new_files.select("file_name"))),
        raw,
        rejects,
        load_name,
    )
    return raw.read([load_name])


def describe_documents(raw: DataFrame) -> DataFrame:
    """Return each raw row's lineage and root field sizes. ``info_members`` is null if ``info`` isn't an object."""
    return raw.select(
        *LINEAGE_COLUMNS,
        *named(
            meta_members="array_size(json_object_keys(meta))",
            info_members="array_size(json_object_keys(info))",
            innings_count="json_array_length(innings)",
        ),
    )


def describe_rejects(rejects: DataFrame) -> DataFrame:
    """Return the rejected records and their reasons. Empty-array files are excluded because no data was lost."""
    return rejects.filter(f"reason != '{NO_DOCUMENTS}'").select(
        *named(file_name="stg_file_name", document_no="stg_file_row_number"),
        "reason",
        *named(modified_ts="stg_modified_ts"),
    )


def preview(raw: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return up to ``num_rows`` arbitrary raw rows, omitting the large ``innings`` column."""
    return raw.select(*LINEAGE_COLUMNS, "meta", "info").limit(num_rows)
