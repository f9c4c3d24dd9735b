"""Profile the raw JSON documents to detect upstream schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorelake.functions.expressions import with_sql_columns, named, coalesce_na
from scorelake.functions.json_values import (
    as_date,
    as_integer,
    as_string,
    as_text,
    json_type,
    require_utf8,
    from_json_sql,
)
from scorelake.functions.text import is_null_token
from scorelake.operators.parallel import repartition_scan
from scorelake.operators.stacking import aggregate_by_label

# Field path -> (cast function, JSON type that needs no coercion).
_PROFILED_FIELDS = {
    "meta.revision": (as_integer, "number"),
    "info.match_type_number": (as_integer, "number"),
    "meta.created": (as_date, "string"),
    "info.dates[0]": (as_date, "string"),
    "info.city": (as_text, "string"),
    "info.match_type": (as_text, "string"),
    "info.season": (as_text, "string"),
    "info.event.match_number": (as_text, "string"),
    "info.outcome.winner": (as_text, "string"),
}
_CAST_OUTCOMES = (
    "absent",
    "json_null",
    "null_token",
    "native",
    "coerced",
    "unconvertible",
)
_FIELD_MAP_TYPE = "map<string, variant>"


def profile_conversions(raw_df: DataFrame) -> DataFrame:
    """Count cast outcomes per profiled field: absent, JSON null, null token, native type, coerced or unconvertible.

    Uses the same cast functions as the clean layer, so the outcomes account exactly for its nulls.
    """
    value_exprs, outcome_exprs = {}, {}
    for index, (path, (convert, native_type)) in enumerate(_PROFILED_FIELDS.items()):
        root, _, field = path.partition(".")
        value_col = f"value_{index}"
        value_exprs[value_col] = f"try_variant_get({root}, '$.{field}')"
        outcome_exprs[value_col] = f"""CASE
            WHEN {value_col} IS NULL THEN 'absent'
            WHEN is_variant_null({value_col}) THEN 'json_null'
            WHEN {is_null_token(f"try_cast({value_col} AS string)")} THEN 'null_token'
            WHEN {convert(value_col)} IS NULL THEN 'unconvertible'
            WHEN {json_type(value_col)} = '{native_type}' THEN 'native'
            ELSE 'coerced'
        END"""
    parsed_df = raw_df.select(
        *named(meta="try_parse_json(meta)", info="try_parse_json(info)")
    )
    outcomes_df = parsed_df.select(*named(**value_exprs)).select(
        *named(**outcome_exprs)
    )
    count_exprs = {
        path: {
            outcome: f"count_if({value_col} = '{outcome}')"
            for outcome in _CAST_OUTCOMES
        }
        for path, value_col in zip(_PROFILED_FIELDS, value_exprs)
    }
    return aggregate_by_label(outcomes_df, "path", count_exprs)


def profile_json_fields(raw_df: DataFrame) -> DataFrame:
    """Profile the fields and JSON types of the meta, info, innings and delivery objects for each data version.

    Reports occurrence counts and first/last seen timestamps. Fields that no job reads are included, because the clean
    layer would silently miss changes to them.
    """
    require_utf8(raw_df.sparkSession)
    parsed_df = with_sql_columns(
        repartition_scan(raw_df),
        meta=from_json_sql("meta", _FIELD_MAP_TYPE),
        info=from_json_sql("info", _FIELD_MAP_TYPE),
        innings="try_parse_json(innings)",
    )
    overs_expr = f"try_cast(innings AS array<struct<overs: array<struct<deliveries: array<{_FIELD_MAP_TYPE}>>>>>).overs"
    section_exprs = {
        "meta": "array(meta)",
        "info": "array(info)",
        "innings": f"try_cast(innings AS array<{_FIELD_MAP_TYPE}>)",
        "delivery": f"flatten(array_compact(flatten(array_compact({overs_expr})).deliveries))",
    }
    passthrough_cols = ("data_version", "stg_modified_ts")
    stack_args = ", ".join(
        f"'{section}', {expr}" for section, expr in section_exprs.items()
    )
    fields_df = (
        with_sql_columns(
            parsed_df, data_version=coalesce_na(as_string("meta['data_version']"))
        )
        .selectExpr(
            *passthrough_cols,
            f"stack({len(section_exprs)}, {stack_args}) AS (place, objects)",
        )
        .selectExpr(*passthrough_cols, "place", "explode_outer(objects) AS members")
        .selectExpr(
            *passthrough_cols, "place", "explode(members) AS (member_name, value)"
        )
    )
    return fields_df.groupBy(
        "data_version", "place", "member_name", *named(json_type=json_type("value"))
    ).agg(
        *named(
            occurrences="count(*)",
            first_seen="min(stg_modified_ts)",
            last_seen="max(stg_modified_ts)",
        )
    )
