"""Extract typed values from JSON in which any field may be missing, null or of the wrong type.

A document is parsed once and cast to a schema that lists the fields a job needs, with ``variant`` leaves. A field
that doesn't match the schema becomes null without affecting other fields. The ``as_`` functions then convert a leaf
to a typed value. They take a SQL expression and return one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorelake.functions.expressions import with_sql_columns
from scorelake.functions.text import (
    parse_digits,
    is_null_token,
    parse_iso_date,
    nullify_null_tokens,
)

# Schemas that match any object or any array without copying its contents.
ANY_OBJECT = "struct<_: boolean>"
ANY_ARRAY = f"array<{ANY_OBJECT}>"

# Maximum string length, in characters, that Spark's parser accepts.
MAX_STRING_LENGTH = 20_000_000
# Any number of this many digits fits a bigint.
_BIGINT_DIGITS = 18

_utf8_verified_apps: set[str] = set()


def require_utf8(spark: SparkSession) -> None:
    """Raise if Spark doesn't decode JSON strings as UTF-8. Checked once per application, on an executor.

    Spark 4.1 decodes variant strings in the JVM's default charset. On Java 17 that depends on the locale, and a
    plain POSIX locale silently turns every accented letter into replacement characters.
    """
    app_id = spark.sparkContext.applicationId
    if app_id not in _utf8_verified_apps:
        sample = spark.range(0, 1, 1, 1).selectExpr(
            """CAST(parse_json(concat('"é', id, '"')) AS string)"""
        )
        if sample.first()[0] != "é0":
            raise RuntimeError(
                "Spark would garble accented names; start its JVMs with -Dfile.encoding=UTF-8"
            )
        _utf8_verified_apps.add(app_id)


def from_json_sql(json_text: str, schema: str) -> str:
    """Parse JSON text with ``schema``, returning null if it is malformed or its root has the wrong type."""
    return f"try_cast(try_parse_json({json_text}) AS {schema})"


def _try_cast_string(value: str) -> str:
    return f"try_cast({value} AS string)"


def as_text(value: str) -> str:
    """Convert a string, number or boolean to text. Null tokens, objects and arrays become null."""
    text_sql = _try_cast_string(value)
    is_nested = f"ascii({text_sql}) IN (ascii('{{'), ascii('[')) AND schema_of_variant({value}) != 'STRING'"
    return (
        f"CASE WHEN NOT ({is_null_token(text_sql)} OR {is_nested}) THEN {text_sql} END"
    )


def as_string(value: str) -> str:
    """Extract a JSON string. Null tokens and other types become null."""
    return f"CASE WHEN schema_of_variant({value}) = 'STRING' THEN {nullify_null_tokens(_try_cast_string(value))} END"


def as_integer(value: str) -> str:
    """Convert a number with no decimal point or exponent, or a string of digits, to a bigint."""
    return (
        f"CASE schema_of_variant({value}) WHEN 'BIGINT' THEN try_cast({value} AS bigint) "
        f"WHEN 'STRING' THEN {parse_digits(_try_cast_string(value), _BIGINT_DIGITS)} END"
    )


def as_date(value: str) -> str:
    """Convert a valid yyyy-mm-dd string to a date."""
    return parse_iso_date(_try_cast_string(value))


def as_json(value: str) -> str:
    """Serialize any value to JSON text. JSON null and null tokens become SQL null."""
    return f"CASE WHEN NOT {is_null_token(_try_cast_string(value))} THEN to_json({value}) END"


def array_size_or_zero(array: str) -> str:
    """Return the array size, or 0 if the value is missing or of the wrong type."""
    return f"coalesce(array_size({array}), 0)"


def json_type(value: str) -> str:
    """Return the JSON type: object, array, string, number, boolean or null. A missing value gives SQL null."""
    return f"""CASE
        WHEN {value} IS NULL THEN NULL
        WHEN try_cast({value} AS {ANY_OBJECT}) IS NOT NULL THEN 'object'
        WHEN try_cast({value} AS {ANY_ARRAY}) IS NOT NULL THEN 'array'
        ELSE CASE schema_of_variant({value})
            WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null' ELSE 'number'
        END
    END"""


def parse_json_strict(
    df: DataFrame, json_col: str, schema: str = ANY_OBJECT
) -> DataFrame:
    """Parse ``json_col``, requiring exactly one JSON value with no duplicate object keys.

    Adds ``content_hash`` (SHA-256), ``is_json``, ``root`` (the value cast to ``schema``, if it is an object) and
    ``elements`` (its elements cast to ``schema``, if it is an array).

    Spark's parser ignores everything after the first value, which would partially load a multi-document file.
    To detect this, the text is wrapped in an array with its own hash appended as a sentinel. The hash is parsed as
    the second element only if the text is a single complete value.
    """
    require_utf8(df.sparkSession)
    hashed_df = with_sql_columns(df, content_hash=f"sha2({json_col}, 256)")
    wrapped_df = with_sql_columns(
        hashed_df,
        _sealed=f"""try_parse_json(concat('[', {json_col}, ',"', content_hash, '"]'))""",
    )
    validated_df = with_sql_columns(
        wrapped_df,
        is_json="try_variant_get(_sealed, '$[1]', 'string') <=> content_hash",
    )
    return with_sql_columns(
        validated_df,
        root=f"CASE WHEN is_json THEN try_variant_get(_sealed, '$[0]', '{schema}') END",
        elements=f"CASE WHEN is_json THEN try_variant_get(_sealed, '$[0]', 'array<{schema}>') END",
    ).drop("_sealed")
