"""Strict JSON parsing that is evaluated once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_seal"


def with_column_evaluated_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, even if downstream filters reference it.

    Catalyst's predicate pushdown inlines a projected expression into the filter, duplicating the work.
    It cannot do that with the output of a generator.
    """
    return df.withColumn(col_name, explode(array(expr)))


def with_parsed_json(
    df: DataFrame, output_col: str, json_col: str, fields_ddl: str
) -> DataFrame:
    """Parse the JSON object in ``json_col`` into the struct ``output_col`` with the fields in ``fields_ddl``.

    Other keys are skipped without being materialized. The struct is null unless the input is exactly one
    well-formed object. ``from_json`` ignores trailing content after the first value, so the input is
    wrapped in an array that must parse to exactly two elements. The second is a sentinel containing the
    input's hash, which an input that closes the array early cannot forge.
    """
    checksum = xxhash64(json_col)
    wrapped = concat(
        lit("["),
        col(json_col),
        lit(f',{{"{_SENTINEL_FIELD}":'),
        checksum.cast("string"),
        lit("}]"),
    )
    elements = from_json(
        wrapped,
        f"array<struct<{fields_ddl}, {_SENTINEL_FIELD} string>>",
        _STRICT_JSON_OPTIONS,
    )
    is_valid = (size(output_col) == 2) & (
        get(output_col, 1)[_SENTINEL_FIELD] == checksum.cast("string")
    )
    return with_column_evaluated_once(
        with_column_evaluated_once(df, output_col, elements),
        output_col,
        when(is_valid, get(output_col, 0)),
    )


def extract_variant_string(value: Column) -> Column:
    """Return the value of a variant that holds a JSON string; null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))
