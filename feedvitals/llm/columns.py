"""Column expressions shared by several operators. All of them run in the JVM."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    lower,
    lpad,
    regexp_count,
    regexp_extract_all,
    struct,
    translate,
)

WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only A-Z, so results do not depend on the locale or Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def tokenize_lowercase(
    text: Column | str, token_pattern: str = WHITESPACE_TOKEN_PATTERN
) -> Column:
    """Extract all matches of ``token_pattern`` after :func:`ascii_lower`. Null text yields an empty array."""
    return regexp_extract_all(
        ascii_lower(coalesce(text, lit(""))), lit(token_pattern), 0
    )


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Null text yields 0."""
    return regexp_count(coalesce(text, lit("")), lit(WHITESPACE_TOKEN_PATTERN)).cast(
        "long"
    )


def to_hex64(value: Column | str) -> Column:
    """Format a 64-bit integer as 16 lowercase hex digits."""
    return lower(lpad(F.hex(value), 16, "0"))


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division that is exact for all 64-bit values."""
    return call_function("div", dividend, lit(divisor))


def pack_row_struct(df: DataFrame, *excluded_cols: str) -> Column:
    """Pack the input columns into a ``row`` struct to avoid name collisions with an operator's own columns.

    Columns in ``excluded_cols`` are omitted because the operator outputs its own columns with those names.
    """
    return struct(
        *(
            col("`" + name.replace("`", "``") + "`")
            for name in df.drop(*excluded_cols).columns
        )
    ).alias("row")
