"""Canonicalization of audit records. This is the only module that parses raw lines or raw timestamps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    col,
    format_string,
    from_json,
    isnotnull,
    isnull,
    when,
)

from feedvitals.functions.clocks import (
    utc_to_timestamp,
    timestamp_lit,
    parse_epoch_string,
    parse_epoch_seconds,
    parse_iso_timestamp,
    timestamp_to_utc,
)
from feedvitals.functions.parsing import (
    extract_variant_string,
    with_column_evaluated_once,
    with_parsed_json,
)

RAW_COLUMNS = ("raw", "load_ts", "filename", "file_row_number")
CANONICAL_COLUMNS = (
    "feed_type",
    "entity_id",
    "fetch_ts_tz",
    "fetch_ts_utc",
    "source_header_ts_tz",
    "source_header_ts_utc",
    "load_ts_utc",
    "load_ts",
    "filename",
    "file_row_number",
    "raw",
)

_ENVELOPE_SCHEMA = (
    "fetch_ts string, feed_type string, source_header_ts string, entity_id string"
)
# Matches how Spark renders a JSON object, array, boolean or float when reading it as a string.
_MAYBE_NON_STRING_PATTERN = r"\A(?:[\[{]|true\z|false\z|-?\d++[.eE])"


def parse_canonical_entities(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ids and UTC timestamps from raw JSON lines, preserving every line and its lineage.

    A missing or unparseable value nulls only its own field. With ``strict``, a timestamp that is
    present but unparseable fails the job instead, reporting the file and line number.
    """
    parsed = _parse_lines(raw)
    if strict:
        is_unparseable = _is_unparseable_timestamp(
            "fetch_ts"
        ) | _is_unparseable_timestamp("source_header_ts")
        error_message = format_string(
            "Unreadable clock in %s, line %d", "filename", "file_row_number"
        )
        parsed = parsed.where(assert_true(~is_unparseable, error_message).isNull())
    return parsed.select(*CANONICAL_COLUMNS)


def validate_lines(raw: DataFrame) -> DataFrame:
    """Return canonical entities with a ``reason`` for the first failed validation, null for valid lines."""
    reason = (
        when(isnull("envelope"), "not_json_object")
        .when(isnull("feed_type"), "no_feed")
        .when(isnull("fetch_ts_utc"), "bad_fetch_ts")
        .when(_is_unparseable_timestamp("source_header_ts"), "bad_header_ts")
    )
    return _parse_lines(raw).select(*CANONICAL_COLUMNS, reason.alias("reason"))


def stage_entities(canonical: DataFrame, *lineage_columns: str) -> DataFrame:
    """Select the staging columns for downstream models. ``payload`` is the full line, including the envelope."""
    timestamp_columns = ("fetch_ts_utc", "source_header_ts_utc", "load_ts")
    return canonical.select(
        "feed_type",
        "entity_id",
        *timestamp_columns,
        col("raw").alias("payload"),
        *lineage_columns,
    )


def normalize_clocks(records: DataFrame) -> DataFrame:
    """Add the three UTC timestamp columns to audit records that are already split into columns.

    The result can be used in place of canonical entities, in batch or streaming queries.
    """
    return records.withColumns(
        {
            "fetch_ts_utc": parse_iso_timestamp(col("fetch_ts")),
            "source_header_ts_utc": parse_epoch_seconds(col("source_header_ts")),
            "load_ts_utc": timestamp_to_utc("load_ts"),
        }
    )


def filter_with_poll_key(entities: DataFrame) -> DataFrame:
    """Keep rows with a non-null poll key (feed and fetch timestamp), parsing the timestamp only once."""
    with_feed = entities.where(isnotnull("feed_type"))
    return with_column_evaluated_once(
        with_feed, "fetch_ts_utc", col("fetch_ts_utc")
    ).where(isnotnull("fetch_ts_utc"))


def filter_with_header(entities: DataFrame) -> DataFrame:
    """Keep rows with a header timestamp, which is required to compute source age and lag."""
    return entities.where(isnotnull("source_header_ts_utc"))


def filter_loaded_before(df: DataFrame, cutoff: datetime) -> DataFrame:
    """Keep rows loaded before ``cutoff``, i.e. those visible to a run at that time."""
    return df.where(col("load_ts") < timestamp_lit(cutoff))


def filter_loaded_since(df: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Keep rows loaded at or after ``cutoff``, or all rows if it is None."""
    return df if cutoff is None else df.where(col("load_ts") >= timestamp_lit(cutoff))


def _parse_lines(raw: DataFrame) -> DataFrame:
    with_envelope = with_parsed_json(raw, "envelope", "raw", _ENVELOPE_SCHEMA)
    with_fetch_ts = with_column_evaluated_once(
        with_envelope, "fetch_ts_utc", parse_iso_timestamp(col("envelope.fetch_ts"))
    )
    return with_fetch_ts.withColumn(
        "source_header_ts_utc", parse_epoch_string(col("envelope.source_header_ts"))
    ).withColumns(
        {
            "feed_type": _extract_identifier("feed_type"),
            "entity_id": _extract_identifier("entity_id"),
            "fetch_ts_tz": utc_to_timestamp("fetch_ts_utc"),
            "source_header_ts_tz": utc_to_timestamp("source_header_ts_utc"),
            "load_ts_utc": timestamp_to_utc("load_ts"),
        }
    )


def _extract_identifier(key: str) -> Column:
    """Extract a JSON string or integer as text. Only rare ambiguous values are parsed again as a variant."""
    string_value = col("envelope")[key]
    variant_value = from_json("raw", f"{key} variant")[key]
    return when(
        string_value.rlike(_MAYBE_NON_STRING_PATTERN),
        extract_variant_string(variant_value),
    ).otherwise(string_value)


def _is_unparseable_timestamp(field_name: str) -> Column:
    return col("envelope")[field_name].isNotNull() & isnull(f"{field_name}_utc")
