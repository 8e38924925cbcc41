"""Test helpers for building synthetic input rows, tables and protobuf snapshots."""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from feedvitals.operators.canonical import normalize_clocks
from feedvitals.sources.feed_message import ENUMS, MESSAGES
from feedvitals.sources.inputs import SCHEMAS

CSV_HEADER = (
    "feed_type,max_ingestion_staleness_s,max_source_staleness_s,max_ingestion_lag_s\n"
)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def at(time_str: str, day: int = 8) -> datetime:
    """Return a naive UTC datetime in March 2026, by default on the day DST starts in the test session's time zone."""
    return datetime.fromisoformat(f"2026-03-{day:02d}T{time_str}")


def format_timestamp(ts: datetime) -> str:
    return f"{ts.isoformat(timespec='seconds')}Z"


def to_epoch_seconds(ts: datetime) -> int:
    return int(ts.replace(tzinfo=timezone.utc).timestamp())


def make_record(
    feed: str | None,
    fetch_ts: datetime,
    header: datetime | None = None,
    entity: str | None = "e1",
    payload: str | None = "{}",
    loaded: datetime | None = None,
) -> tuple:
    """Build an ``audit_records`` row. The load time defaults to one second after the fetch time."""
    return (
        format_timestamp(fetch_ts),
        feed,
        header and to_epoch_seconds(header),
        entity,
        payload,
        loaded or fetch_ts + timedelta(seconds=1),
    )


def line(audit_record: tuple) -> str:
    """Serialize an audit record as a JSON line in the collector's format."""
    keys = ("fetch_ts", "feed_type", "source_header_ts", "entity_id")
    return json.dumps(
        {**dict(zip(keys, audit_record)), "payload": {"id": audit_record[3]}}
    )


def make_object_key(feed: str | None, fetch_ts: str | None) -> str:
    return f"jsonl/{feed}/dt={str(fetch_ts)[:10]}/{feed}_{fetch_ts}.jsonl"


def raw_row(audit_record: tuple, row_number: int = 1) -> tuple:
    """Convert an audit record to a ``raw_entities`` row."""
    return (
        line(audit_record),
        audit_record[-1],
        make_object_key(audit_record[1], audit_record[0]),
        row_number,
    )


def make_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    column_types = dict(column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in column_types.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(column_types, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows using the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def records(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return normalize_clocks(make_df(spark, "audit_records", rows))


def write_tables(folder: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), folder / f"{table_name}.parquet"
        )
    return str(folder)


def write_landing_file(
    root: Path, key: str, content: str, modified_at: datetime = at("03:00")
) -> None:
    path = root / key
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())
    os.utime(path, (to_epoch_seconds(modified_at), to_epoch_seconds(modified_at)))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def encode(message: Mapping, message_type: str = "FeedMessage") -> bytes:
    """Encode a message from its JSON form to protobuf wire format, without using the protobuf package."""
    fields = {
        name: (field_number, field_type)
        for field_number, (name, field_type) in MESSAGES[message_type].items()
    }
    encoded = b""
    for name, value in message.items():
        field_number, field_type = fields[name]
        for item in value if field_type.endswith("*") else [value]:
            encoded += _encode_field(field_number, field_type.removesuffix("*"), item)
    return encoded


def _encode_field(field_number: int, field_type: str, value) -> bytes:
    if field_type == "float":
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", float(value))
    if field_type == "string" or field_type in MESSAGES:
        body = (
            encode(value, field_type)
            if field_type in MESSAGES
            else value if isinstance(value, bytes) else value.encode()
        )
        return _encode_varint(field_number << 3 | 2) + _encode_varint(len(body)) + body
    return _encode_varint(field_number << 3) + _encode_varint(
        ENUMS[field_type].index(value) if field_type in ENUMS else int(value)
    )


def _encode_varint(value: int) -> bytes:
    value %= 2**64
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
