"""Flatten JSON payloads into typed rows: vehicle positions, stop updates and alert targets.

Fields that are missing, of the wrong JSON type or out of range become null; the row is kept.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    posexplode_outer,
    schema_of_variant,
    when,
)

from feedvitals.functions.clocks import parse_epoch_string
from feedvitals.functions.parsing import with_column_evaluated_once, with_parsed_json
from feedvitals.operators.canonical import filter_with_poll_key

_RECORD_COLUMNS = ("feed_type", "fetch_ts_utc", "entity_id")

# Schema of each message type. String fields are declared as binary, since only a JSON string can be cast to it.
# Other leaf fields remain variants until their types have been validated.
_TRIP_FIELDS_DDL = "trip struct<trip_id binary, route_id binary>, vehicle struct<id binary>, timestamp variant"
_STOP_UPDATE_DDL = (
    "stop_id binary, stop_sequence variant, arrival struct<delay variant, time variant>"
)
_MESSAGE_SCHEMAS = {
    "vehicle": f"struct<{_TRIP_FIELDS_DDL}, position struct<latitude variant, longitude variant>>",
    "trip_update": f"struct<{_TRIP_FIELDS_DDL}, stop_time_update array<struct<{_STOP_UPDATE_DDL}>>>",
    "alert": "struct<informed_entity array<struct<route_id binary, stop_id binary>>>",
}


def parse_messages(records: DataFrame, *keys: str) -> DataFrame:
    """Parse ``vehicle``, ``trip_update`` and ``alert`` from records with a poll key; non-objects become null.

    If ``keys`` is given, only those message types are parsed, and records that cannot contain any are dropped first.
    """
    if keys:
        # These keys can only appear in JSON literally or with Unicode escapes.
        substrings = [*(f'"{key}"' for key in keys), "\\u00"]
        records = records.where(reduce(or_, map(col("payload").contains, substrings)))
    schemas = {key: _MESSAGE_SCHEMAS[key] for key in keys or _MESSAGE_SCHEMAS}
    entity_ddl = ", ".join(f"{key} variant" for key in schemas)
    parsed = with_parsed_json(
        filter_with_poll_key(records), "entity", "payload", entity_ddl
    )
    return parsed.select(
        *_RECORD_COLUMNS,
        *[
            col("entity")[key].try_cast(schema).alias(key)
            for key, schema in schemas.items()
        ],
    )


def vehicle_positions(messages: DataFrame) -> DataFrame:
    """Return one row per vehicle message."""
    coordinates = [
        _variant_to_double(col("message.position")[name]).alias(name)
        for name in ("latitude", "longitude")
    ]
    *id_cols, entity_time = _trip_columns()
    return _nullify_out_of_range(
        _filter_by_message_type(messages, "vehicle").select(
            *_RECORD_COLUMNS, *id_cols, *coordinates, entity_time
        )
    )


def stop_updates(messages: DataFrame) -> DataFrame:
    """Return one row per stop in each trip update, or one row with a null ``item_no`` if it has no stops."""
    stops = _explode_items(
        _filter_by_message_type(messages, "trip_update"), "stop_time_update"
    ).select(
        *_RECORD_COLUMNS,
        "item_no",
        *_trip_columns(),
        col("item.stop_id").cast("string").alias("stop_id"),
        _variant_to_long(col("item.stop_sequence")).alias("stop_sequence"),
        _variant_to_long(col("item.arrival.delay")).alias("delay_s"),
        _variant_to_time_string(col("item.arrival.time")).alias("arrival_ts_utc"),
    )
    return _nullify_out_of_range(stops)


def alert_targets(messages: DataFrame) -> DataFrame:
    """Return one row per route or stop an alert references, or one row with a null ``item_no`` if it has none."""
    targets = [
        col("item")[name].cast("string").alias(name) for name in ("route_id", "stop_id")
    ]
    return _explode_items(
        _filter_by_message_type(messages, "alert"), "informed_entity"
    ).select(*_RECORD_COLUMNS, "item_no", *targets)


def _filter_by_message_type(messages: DataFrame, key: str) -> DataFrame:
    return with_column_evaluated_once(messages, "message", col(key)).where(
        isnotnull("message")
    )


def _explode_items(messages: DataFrame, key: str) -> DataFrame:
    """Explode the array field ``key``, clearing it from the message so it is not copied into every output row."""
    items = posexplode_outer(col("message")[key]).alias("place", "item")
    exploded = messages.select(
        *_RECORD_COLUMNS, col("message").withField(key, lit(0)).alias("message"), items
    )
    return exploded.withColumn("item_no", col("place") + 1)


def _trip_columns() -> list[Column]:
    return [
        col("message.trip.trip_id").cast("string").alias("trip_id"),
        col("message.trip.route_id").cast("string").alias("route_id"),
        col("message.vehicle.id").cast("string").alias("vehicle_id"),
        _variant_to_time_string(col("message.timestamp")).alias("entity_ts_utc"),
    ]


def _nullify_out_of_range(df: DataFrame) -> DataFrame:
    """Parse timestamps and set out-of-range values to null. A separate projection avoids casting variants twice."""
    validated_cols = {
        "stop_sequence": when(
            col("stop_sequence").between(0, 2**32 - 1), col("stop_sequence")
        ),
        "delay_s": when(col("delay_s").between(-(2**31), 2**31 - 1), col("delay_s")),
        "entity_ts_utc": parse_epoch_string(col("entity_ts_utc")),
        "arrival_ts_utc": parse_epoch_string(col("arrival_ts_utc")),
    }
    return df.withColumns(
        {name: value for name, value in validated_cols.items() if name in df.columns}
    )


def _variant_to_double(value: Column) -> Column:
    return when(
        schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("double"),
    )


def _variant_to_long(value: Column) -> Column:
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def _variant_to_time_string(value: Column) -> Column:
    """Convert a timestamp encoded as a JSON string or integer to a string."""
    return coalesce(
        value.try_cast("binary").cast("string"), _variant_to_long(value).cast("string")
    )
