"""Typed tables of feed payloads, for analysis beyond feed health."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from feedvitals.operators import unpacking
from feedvitals.session import setting
from feedvitals.sources.warehouse import Warehouse

# Maps each table name to its message key in the payload and the function that flattens that message.
TABLES = {
    "vehicle_positions": ("vehicle", unpacking.vehicle_positions),
    "stop_updates": ("trip_update", unpacking.stop_updates),
    "alert_targets": ("alert", unpacking.alert_targets),
}
# Payloads are highly compressed, so Spark's default 128 MB split would take one task minutes to parse.
_SPLIT_BYTES = "16m"


def build_entity_tables(
    records: DataFrame, warehouse: Warehouse, days: Collection[str] | None = None
) -> None:
    """Overwrite the three entity tables from the audit records, optionally only for the given fetch ``days``.

    Each table scans the records and parses its own message type. Parsed messages are not cached because
    they are many times larger than the archive. Reruns are idempotent: they overwrite the same partitions.
    """
    if days is not None:
        records = records.where(warehouse.vehicle_positions.day().isin(*days))
    with setting(
        records.sparkSession, "spark.sql.files.maxPartitionBytes", _SPLIT_BYTES
    ):
        for name, (message_key, flatten) in TABLES.items():
            table = getattr(warehouse, name)
            table.replace_days(
                flatten(unpacking.parse_messages(records, message_key)),
                table.days() if days is None else days,
            )
