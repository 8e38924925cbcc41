"""Shared helpers for streaming jobs: triggers, late-record filtering and heartbeats."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedvitals.functions.clocks import utc_to_timestamp
from feedvitals.functions.spans import LOOKBACK_HOURS
from feedvitals.operators.canonical import filter_with_poll_key

DEFAULT_LATENESS = timedelta(hours=LOOKBACK_HOURS)


def build_stream_writer(
    stream: DataFrame, checkpoint: str, every: timedelta | None
) -> DataStreamWriter:
    """Build a checkpointed writer that triggers on the ``every`` interval, or uses ``availableNow`` if it is None."""
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": f"{every.total_seconds()} seconds"}
    )
    return stream.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger
    )


def start(
    stream: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame], object],
    every: timedelta | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch."""
    return (
        build_stream_writer(stream, checkpoint, every)
        .foreachBatch(lambda batch, _: process_batch(batch))
        .start()
    )


def drop_late_records(records: DataFrame, lateness: timedelta) -> DataFrame:
    """Keep records that have a poll key and were loaded within ``lateness`` of their fetch time.

    Lateness is evaluated per record, so results do not depend on batch size or file order.
    """
    delay_micros = unix_micros("load_ts") - unix_micros(
        utc_to_timestamp("fetch_ts_utc")
    )
    return filter_with_poll_key(records).where(
        delay_micros <= lateness // timedelta(microseconds=1)
    )


def with_heartbeat(records: DataFrame) -> DataFrame:
    """Add an all-null row on every trigger, so that micro-batches still run when all feeds are idle.

    Do not add a stateful operator downstream: in a heartbeat-only batch, Spark constant-folds its keys.
    """
    heartbeats = records.sparkSession.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    return records.unionByName(heartbeats.select(), allowMissingColumns=True)
