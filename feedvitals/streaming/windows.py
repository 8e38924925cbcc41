"""Event-time window aggregations over a stream of records.

Each batch is aggregated by window and merged with the stored rows. The target table is the only
state, so there is no watermark and records are never dropped for arriving out of order.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from feedvitals.functions.spans import BUCKET_MINUTES
from feedvitals.operators.canonical import filter_with_header
from feedvitals.operators.facts import to_observations, minute_facts
from feedvitals.operators.health import sparse_health
from feedvitals.operators.profiles import record_lag_seconds
from feedvitals.plans.upkeep import merge
from feedvitals.sources.warehouse import Warehouse
from feedvitals.streaming.runner import (
    DEFAULT_LATENESS,
    drop_late_records,
    start,
    build_stream_writer,
)

SLIDING_WINDOW_MINUTES = 15

_LAST_BATCH_KEY = "last_batch"


def start_minute_facts(
    records: DataFrame,
    warehouse: Warehouse,
    lateness: timedelta = DEFAULT_LATENESS,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain the minute facts incrementally. A late record updates the row for its minute."""

    def process_batch(observations: DataFrame) -> None:
        merge(warehouse.live_facts, minute_facts(observations), minute_facts)

    return start(
        to_observations(drop_late_records(records, lateness)),
        warehouse.checkpoint("minute_facts"),
        process_batch,
        every,
    )


def start_sparse_health(
    records: DataFrame,
    limits: DataFrame,
    warehouse: Warehouse,
    lateness: timedelta = DEFAULT_LATENESS,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Keep sparse health current. A late record regrades its bucket."""

    def compute_health(observations: DataFrame) -> DataFrame:
        return sparse_health(observations, limits)

    def process_batch(observations: DataFrame) -> None:
        merge(warehouse.live_health, compute_health(observations), compute_health)

    return start(
        to_observations(drop_late_records(records, lateness)),
        warehouse.checkpoint("sparse_health"),
        process_batch,
        every,
    )


def start_sliding_lag(
    records: DataFrame,
    warehouse: Warehouse,
    lateness: timedelta = DEFAULT_LATENESS,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Aggregate each feed's record count and per-record lag over a window that slides by one bucket."""
    table = warehouse.sliding_lag
    window = F.window(
        "fetch_ts_utc", f"{SLIDING_WINDOW_MINUTES} minutes", f"{BUCKET_MINUTES} minutes"
    )
    lags = drop_late_records(filter_with_header(records), lateness).select(
        "feed_type", window, record_lag_seconds().alias("lag_s")
    )
    partial_aggregates = lags.select(
        col("window.start").alias("window_start_utc"),
        col("window.end").alias("window_end_utc"),
        "feed_type",
        lit(1).alias("record_count"),
        col("lag_s").alias("total_lag_s"),
        col("lag_s").alias("max_lag_s"),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Unlike maxima, sums are not idempotent, so commit the batch ID with them to detect replays.
        last_batch_id = table.mark(_LAST_BATCH_KEY, -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"The checkpoint is behind {table.path}, which would count records again."
            )
        if batch_id > last_batch_id:
            merge(
                table,
                _merge_window_aggregates(batch),
                _merge_window_aggregates,
                {_LAST_BATCH_KEY: batch_id},
            )

    return (
        build_stream_writer(
            partial_aggregates, warehouse.checkpoint("sliding_lag"), every
        )
        .foreachBatch(process_batch)
        .start()
    )


def sliding_lag(warehouse: Warehouse) -> DataFrame:
    """Read the window aggregates written by :func:`start_sliding_lag`."""
    return warehouse.sliding_lag.read().drop("total_lag_s")


def _merge_window_aggregates(windows: DataFrame) -> DataFrame:
    record_count = F.sum("record_count")
    total_lag = F.sum(col("total_lag_s").cast("decimal(38)"))
    return windows.groupBy("window_start_utc", "window_end_utc", "feed_type").agg(
        record_count.alias("record_count"),
        (total_lag.cast("double") / record_count).alias("avg_lag_s"),
        F.max("max_lag_s").alias("max_lag_s"),
        total_lag.alias("total_lag_s"),
    )
