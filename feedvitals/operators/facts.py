"""Aggregate each feed's latest fetch and header timestamps per minute or per bucket.

The input (``evidence``) is any DataFrame of *observations*: rows with ``feed_type``,
``latest_fetch_ts_utc`` and ``latest_source_ts_utc``. Each timestamp is aggregated independently with
``max``, which is associative and idempotent. Individual records, minute facts and bucket states are
therefore all valid observations, and mixing or duplicating them does not change the result.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from feedvitals.functions.clocks import (
    MINUTE,
    floor_timestamp,
    timestamp_lit,
    add_seconds,
    seconds_between,
    utc_lit,
)
from feedvitals.functions.spans import BUCKET_MINUTES, TimeRange
from feedvitals.operators.buckets import forward_fill_timestamps
from feedvitals.operators.canonical import filter_with_header

LATEST_TIMESTAMP_COLUMNS = ("latest_fetch_ts_utc", "latest_source_ts_utc")
MINUTE_KEY = ("minute_utc", "feed_type")
BUCKET_KEY = ("bucket_start_utc", "feed_type")


def to_observations(entities: DataFrame) -> DataFrame:
    """Convert the records that have a header timestamp to observations, preserving their other columns."""
    return filter_with_header(entities).withColumnsRenamed(
        dict(zip(("fetch_ts_utc", "source_header_ts_utc"), LATEST_TIMESTAMP_COLUMNS))
    )


def latest_timestamp_aggregates() -> list[Column]:
    """Return the aggregate expressions for a group's latest fetch and source timestamps."""
    return [F.max(column).alias(column) for column in LATEST_TIMESTAMP_COLUMNS]


def with_ingestion_lag(evidence: DataFrame) -> DataFrame:
    """Add ``seconds_ingestion_lag``, which is negative when the producer's clock runs ahead."""
    return evidence.withColumn(
        "seconds_ingestion_lag",
        seconds_between("latest_source_ts_utc", "latest_fetch_ts_utc"),
    )


def minute_facts(evidence: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Aggregate to one row per fetch minute and feed, with ingestion lag. Null keys form their own groups."""
    minute = floor_timestamp("latest_fetch_ts_utc", MINUTE).alias("minute_utc")
    lag = seconds_between(F.max("latest_source_ts_utc"), F.max("latest_fetch_ts_utc"))
    return evidence.groupBy(minute, "feed_type").agg(
        *latest_timestamp_aggregates(),
        lag.alias("seconds_ingestion_lag"),
        *extra_aggregates,
    )


def bucket_state(evidence: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Aggregate to one row per clock-aligned bucket and feed, using only that bucket's observations."""
    start = floor_timestamp("latest_fetch_ts_utc", minutes * MINUTE).alias(
        "bucket_start_utc"
    )
    end = add_seconds("bucket_start_utc", minutes * MINUTE).alias("bucket_end_utc")
    buckets = evidence.groupBy(start, "feed_type").agg(*latest_timestamp_aggregates())
    return buckets.select(
        "bucket_start_utc", end, "feed_type", *LATEST_TIMESTAMP_COLUMNS
    )


def compute_asof_state(
    evidence: DataFrame, time_range: TimeRange, minutes: int = BUCKET_MINUTES
) -> DataFrame:
    """Return one row per feed and bucket in ``time_range``, using all observations fetched before the bucket's end."""
    return forward_fill_timestamps(
        evidence, "latest_fetch_ts_utc", LATEST_TIMESTAMP_COLUMNS, time_range, minutes
    )


def stamp_task(rows: DataFrame, run_time: datetime) -> DataFrame:
    """Add the ``created_ts_utc`` audit column with the rebuild's run time."""
    return rows.withColumn("created_ts_utc", utc_lit(run_time))


def with_run_metadata(rows: DataFrame, run_time: datetime, run_id: str) -> DataFrame:
    """Add audit columns with the model run's timestamp and ID."""
    return rows.withColumns(
        {
            "model_built_ts_utc": timestamp_lit(run_time),
            "dbt_invocation_id": lit(run_id),
        }
    )
