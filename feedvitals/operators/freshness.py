"""Compute each feed's current freshness and evaluate its health status against its thresholds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from feedvitals.functions.clocks import get_evaluation_time, seconds_between
from feedvitals.functions.grading import (
    THRESHOLD_COLUMNS,
    NO_ISSUE,
    health_status,
    primary_issue,
)
from feedvitals.functions.spans import TimeRange
from feedvitals.operators.buckets import forward_fill_timestamps

# Ingestion lag is measured only on rows that have a header, so it needs a separate fetch timestamp.
_TIMESTAMP_COLUMNS = (
    "latest_fetch_ts_utc",
    "latest_source_ts_utc",
    "latest_headed_fetch_ts_utc",
)


def feed_clocks(entities: DataFrame) -> DataFrame:
    """Return each feed's latest timestamps, the shared input for this module's current freshness checks."""
    return merge_latest_timestamps(_with_timestamp_columns(entities))


def merge_latest_timestamps(timestamps: DataFrame) -> DataFrame:
    """Merge timestamp rows, such as those from two loads, into one row per feed with the latest values."""
    return timestamps.groupBy("feed_type").agg(
        *[F.max(column).alias(column) for column in _TIMESTAMP_COLUMNS]
    )


def feed_snapshot(timestamps: DataFrame, now: datetime | None = None) -> DataFrame:
    """Return each feed's fetch age, source staleness and ingestion lag as of ``now`` (default: query time)."""
    return _compute_measurements(timestamps, get_evaluation_time(now))


def compute_ingestion_freshness(
    timestamps: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Return each feed's latest fetch timestamp and its age, including fetches without a header."""
    return feed_snapshot(timestamps, now).select(
        "feed_type", "latest_fetch_ts_utc", "seconds_since_last_fetch"
    )


def compute_source_freshness(
    timestamps: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Return the producer's latest header timestamp and its age, for feeds that have one."""
    return feed_snapshot(_filter_with_source_timestamp(timestamps), now).select(
        "feed_type", "latest_source_ts_utc", "seconds_source_stale"
    )


def compute_ingestion_lag(timestamps: DataFrame) -> DataFrame:
    """Return each feed's latest fetch time minus its latest header time, over rows that have a header."""
    return _filter_with_source_timestamp(timestamps).select(
        "feed_type",
        col("latest_headed_fetch_ts_utc").alias("latest_fetch_ts_utc"),
        "latest_source_ts_utc",
        _ingestion_lag_seconds(),
    )


def current_health(
    timestamps: DataFrame, thresholds: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Evaluate each feed with an exact name match in ``thresholds``. A healthy feed's issue is ``none``."""
    return _evaluate_health(feed_snapshot(timestamps, now), thresholds)


def health_as_known(
    entities: DataFrame,
    thresholds: DataFrame,
    time_range: TimeRange,
    interval_minutes: int = 60,
) -> DataFrame:
    """Replay :func:`current_health` at each interval end in ``time_range``, using only rows loaded by then."""
    asof_timestamps = forward_fill_timestamps(
        _with_timestamp_columns(entities),
        "load_ts_utc",
        _TIMESTAMP_COLUMNS,
        time_range,
        interval_minutes,
    )
    return _evaluate_health(
        _compute_measurements(asof_timestamps, col("bucket_end_utc")), thresholds
    )


def _with_timestamp_columns(entities: DataFrame) -> DataFrame:
    fetch_ts = col("fetch_ts_utc")
    header_ts = col("source_header_ts_utc")
    return entities.withColumns(
        dict(
            zip(
                _TIMESTAMP_COLUMNS,
                (fetch_ts, header_ts, when(header_ts.isNotNull(), fetch_ts)),
            )
        )
    )


def _filter_with_source_timestamp(timestamps: DataFrame) -> DataFrame:
    return timestamps.where(isnotnull("latest_source_ts_utc"))


def _ingestion_lag_seconds() -> Column:
    return seconds_between("latest_source_ts_utc", "latest_headed_fetch_ts_utc").alias(
        "seconds_ingestion_lag"
    )


def _compute_measurements(timestamps: DataFrame, evaluation_ts: Column) -> DataFrame:
    return timestamps.select(
        "feed_type",
        "latest_fetch_ts_utc",
        seconds_between("latest_fetch_ts_utc", evaluation_ts).alias(
            "seconds_since_last_fetch"
        ),
        "latest_source_ts_utc",
        seconds_between("latest_source_ts_utc", evaluation_ts).alias(
            "seconds_source_stale"
        ),
        _ingestion_lag_seconds(),
        evaluation_ts.alias("evaluated_ts_utc"),
    )


def _evaluate_health(snapshot: DataFrame, thresholds: DataFrame) -> DataFrame:
    return snapshot.join(
        thresholds.select("feed_type", *THRESHOLD_COLUMNS), "feed_type"
    ).withColumns(
        {
            "health_status": health_status(),
            "primary_issue": coalesce(primary_issue(), lit(NO_ISSUE)),
        }
    )
