"""Queries that run a streaming job until all available input is processed and return its output table."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from feedvitals.functions.spans import TimeRange
from feedvitals.plans.loading import raw_lines
from feedvitals.queries.dataset import AS_OF, Dataset, create_warehouse
from feedvitals.session import new_work_dir
from feedvitals.sources.audit_archive import AuditArchive
from feedvitals.streaming import loads, monitors, windows
from feedvitals.streaming.runner import DEFAULT_LATENESS


def stream_ingest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode incoming snapshots and append their audit records exactly once, quarantining failed snapshots."""
    archive = AuditArchive(spark, new_work_dir(spark))
    snapshots = Dataset(spark, data_dir).stream("feed_snapshots")
    loads.start_ingest(snapshots, archive, new_work_dir(spark)).awaitTermination()
    return archive.records()


def stream_raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each newly landed file into the raw table exactly once."""
    warehouse = create_warehouse(spark)
    loads.start_raw_load(
        Dataset(spark, data_dir).stream("landing_files"), warehouse
    ).awaitTermination()
    return raw_lines(warehouse)


def stream_files_to_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry landed files through raw lines, canonical entities and minute facts to sparse health."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse(spark)
    loads.start_files_to_health(
        dataset.stream("landing_files"), dataset.limits(), warehouse
    ).awaitTermination()
    return warehouse.live_health.read()


def stream_dedup_records(
    spark: SparkSession, data_dir: str, lateness: timedelta = DEFAULT_LATENESS
) -> DataFrame:
    """Deduplicate the audit record stream, handling reloaded files and repeated rows."""
    warehouse = create_warehouse(spark)
    loads.start_dedup(
        Dataset(spark, data_dir).record_stream(), warehouse, lateness
    ).awaitTermination()
    return loads.distinct_records(warehouse)


def stream_minute_facts(
    spark: SparkSession, data_dir: str, lateness: timedelta = DEFAULT_LATENESS
) -> DataFrame:
    """Maintain minute facts from a record stream, updating earlier minutes when late records arrive."""
    warehouse = create_warehouse(spark)
    windows.start_minute_facts(
        Dataset(spark, data_dir).record_stream(), warehouse, lateness
    ).awaitTermination()
    return warehouse.live_facts.read()


def stream_health(
    spark: SparkSession, data_dir: str, lateness: timedelta = DEFAULT_LATENESS
) -> DataFrame:
    """Evaluate five-minute bucket health from a record stream, updating buckets when late records arrive."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse(spark)
    windows.start_sparse_health(
        dataset.record_stream(), dataset.limits(), warehouse, lateness
    ).awaitTermination()
    return warehouse.live_health.read()


def stream_sliding_lag(
    spark: SparkSession, data_dir: str, lateness: timedelta = DEFAULT_LATENESS
) -> DataFrame:
    """Compute each feed's lag and record volume over a 15-minute window that slides every five minutes."""
    warehouse = create_warehouse(spark)
    windows.start_sliding_lag(
        Dataset(spark, data_dir).record_stream(), warehouse, lateness
    ).awaitTermination()
    return windows.sliding_lag(warehouse)


def stream_current_health(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Maintain a live status board by evaluating each feed's latest timestamps against its thresholds."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse(spark)
    monitors.start_status_board(
        dataset.record_stream(), dataset.limits(), warehouse, lambda: now
    ).awaitTermination()
    return warehouse.status_board.read()


def stream_dense_health(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Stream dense health, exposing outages by emitting failing buckets for inactive feeds as time advances."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse(spark)
    thresholds = dataset.expected_limits()
    start_time = TimeRange.lookback(now).start
    monitors.start_dense_health(
        dataset.record_stream(), thresholds, warehouse, start_time, lambda: now
    ).awaitTermination()
    return warehouse.live_dense_health.read()


def stream_stale_alerts(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Open an alert when a feed is inactive for longer than its threshold, and close it when polls resume."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse(spark)
    monitors.start_stale_alerts(
        dataset.record_stream(), dataset.limits(), warehouse, lambda: now
    ).awaitTermination()
    return warehouse.alerts.read()
