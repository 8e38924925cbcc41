"""Semantic layer queries over dense health."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from feedvitals.functions.clocks import to_naive_utc
from feedvitals.functions.grading import FAIL, WARN
from feedvitals.functions.spans import TimeRange
from feedvitals.operators import metrics, requests
from feedvitals.operators.buckets import BUCKET_COLUMNS
from feedvitals.operators.metrics import BucketFilter, DailyWindow
from feedvitals.queries.dataset import AS_OF, Dataset

_FEED_STATUS_DIMENSIONS = ("feed_type", "health_status", "primary_issue")


def answer_metric_requests(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Evaluate the saved metric requests, supporting any metric and dimensions, synonyms and time filters."""
    dataset = Dataset(spark, data_dir)
    requests_df = dataset.table("metric_requests")
    terms_df = dataset.table("metric_terms")
    return requests.answer_requests(
        dataset.dense_health(now),
        requests_df,
        terms_df,
        TimeRange.lookback(now).days(),
        now,
    ).answers


def rejected_metric_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved requests that ``answer_metric_requests`` rejects, each with its invalid term."""
    dataset = Dataset(spark, data_dir)
    return requests.rejected_requests(
        dataset.table("metric_requests"), dataset.table("metric_terms")
    )


def health_last_24h(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Aggregate the six health metrics by feed over the trailing 24 hours."""
    health = Dataset(spark, data_dir).dense_health(now)
    return metrics.rollup(
        health, dimensions=["feed_type"], where=BucketFilter(last_hours=24, now=now)
    )


def health_yesterday(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Aggregate the six health metrics by feed, status and issue for the previous UTC day."""
    yesterday = BucketFilter(calendar_day=to_naive_utc(now).date() - timedelta(days=1))
    return metrics.rollup(
        Dataset(spark, data_dir).dense_health(now),
        dimensions=_FEED_STATUS_DIMENSIONS,
        where=yesterday,
    )


def health_service_hours(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    spans: Sequence[str] = ("07:00-10:00", "23:00-02:30"),
) -> DataFrame:
    """Aggregate the six health metrics by feed, excluding each daily out-of-service window in ``spans`` in turn."""
    health = Dataset(spark, data_dir).dense_health(now)
    return metrics.rollup_excluding_windows(
        health, [DailyWindow.parse(window) for window in spans], ["feed_type"]
    )


def health_trend(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Aggregate the six health metrics by time bucket across all feeds."""
    return metrics.rollup(
        Dataset(spark, data_dir).dense_health(now), dimensions=BUCKET_COLUMNS
    )


def health_cube(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Aggregate the six health metrics over a cube of feed, status and issue, including all subtotals."""
    return metrics.cube(
        Dataset(spark, data_dir).dense_health(now), _FEED_STATUS_DIMENSIONS
    )


def health_facts(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the WARN and FAIL buckets from the last six hours, with their freshness and lag metrics."""
    unhealthy_filter = BucketFilter(statuses=(WARN, FAIL), last_hours=6, now=now)
    health = Dataset(spark, data_dir).dense_health(now)
    return metrics.drill_down(
        health,
        dimensions=[*BUCKET_COLUMNS, *_FEED_STATUS_DIMENSIONS],
        where=unhealthy_filter,
    )
