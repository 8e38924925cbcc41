"""Point-in-time freshness and health queries for each feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedvitals.functions.spans import TimeRange
from feedvitals.operators import freshness
from feedvitals.plans.views import publish_views
from feedvitals.queries.dataset import AS_OF, Dataset

_JOINED_VIEWS_SQL = """
    SELECT feed_type,
           fetches.latest_fetch_ts_utc, fetches.seconds_since_last_fetch,
           headers.latest_source_ts_utc, headers.seconds_source_stale,
           lags.seconds_ingestion_lag,
           grades.health_status
    FROM v_feed_ingestion_freshness AS fetches
    LEFT JOIN v_feed_source_freshness AS headers USING (feed_type)
    LEFT JOIN v_feed_ingestion_lag AS lags USING (feed_type)
    LEFT JOIN v_feed_health_status AS grades USING (feed_type)
"""


def ingestion_freshness(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return each feed's latest fetch timestamp and its age, to show whether ingestion is running."""
    return freshness.compute_ingestion_freshness(_record_clocks(spark, data_dir), now)


def source_freshness(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return each feed's latest header timestamp and its age, to show whether the producer is updating."""
    return freshness.compute_source_freshness(_record_clocks(spark, data_dir), now)


def ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's ingestion lag as its latest fetch timestamp minus its latest header timestamp."""
    return freshness.compute_ingestion_lag(_record_clocks(spark, data_dir))


def feed_snapshot(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return ingestion freshness, source freshness and lag for every archived feed, with or without thresholds."""
    return freshness.feed_snapshot(_record_clocks(spark, data_dir), now)


def current_health(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Classify each feed as OK, WARN or FAIL from the raw lines and identify its primary issue."""
    dataset = Dataset(spark, data_dir)
    return freshness.current_health(
        freshness.feed_clocks(dataset.canonical()), dataset.limits(), now
    )


def named_views(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Publish the SQL views and query them for each feed's metrics and status."""
    dataset = Dataset(spark, data_dir)
    publish_views(dataset.table("raw_entities"), dataset.limits(), now)
    return spark.sql(_JOINED_VIEWS_SQL)


def health_as_known(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute point-in-time health for each of the last 48 hours, using only records loaded by that time."""
    dataset = Dataset(spark, data_dir)
    return freshness.health_as_known(
        dataset.records(), dataset.limits(), TimeRange.lookback(now)
    )


def _record_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return freshness.feed_clocks(Dataset(spark, data_dir).records())
