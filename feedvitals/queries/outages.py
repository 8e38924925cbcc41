"""Outage, incident and reliability queries over dense health."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedvitals.operators import incidents, pauses, reliability
from feedvitals.operators.canonical import normalize_clocks
from feedvitals.operators.facts import BUCKET_KEY
from feedvitals.queries.dataset import AS_OF, Dataset


def outage_episodes(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Collapse consecutive failing buckets into outages, each with its start, end and initial cause."""
    return reliability.outage_episodes(Dataset(spark, data_dir).dense_health(now), now)


def outage_incidents(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Group outages that started together on a shared collector or host into incidents."""
    return incidents.group_outages_into_incidents(
        outage_episodes(spark, data_dir, now), Dataset(spark, data_dir).registry()
    )


def status_changes(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return every bucket in which a feed's status or issue changed, as a change log for alerting."""
    return reliability.status_changes(Dataset(spark, data_dir).dense_health(now))


def feed_reliability(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute each feed's availability, outages, time to recovery and time between failures."""
    return reliability.feed_reliability(Dataset(spark, data_dir).dense_health(now), now)


def rolling_fail_rate(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute each feed's rolling 1-hour and 24-hour failure rates at every bucket."""
    statuses = (
        Dataset(spark, data_dir).dense_health(now).select(*BUCKET_KEY, "health_status")
    )
    return reliability.with_rolling_fail_rates(statuses, hours=(1, 24)).drop(
        "health_status"
    )


def worst_feeds(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Return the ten least healthy feeds for each day."""
    return reliability.worst_feeds(Dataset(spark, data_dir).dense_health(now))


def host_reliability(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute each host's feed availability and how often all of its feeds failed simultaneously."""
    dataset = Dataset(spark, data_dir)
    return reliability.host_reliability(dataset.dense_health(now), dataset.registry())


def daily_pauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect windows in which a feed is inactive on most days of its poll history, for exclusion from its metrics."""
    return pauses.daily_pauses(
        normalize_clocks(Dataset(spark, data_dir).table("poll_history"))
    )
