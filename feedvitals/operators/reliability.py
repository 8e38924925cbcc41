"""Derive outages, status changes and scorecards from dense health, which has contiguous buckets per feed.

Dense health is already partitioned by feed from its own window, so the per-feed steps here add no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_if,
    desc,
    equal_null,
    lag,
    least,
    lit,
    min_by,
    row_number,
    try_divide,
    when,
)

from feedvitals.functions.clocks import date_of, seconds_between, utc_lit
from feedvitals.functions.grading import FAIL, WARN, has_status
from feedvitals.functions.naming import extract_url_host
from feedvitals.functions.spans import BUCKET_MINUTES
from feedvitals.operators.runs import group_consecutive_rows


def outage_episodes(health: DataFrame, now: datetime) -> DataFrame:
    """Return one row per run of consecutive failing buckets. An outage that extends to ``now`` is ``ongoing``."""
    outages = _failure_intervals(health, now).where("failing")
    return outages.select(
        "feed_type", "start_utc", "end_utc", "bucket_count", "first_issue", "ongoing"
    )


def feed_reliability(health: DataFrame, now: datetime) -> DataFrame:
    """Compute each feed's availability, outage count, mean time to recovery and mean time between failures."""
    is_failing = F.col("failing")
    duration = seconds_between("start_utc", "end_utc")
    outage_count = count_if(is_failing)
    return (
        _failure_intervals(health, now)
        .groupBy("feed_type")
        .agg(
            F.sum("bucket_count").alias("bucket_count"),
            (
                F.sum(when(is_failing, 0).otherwise(F.col("bucket_count")))
                / F.sum("bucket_count")
            ).alias("availability"),
            outage_count.alias("outages"),
            F.max(when(is_failing, duration).otherwise(0)).alias("longest_outage_s"),
            avg(when(is_failing & ~F.col("ongoing"), duration)).alias(
                "mean_recovery_s"
            ),
            try_divide(
                F.sum(when(is_failing, 0).otherwise(duration)), outage_count
            ).alias("mean_uptime_s"),
        )
    )


def status_changes(health: DataFrame) -> DataFrame:
    """Return each feed's first bucket and every bucket whose status or issue differs from the previous bucket's."""
    window = Window.partitionBy("feed_type").orderBy("changed_at_utc")
    lag_cols = {"previous_status": "health_status", "previous_issue": "primary_issue"}
    statuses = health.select(
        "feed_type", F.col("bucket_end_utc").alias("changed_at_utc"), *lag_cols.values()
    )
    with_previous = statuses.withColumns(
        {name: lag(col).over(window) for name, col in lag_cols.items()}
    )
    is_unchanged = equal_null("health_status", "previous_status") & equal_null(
        "primary_issue", "previous_issue"
    )
    duration = seconds_between(lag("changed_at_utc").over(window), "changed_at_utc")
    return with_previous.where(~is_unchanged).withColumn(
        "previous_duration_s", duration
    )


def with_rolling_fail_rates(
    health: DataFrame, hours: Sequence[int], bucket_minutes: int = BUCKET_MINUTES
) -> DataFrame:
    """Add ``buckets_{h}h`` and ``fail_rate_{h}h`` columns for each trailing window length in ``hours``.

    Spark re-aggregates a sliding frame for every row, so each rate uses a difference of cumulative counts.
    """
    window = Window.partitionBy("feed_type").orderBy("bucket_start_utc")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = {
        "seen": count("*").over(running_window),
        "failed": count_if(has_status(FAIL)).over(running_window),
    }
    rates = {}
    for window_hours in hours:
        window_size = window_hours * 60 // bucket_minutes
        bucket_count = least("seen", lit(window_size))
        rates[f"buckets_{window_hours}h"] = bucket_count
        rates[f"fail_rate_{window_hours}h"] = (
            F.col("failed") - lag("failed", window_size, 0).over(window)
        ) / bucket_count
    return health.withColumns(counts).withColumns(rates).drop(*counts)


def worst_feeds(health: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` least healthy feeds per UTC day, ranked by failing buckets, then warnings, then name."""
    daily_counts = health.groupBy(
        date_of("bucket_start_utc").alias("bucket_date"), "feed_type"
    ).agg(
        count("*").alias("bucket_count"),
        count_if(has_status(FAIL)).alias("fail_buckets"),
        count_if(has_status(WARN)).alias("warn_buckets"),
    )
    rank_window = Window.partitionBy("bucket_date").orderBy(
        desc("fail_buckets"), desc("warn_buckets"), "feed_type"
    )
    unhealthy = daily_counts.where(F.col("fail_buckets") + F.col("warn_buckets") > 0)
    # Spark pushes this limit down into each task before the shuffle, so no task sorts a whole day.
    top_feeds = unhealthy.withColumn("place", row_number().over(rank_window)).where(
        F.col("place") <= top_n
    )
    return top_feeds.select(
        "bucket_date",
        "place",
        "feed_type",
        "bucket_count",
        "fail_buckets",
        "warn_buckets",
    )


def host_reliability(health: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute each host's feed availability and the number of buckets in which all of its feeds failed.

    These ``down_buckets`` indicate a problem with the host rather than with a single producer. Feeds
    without a host are excluded, and each feed is counted from its first bucket onward.
    """
    hosts = registry.select("feed_type", extract_url_host("url").alias("host")).dropna()
    buckets = (
        health.join(hosts, "feed_type")
        .groupBy("host", "bucket_start_utc")
        .agg(count("*").alias("feeds"), count_if(~has_status(FAIL)).alias("up"))
    )
    return buckets.groupBy("host").agg(
        F.max("feeds").alias("feeds"),
        count("*").alias("bucket_count"),
        count_if(F.col("up") == 0).alias("down_buckets"),
        (F.sum("up") / F.sum("feeds")).alias("feed_availability"),
    )


def _failure_intervals(health: DataFrame, now: datetime) -> DataFrame:
    """Split each feed's timeline into alternating failing and non-failing intervals."""
    flagged = health.withColumn("failing", has_status(FAIL))
    return group_consecutive_rows(
        flagged, ["feed_type"], ["bucket_start_utc"], ["failing"]
    ).agg(
        F.min("bucket_start_utc").alias("start_utc"),
        F.max("bucket_end_utc").alias("end_utc"),
        count("*").alias("bucket_count"),
        min_by("primary_issue", "bucket_start_utc").alias("first_issue"),
        (F.max("bucket_end_utc") >= utc_lit(now)).alias("ongoing"),
    )
