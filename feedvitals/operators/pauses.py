"""Detect each feed's daily service pauses from its poll history, so they are not counted as outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    lead,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    when,
)

from feedvitals.functions.clocks import DAY, MINUTE, utc_to_epoch
from feedvitals.functions.spans import BUCKET_MINUTES
from feedvitals.operators.canonical import filter_with_poll_key

_SLOTS_PER_DAY = DAY // (BUCKET_MINUTES * MINUTE)


def daily_pauses(
    polls: DataFrame, min_minutes: int = 15, min_days: int = 3, min_share: float = 0.6
) -> DataFrame:
    """Return the daily UTC windows of at least ``min_minutes`` in which each feed is usually idle.

    An idle gap is a run of five-minute buckets without a poll that lasts at least ``min_minutes`` but
    under a day, after which polling resumed. Each gap therefore covers a time of day at most once. That
    time is part of a pause if separate gaps covered it on at least ``min_days`` days, and on at least
    ``min_share`` of the days it was observed. Longer outages are excluded from both counts.

    Windows are returned as minutes after midnight, the format used by the metrics' daily exclusion
    filter, so a pause that crosses midnight is a single window whose start is greater than its end.
    """
    duration_minutes = col("bucket_count") * BUCKET_MINUTES
    time_of_day = pmod("bucket", lit(_SLOTS_PER_DAY)).alias("slot")
    slots = _get_observed_buckets(polls, min_minutes).groupBy("feed_type", time_of_day)
    idle_days = count_if("resting")
    slots = slots.agg(
        ((idle_days >= min_days) & (idle_days / count("*") >= min_share)).alias(
            "paused"
        )
    )
    paused_slots = slots.where("paused").withColumn(
        "island", col("slot") - row_number().over(_feed_window("slot"))
    )
    islands = paused_slots.groupBy("feed_type", "island").agg(
        F.min("slot").alias("start"),
        ((F.max("slot") + 1) % _SLOTS_PER_DAY).alias("end"),
        count("*").alias("buckets"),
    )
    # Handle wraparound by merging the island that ends at midnight with the one that starts at midnight.
    pause_id = (
        when((col("start") == 0) | (col("end") == 0), -1)
        .otherwise(col("island"))
        .alias("piece")
    )
    pauses = islands.groupBy("feed_type", pause_id).agg(
        (F.max("start") * BUCKET_MINUTES).cast("int").alias("exclude_from"),
        (min_by("end", "start") * BUCKET_MINUTES).cast("int").alias("exclude_to"),
        F.sum("buckets").alias("bucket_count"),
    )
    # Drop all-day pauses, which only indicate that the feed is polled infrequently.
    return pauses.where(
        (duration_minutes >= min_minutes) & (col("bucket_count") < _SLOTS_PER_DAY)
    ).drop("piece")


def _get_observed_buckets(polls: DataFrame, min_minutes: int) -> DataFrame:
    """Return each feed's bucket indexes from its first poll to its last, excluding outages of a day or more."""
    bucket_index = floor(utc_to_epoch("fetch_ts_utc") / (BUCKET_MINUTES * MINUTE))
    polled_buckets = (
        filter_with_poll_key(polls)
        .select("feed_type", bucket_index.alias("polled"))
        .distinct()
    )
    gap_length = lead("polled").over(_feed_window("polled")) - col("polled") - 1
    gaps = polled_buckets.withColumn(
        "empty", when(gap_length < _SLOTS_PER_DAY, gap_length).otherwise(0)
    )
    observed_buckets = gaps.withColumn(
        "bucket", explode(sequence("polled", col("polled") + col("empty")))
    )
    is_idle = (col("bucket") > col("polled")) & (
        col("empty") * BUCKET_MINUTES >= min_minutes
    )
    return observed_buckets.select("feed_type", "bucket", is_idle.alias("resting"))


def _feed_window(order_column: str) -> WindowSpec:
    return Window.partitionBy("feed_type").orderBy(order_column)
