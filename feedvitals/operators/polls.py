"""Reconstruct the log of successful polls from records and analyze its gaps, cadence and header timestamps.

A feed has at most one poll per second, so window partition sizes are bounded by the time range
rather than by the number of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    equal_null,
    lag,
    percentile,
)

from feedvitals.functions.clocks import seconds_between
from feedvitals.operators.canonical import filter_with_header, filter_with_poll_key
from feedvitals.operators.runs import group_consecutive_rows

POLL_KEY = ("feed_type", "fetch_ts_utc")


def poll_order_window() -> WindowSpec:
    """Return a window partitioned by feed and ordered by fetch time."""
    return Window.partitionBy("feed_type").orderBy("fetch_ts_utc")


def poll_summary(entities: DataFrame) -> DataFrame:
    """Aggregate to one row per feed and fetch time, with header timestamp, lag, counts and first load time."""
    header_ts = F.max("source_header_ts_utc")
    return (
        filter_with_poll_key(entities)
        .groupBy(*POLL_KEY)
        .agg(
            header_ts.alias("source_header_ts_utc"),
            seconds_between(header_ts, "fetch_ts_utc").alias("lag_s"),
            F.count("*").alias("record_count"),
            count_distinct("entity_id").alias("entity_count"),
            F.min("load_ts").alias("first_load_ts"),
        )
    )


def fetch_gaps(
    polls: DataFrame, thresholds: DataFrame, registry: DataFrame
) -> DataFrame:
    """Find gaps between consecutive polls that exceed the feed's ingestion staleness threshold.

    ``sibling_polls`` counts the same collector's polls during the gap, which distinguishes a broken feed
    from a stopped collector; it is null for an unregistered feed. It is the difference in the collector's
    cumulative poll count between the gap boundaries, since the feed itself has no polls in between.
    """
    with_collector = polls.select(*POLL_KEY).join(
        registry.select("feed_type", "collector_id"), "feed_type", "left"
    )
    intervals = with_collector.select(
        "feed_type",
        "collector_id",
        lag("fetch_ts_utc").over(poll_order_window()).alias("gap_start_utc"),
        col("fetch_ts_utc").alias("gap_end_utc"),
    ).withColumn("gap_s", seconds_between("gap_start_utc", "gap_end_utc"))
    gaps = intervals.join(thresholds, "feed_type").where(
        col("gap_s") > col("max_ingestion_staleness_s")
    )

    window = Window.partitionBy("collector_id").orderBy("fetch_ts_utc")
    runs = (
        with_collector.groupBy("collector_id", "fetch_ts_utc")
        .count()
        .withColumn("total", F.sum("count").over(window))
    )
    # The gap is an open interval: the cumulative count includes polls at its start and excludes polls at its end.
    cumulative_counts = {
        "gap_start_utc": col("total"),
        "gap_end_utc": col("total") - col("count"),
    }
    for boundary, count in cumulative_counts.items():
        lookup = runs.select(
            "collector_id",
            col("fetch_ts_utc").alias(boundary),
            count.alias(f"by_{boundary}"),
        )
        gaps = gaps.join(lookup, ["collector_id", boundary], "left")
    sibling_polls = col("by_gap_end_utc") - col("by_gap_start_utc")
    return gaps.select(
        "feed_type",
        "gap_start_utc",
        "gap_end_utc",
        "gap_s",
        sibling_polls.alias("sibling_polls"),
    )


def poll_cadence(polls: DataFrame) -> DataFrame:
    """Compute each feed's poll count, polling interval statistics and number of distinct header timestamps."""
    header_window = Window.partitionBy("feed_type").orderBy("source_header_ts_utc")
    intervals = polls.select(
        "feed_type",
        seconds_between(
            lag("fetch_ts_utc").over(poll_order_window()), "fetch_ts_utc"
        ).alias("interval_s"),
        (
            ~equal_null(
                "source_header_ts_utc", lag("source_header_ts_utc").over(header_window)
            )
        ).alias("new_header"),
    )
    percentiles = percentile("interval_s", [0.5, 0.95])
    return intervals.groupBy("feed_type").agg(
        F.count("*").alias("polls"),
        count_if("new_header").alias("distinct_headers"),
        percentiles[0].alias("median_interval_s"),
        percentiles[1].alias("p95_interval_s"),
        F.max("interval_s").alias("max_interval_s"),
    )


def frozen_headers(polls: DataFrame, threshold_s: int = 300) -> DataFrame:
    """Find runs of polls in which the header timestamp did not change for more than ``threshold_s`` seconds."""
    runs = group_consecutive_rows(
        filter_with_header(polls),
        ["feed_type"],
        ["fetch_ts_utc"],
        ["source_header_ts_utc"],
    ).agg(
        F.min("fetch_ts_utc").alias("first_fetch_ts_utc"),
        F.max("fetch_ts_utc").alias("last_fetch_ts_utc"),
        F.count("*").alias("polls"),
    )
    boundary_cols = ["first_fetch_ts_utc", "last_fetch_ts_utc"]
    periods = runs.select("feed_type", *boundary_cols, "source_header_ts_utc", "polls")
    return periods.withColumn("frozen_s", seconds_between(*boundary_cols)).where(
        col("frozen_s") > threshold_s
    )


def header_regressions(polls: DataFrame) -> DataFrame:
    """Find polls whose header timestamp is older than a previous one, which the health tables' max aggregates hide."""
    prior_window = poll_order_window().rowsBetween(Window.unboundedPreceding, -1)
    with_previous_max = filter_with_header(polls).select(
        *POLL_KEY,
        "source_header_ts_utc",
        F.max("source_header_ts_utc").over(prior_window).alias("previous_max_ts_utc"),
    )
    seconds_back = seconds_between("source_header_ts_utc", "previous_max_ts_utc")
    return with_previous_max.withColumn("seconds_back", seconds_back).where(
        col("seconds_back") > 0
    )
