"""Incrementally track the intervals in which a feed was not polled, allowing for out-of-order polls.

A *silence* is a row of ``feed_type``, ``last_fetch_ts_utc``, ``next_fetch_ts_utc`` and the feed's ``limit_s``.
Each feed has two unbounded silences: one with a null start, before its first poll, and one with a null end,
after its last. Bounded silences are kept only if they exceed the limit. A late-arriving poll can shorten a
silence but never extend it, so neither the shorter silences nor the polls need to be stored.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    desc_nulls_first,
    inline,
    last,
    lead,
    lit,
    when,
)

from feedvitals.functions.clocks import (
    get_evaluation_time,
    add_seconds,
    seconds_between,
)


def split_silences(silences: DataFrame | None, polls: DataFrame) -> DataFrame:
    """Split silences at new polls (``feed_type``, ``fetch_ts_utc``, ``limit_s``). Replayed polls have no effect.

    ``silences`` must include every silence that ends after the earliest poll; older ones may be omitted.
    """

    def explode_boundaries(
        df: DataFrame, start: Column, silent_before: bool | None, end: Column
    ) -> DataFrame:
        boundaries = arrays_zip(array(start, end), array(lit(silent_before), lit(True)))
        return df.select(
            "feed_type", "limit_s", inline(boundaries).alias("at", "silent_before")
        )

    # Each feed's timeline ends with a null sentinel timestamp, always preceded by a silence. Whether a
    # new poll falls inside a silence is unknown, so its flag is backfilled from the next non-null flag.
    points = explode_boundaries(polls, col("fetch_ts_utc"), None, lit(None))
    if silences is not None:
        points = points.unionByName(
            explode_boundaries(
                silences, col("last_fetch_ts_utc"), False, col("next_fetch_ts_utc")
            )
        )
    timeline = points.groupBy("feed_type", "at").agg(
        F.max("silent_before").alias("silent_before"), F.max("limit_s").alias("limit_s")
    )

    desc_window = Window.partitionBy("feed_type").orderBy(desc_nulls_first("at"))
    intervals = timeline.select(
        "feed_type",
        lead("at").over(desc_window).alias("last_fetch_ts_utc"),
        col("at").alias("next_fetch_ts_utc"),
        "limit_s",
        last("silent_before", ignorenulls=True).over(desc_window).alias("silent"),
    )
    exceeds_limit = seconds_between("last_fetch_ts_utc", "next_fetch_ts_utc") > col(
        "limit_s"
    )
    return intervals.where(col("silent") & coalesce(exceeds_limit, lit(True))).drop(
        "silent"
    )


def stale_alerts(silences: DataFrame, now: datetime) -> DataFrame:
    """Return the silences that exceeded their limit as of ``now``. Polls after ``now`` are ignored."""
    as_of = get_evaluation_time(now)
    closed_at = when(col("next_fetch_ts_utc") <= as_of, col("next_fetch_ts_utc"))
    silent_s = seconds_between("last_fetch_ts_utc", coalesce(closed_at, as_of))
    return silences.where(
        (col("last_fetch_ts_utc") <= as_of) & (silent_s > col("limit_s"))
    ).select(
        "feed_type",
        "last_fetch_ts_utc",
        add_seconds("last_fetch_ts_utc", col("limit_s")).alias("opened_at_utc"),
        closed_at.alias("closed_at_utc"),
        silent_s.alias("silent_s"),
    )
