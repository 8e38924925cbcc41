"""Time bucket generation and the as-of state of each feed per bucket."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lead, lit, sequence, when

from feedvitals.functions.clocks import MINUTE, add_seconds, seconds_between, utc_lit
from feedvitals.functions.spans import BUCKET_MINUTES, TimeRange

BUCKET_COLUMNS = ("bucket_start_utc", "bucket_end_utc")


def explode_time_buckets(
    df: DataFrame, time_range: TimeRange, minutes: int = BUCKET_MINUTES
) -> DataFrame:
    """Explode each row into one row per bucket of ``time_range``, without a join."""
    bucket_indices = explode(
        sequence(lit(0), lit(time_range.bucket_count(minutes) - 1))
    )
    return df.withColumn("slot", bucket_indices).select(
        *_bucket_bounds(col("slot"), time_range, minutes), *df.columns
    )


def forward_fill_timestamps(
    df: DataFrame,
    time_column: str,
    timestamp_columns: Sequence[str],
    time_range: TimeRange,
    minutes: int = BUCKET_MINUTES,
) -> DataFrame:
    """Return the maximum of each timestamp column per feed, as of the end of each bucket in ``time_range``.

    A feed's output starts at the bucket containing its first row, and rows before the range are
    included regardless of age. ``carried`` flags forward-filled buckets that had no rows of their own.

    Joining buckets to all earlier rows would be quadratic. Instead, rows are aggregated per feed and
    bucket, with all prior history in the first bucket. Each aggregate takes a running maximum and is
    forward-filled up to the next, so a feed's window partition has at most one row per bucket.
    """
    num_buckets = time_range.bucket_count(minutes)
    offset = floor(
        seconds_between(utc_lit(time_range.start), time_column) / (minutes * MINUTE)
    )
    bucket_index = (
        when(offset < 0, 0).when(offset > num_buckets, num_buckets).otherwise(offset)
    )
    non_empty_buckets = (
        df.groupBy("feed_type", bucket_index.alias("slot")).agg(
            F.max(time_column).alias("last_seen"),
            *[F.max(column).alias(column) for column in timestamp_columns],
        )
        # Filter after the aggregation to avoid parsing the time column twice per row.
        .where(col("last_seen") < utc_lit(time_range.end))
    )

    feed_window = Window.partitionBy("feed_type").orderBy("slot")
    running_window = feed_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    states = non_empty_buckets.select(
        "feed_type",
        "last_seen",
        "slot",
        lead("slot", default=num_buckets).over(feed_window).alias("next_slot"),
        *[
            F.max(column).over(running_window).alias(column)
            for column in timestamp_columns
        ],
    )
    filled = states.withColumn("slot", explode(sequence("slot", col("next_slot") - 1)))
    start, end = _bucket_bounds(col("slot"), time_range, minutes)
    return filled.select(
        start,
        end,
        "feed_type",
        *timestamp_columns,
        (col("last_seen") < start).alias("carried"),
    )


def _bucket_bounds(
    bucket_index: Column, time_range: TimeRange, minutes: int
) -> list[Column]:
    origin = utc_lit(time_range.start)
    width_s = minutes * MINUTE
    return [
        add_seconds(origin, (bucket_index + offset) * width_s).alias(name)
        for offset, name in enumerate(BUCKET_COLUMNS)
    ]
