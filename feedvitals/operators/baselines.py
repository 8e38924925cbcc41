"""Per-feed baselines, fitted on a training period and evaluated on the data that follows it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    greatest,
    isnotnull,
    lit,
    median,
    row_number,
    when,
)

from feedvitals.functions.clocks import utc_lit
from feedvitals.functions.grading import THRESHOLD_COLUMNS, HEALTH_RULES


def suggest_thresholds(
    buckets: DataFrame,
    test_start: datetime,
    percentile: int = 99,
    min_buckets: int = 12,
) -> DataFrame:
    """Suggest per-feed thresholds from the buckets before ``test_start`` and count breaches in the rest.

    ``buckets`` has one row per feed and bucket with the three metrics. Each threshold is the
    nearest-rank ``percentile`` of its metric, clamped to a minimum of zero.
    """
    feed_window = Window.partitionBy("feed_type")
    is_training = col("bucket_start_utc") < utc_lit(test_start)
    with_counts = buckets.where(isnotnull("feed_type")).withColumn(
        "train_buckets", count_if(is_training).over(feed_window)
    )
    target_rank = ceil(col("train_buckets") * percentile / 100)

    candidates = {}
    for rule in HEALTH_RULES:
        rank = row_number().over(
            feed_window.orderBy(is_training.desc_nulls_last(), rule.measurement)
        )
        candidates[rule.limit] = when(
            rank == target_rank, greatest(rule.measurement, lit(0))
        )
    with_thresholds = (
        with_counts.where(col("train_buckets") >= min_buckets)
        .withColumns(candidates)
        .withColumns(
            {column: F.max(column).over(feed_window) for column in THRESHOLD_COLUMNS}
        )
    )
    is_breached = greatest(*[rule.breached() for rule in HEALTH_RULES])
    return with_thresholds.groupBy(
        "feed_type", *THRESHOLD_COLUMNS, "train_buckets"
    ).agg(
        count_if(~is_training).alias("test_buckets"),
        count_if(~is_training & is_breached).alias("test_breaches"),
    )


def lag_anomalies(
    polls: DataFrame, test_start: datetime, max_score: float = 6.0, min_polls: int = 30
) -> DataFrame:
    """Return polls from ``test_start`` on whose lag is more than ``max_score`` MADs from the feed's baseline.

    The baseline and spread are the median and median absolute deviation (MAD) of the earlier polls,
    which are robust to outages in that period. The spread is clamped to a minimum of one second.
    """
    feed_window = Window.partitionBy("feed_type")
    is_training = col("fetch_ts_utc") < utc_lit(test_start)
    lags = polls.where(isnotnull("lag_s")).select("feed_type", "fetch_ts_utc", "lag_s")
    has_min_polls = count_if(is_training).over(feed_window) >= min_polls
    deviation = col("lag_s") - col("baseline_lag_s")
    return (
        lags.withColumn(
            "baseline_lag_s",
            when(
                has_min_polls, median(when(is_training, col("lag_s"))).over(feed_window)
            ),
        )
        .withColumn(
            "spread_s",
            greatest(
                median(when(is_training, F.abs(deviation))).over(feed_window), lit(1.0)
            ),
        )
        .withColumn("score", deviation / col("spread_s"))
        .where(~is_training & (F.abs("score") > max_score))
    )
