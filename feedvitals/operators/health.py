"""Health over time, in two forms that answer different questions.

*Sparse* health grades the buckets that have evidence, for every feed seen, and flags feeds without
limits. It cannot show an outage, because an outage leaves no evidence. *Dense* health grades every
bucket of every expected feed from the last state known, so silence turns into failing buckets.

Limits are joined after the evidence has been reduced to buckets, and without a broadcast hint: they
grow with the feeds, so Spark broadcasts them only while their measured size allows it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    lit,
    when,
)

from feedvitals.functions.clocks import MINUTE, seconds_between, utc_lit
from feedvitals.functions.grading import (
    FAIL,
    THRESHOLD_COLUMNS,
    MISSING_THRESHOLDS,
    STATUSES,
    WARN,
    has_status,
    health_status,
    has_missing_threshold,
    primary_issue,
)
from feedvitals.functions.naming import normalize_name
from feedvitals.functions.spans import BUCKET_MINUTES, TimeRange
from feedvitals.operators.facts import (
    BUCKET_KEY,
    compute_asof_state,
    bucket_state,
    with_ingestion_lag,
)

ABSENT = "absent"


def expected_limits(limits: DataFrame, registry: DataFrame) -> DataFrame:
    """The limits of the feeds that the registry lists under exactly the same name."""
    return limits.join(registry, "feed_type", "left_semi")


def bucket_metrics(state: DataFrame) -> DataFrame:
    """Add the three measurements, taken at the end of each bucket."""
    ages = {
        "seconds_since_last_fetch": seconds_between(
            "latest_fetch_ts_utc", "bucket_end_utc"
        ),
        "seconds_source_stale": seconds_between(
            "latest_source_ts_utc", "bucket_end_utc"
        ),
    }
    return with_ingestion_lag(state.withColumns(ages))


def evaluate_bucket_health(state: DataFrame, limits: DataFrame) -> DataFrame:
    """Grade bucket states against every limits row whose name matches loosely.

    A bucket with any limit missing fails, so that a gap in the settings cannot pass for health.
    Its issue is ``missing_thresholds`` only if no limit that it does have is broken.
    """
    loose = limits.select(
        normalize_name("feed_type").alias("loose_name"), *THRESHOLD_COLUMNS
    )
    matched = bucket_metrics(state).join(
        loose, normalize_name("feed_type") == col("loose_name"), "left"
    )
    return matched.drop("loose_name").withColumns(
        {
            "health_status": when(has_missing_threshold(), FAIL).otherwise(
                health_status()
            ),
            "primary_issue": coalesce(
                primary_issue(), when(has_missing_threshold(), MISSING_THRESHOLDS)
            ),
        }
    )


def sparse_health(
    evidence: DataFrame, limits: DataFrame, minutes: int = BUCKET_MINUTES
) -> DataFrame:
    """Grade each feed in every clock-aligned bucket that has evidence."""
    return evaluate_bucket_health(bucket_state(evidence, minutes), limits)


def dense_health(
    evidence: DataFrame,
    limits: DataFrame,
    span: TimeRange,
    minutes: int = BUCKET_MINUTES,
) -> DataFrame:
    """Grade each feed named exactly in ``limits`` at every bucket end of ``span``, from its first fact on."""
    measured = bucket_metrics(
        compute_asof_state(evidence, span, minutes).drop("carried")
    )
    grades = [
        health_status().alias("health_status"),
        primary_issue().alias("primary_issue"),
    ]
    return measured.join(
        limits.select("feed_type", *THRESHOLD_COLUMNS), "feed_type"
    ).select(*measured.columns, *grades)


def simulate_scaled_thresholds(
    health: DataFrame, limits: DataFrame, limit_percents: Sequence[int]
) -> DataFrame:
    """Count each feed's statuses under its limits scaled to each percentage, and how many changed."""
    scenarios = health.join(limits, "feed_type").withColumn(
        "limit_percent", explode(lit(list(limit_percents)))
    )
    regraded = scenarios.withColumn("new_status", health_status(col("limit_percent")))
    return regraded.groupBy("limit_percent", "feed_type").agg(
        *[
            count_if(col("new_status") == status).alias(f"{status.lower()}_buckets")
            for status in STATUSES
        ],
        count_if(col("new_status") != col("health_status")).alias("changed_buckets"),
    )


def compare_resolutions(
    evidence: DataFrame, limits: DataFrame, span: TimeRange, widths: Sequence[int]
) -> DataFrame:
    """Summarise each feed's dense health at several bucket widths, in minutes.

    A grade depends only on where its bucket ends, so one fine grid holds the grades of all of them.
    """
    for width in widths:
        span.bucket_count(width)
    finest = dense_health(evidence, limits, span, math.gcd(*widths))
    elapsed = seconds_between(utc_lit(span.start), "bucket_end_utc")
    return (
        finest.withColumn("bucket_minutes", explode(lit(list(widths))))
        .where(elapsed % (col("bucket_minutes") * MINUTE) == 0)
        .groupBy("bucket_minutes", "feed_type")
        .agg(
            count("*").alias("bucket_count"),
            count_if(has_status(FAIL)).alias("fail_buckets"),
            count_if(has_status(WARN)).alias("warn_buckets"),
            F.max("seconds_since_last_fetch").alias("max_fetch_age_s"),
        )
    )


def reconcile_health(sparse: DataFrame, dense: DataFrame, span: TimeRange) -> DataFrame:
    """Count each feed's buckets in ``span`` by their pair of statuses, ``absent`` for a missing side.

    Where colliding limits grade a sparse bucket twice, its worst status counts.
    """
    statuses = lit(list(STATUSES))

    def severities(health: DataFrame, side: str) -> DataFrame:
        covered = health.where(
            span.contains("bucket_start_utc") & isnotnull("feed_type")
        )
        return covered.select(
            *BUCKET_KEY, array_position(statuses, col("health_status")).alias(side)
        )

    both = severities(sparse, "sparse").unionByName(
        severities(dense, "dense"), allowMissingColumns=True
    )
    worst = [
        coalesce(get(statuses, F.max(side) - 1), lit(ABSENT)).alias(f"{side}_status")
        for side in ("sparse", "dense")
    ]
    paired = both.groupBy(*BUCKET_KEY).agg(*worst)
    return paired.groupBy("feed_type", "sparse_status", "dense_status").agg(
        count("*").alias("bucket_count"),
        F.min("bucket_start_utc").alias("first_bucket_utc"),
        F.max("bucket_start_utc").alias("last_bucket_utc"),
    )
