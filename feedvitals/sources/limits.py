"""Per-feed thresholds, from built-in defaults or a manually maintained CSV file."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, inline, lit, struct

from feedvitals.functions.grading import THRESHOLD_COLUMNS
from feedvitals.sources.inputs import SCHEMAS

# Thresholds for the built-in feeds, in seconds: ingestion staleness, source staleness and ingestion lag.
DEFAULT_LIMITS = {
    "vehicles": (180, 300, 30),
    "trips": (180, 300, 30),
    "alerts": (300, 900, 120),
}


def expected_feeds(
    spark: SparkSession, feed_types: Iterable[str] = tuple(DEFAULT_LIMITS)
) -> DataFrame:
    """Build a single-column feed registry from ``feed_types``, which defaults to the built-in feeds."""
    feeds = lit(sorted(set(feed_types))).cast("array<string>")
    return spark.range(1, numPartitions=1).select(explode(feeds).alias("feed_type"))


def default_limits(spark: SparkSession) -> DataFrame:
    """Return the default thresholds with the ``feed_thresholds`` schema."""
    rows = [
        struct(
            lit(feed).alias("feed_type"),
            *[
                lit(value).cast("long").alias(name)
                for name, value in zip(THRESHOLD_COLUMNS, thresholds)
            ],
        )
        for feed, thresholds in DEFAULT_LIMITS.items()
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*rows)))


def read_limits_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read thresholds from an RFC 4180 CSV file with a header row.

    Feed names are preserved exactly and empty thresholds become null. A mismatched header or a
    non-integer threshold fails the read instead of silently disabling a rule.
    """
    thresholds_df = spark.read.schema(SCHEMAS["feed_thresholds"]).csv(
        path,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=True,
        escape='"',
    )
    return thresholds_df.fillna({"feed_type": ""})
