"""The semantic layer over dense health: named facts, dimensions, metrics and time filters.

All buckets are weighted equally, so a lag that is forward-filled through an outage counts once per bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    grouping,
    lit,
    percentile,
    try_divide,
    when,
)

from feedvitals.functions.clocks import (
    HOUR,
    date_of,
    get_evaluation_time,
    minute_of_day,
    seconds_between,
)
from feedvitals.functions.grading import FAIL, MEASUREMENT_COLUMNS, WARN, has_status
from feedvitals.functions.spans import TimeRange

Synonyms = Mapping[str, Collection[str]]

FACTS = MEASUREMENT_COLUMNS
DIMENSIONS = (
    "feed_type",
    "health_status",
    "primary_issue",
    "bucket_start_utc",
    "bucket_end_utc",
)
PERCENTILE_METRIC = "p95_ingestion_lag_s"

# Each metric is an aggregate over the output of ``pre_aggregate_buckets``. On empty input the count
# is 0 and every other metric is null. The percentile is exact.
METRICS: Mapping[str, Callable[[], Column]] = {
    "bucket_count": lambda: coalesce(F.sum("buckets"), lit(0)),
    "avg_pipeline_freshness_s": lambda: try_divide(
        F.sum("total_fetch_age"), F.sum("buckets")
    ),
    "avg_ingestion_lag_s": lambda: try_divide(F.sum("total_lag"), F.sum("buckets")),
    PERCENTILE_METRIC: lambda: percentile("lag", 0.95, col("buckets")),
    "fail_buckets": lambda: F.sum("failing"),
    "warn_buckets": lambda: F.sum("warning"),
}

# Alternative names that analysts can use for each fact, dimension and metric.
SYNONYMS: Synonyms = {
    "seconds_since_last_fetch": (
        "pipeline freshness",
        "ingestion freshness",
        "seconds since last fetch",
        "fetch staleness",
    ),
    "seconds_source_stale": (
        "source freshness",
        "producer freshness",
        "seconds source stale",
        "source staleness",
    ),
    "seconds_ingestion_lag": ("lag", "ingestion lag", "source to fetch lag"),
    "feed_type": ("feed", "feed type", "vehicles", "trips", "alerts"),
    "health_status": ("status", "health", "ok", "warn", "fail"),
    "primary_issue": ("issue", "problem", "failure mode", "root cause"),
    "bucket_start_utc": (
        "time",
        "timestamp",
        "bucket start",
        "start time",
        "last 24 hours",
        "last 48 hours",
        "rolling window",
    ),
    "bucket_end_utc": ("bucket end", "end time"),
    "bucket_count": ("buckets", "intervals", "count of buckets"),
    "avg_pipeline_freshness_s": (
        "average pipeline freshness",
        "avg freshness",
        "mean freshness",
    ),
    "avg_ingestion_lag_s": ("average lag", "avg lag", "mean lag"),
    "p95_ingestion_lag_s": ("p95 lag", "95th percentile lag"),
    "fail_buckets": ("fail count", "fail buckets"),
    "warn_buckets": ("warn count", "warn buckets"),
}


def resolve_terms(
    terms: Sequence[str],
    canonical_names: Collection[str],
    synonyms: Synonyms = SYNONYMS,
) -> list[str]:
    """Resolve terms to deduplicated canonical names, ignoring case and surrounding spaces.

    Raises ``ValueError`` for unknown terms.
    """
    name_by_term = {
        term: name
        for name in canonical_names
        for term in (name, *synonyms.get(name, ()))
    }
    normalized_terms = [term.strip(" ").lower() for term in terms]
    if unknown := [term for term in normalized_terms if term not in name_by_term]:
        raise ValueError(
            f"Unknown terms {unknown}; expected one of {list(canonical_names)} or a synonym."
        )
    return list(dict.fromkeys(name_by_term[term] for term in normalized_terms))


def bucket_age_seconds(now: datetime | None) -> Column:
    """Return the number of seconds from a bucket's start to ``now``."""
    return seconds_between("bucket_start_utc", get_evaluation_time(now))


def is_in_last_hours(age_seconds: Column, hours: Column) -> Column:
    """Check whether a bucket of the given age starts in the last ``hours`` (a rolling window, not a calendar day)."""
    return (age_seconds > 0) & (age_seconds <= hours.cast("long") * HOUR)


def is_on_calendar_day(day: Column) -> Column:
    """Check whether a bucket starts on the given UTC date."""
    return date_of("bucket_start_utc") == day


def is_in_daily_window(
    minute: Column, start_minute: Column, end_minute: Column
) -> Column:
    """Check whether a ``minute`` of the day is in ``[start_minute, end_minute)``, which may wrap past midnight."""
    after_start = minute >= start_minute
    before_end = minute < end_minute
    return when(start_minute > end_minute, after_start | before_end).otherwise(
        after_start & before_end
    )


@dataclass(frozen=True)
class DailyWindow:
    """A UTC time window that recurs daily, such as ``23:00-02:30``."""

    start: time
    end: time

    @classmethod
    def parse(cls, text: str) -> DailyWindow:
        """Parse a window in ``HH:MM-HH:MM`` format."""
        start, _, end = text.partition("-")
        return cls(time.fromisoformat(start), time.fromisoformat(end))

    def __str__(self) -> str:
        return f"{self.start:%H:%M}-{self.end:%H:%M}"

    def holds_bucket(self) -> Column:
        """Check whether a bucket starts within this window."""
        bounds = [
            lit(bound.hour * 60 + bound.minute) for bound in (self.start, self.end)
        ]
        return is_in_daily_window(minute_of_day("bucket_start_utc"), *bounds)


@dataclass(frozen=True)
class BucketFilter:
    """Filter criteria for a query over buckets. All specified conditions are combined with AND."""

    feed_type: str | None = None
    statuses: Collection[str] | None = None
    last_hours: int | None = None
    calendar_day: date | None = None
    exclude: DailyWindow | None = None
    now: datetime | None = None

    def days(self) -> list[str] | None:
        """Return the days that can contain matching buckets, for partition pruning, or ``None`` to read all days."""
        if self.calendar_day is not None:
            return [self.calendar_day.isoformat()]
        if self.last_hours is None or self.now is None:
            return None
        return (
            TimeRange(self.now - timedelta(hours=self.last_hours), self.now).days()
            if self.last_hours > 0
            else []
        )

    def apply(self, health: DataFrame) -> DataFrame:
        """Return the matching buckets without re-evaluating their health status."""
        if self.feed_type is not None:
            health = health.where(col("feed_type") == self.feed_type)
        if self.statuses is not None:
            health = health.where(col("health_status").isin(*self.statuses))
        if self.last_hours is not None:
            health = health.where(
                is_in_last_hours(bucket_age_seconds(self.now), lit(self.last_hours))
            )
        if self.calendar_day is not None:
            health = health.where(is_on_calendar_day(lit(self.calendar_day)))
        if self.exclude is not None:
            health = health.where(~self.exclude.holds_bucket())
        return health


ALL_BUCKETS = BucketFilter()


def pre_aggregate_buckets(
    health: DataFrame,
    *group_columns: Column | str,
    needs_percentile: Column | bool = True,
) -> DataFrame:
    """Pre-aggregate buckets into sums per group and, where ``needs_percentile`` is true, per whole second of lag.

    This is a plain hash aggregation that distributes even a single group across all tasks. It produces
    a small histogram as input to the percentile aggregation, which is many times slower per row.
    """
    lag = when(lit(needs_percentile), col("seconds_ingestion_lag"))
    return health.groupBy(*group_columns, lag.alias("lag")).agg(
        count("health_status").alias("buckets"),
        F.sum("seconds_since_last_fetch").alias("total_fetch_age"),
        F.sum("seconds_ingestion_lag").alias("total_lag"),
        F.sum(has_status(FAIL).cast("long")).alias("failing"),
        F.sum(has_status(WARN).cast("long")).alias("warning"),
    )


def rollup(
    health: DataFrame,
    metrics: Sequence[str] = tuple(METRICS),
    dimensions: Sequence[str] = (),
    where: BucketFilter = ALL_BUCKETS,
    synonyms: Synonyms = SYNONYMS,
) -> DataFrame:
    """Aggregate ``metrics`` by ``dimensions``, each specified by name or synonym."""
    group_columns = resolve_terms(dimensions, DIMENSIONS, synonyms)
    metric_names = resolve_terms(metrics, METRICS, synonyms)
    pre_aggregated = pre_aggregate_buckets(
        where.apply(health),
        *group_columns,
        needs_percentile=PERCENTILE_METRIC in metric_names,
    )
    return pre_aggregated.groupBy(*group_columns).agg(
        *_build_metric_aggregates(metric_names)
    )


def drill_down(
    health: DataFrame,
    facts: Sequence[str] = FACTS,
    dimensions: Sequence[str] = DIMENSIONS,
    where: BucketFilter = ALL_BUCKETS,
    synonyms: Synonyms = SYNONYMS,
) -> DataFrame:
    """Return the unaggregated buckets behind a rollup, with the selected dimensions and facts."""
    return where.apply(health).select(
        *resolve_terms(dimensions, DIMENSIONS, synonyms),
        *resolve_terms(facts, FACTS, synonyms),
    )


def rollup_excluding_windows(
    health: DataFrame, windows: Sequence[DailyWindow], dimensions: Sequence[str]
) -> DataFrame:
    """Compute all metrics with each daily window excluded in turn, in a single pass over the buckets."""
    non_matching_windows = array_compact(
        array(*[when(~window.holds_bucket(), str(window)) for window in windows])
    )
    group_columns = ["excluded_span", *resolve_terms(dimensions, DIMENSIONS)]
    exploded = health.withColumn("excluded_span", explode(non_matching_windows))
    return (
        pre_aggregate_buckets(exploded, *group_columns)
        .groupBy(*group_columns)
        .agg(*_build_metric_aggregates(METRICS))
    )


def cube(health: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute all metrics for every subset of the dimensions. ``grouped_by`` distinguishes subtotals from nulls."""
    group_columns = resolve_terms(dimensions, DIMENSIONS)
    grouped_by = concat_ws(
        ",", *[when(grouping(column) == 0, column) for column in group_columns]
    )
    totals = (
        pre_aggregate_buckets(health, *group_columns)
        .cube(*group_columns)
        .agg(grouped_by.alias("grouped_by"), *_build_metric_aggregates(METRICS))
    )
    return totals.select("grouped_by", *group_columns, *METRICS)


def _build_metric_aggregates(metric_names: Collection[str]) -> list[Column]:
    return [METRICS[name]().alias(name) for name in metric_names]
