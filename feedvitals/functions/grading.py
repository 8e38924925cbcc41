"""Health rules that map each measurement to a threshold, an issue and a status."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, greatest, isnull, lit, when

OK, WARN, FAIL = "OK", "WARN", "FAIL"
# Ordered by increasing severity.
STATUSES = (OK, WARN, FAIL)

PIPELINE_STALE = "pipeline_stale"
SOURCE_STALE = "source_stale"
LAG_HIGH = "ingestion_lag_high"
NO_ISSUE = "none"
MISSING_THRESHOLDS = "missing_thresholds"


class HealthRule(NamedTuple):
    """A rule that reports ``issue`` with ``status`` when a measurement strictly exceeds its threshold."""

    measurement: str
    limit: str
    issue: str
    status: str

    def breached(self, threshold_percent: Column | None = None) -> Column:
        """Return whether the measurement exceeds the optionally scaled threshold; null if either is null."""
        if threshold_percent is None:
            return col(self.measurement) > col(self.limit)
        return (
            col(self.measurement) * 100
            > col(self.limit).cast("decimal(20,0)") * threshold_percent
        )


# Ordered by precedence: the first breached rule determines the result.
HEALTH_RULES = (
    HealthRule(
        "seconds_since_last_fetch", "max_ingestion_staleness_s", PIPELINE_STALE, FAIL
    ),
    HealthRule("seconds_source_stale", "max_source_staleness_s", SOURCE_STALE, FAIL),
    HealthRule("seconds_ingestion_lag", "max_ingestion_lag_s", LAG_HIGH, WARN),
)
MEASUREMENT_COLUMNS = tuple(rule.measurement for rule in HEALTH_RULES)
THRESHOLD_COLUMNS = tuple(rule.limit for rule in HEALTH_RULES)
ISSUES = tuple(rule.issue for rule in HEALTH_RULES)


def health_status(threshold_percent: Column | None = None) -> Column:
    """Return the status of the first breached rule, or ``OK``. Skips rules with a null measurement or threshold."""
    return coalesce(
        *[when(rule.breached(threshold_percent), rule.status) for rule in HEALTH_RULES],
        lit(OK),
    )


def primary_issue() -> Column:
    """Return the issue of the first breached rule, or null."""
    return coalesce(*[when(rule.breached(), rule.issue) for rule in HEALTH_RULES])


def has_missing_threshold() -> Column:
    """Return whether any of the three thresholds is null."""
    return greatest(*[isnull(column) for column in THRESHOLD_COLUMNS])


def has_status(status: str) -> Column:
    """Return whether a row's ``health_status`` equals ``status``."""
    return col("health_status") == status
