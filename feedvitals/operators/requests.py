"""Evaluate a table of saved metric requests in a single pass over dense health."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    concat,
    every,
    explode,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from feedvitals.functions.clocks import (
    DAY,
    HOUR,
    date_of,
    get_evaluation_time,
    minute_of_day,
    seconds_between,
)
from feedvitals.functions.naming import normalize_name
from feedvitals.functions.parsing import with_column_evaluated_once
from feedvitals.operators.metrics import (
    DIMENSIONS,
    METRICS,
    PERCENTILE_METRIC,
    SYNONYMS,
    Synonyms,
    bucket_age_seconds,
    is_in_daily_window,
    is_in_last_hours,
    pre_aggregate_buckets,
)


class RequestResults(NamedTuple):
    """Results for valid requests and rejection reasons for invalid ones."""

    answers: DataFrame
    rejected: DataFrame


def rejected_requests(requests: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each request's invalid terms, as originally written, with the rejection ``reason``."""
    reason = (
        when(isnull("term"), "missing_term")
        .when(isnull("stands_for"), "unknown_term")
        .otherwise("wrong_role")
    )
    invalid_terms = _resolve_terms(requests, terms).where(~col("usable"))
    return invalid_terms.select(
        "request_id", "role", "term", reason.alias("reason")
    ).distinct()


def vocabulary(spark: SparkSession, terms: DataFrame | None = None) -> DataFrame:
    """Build a lookup table of built-in names and synonyms, extended and overridden by custom ``terms``."""
    pairs = [
        [term, name]
        for name, synonyms in SYNONYMS.items()
        for term in (name, *synonyms)
    ]
    built_in = spark.range(1).select(explode(lit(pairs)).alias("pair"))
    built_in = built_in.select(
        col("pair")[0].alias("term"), col("pair")[1].alias("stands_for")
    )
    return (
        built_in
        if terms is None
        else built_in.join(terms, "term", "left_anti").unionByName(terms)
    )


def resolve_synonyms(words: Collection[str], terms: DataFrame) -> Synonyms:
    """Look up one request's ``words`` in ``terms`` and return the synonym mapping that a rollup expects."""
    synonyms = defaultdict(list)
    for row in terms.where(
        col("term").isin(*[word.strip(" ").lower() for word in words])
    ).collect():
        synonyms[row.stands_for].append(row.term)
    return synonyms


def get_requested_days(
    requests: DataFrame, terms: DataFrame, days: Collection[str], now: datetime
) -> list[str]:
    """Return the ISO dates in ``days`` that any valid request covers, so the rest can be pruned from the read."""
    requested = (
        _explode_by_day(_parse_valid_requests(requests, terms), days, now)
        .select(col("day").cast("string"))
        .distinct()
    )
    return sorted(day for (day,) in requested.collect())


def answer_requests(
    health: DataFrame,
    requests: DataFrame,
    terms: DataFrame,
    days: Collection[str],
    now: datetime,
) -> RequestResults:
    """Evaluate the requests against ``health``, whose buckets start on the ISO dates in ``days``.

    Each result has one row per group, with nulls for the dimensions that were not requested.
    A request without dimensions always returns exactly one row.

    Each request is exploded to the days it covers and equi-joined to the buckets on the day. Its other
    filters are part of the join condition, so the join emits only rows that contribute to the result.
    """
    valid_requests = _parse_valid_requests(requests, terms)
    matches_feed = isnull("wanted_feed") | (col("feed_type") == col("wanted_feed"))
    conditions = [
        date_of("bucket_start_utc") == col("day"),
        matches_feed,
        _time_filter_condition(),
    ]
    # Precompute once per bucket so the join only compares integers for each request.
    timing = struct(
        bucket_age_seconds(now).alias("age"),
        minute_of_day("bucket_start_utc").alias("minute"),
    )
    joined = with_column_evaluated_once(health, "timing", timing).join(
        _explode_by_day(valid_requests, days, now), conditions
    )

    # A placeholder row with no bucket does not affect any metric, but ensures the request's group exists.
    ungrouped = valid_requests.where(size("dimensions") == 0)
    group_cols = [
        when(array_contains("dimensions", name), col(name)).alias(name)
        for name in DIMENSIONS
    ]
    buckets = joined.unionByName(ungrouped, allowMissingColumns=True)
    partial_aggs = pre_aggregate_buckets(
        buckets,
        "request_id",
        "metric",
        *group_cols,
        needs_percentile=col("metric") == PERCENTILE_METRIC,
    )
    value = coalesce(
        *[
            when(col("metric") == name, metric().cast("double"))
            for name, metric in METRICS.items()
        ]
    )
    answers = partial_aggs.groupBy("request_id", "metric", *DIMENSIONS).agg(
        value.alias("value")
    )
    return RequestResults(answers, rejected_requests(requests, terms))


def _resolve_terms(requests: DataFrame, terms: DataFrame) -> DataFrame:
    """Return one row per request term, with its role, its canonical name and whether it is valid for that role."""
    request_terms = concat(
        array("metric"), coalesce("dimensions", array().cast("array<string>"))
    )
    exploded = requests.select(
        "*", posexplode(request_terms).alias("position", "term")
    ).drop("metric", "dimensions")
    resolved = exploded.join(
        terms.withColumnRenamed("term", "known_term"),
        normalize_name("term") == col("known_term"),
        "left",
    )
    is_metric = col("position") == 0
    is_valid = when(is_metric, col("stands_for").isin(*METRICS)).otherwise(
        col("stands_for").isin(*DIMENSIONS)
    )
    return resolved.withColumns(
        {
            "role": when(is_metric, "metric").otherwise("dimension"),
            "usable": coalesce(is_valid, lit(False)),
        }
    )


def _parse_valid_requests(requests: DataFrame, terms: DataFrame) -> DataFrame:
    def canonical_name(role: str) -> Column:
        return when(col("role") == role, col("stands_for"))

    filter_cols = [
        col("feed_type").alias("wanted_feed"),
        "last_hours",
        "calendar_day",
        "exclude_from",
        "exclude_to",
    ]
    return (
        _resolve_terms(requests, terms)
        .groupBy("request_id", *filter_cols)
        .agg(
            F.max(canonical_name("metric")).alias("metric"),
            collect_set(canonical_name("dimension")).alias("dimensions"),
            every("usable").alias("usable"),
        )
        .where("usable")
    )


def _explode_by_day(
    valid_requests: DataFrame, days: Collection[str], now: datetime
) -> DataFrame:
    """Explode each request to one row per ``day`` that matches its rolling window and calendar day filters."""
    hours = col("last_hours")
    calendar_day = col("calendar_day")
    age = seconds_between(col("day").cast("timestamp_ntz"), get_evaluation_time(now))
    return valid_requests.withColumn(
        "day", explode(lit(sorted(days)).cast("array<date>"))
    ).where(
        (hours.isNull() | ((age > 0) & (age - DAY < hours.cast("long") * HOUR)))
        & (calendar_day.isNull() | (calendar_day == col("day")))
    )


def _time_filter_condition() -> Column:
    hours, start, end = map(col, ("last_hours", "exclude_from", "exclude_to"))
    is_recent = hours.isNull() | is_in_last_hours(col("timing.age"), hours)
    return is_recent & (
        start.isNull()
        | end.isNull()
        | ~is_in_daily_window(col("timing.minute"), start, end)
    )
