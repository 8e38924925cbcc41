"""Generic data quality checks. The ``find_*`` checks return violations, so an empty result is a pass."""

from __future__ import annotations

import operator
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    grouping,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from feedvitals.functions.clocks import utc_lit

# A column's accepted values: a short list, or a single-column DataFrame of any size.
AcceptedValues = Collection[str] | DataFrame

RECENCY_WINDOW = timedelta(minutes=15)


def find_null_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in ``columns``, with the offending ``column_name`` prepended."""
    null_columns = explode(array(*[when(isnull(column), column) for column in columns]))
    return df.select(null_columns.alias("column_name"), "*").where(
        isnotnull("column_name")
    )


def find_unaccepted_values(
    df: DataFrame, accepted_values: Mapping[str, AcceptedValues]
) -> DataFrame:
    """Return the ``column_name``, ``value`` and row count ``n`` of each unaccepted value. Nulls are ignored."""
    profile = _flag_unaccepted(
        df.groupBy(*accepted_values).agg(F.count("*").alias("n")), accepted_values
    )
    violations = [
        when(col(_unaccepted_flag_name(column)), col(column).cast("string")).alias(
            column
        )
        for column in accepted_values
    ]
    unpivoted = profile.select("n", *violations).unpivot(
        "n", list(accepted_values), "column_name", "value"
    )
    return (
        unpivoted.where(isnotnull("value"))
        .groupBy("column_name", "value")
        .agg(F.sum("n").alias("n"))
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count ``n``. Keys containing a null are ignored."""
    # Count non-null keys instead of filtering first, so that each key column is evaluated only once.
    key_not_null = reduce(operator.and_, map(isnotnull, key))
    return df.groupBy(*key).agg(count_if(key_not_null).alias("n")).where(col("n") > 1)


def check_recency(
    health: DataFrame,
    registry: DataFrame,
    now: datetime,
    max_age: timedelta = RECENCY_WINDOW,
) -> DataFrame:
    """Check that the latest bucket ended at most ``max_age`` before ``now``, overall and per registered feed."""
    buckets = health.select("feed_type", "bucket_end_utc", lit(False).alias("expected"))
    expected_feeds = registry.select("feed_type", lit(True).alias("expected"))
    # This row ensures the table-level check still fails when there are no buckets and no feeds.
    sentinel_row = health.sparkSession.range(1, numPartitions=1).select(
        lit(False).alias("expected")
    )
    latest_buckets = (
        union_all([buckets, expected_feeds, sentinel_row])
        .rollup("feed_type")
        .agg(
            when(grouping("feed_type") == 1, "table")
            .when(bool_or("expected"), "feed")
            .alias("scope"),
            F.max("bucket_end_utc").alias("newest_bucket_end_utc"),
        )
    )
    passed = coalesce(
        col("newest_bucket_end_utc") >= utc_lit(now - max_age), lit(False)
    ).alias("passed")
    return latest_buckets.where(isnotnull("scope")).select(
        "scope", "feed_type", "newest_bucket_end_utc", passed
    )


@dataclass(frozen=True)
class Expectations:
    """The checks declared for one table. ``recent`` maps a timestamp column to a cutoff its maximum must reach."""

    not_null: Sequence[str] = ()
    accepted_values: Mapping[str, AcceptedValues] = field(default_factory=dict)
    recent: Mapping[str, datetime] = field(default_factory=dict)


def count_check_failures(
    df: DataFrame, expectations: Expectations, weight: str | None = None
) -> DataFrame:
    """Run all of a table's checks in one scan. ``weight`` names the row count column of pre-aggregated input.

    Returns ``column_name``, ``check_name``, ``rows_checked``, ``failures`` and ``passed``.
    """
    row_weight = col(weight) if weight else lit(1)
    profile = df.groupBy(*expectations.accepted_values).agg(
        F.sum(row_weight).alias("n"),
        *[
            F.sum(when(isnull(column), row_weight)).alias(f"{column}_nulls")
            for column in expectations.not_null
        ],
        *[F.max(column).alias(f"{column}_max") for column in expectations.recent],
    )
    failures = {
        (column, "not_null"): F.sum(f"{column}_nulls")
        for column in expectations.not_null
    }
    for column in expectations.accepted_values:
        failures[column, "accepted_values"] = F.sum(
            when(col(_unaccepted_flag_name(column)), col("n"))
        )
    for column, cutoff in expectations.recent.items():
        failures[column, "recent"] = when(
            F.max(f"{column}_max") >= utc_lit(cutoff), 0
        ).otherwise(1)

    results = [
        struct(
            # Recency is a table-level check, so it is reported without a column name.
            lit(None if check == "recent" else column)
            .cast("string")
            .alias("column_name"),
            lit(check).alias("check_name"),
            coalesce(F.sum("n"), lit(0)).alias("rows_checked"),
            coalesce(count, lit(0)).cast("long").alias("failures"),
        )
        for (column, check), count in failures.items()
    ]
    totals = _flag_unaccepted(profile, expectations.accepted_values).agg(
        array(*results).alias("results")
    )
    return totals.select(inline("results")).withColumn("passed", col("failures") == 0)


def union_check_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union the check results of several tables, prepending a ``table_name`` column."""
    return union_all(
        [df.select(lit(name).alias("table_name"), "*") for name, df in results.items()]
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _unaccepted_flag_name(column: str) -> str:
    return f"{column}_unaccepted"


def _flag_unaccepted(
    profile: DataFrame, accepted_values: Mapping[str, AcceptedValues]
) -> DataFrame:
    """Flag each column's unaccepted values. ``profile`` is already grouped by those columns, avoiding join skew."""
    for column, values in accepted_values.items():
        if isinstance(values, DataFrame):
            match_column = f"{column}_match"
            profile = profile.join(
                values.toDF(match_column).distinct(),
                col(column) == col(match_column),
                "left",
            )
            is_accepted = isnotnull(match_column)
        else:
            is_accepted = col(column).isin(*values)
        profile = profile.withColumn(
            _unaccepted_flag_name(column), isnotnull(column) & ~is_accepted
        )
    return profile
