"""Find the minute facts that incremental builds leave missing or outdated due to late-arriving records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    unix_seconds,
    when,
)

from feedvitals.functions.clocks import (
    DAY,
    HOUR,
    MINUTE,
    utc_to_epoch,
    floor_datetime,
    add_seconds,
    seconds_between,
    utc_lit,
)
from feedvitals.operators.canonical import filter_with_poll_key
from feedvitals.operators.facts import (
    LATEST_TIMESTAMP_COLUMNS,
    MINUTE_KEY,
    to_observations,
    minute_facts,
)


def detect_fact_drift(stored_facts: DataFrame, full_facts: DataFrame) -> DataFrame:
    """Return the minute facts from a full build that are ``missing`` or ``outdated`` in the stored table."""

    def select_timestamps(facts: DataFrame, side: str) -> DataFrame:
        return facts.dropna(subset=MINUTE_KEY).select(
            *MINUTE_KEY, struct(*LATEST_TIMESTAMP_COLUMNS).alias(side)
        )

    joined = select_timestamps(full_facts, "full").join(
        select_timestamps(stored_facts, "stored"), list(MINUTE_KEY), "left"
    )
    return joined.where(~col("full").eqNullSafe(col("stored"))).select(
        *MINUTE_KEY,
        when(isnull("stored"), "missing").otherwise("outdated").alias("drift"),
        *[
            col(side)[column].alias(column.replace("latest", side))
            for side in ("stored", "full")
            for column in LATEST_TIMESTAMP_COLUMNS
        ],
    )


def lookback_coverage(
    entities: DataFrame, daily_run_time: datetime, lookback_hours: Sequence[int]
) -> DataFrame:
    """Count the minute facts that daily rebuilds would leave permanently missing or outdated, per lookback and feed.

    Rebuilds run every day at ``daily_run_time``, truncated to the minute. Only the first run after
    both a record's load and fetch times is checked, since later runs' lookback windows start even later.
    """
    origin = utc_lit(floor_datetime(daily_run_time, MINUTE))
    seconds_until_available = greatest(
        unix_seconds("load_ts"), utc_to_epoch("latest_fetch_ts_utc")
    ) - utc_to_epoch(origin)
    first_run = add_seconds(origin, (floor(seconds_until_available / DAY) + 1) * DAY)
    observations = to_observations(filter_with_poll_key(entities))
    with_age = observations.withColumn(
        "age_at_run", seconds_between("latest_fetch_ts_utc", first_run)
    )

    def build_scenario(hours: int) -> Column:
        in_lookback = col("age_at_run") <= hours * HOUR
        latest_timestamps = [
            F.max(when(in_lookback, col(column))).alias(column)
            for column in LATEST_TIMESTAMP_COLUMNS
        ]
        return struct(
            lit(hours).alias("lookback_hours"),
            struct(*latest_timestamps).alias("built"),
        )

    facts = minute_facts(
        with_age, array(*map(build_scenario, lookback_hours)).alias("scenarios")
    )
    is_missing = isnull("built.latest_fetch_ts_utc")
    return (
        facts.select(
            "feed_type",
            struct(*LATEST_TIMESTAMP_COLUMNS).alias("full"),
            inline("scenarios"),
        )
        .groupBy("lookback_hours", "feed_type")
        .agg(
            count("*").alias("minutes"),
            count_if(is_missing).alias("missing_minutes"),
            count_if(~is_missing & (col("built") != col("full"))).alias(
                "outdated_minutes"
            ),
        )
    )
