"""Streaming jobs that detect stale feeds: the status board, dense health and stale-feed alerts.

Feeds are evaluated as of the time returned by ``clock`` on every trigger, even if no records arrived.
Late and out-of-order records are always included. A watermark could never expire this state, so it
is persisted in tables. Each batch reads only the date partitions it affects, and a late record only
causes rows of its own feed to be rewritten.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least
from pyspark.sql.streaming import StreamingQuery

from feedvitals.functions.clocks import (
    MINUTE,
    to_naive_utc,
    floor_datetime,
    add_seconds,
    utc_lit,
    utc_now,
)
from feedvitals.functions.spans import BUCKET_MINUTES, TimeRange
from feedvitals.operators.canonical import filter_with_poll_key
from feedvitals.operators.facts import (
    LATEST_TIMESTAMP_COLUMNS,
    to_observations,
    bucket_state,
)
from feedvitals.operators.freshness import (
    merge_latest_timestamps,
    current_health,
    feed_clocks,
)
from feedvitals.operators.health import dense_health
from feedvitals.operators.polls import POLL_KEY
from feedvitals.operators.silences import split_silences, stale_alerts
from feedvitals.plans.upkeep import merge, write_changed_rows
from feedvitals.session import persisted
from feedvitals.sources.stored_table import StoredTable
from feedvitals.sources.warehouse import Warehouse
from feedvitals.streaming.runner import start, with_heartbeat

Clock = Callable[[], datetime]

_FIRST_BUCKET = "first_bucket"
_JUDGED_AT = "judged_at"
_BUCKET_DURATION = timedelta(minutes=BUCKET_MINUTES)


def start_status_board(
    records: DataFrame,
    limits: DataFrame,
    warehouse: Warehouse,
    clock: Clock = utc_now,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain one status row per feed. Each batch updates the latest timestamps, then re-evaluates all feeds."""

    def process_batch(batch: DataFrame) -> None:
        table = warehouse.feed_clocks
        timestamps = feed_clocks(batch)
        table.overwrite(
            merge_latest_timestamps(timestamps.unionByName(table.read()))
            if table.exists()
            else timestamps
        )
        warehouse.status_board.overwrite(current_health(table.read(), limits, clock()))

    return start(
        with_heartbeat(records),
        warehouse.checkpoint("status_board"),
        process_batch,
        every,
    )


def start_dense_health(
    records: DataFrame,
    limits: DataFrame,
    warehouse: Warehouse,
    since: datetime,
    clock: Clock = utc_now,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain dense health for the feeds in ``limits``, up to the last complete bucket.

    A new table starts at ``since``; an existing table keeps its original start time.
    """

    def process_batch(batch: DataFrame) -> None:
        advance_dense_health(batch, limits, warehouse, since, clock())

    return start(
        with_heartbeat(records),
        warehouse.checkpoint("dense_health"),
        process_batch,
        every,
    )


def start_stale_alerts(
    records: DataFrame,
    limits: DataFrame,
    warehouse: Warehouse,
    clock: Clock = utc_now,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Open an alert when a feed exceeds its ingestion staleness limit, and close it when polls resume."""

    def process_batch(batch: DataFrame) -> None:
        advance_alerts(batch, limits, warehouse, clock())

    return start(
        with_heartbeat(records),
        warehouse.checkpoint("stale_alerts"),
        process_batch,
        every,
    )


def advance_dense_health(
    records: DataFrame,
    limits: DataFrame,
    warehouse: Warehouse,
    since: datetime,
    now: datetime,
) -> None:
    """Merge records into the bucket state and update dense health up to ``now``.

    Each feed in the batch is recomputed from its earliest changed bucket; other feeds only get new
    buckets. The preceding stored bucket summarizes all older history, so that history is never reread.
    """
    state_table = warehouse.bucket_state
    health_table = warehouse.live_dense_health
    first_bucket = health_table.time_mark(_FIRST_BUCKET) or floor_datetime(
        since, BUCKET_MINUTES * MINUTE
    )
    evaluated_until = health_table.time_mark(_JUDGED_AT) or first_bucket
    end = max(evaluated_until, floor_datetime(now, BUCKET_MINUTES * MINUTE))

    with persisted(
        bucket_state(to_observations(filter_with_poll_key(records)))
    ) as updates:
        merge(state_table, updates, bucket_state)
        begin = max(
            first_bucket,
            min(
                [
                    evaluated_until,
                    *map(datetime.fromisoformat, state_table.days_of(updates)),
                ]
            ),
        )
        if begin < end:
            changes = updates.groupBy("feed_type").agg(
                F.min("bucket_start_utc").alias("changed")
            )
            resume = greatest(
                least("changed", utc_lit(evaluated_until)), utc_lit(first_bucket)
            ).alias("resume")
            feeds = (
                limits.select("feed_type")
                .distinct()
                .join(changes, "feed_type", "left")
                .select("feed_type", resume)
            )
            health = dense_health(
                _read_resume_evidence(feeds, warehouse, first_bucket, begin),
                limits,
                TimeRange(begin, end),
            )
            upserts = health.join(feeds, "feed_type").where(
                col("bucket_start_utc") >= col("resume")
            )
            health_table.patch(
                upserts.select(health.columns),
                {_FIRST_BUCKET: first_bucket, _JUDGED_AT: end},
            )


def advance_alerts(
    records: DataFrame, limits: DataFrame, warehouse: Warehouse, now: datetime
) -> None:
    """Apply records and update the alerts as of ``now``. A late poll shortens, splits or retracts its alert."""
    silences = warehouse.silences
    alerts = warehouse.alerts
    last_evaluated_at = alerts.time_mark(_JUDGED_AT)
    now = max(to_naive_utc(now), last_evaluated_at or datetime.min)
    monitored_feeds = limits.select(
        "feed_type", col("max_ingestion_staleness_s").alias("limit_s")
    ).dropna()

    with persisted(
        filter_with_poll_key(records)
        .select(*POLL_KEY)
        .distinct()
        .join(monitored_feeds, "feed_type")
    ) as polls:
        poll_days = silences.days_of(
            polls.withColumnRenamed("fetch_ts_utc", silences.day_column)
        )

        def read_polled_feeds(
            table: StoredTable, exclude_days: Collection[str] = ()
        ) -> DataFrame:
            days = (
                set(table.days(poll_days[0])).difference(exclude_days)
                if poll_days
                else ()
            )
            return table.read(days).join(polls, "feed_type", "left_semi")

        def read_affected_rows(table: StoredTable) -> DataFrame:
            """Read the rows that the polls can affect, plus those still open at the last evaluation."""
            recent_days = table.days(last_evaluated_at.date().isoformat())
            return table.read(recent_days).unionByName(
                read_polled_feeds(table, recent_days)
            )

        if not silences.exists():
            silences.overwrite(split_silences(None, polls))
        elif poll_days:
            affected_silences = read_polled_feeds(silences)
            write_changed_rows(
                silences, affected_silences, split_silences(affected_silences, polls)
            )

        if last_evaluated_at is None:
            alerts.overwrite(stale_alerts(silences.read(), now), {_JUDGED_AT: now})
        else:
            write_changed_rows(
                alerts,
                read_affected_rows(alerts),
                stale_alerts(read_affected_rows(silences), now),
                {_JUDGED_AT: now},
            )


def _read_resume_evidence(
    feeds: DataFrame, warehouse: Warehouse, first_bucket: datetime, begin: datetime
) -> DataFrame:
    """Read each feed's bucket states from its ``resume`` time onward, plus the preceding dense health bucket.

    No ``resume`` time may be earlier than ``begin``. A feed that resumes at ``first_bucket`` has no
    preceding bucket, so all of its older states are read instead.
    """
    state_table = warehouse.bucket_state
    health_table = warehouse.live_dense_health
    is_needed = (col("bucket_start_utc") >= col("resume")) | (
        col("resume") == utc_lit(first_bucket)
    )
    observations = state_table.read(
        state_table.days(begin.date().isoformat() if begin > first_bucket else "")
    )
    observations = (
        observations.join(feeds, "feed_type")
        .where(is_needed)
        .select("feed_type", *LATEST_TIMESTAMP_COLUMNS)
    )
    if not health_table.exists():
        return observations
    previous_keys = feeds.withColumn(
        "bucket_start_utc", add_seconds("resume", -BUCKET_MINUTES * MINUTE)
    )
    previous_buckets = health_table.read(
        health_table.days((begin - _BUCKET_DURATION).date().isoformat())
    ).join(previous_keys, list(health_table.key), "left_semi")
    return observations.unionByName(previous_buckets.select(observations.columns))
