"""Recompute a time range from scratch to pick up late-arriving rows and recover from missed runs.

A run parses only new loads and reads only the date partitions in its range. Older history is read
from a summary table with one row per feed and day.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from feedvitals.functions.clocks import MINUTE, floor_datetime
from feedvitals.functions.spans import LOOKBACK_HOURS, TimeRange
from feedvitals.operators.facts import (
    LATEST_TIMESTAMP_COLUMNS,
    to_observations,
    latest_timestamp_aggregates,
    minute_facts,
    stamp_task,
)
from feedvitals.operators.health import dense_health
from feedvitals.plans.publishing import publish_tables
from feedvitals.plans.staging import RawSource, stage_loads, staged_clocks
from feedvitals.plans.upkeep import overwrite_span
from feedvitals.sources.stored_table import StoredTable
from feedvitals.sources.warehouse import Warehouse

_FACTS_VERSION = "facts_version"
_SUMMED_BEFORE = "summed_before"


def rebuild_minute_facts(
    raw: RawSource,
    warehouse: Warehouse,
    run_time: datetime,
    hours: int = LOOKBACK_HOURS,
) -> None:
    """Overwrite the last ``hours`` of minute facts, using the lines loaded before ``run_time``."""
    time_range = TimeRange.lookback(run_time, hours)
    stage_loads(raw, warehouse, run_time)
    facts = _compute_minute_facts_in_span(
        staged_clocks(warehouse, run_time, time_range.days()), time_range
    )
    overwrite_span(warehouse.rebuilt_facts, stamp_task(facts, run_time), time_range)


def rebuild_dense_health(
    limits: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    hours: int = LOOKBACK_HOURS,
) -> None:
    """Overwrite the last ``hours`` of dense health for the feeds in ``limits``, using the stored minute facts.

    Buckets are anchored to the run's minute, so they may not align with five-minute clock boundaries.
    """
    time_range = TimeRange.lookback(run_time, hours)
    health = dense_health(
        _read_evidence_through_span(time_range, warehouse), limits, time_range
    )
    overwrite_span(warehouse.dense_health, stamp_task(health, run_time), time_range)


def run_daily_rebuild(
    raw: RawSource,
    limits: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    hours: int = LOOKBACK_HOURS,
    database: str | None = None,
) -> None:
    """Rebuild minute facts and dense health for the same time range, then publish both to ``database``, if given."""
    rebuild_minute_facts(raw, warehouse, run_time, hours)
    rebuild_dense_health(limits, warehouse, run_time, hours)
    if database:
        publish_tables(warehouse, database)


def backfill_minute_facts(
    entities: DataFrame,
    registry: DataFrame,
    table: StoredTable,
    time_range: TimeRange,
    add_audit_columns: Callable[[DataFrame], DataFrame],
) -> None:
    """Overwrite ``time_range`` in any minute facts table with the facts of the registered feeds.

    ``add_audit_columns`` adds the table-specific audit columns. Rows of unregistered feeds in the range
    are deleted, and partitions left empty are dropped.
    """
    facts = _compute_minute_facts_in_span(entities, time_range)
    overwrite_span(
        table,
        add_audit_columns(
            facts.join(registry, "feed_type", "left_semi").select(facts.columns)
        ),
        time_range,
    )


def _compute_minute_facts_in_span(
    entities: DataFrame, time_range: TimeRange
) -> DataFrame:
    if any(
        bound != floor_datetime(bound, MINUTE)
        for bound in (time_range.start, time_range.end)
    ):
        raise ValueError(
            f"Minute facts can only be replaced for whole minutes, got {time_range.start} to {time_range.end}."
        )
    return minute_facts(
        to_observations(entities.where(time_range.contains("fetch_ts_utc")))
    )


def _read_evidence_through_span(
    time_range: TimeRange, warehouse: Warehouse
) -> DataFrame:
    """Return the minute facts for the days in the range, plus each feed's latest timestamps for every earlier day.

    A day's summary is computed and stored once it falls out of the range, and refreshed only after a backfill.
    """
    facts = warehouse.rebuilt_facts
    summaries = warehouse.daily_clocks
    first_day = time_range.days()[0]
    earlier_days = {day for day in facts.days() if day < first_day}
    changed_days = facts.days(since=summaries.mark(_FACTS_VERSION, 0))
    if stale_days := earlier_days & {
        *changed_days,
        *facts.days(first=summaries.mark(_SUMMED_BEFORE, "")),
    }:
        daily_latest = (
            facts.read(stale_days)
            .groupBy(facts.day().alias("day"), "feed_type")
            .agg(*latest_timestamp_aggregates())
            .drop("day")
        )
        summaries.replace_days(
            daily_latest,
            stale_days,
            {_FACTS_VERSION: facts.version(), _SUMMED_BEFORE: first_day},
        )
    recent_facts = facts.read(time_range.days()).select(
        "feed_type", *LATEST_TIMESTAMP_COLUMNS
    )
    return (
        recent_facts.unionByName(summaries.read(earlier_days))
        if earlier_days
        else recent_facts
    )
