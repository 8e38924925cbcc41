"""Incremental merges of newly loaded records, so that late-arriving data is never lost.

Progress is tracked by a load-time watermark, committed atomically with the rows. Each run processes the
records from the watermark up to ``until``. No further records may arrive with a load time before ``until``.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from feedvitals.functions.clocks import EPOCH, to_naive_utc
from feedvitals.operators.canonical import (
    filter_loaded_before,
    filter_loaded_since,
    filter_with_poll_key,
)
from feedvitals.operators.entities import (
    get_latest_entity_states,
    filter_with_entity_key,
    newest_states,
)
from feedvitals.operators.facts import to_observations, minute_facts
from feedvitals.plans.upkeep import merge, get_latest_load_ts
from feedvitals.sources.stored_table import CommitMetadata, StoredTable
from feedvitals.sources.warehouse import Warehouse

_LOADED_BEFORE_KEY = "loaded_before"


def merge_minute_facts(
    records: DataFrame,
    warehouse: Warehouse,
    run_number: int,
    until: datetime | None = None,
) -> None:
    """Merge new records into each minute's latest timestamps, tracking the first and last contributing run."""

    def aggregate_facts(df: DataFrame) -> DataFrame:
        return minute_facts(
            df,
            F.min("first_run").alias("first_run"),
            F.max("last_run").alias("last_run"),
        )

    new_records, commit_metadata = _get_incremental_records(
        warehouse.merged_facts, records, until
    )
    observations = to_observations(filter_with_poll_key(new_records)).withColumns(
        {"first_run": lit(run_number), "last_run": lit(run_number)}
    )
    merge(
        warehouse.merged_facts,
        aggregate_facts(observations),
        aggregate_facts,
        commit_metadata,
    )


def merge_entity_state(
    records: DataFrame, warehouse: Warehouse, until: datetime | None = None
) -> None:
    """Upsert the latest record for each entity. A late-arriving older record never overwrites a newer one."""
    new_records, commit_metadata = _get_incremental_records(
        warehouse.entity_state, records, until
    )
    merge(
        warehouse.entity_state,
        get_latest_entity_states(filter_with_entity_key(new_records)),
        newest_states,
        commit_metadata,
    )


def _get_incremental_records(
    table: StoredTable, records: DataFrame, until: datetime | None
) -> tuple[DataFrame, CommitMetadata]:
    """Return the records from the watermark up to ``until`` (default: all) and metadata with the next watermark."""
    watermark = table.time_mark(_LOADED_BEFORE_KEY)
    new_records = filter_loaded_since(records, watermark)
    if until is None:
        until = (get_latest_load_ts(new_records) or EPOCH) + timedelta.resolution
    return filter_loaded_before(new_records, until), {
        _LOADED_BEFORE_KEY: max(to_naive_utc(until), watermark or datetime.min)
    }
