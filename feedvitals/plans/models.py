"""The model build: limits, staging, minute facts and sparse health, followed by the data checks.

An incremental run builds only what is newer than each table's newest row. That is cheap, but rows
that arrive late for an earlier minute are never counted; :mod:`feedvitals.plans.merges` and
:mod:`feedvitals.plans.rebuild` do not have that weakness.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct, to_json, xxhash64

from feedvitals.functions.clocks import (
    EPOCH,
    MINUTE,
    to_naive_utc,
    add_seconds,
    utc_lit,
)
from feedvitals.functions.grading import ISSUES, MEASUREMENT_COLUMNS, STATUSES
from feedvitals.operators.buckets import BUCKET_COLUMNS
from feedvitals.operators.canonical import parse_canonical_entities, stage_entities
from feedvitals.operators.checks import (
    RECENCY_WINDOW,
    AcceptedValues,
    Expectations,
    union_check_results,
    count_check_failures,
)
from feedvitals.operators.facts import (
    LATEST_TIMESTAMP_COLUMNS,
    MINUTE_KEY,
    to_observations,
    minute_facts,
    with_run_metadata,
)
from feedvitals.operators.health import sparse_health
from feedvitals.plans.staging import (
    LINES,
    RawSource,
    get_all_clocks,
    stage_loads,
    staged_clocks,
)
from feedvitals.plans.upkeep import upsert
from feedvitals.session import persisted
from feedvitals.sources.limits import read_limits_csv
from feedvitals.sources.stored_table import UNDATED_PARTITION, StoredTable
from feedvitals.sources.warehouse import Warehouse

STAGED_MODEL = "stg_entities_canonical"
FACTS_MODEL = "feed_minute_facts"
HEALTH_MODEL = "feed_health_5m"

_LAST_RUN, _CHECKSUM = "run_id", "checksum"


class ModelRun(NamedTuple):
    """The time and ID of a run. Both are added as audit columns to the rows it writes."""

    time: datetime
    id: str


def seed_limits(csv_path: str, warehouse: Warehouse) -> None:
    """Overwrite the stored limits from a CSV file. An invalid file leaves them unchanged."""
    store_limits(read_limits_csv(warehouse.spark, csv_path), warehouse)


def store_limits(limits: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the stored limits if their checksum has changed."""
    checksum = str(
        limits.agg(F.sum(xxhash64(to_json(struct("*"))).cast("decimal(38)"))).first()[0]
    )
    if warehouse.limits.mark(_CHECKSUM) != checksum:
        warehouse.limits.overwrite(limits, {_CHECKSUM: checksum})


def build_minute_facts(
    entities: DataFrame, warehouse: Warehouse, run: ModelRun
) -> None:
    """Run a full refresh of the minute facts table."""
    warehouse.minute_facts.overwrite(
        with_run_metadata(minute_facts(to_observations(entities)), *run),
        {_LAST_RUN: run.id},
    )


def build_sparse_health(
    observations: DataFrame, limits: DataFrame, warehouse: Warehouse, run: ModelRun
) -> None:
    """Replace sparse health by a full build."""
    warehouse.sparse_health.overwrite(
        with_run_metadata(sparse_health(observations, limits), *run),
        {_LAST_RUN: run.id},
    )


def update_minute_facts(raw: RawSource, warehouse: Warehouse, run: ModelRun) -> None:
    """Stage new loads, then upsert the minutes after the high-water mark using all rows loaded before the run."""
    table = warehouse.minute_facts
    if table.mark(_LAST_RUN) == run.id:
        return
    stage_loads(raw, warehouse, run.time)
    if table.exists():
        high_water_mark = get_high_water_mark(table)
        new_rows = staged_clocks(
            warehouse,
            run.time,
            warehouse.staged_clocks.days(first=high_water_mark.date().isoformat()),
        )
        new_rows = new_rows.where(
            col("fetch_ts_utc") >= add_seconds(utc_lit(high_water_mark), MINUTE)
        )
    else:
        new_rows = staged_clocks(warehouse, run.time)
    upsert(
        table,
        with_run_metadata(minute_facts(to_observations(new_rows)), *run),
        {_LAST_RUN: run.id},
    )


def update_sparse_health(
    limits: DataFrame, warehouse: Warehouse, run: ModelRun
) -> None:
    """Upsert health buckets computed from the minute facts after the start of the latest stored bucket.

    That bucket is therefore recomputed without its first minute. A retried run must not do this
    to its own latest bucket, so a run that has already been committed is skipped.
    """
    table = warehouse.sparse_health
    facts = warehouse.minute_facts
    if not table.exists():
        build_sparse_health(facts.read(), limits, warehouse, run)
    elif table.mark(_LAST_RUN) != run.id:
        high_water_mark = get_high_water_mark(table)
        new_facts = facts.read(
            facts.days(first=high_water_mark.date().isoformat())
        ).where(col("minute_utc") > utc_lit(high_water_mark))
        upsert(
            table,
            with_run_metadata(sparse_health(new_facts, limits), *run),
            {_LAST_RUN: run.id},
        )


def get_high_water_mark(table: StoredTable) -> datetime:
    """Return the maximum ``day_column`` timestamp in the table's latest partition, or the epoch if there is none."""
    latest_partition = [day for day in table.days() if day != UNDATED_PARTITION][-1:]
    latest_row = (
        table.read(latest_partition)
        .select(table.day_column)
        .orderBy(desc(table.day_column))
        .first()
    )
    return latest_row[0] if latest_row else EPOCH


def update_models(
    raw: RawSource, limits: DataFrame, warehouse: Warehouse, run: ModelRun
) -> None:
    """Store the limits, stage the raw lines, and update minute facts and then sparse health."""
    store_limits(limits, warehouse)
    update_minute_facts(raw, warehouse, run)
    update_sparse_health(warehouse.limits.read(), warehouse, run)


def run_incremental(
    raw: RawSource,
    limits: DataFrame,
    feeds: AcceptedValues,
    warehouse: Warehouse,
    run: ModelRun,
) -> bool:
    """Update the models incrementally, store the check report, and return whether all checks passed."""
    update_models(raw, limits, warehouse, run)
    return check_models(raw, feeds, warehouse, run.time)


def run_full_build(
    raw: DataFrame,
    limits: DataFrame,
    feeds: AcceptedValues,
    warehouse: Warehouse,
    run: ModelRun,
) -> bool:
    """Build every model from all raw lines, store the check report, and return whether all checks passed."""
    store_limits(limits, warehouse)
    polls = stage_entities(parse_canonical_entities(raw)).groupBy(
        "feed_type", "fetch_ts_utc", "source_header_ts_utc"
    )
    # The facts and checks need only these three columns; persist them so the JSON is parsed once.
    with persisted(polls.agg(count("*").alias(LINES))) as staged:
        build_minute_facts(staged, warehouse, run)
        build_sparse_health(
            warehouse.minute_facts.read(), warehouse.limits.read(), warehouse, run
        )
        return _run_checks(staged, feeds, warehouse, run.time)


def check_models(
    raw: RawSource, feeds: AcceptedValues, warehouse: Warehouse, now: datetime
) -> bool:
    """Check the lines loaded before ``now`` and the stored models, and return whether all checks passed.

    No models are built, so a stale table fails the ``recent`` check even while new lines are arriving.
    """
    return _run_checks(get_all_clocks(raw, warehouse, now), feeds, warehouse, now)


def read_check_report(warehouse: Warehouse, checked_at: datetime) -> DataFrame:
    """Read the stored result of each check run at ``checked_at``."""
    reports = warehouse.check_reports.read(
        [to_naive_utc(checked_at).date().isoformat()]
    )
    return reports.where(col("checked_ts_utc") == utc_lit(checked_at))


def model_expectations(feeds: AcceptedValues, now: datetime) -> dict[str, Expectations]:
    """Return each model's expectations. ``missing_thresholds`` is not an accepted issue because it needs a fix."""
    accepted_feeds = {"feed_type": feeds}
    return {
        STAGED_MODEL: Expectations(
            not_null=["feed_type", "fetch_ts_utc"], accepted_values=accepted_feeds
        ),
        FACTS_MODEL: Expectations(
            not_null=[*MINUTE_KEY, *LATEST_TIMESTAMP_COLUMNS, "seconds_ingestion_lag"],
            accepted_values=accepted_feeds,
        ),
        HEALTH_MODEL: Expectations(
            not_null=[
                *BUCKET_COLUMNS,
                "feed_type",
                *MEASUREMENT_COLUMNS,
                "health_status",
            ],
            accepted_values={
                **accepted_feeds,
                "health_status": STATUSES,
                "primary_issue": ISSUES,
            },
            recent={"bucket_end_utc": now - RECENCY_WINDOW},
        ),
    }


def _run_checks(
    staged: DataFrame, feeds: AcceptedValues, warehouse: Warehouse, now: datetime
) -> bool:
    expectations = model_expectations(feeds, now)
    results = {
        STAGED_MODEL: count_check_failures(
            staged, expectations[STAGED_MODEL], weight=LINES
        ),
        FACTS_MODEL: count_check_failures(
            warehouse.minute_facts.read(), expectations[FACTS_MODEL]
        ),
        HEALTH_MODEL: count_check_failures(
            warehouse.sparse_health.read(), expectations[HEALTH_MODEL]
        ),
    }
    upsert(
        warehouse.check_reports,
        union_check_results(results).select(utc_lit(now).alias("checked_ts_utc"), "*"),
    )
    return read_check_report(warehouse, now).where(~col("passed")).isEmpty()
