"""Data quality checks and audits."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedvitals.operators import audits, checks, profiles
from feedvitals.operators.facts import BUCKET_KEY, MINUTE_KEY, minute_facts
from feedvitals.operators.health import sparse_health
from feedvitals.plans import models
from feedvitals.queries.dataset import (
    AS_OF,
    EXTRA_CHECK_TIMES,
    FULL_BUILD,
    MODEL_RUNS,
    Dataset,
    create_warehouse,
)
from feedvitals.session import materialize

logger = logging.getLogger(__name__)

RECORDS = "records"


def model_build_report(
    spark: SparkSession, data_dir: str, run: models.ModelRun = FULL_BUILD
) -> DataFrame:
    """Build all models from the raw lines and return the failure count for each of their twenty checks."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse(spark)
    feeds = dataset.registry().select("feed_type")
    passed = models.run_full_build(
        dataset.table("raw_entities"), dataset.limits(), feeds, warehouse, run
    )
    logger.info("The model build %s its checks.", "passed" if passed else "failed")
    return models.read_check_report(warehouse, run.time).drop(
        "checked_ts_utc", "rows_checked"
    )


def check_stored_models(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[models.ModelRun] = MODEL_RUNS,
    also_at: Sequence[datetime] = EXTRA_CHECK_TIMES,
) -> DataFrame:
    """Run the twenty checks on the stored incremental tables after each run and at each time in ``also_at``."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse(spark)
    raw = dataset.table("raw_entities")
    thresholds = dataset.limits()
    feeds = dataset.registry().select("feed_type")
    schedule = dict.fromkeys(also_at) | {run.time: run for run in runs}
    for check_time in sorted(schedule):
        if schedule[check_time]:
            passed = models.run_incremental(
                raw, thresholds, feeds, warehouse, schedule[check_time]
            )
        else:
            passed = models.check_models(raw, feeds, warehouse, check_time)
        logger.info(
            "At %s the stored models %s their checks.",
            check_time,
            "passed" if passed else "failed",
        )
    return warehouse.check_reports.read()


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw lines with a null feed type or fetch timestamp, along with their source file and row number."""
    violations = checks.find_null_violations(
        Dataset(spark, data_dir).canonical(), ["feed_type", "fetch_ts_utc"]
    )
    return violations.select(
        "column_name", "filename", "file_row_number", "load_ts", "raw"
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed names, statuses and issues outside their accepted values, with row counts per table."""
    dataset = Dataset(spark, data_dir)
    expectations = models.model_expectations(
        dataset.registry().select("feed_type"), AS_OF
    )
    expectations[RECORDS] = expectations[models.STAGED_MODEL]
    return checks.union_check_results(
        {
            name: checks.find_unaccepted_values(df, expectations[name].accepted_values)
            for name, df in _build_layers(dataset).items()
        }
    )


def check_recent(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Whether sparse health is still being produced, for the whole table and for each expected feed."""
    dataset = Dataset(spark, data_dir)
    return checks.check_recency(
        sparse_health(dataset.evidence(), dataset.limits()), dataset.registry(), now
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key that occurs more than once in the records, the minute facts or sparse health."""
    unique_keys = {
        RECORDS: ("fetch_ts_utc", "feed_type", "entity_id"),
        models.FACTS_MODEL: MINUTE_KEY,
        models.HEALTH_MODEL: BUCKET_KEY,
    }
    layers = _build_layers(Dataset(spark, data_dir))
    duplicates = {
        name: checks.find_duplicate_keys(layers[name], key)
        for name, key in unique_keys.items()
    }
    return checks.union_check_results(
        {name: df.toDF("ts_utc", *df.columns[1:]) for name, df in duplicates.items()}
    )


def file_lineage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files that were loaded twice, are missing lines, or contain records belonging to another object key."""
    return audits.audit_file_lineage(Dataset(spark, data_dir).canonical())


def threshold_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed feeds, expected feeds and thresholds to find feeds health would drop, fail or duplicate."""
    dataset = Dataset(spark, data_dir)
    return audits.audit_threshold_coverage(
        dataset.table("audit_records"), dataset.registry(), dataset.limits()
    )


def clock_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's observations lost to invalid timestamps, and identify producer clocks that run ahead."""
    return profiles.profile_timestamp_quality(Dataset(spark, data_dir).records())


def load_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile load delays to assess whether the daily run's lookback window covers late-arriving records."""
    return profiles.load_delay(Dataset(spark, data_dir).records())


def _build_layers(data: Dataset) -> dict[str, DataFrame]:
    facts = materialize(minute_facts(data.evidence()))
    health = sparse_health(facts, data.limits())
    return {
        RECORDS: data.records(),
        models.FACTS_MODEL: facts,
        models.HEALTH_MODEL: health,
    }
