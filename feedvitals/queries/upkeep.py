"""Queries that replay consecutive runs of table maintenance jobs, each using only data loaded by its run time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit

from feedvitals.functions.clocks import HOUR, add_seconds, utc_lit
from feedvitals.operators import drift
from feedvitals.operators.checks import union_all
from feedvitals.operators.facts import to_observations, minute_facts
from feedvitals.plans import merges, models, rebuild
from feedvitals.plans.models import ModelRun
from feedvitals.plans.publishing import FACTS_VIEW, HEALTH_VIEW, METRICS_SQL
from feedvitals.plans.staging import staged_clocks
from feedvitals.queries.dataset import (
    DAILY_REBUILD_TIMES,
    ENTITY_MERGE_CUTOFFS,
    FACT_MERGE_CUTOFFS,
    MODEL_RUNS,
    Dataset,
    create_warehouse,
)
from feedvitals.sources.warehouse import Warehouse


def rebuild_minute_facts(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = DAILY_REBUILD_TIMES,
) -> DataFrame:
    """Return minute facts after daily runs that each recompute a 48-hour lookback window."""
    raw = Dataset(spark, data_dir).table("raw_entities")
    warehouse = create_warehouse(spark)
    for run_time in run_times:
        rebuild.rebuild_minute_facts(raw, warehouse, run_time)
    return warehouse.rebuilt_facts.read()


def rebuild_health(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = DAILY_REBUILD_TIMES,
) -> DataFrame:
    """Return dense health after daily runs that each rebuild the last 48 hours of minute facts, then health."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse(spark)
    raw = dataset.table("raw_entities")
    thresholds = dataset.expected_limits()
    for run_time in run_times:
        rebuild.run_daily_rebuild(raw, thresholds, warehouse, run_time)
    return warehouse.dense_health.read()


def publish_health_tables(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = DAILY_REBUILD_TIMES,
    hours: Sequence[int] = (24, 72),
    database: str = "feedvitals_reports",
) -> DataFrame:
    """Query the published views after each daily rebuild for per-feed metrics over each lookback in ``hours``."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse(spark)
    results = []
    raw = dataset.table("raw_entities")
    thresholds = dataset.expected_limits()
    for run_time in run_times:
        rebuild.run_daily_rebuild(
            raw, thresholds, warehouse, run_time, database=database
        )
        results.append(_query_published_metrics(spark, database, run_time, hours))
    return union_all(results)


def incremental_minute_facts(
    spark: SparkSession, data_dir: str, runs: Sequence[ModelRun] = MODEL_RUNS
) -> DataFrame:
    """Return minute facts after incremental runs that each add only minutes past the stored high-water mark."""
    return _build_incremental_facts(
        Dataset(spark, data_dir).table("raw_entities"), runs
    ).minute_facts.read()


def incremental_health(
    spark: SparkSession, data_dir: str, runs: Sequence[ModelRun] = MODEL_RUNS
) -> DataFrame:
    """Return sparse health after incremental runs that each merge newer minute facts, then newer buckets."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse(spark)
    raw = dataset.table("raw_entities")
    thresholds = dataset.limits()
    for run in runs:
        models.update_models(raw, thresholds, warehouse, run)
    return warehouse.sparse_health.read()


def incremental_drift(
    spark: SparkSession, data_dir: str, runs: Sequence[ModelRun] = MODEL_RUNS
) -> DataFrame:
    """Return minute facts that are missing or stale after the incremental runs, compared with a full build."""
    warehouse = _build_incremental_facts(
        Dataset(spark, data_dir).table("raw_entities"), runs
    )
    full_build_df = minute_facts(
        to_observations(staged_clocks(warehouse, runs[-1].time))
    )
    return drift.detect_fact_drift(warehouse.minute_facts.read(), full_build_df)


def lookback_coverage(
    spark: SparkSession,
    data_dir: str,
    daily_run: datetime = DAILY_REBUILD_TIMES[0],
    hours: Sequence[int] = (24, 48, 72),
) -> DataFrame:
    """Count the minute facts that daily rebuilds would leave missing or stale for each lookback in ``hours``."""
    return drift.lookback_coverage(Dataset(spark, data_dir).records(), daily_run, hours)


def merge_late_minute_facts(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = FACT_MERGE_CUTOFFS
) -> DataFrame:
    """Return minute facts after merging records in batches by load time, so no late-arriving record is lost."""
    records = Dataset(spark, data_dir).records()
    warehouse = create_warehouse(spark)
    for run_number, cutoff in enumerate([*cuts, None], start=1):
        merges.merge_minute_facts(records, warehouse, run_number, cutoff)
    return warehouse.merged_facts.read()


def latest_entity_state(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = ENTITY_MERGE_CUTOFFS
) -> DataFrame:
    """Return the latest record for each vehicle, trip and alert after merging records in batches by load time."""
    records = Dataset(spark, data_dir).records()
    warehouse = create_warehouse(spark)
    for cutoff in [*cuts, None]:
        merges.merge_entity_state(records, warehouse, cutoff)
    return warehouse.entity_state.read()


def _build_incremental_facts(raw: DataFrame, runs: Sequence[ModelRun]) -> Warehouse:
    warehouse = create_warehouse(raw.sparkSession)
    for run in runs:
        models.update_minute_facts(raw, warehouse, run)
    return warehouse


def _query_published_metrics(
    spark: SparkSession, database: str, run_time: datetime, hours: Sequence[int]
) -> DataFrame:
    """Query the published views for each lookback before a run. Views are resolved now, not when rows are read."""
    group_cols = ["last_hours", "feed_type"]

    def read_lookback_windows(view: str, time_col: str) -> DataFrame:
        df = spark.table(f"{database}.{view}").withColumn(
            "last_hours", explode(lit(list(hours)))
        )
        start = add_seconds(utc_lit(run_time), -col("last_hours") * HOUR)
        return df.where((col(time_col) >= start) & (col(time_col) < utc_lit(run_time)))

    metrics = read_lookback_windows(HEALTH_VIEW, "bucket_start_utc").groupBy(group_cols)
    metrics = metrics.agg(
        F.min("bucket_start_utc").alias("first_bucket_utc"),
        expr(f"struct({METRICS_SQL}) AS six"),
    )
    minute_counts = (
        read_lookback_windows(FACTS_VIEW, "minute_utc").groupBy(group_cols).count()
    )
    return metrics.join(minute_counts, group_cols, "left").select(
        utc_lit(run_time).alias("run_ts_utc"),
        *group_cols,
        "first_bucket_utc",
        coalesce("count", lit(0)).alias("minute_count"),
        "six.*",
    )
