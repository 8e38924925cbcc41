"""Queries for minute facts and historical feed health."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedvitals.functions.clocks import MINUTE, floor_datetime
from feedvitals.functions.spans import BUCKET_MINUTES, TimeRange
from feedvitals.operators import buckets, facts, health
from feedvitals.plans import models
from feedvitals.queries.dataset import (
    AS_OF,
    DAILY_REBUILD_TIMES,
    FULL_BUILD,
    Dataset,
    create_warehouse,
)
from feedvitals.session import materialize
from feedvitals.sources.limits import DEFAULT_LIMITS, default_limits


def minute_facts(
    spark: SparkSession, data_dir: str, run: models.ModelRun = FULL_BUILD
) -> DataFrame:
    """Build and store each feed's latest fetch time, latest header time and lag for every minute with records."""
    warehouse = create_warehouse(spark)
    models.build_minute_facts(Dataset(spark, data_dir).records(), warehouse, run)
    return warehouse.minute_facts.read()


def bucket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timestamps and metrics for each five-minute bucket with observations, before applying thresholds."""
    return health.bucket_metrics(
        facts.bucket_state(Dataset(spark, data_dir).evidence())
    )


def health_5m_sparse(
    spark: SparkSession, data_dir: str, run: models.ModelRun = FULL_BUILD
) -> DataFrame:
    """Build and store health for each five-minute bucket with observations, flagging feeds without thresholds."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse(spark)
    models.build_sparse_health(dataset.evidence(), dataset.limits(), warehouse, run)
    return warehouse.sparse_health.read()


def health_5m_dense(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Evaluate each expected feed's health at every five-minute bucket end over 48 hours, including outages."""
    return facts.stamp_task(Dataset(spark, data_dir).dense_health(now), now)


def default_feeds_health(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute dense health without configuration, using the built-in feeds and their default thresholds."""
    observations = Dataset(spark, data_dir).evidence()
    default_feeds_df = observations.where(
        observations["feed_type"].isin(*DEFAULT_LIMITS)
    )
    return facts.stamp_task(
        health.dense_health(
            default_feeds_df, default_limits(spark), TimeRange.lookback(now)
        ),
        now,
    )


def feed_bucket_grid(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Build a 48-hour time spine of five-minute buckets for each expected feed, for gap-free charts."""
    return buckets.explode_time_buckets(
        Dataset(spark, data_dir).registry().select("feed_type"), TimeRange.lookback(now)
    )


def asof_state(
    spark: SparkSession, data_dir: str, now: datetime = DAILY_REBUILD_TIMES[-1]
) -> DataFrame:
    """Return each expected feed's latest timestamps as of every bucket end, flagging forward-filled values."""
    dataset = Dataset(spark, data_dir)
    state = facts.compute_asof_state(dataset.evidence(), TimeRange.lookback(now))
    return state.join(dataset.registry(), "feed_type").select(state.columns)


def health_by_resolution(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    widths: Sequence[int] = (1, 5, 15, 60),
) -> DataFrame:
    """Summarize dense health at several bucket widths to show what coarser resolutions miss."""
    dataset = Dataset(spark, data_dir)
    return health.compare_resolutions(
        dataset.evidence(), dataset.expected_limits(), TimeRange.lookback(now), widths
    )


def threshold_what_if(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    limit_percents: Sequence[int] = (50, 100, 200, 400),
) -> DataFrame:
    """Re-evaluate dense health with scaled thresholds to show the impact of tightening or loosening them."""
    dataset = Dataset(spark, data_dir)
    return health.simulate_scaled_thresholds(
        dataset.dense_health(now), dataset.limits(), limit_percents
    )


def sparse_dense_reconciliation(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Where sparse and dense health disagree, above all the outages that sparse health cannot see."""
    dataset = Dataset(spark, data_dir)
    time_range = TimeRange.lookback(floor_datetime(now, BUCKET_MINUTES * MINUTE))
    bucket_df = materialize(facts.bucket_state(dataset.evidence()))
    sparse_df = health.sparse_health(bucket_df, dataset.limits())
    return health.reconcile_health(
        sparse_df,
        health.dense_health(bucket_df, dataset.expected_limits(), time_range),
        time_range,
    )
