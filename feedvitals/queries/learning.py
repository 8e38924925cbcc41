"""Queries that learn thresholds, baselines, forecasts and clusters from historical feed data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedvitals.operators import baselines, clusters, forecast
from feedvitals.queries.dataset import AS_OF, TEST_FROM, Dataset
from feedvitals.queries.history import bucket_metrics


def suggested_thresholds(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Fit each feed's three thresholds on the training period and report how often the test period breaches them."""
    return baselines.suggest_thresholds(bucket_metrics(spark, data_dir), test_from)


def lag_anomalies(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Detect test-period polls whose lag is an outlier against the feed's baseline, without manual thresholds."""
    return baselines.lag_anomalies(Dataset(spark, data_dir).polls(), test_from)


def failure_forecast(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    test_from: datetime = TEST_FROM,
) -> DataFrame:
    """Return the predicted probability that a non-failing feed fails within 15 minutes, and the actual outcome."""
    dataset = Dataset(spark, data_dir)
    return forecast.forecast_failures(
        dataset.dense_health(now), dataset.limits(), test_from
    )


def feed_clusters(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Group feeds into four clusters by failure profile."""
    return clusters.cluster_feeds(
        clusters.build_failure_profiles(Dataset(spark, data_dir).dense_health(now))
    )
