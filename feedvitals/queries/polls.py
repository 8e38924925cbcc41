"""Queries for polling cadence and header timestamp behavior across polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedvitals.operators import polls, profiles
from feedvitals.queries.dataset import Dataset


def poll_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize successful polls as one row per feed and fetch, with size, header time and lag."""
    return Dataset(spark, data_dir).polls()


def fetch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect polling gaps above each feed's threshold, flagging whether its collector kept polling other feeds."""
    dataset = Dataset(spark, data_dir)
    return polls.fetch_gaps(dataset.polls(), dataset.limits(), dataset.registry())


def poll_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's polling frequency and regularity, and how many polls return a new header."""
    return polls.poll_cadence(Dataset(spark, data_dir).polls())


def frozen_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods longer than five minutes in which polling continued but the header timestamp did not change."""
    return polls.frozen_headers(Dataset(spark, data_dir).polls())


def header_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect polls whose header timestamp is older than one previously received from the same feed."""
    return polls.header_regressions(Dataset(spark, data_dir).polls())


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail lag percentiles across all records, per feed and overall."""
    return profiles.approx_lag_percentiles(Dataset(spark, data_dir).records())
