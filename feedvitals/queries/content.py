"""Queries on feed content: entities, their changes and their payload fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedvitals.operators import entities, payloads, profiles
from feedvitals.operators.checks import union_check_results
from feedvitals.plans import entity_tables
from feedvitals.queries.dataset import Dataset, create_warehouse


def entity_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entity change history, with one row per interval in which a payload was unchanged."""
    return entities.entity_versions(Dataset(spark, data_dir).records())


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each poll against the previous one to report added, removed and changed entities and stale content."""
    return entities.snapshot_changes(Dataset(spark, data_dir).records())


def entity_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report entity-level freshness: the age of vehicle and trip timestamps, per feed and hour."""
    return payloads.entity_staleness(Dataset(spark, data_dir).records())


def payload_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's payload fields with their frequency and first-seen time, to detect schema drift."""
    return payloads.compute_field_coverage(Dataset(spark, data_dir).records())


def trip_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each agency's feeds to find trips with positions but no updates, and vice versa."""
    dataset = Dataset(spark, data_dir)
    return payloads.trip_coverage(dataset.records(), dataset.registry())


def approx_distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct entity and payload counts per feed, by day and overall."""
    return profiles.approx_distinct_entities(Dataset(spark, data_dir).records())


def typed_entity_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed tables of vehicle positions, stop updates and alert targets, and return their union."""
    warehouse = create_warehouse(spark)
    entity_tables.build_entity_tables(Dataset(spark, data_dir).records(), warehouse)
    combined = union_check_results(
        {name: getattr(warehouse, name).read() for name in entity_tables.TABLES}
    )
    leading_columns = [
        "table_name",
        "feed_type",
        "fetch_ts_utc",
        "entity_id",
        "item_no",
    ]
    return combined.select(*leading_columns, *combined.drop(*leading_columns).columns)
