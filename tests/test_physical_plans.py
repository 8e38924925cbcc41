"""Tests for the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from feedvitals.functions.spans import TimeRange
from feedvitals.operators.canonical import filter_loaded_before
from feedvitals.plans import loading
from feedvitals.queries.catalog import all_queries
from feedvitals.queries.dataset import AS_OF, Dataset
from feedvitals.sources.warehouse import Warehouse

QUERIES = all_queries()
# Maximum number of shuffles per query, assuming the config tables are small enough to broadcast.
EXPECTED_SHUFFLES = {
    "normalize_clocks": 0,
    "check_not_null": 0,
    "current_health": 1,
    "bucket_metrics": 1,
    "entity_staleness": 1,
    "health_5m_dense": 2,
    "health_as_known": 2,
    "health_last_24h": 2,
    "health_by_resolution": 2,
    "feed_reliability": 2,
    "rolling_fail_rate": 2,
    "frozen_headers": 2,
    "suggested_thresholds": 2,
    "entity_versions": 2,
    "load_delay": 2,
}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def session(spark):
    verbose_session = spark.newSession()
    verbose_session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return verbose_session


@pytest.mark.parametrize(("name", "shuffles"), EXPECTED_SHUFFLES.items())
def test_query_scans_source_once_with_bounded_shuffles_and_no_python_udfs(
    session, sample_dir, name, shuffles
):
    plan = get_physical_plan(QUERIES[name](session, sample_dir))
    assert len(re.findall(r"FileScan.*(?:audit_records|raw_entities)", plan)) == 1
    assert plan.count("Exchange hashpartitioning") <= shuffles
    assert not re.search("SinglePartition|NestedLoop|Cartesian|Python", plan)


@pytest.mark.parametrize(
    "name",
    [
        "health_5m_dense",
        "answer_metric_requests",
        "fetch_gaps",
        "trip_coverage",
        "check_recent",
    ],
)
def test_no_broadcast_or_cartesian_join_when_auto_broadcast_is_disabled(
    spark, sample_dir, name
):
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    assert not re.search(
        "Broadcast|Cartesian",
        get_physical_plan(QUERIES[name](no_broadcast_session, sample_dir)),
    )


@pytest.mark.parametrize(
    "name", ["health_5m_dense", "poll_cadence", "suggested_thresholds"]
)
def test_health_queries_prune_columns_and_parse_timestamps_once(
    session, sample_dir, name
):
    plan = get_physical_plan(QUERIES[name](session, sample_dir))
    assert (
        "ReadSchema: struct<fetch_ts:string,feed_type:string,source_header_ts:bigint>"
        in plan
    )
    assert plan.count("try_cast(substring(fetch_ts") == 1


def test_load_time_filter_is_pushed_down_and_json_is_parsed_once(session, sample_dir):
    entities_df = filter_loaded_before(Dataset(session, sample_dir).canonical(), AS_OF)
    plan = get_physical_plan(
        entities_df.dropna(subset=["fetch_ts_utc", "source_header_ts_utc"])
    )
    assert "LessThan(load_ts" in plan
    assert plan.count("from_json(ArrayType") == 1


def test_fetch_time_filter_is_pushed_down_to_clean_table(session, sample_dir, tmp_path):
    warehouse = Warehouse(session, str(tmp_path))
    loading.validate_and_quarantine(
        Dataset(session, sample_dir).table("raw_entities"), warehouse
    )
    plan = get_physical_plan(
        loading.read_clean_entities(warehouse).where(
            TimeRange.lookback(AS_OF).contains("fetch_ts_utc")
        )
    )
    assert "GreaterThanOrEqual(fetch_ts_utc" in plan and "from_json" not in plan


def test_worst_feeds_applies_window_group_limit_before_shuffle(session, sample_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(QUERIES["worst_feeds"](session, sample_dir)),
    )


def test_feed_filter_is_pushed_down_to_compacted_archive(spark, sample_dir, warehouse):
    loading.compact_files(Dataset(spark, sample_dir).landed_files(), warehouse)
    assert "EqualTo(feed_type,trips)" in get_physical_plan(
        loading.read_compacted_lines(warehouse, "trips")
    )
