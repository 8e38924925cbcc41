"""Tests for current, sparse and dense health on a hand-computed example, plus the cases where they differ."""

from __future__ import annotations

from datetime import timedelta

import pytest

from feedvitals.functions.clocks import utc_now
from feedvitals.functions.grading import MEASUREMENT_COLUMNS
from feedvitals.functions.spans import TimeRange
from feedvitals.operators import metrics
from feedvitals.operators.facts import to_observations, bucket_state, minute_facts
from feedvitals.operators.freshness import current_health, feed_clocks
from feedvitals.operators.health import dense_health, sparse_health
from feedvitals.plans.views import publish_views
from feedvitals.sources.limits import default_limits
from tests.tables import at, make_df, raw_row, make_record, records, collect_sorted_rows

NOW = at("02:15")
SPAN = TimeRange.lookback(NOW)
GRADE_COLUMNS = ("health_status", "primary_issue")

EXAMPLE_RECORDS = [
    make_record("vehicles", at("02:04:01"), at("02:03:51")),
    make_record("vehicles", at("02:04:01"), at("02:03:51"), entity="e2"),
    make_record(
        "vehicles", at("02:04:30"), at("02:03:45")
    ),  # Out-of-order header timestamp.
    make_record(
        "vehicles", at("02:07:00"), at("02:06:30")
    ),  # Ingestion staleness and lag exactly at their thresholds.
    make_record(
        "trips", at("02:01:59"), at("02:01:40")
    ),  # Ingestion staleness 1s over its threshold.
    make_record(
        "trips", at("02:09:00"), at("02:04:59")
    ),  # Source staleness 1s over its threshold; takes precedence over lag.
    make_record(
        "trips", at("02:14:00")
    ),  # No header timestamp, so this only affects current health.
    make_record(
        "alerts", at("02:05:00"), at("02:05:05")
    ),  # On a bucket boundary, with negative lag.
    make_record("alerts", at("02:14:40"), at("02:12:40")),
]
EXPECTED_OBSERVED_BUCKETS = [
    ("alerts", at("02:05"), 300, 295, -5, "OK", None),
    ("alerts", at("02:10"), 20, 140, 120, "OK", None),
    ("trips", at("02:00"), 181, 200, 19, "FAIL", "pipeline_stale"),
    ("trips", at("02:05"), 60, 301, 241, "FAIL", "source_stale"),
    ("vehicles", at("02:00"), 30, 69, 39, "WARN", "ingestion_lag_high"),
    ("vehicles", at("02:05"), 180, 210, 30, "OK", None),
]
EXPECTED_FORWARD_FILLED_BUCKETS = [
    ("trips", at("02:10"), 360, 601, 241, "FAIL", "pipeline_stale"),
    ("vehicles", at("02:10"), 480, 510, 30, "FAIL", "pipeline_stale"),
]


def collect_graded_buckets(health_df):
    return collect_sorted_rows(
        health_df, "feed_type", "bucket_start_utc", *MEASUREMENT_COLUMNS, *GRADE_COLUMNS
    )


@pytest.fixture(scope="module")
def example_health(spark):
    return dense_health(
        to_observations(records(spark, EXAMPLE_RECORDS)), default_limits(spark), SPAN
    ).checkpoint()


def test_minute_facts_compute_each_max_independently(spark):
    facts_df = minute_facts(to_observations(records(spark, EXAMPLE_RECORDS)))
    lags = [
        lag
        for _, _, lag in collect_sorted_rows(
            facts_df, "feed_type", "minute_utc", "seconds_ingestion_lag"
        )
    ]
    assert lags == [-5, 120, 19, 241, 39, 30]


def test_sparse_health_grades_only_observed_buckets(spark):
    assert (
        collect_graded_buckets(
            sparse_health(
                to_observations(records(spark, EXAMPLE_RECORDS)), default_limits(spark)
            )
        )
        == EXPECTED_OBSERVED_BUCKETS
    )


def test_dense_health_forward_fills_empty_buckets(example_health):
    assert collect_graded_buckets(example_health) == sorted(
        EXPECTED_OBSERVED_BUCKETS + EXPECTED_FORWARD_FILLED_BUCKETS
    )


def test_current_health_uses_headerless_rows_for_ingestion_staleness_but_not_lag(spark):
    health_df = current_health(
        feed_clocks(records(spark, EXAMPLE_RECORDS)), default_limits(spark), NOW
    )
    assert collect_sorted_rows(
        health_df, "feed_type", *MEASUREMENT_COLUMNS, *GRADE_COLUMNS
    ) == [
        ("alerts", 20, 140, 120, "OK", "none"),
        ("trips", 60, 601, 241, "FAIL", "source_stale"),
        ("vehicles", 480, 510, 30, "FAIL", "pipeline_stale"),
    ]


@pytest.mark.parametrize("reduce", [minute_facts, bucket_state])
def test_dense_health_is_unchanged_by_pre_aggregation_and_duplicates(
    spark, example_health, reduce
):
    aggregated_df = reduce(to_observations(records(spark, EXAMPLE_RECORDS[::-1] * 2)))
    assert collect_sorted_rows(
        dense_health(aggregated_df, default_limits(spark), SPAN)
    ) == collect_sorted_rows(example_health)


def test_health_variants_handle_invalid_thresholds_differently(spark):
    thresholds_df = make_df(
        spark,
        "feed_thresholds",
        [("trips", 180, 300, 90), ("TRIPS", 9, 9, 9), ("partial", 180, None, 30)],
    )
    records_df = records(
        spark,
        [
            make_record(feed, at("02:14"), at("02:13"))
            for feed in (" Trips ", "partial", "ferries")
        ],
    )
    expected_with_rule_skipped = [("partial", "WARN", "ingestion_lag_high")]

    assert (
        collect_sorted_rows(
            current_health(feed_clocks(records_df), thresholds_df, NOW),
            "feed_type",
            *GRADE_COLUMNS,
        )
        == expected_with_rule_skipped
    )
    assert (
        collect_sorted_rows(
            dense_health(to_observations(records_df), thresholds_df, SPAN),
            "feed_type",
            *GRADE_COLUMNS,
        )
        == expected_with_rule_skipped
    )
    assert collect_sorted_rows(
        sparse_health(to_observations(records_df), thresholds_df),
        "feed_type",
        *GRADE_COLUMNS,
    ) == [
        (" Trips ", "FAIL", "pipeline_stale"),
        (" Trips ", "OK", None),
        ("ferries", "FAIL", "missing_thresholds"),
        ("partial", "FAIL", "ingestion_lag_high"),
    ]


def test_feed_last_seen_before_time_range_fails_every_bucket(spark):
    out_of_range_df = records(
        spark, [make_record("trips", ts, ts) for ts in (at("12:00", 1), NOW)]
    )
    health_df = dense_health(
        to_observations(out_of_range_df), default_limits(spark), SPAN
    )
    assert (
        collect_sorted_rows(health_df, *GRADE_COLUMNS)
        == [("FAIL", "pipeline_stale")] * 576
    )


def test_live_views_evaluate_health_at_query_time(spark):
    audit_records = [
        make_record("trips", utc_now()),
        make_record("alerts", utc_now() - timedelta(hours=1)),
    ]
    view_names = publish_views(
        make_df(spark, "raw_entities", map(raw_row, audit_records)),
        default_limits(spark),
    )
    assert len(view_names) == 7 and all(
        spark.catalog.tableExists(name) for name in view_names
    )
    status_df = spark.sql("SELECT feed_type, health_status FROM v_feed_health_status")
    assert collect_sorted_rows(status_df) == [("alerts", "FAIL"), ("trips", "OK")]


def test_rollup_computes_all_metrics(example_health):
    assert collect_sorted_rows(metrics.rollup(example_health)) == [
        (8, 201.375, 89.375, 241.0, 4, 1)
    ]


def test_rollup_with_no_matching_buckets(example_health):
    no_match_filter = metrics.BucketFilter(feed_type="Trips")
    assert collect_sorted_rows(
        metrics.rollup(example_health, where=no_match_filter)
    ) == [(0, None, None, None, None, None)]


def test_rollup_resolves_metric_and_dimension_synonyms(example_health):
    result_df = metrics.rollup(
        example_health, [" Fail Count ", "p95 lag"], ["feed", "FEED_TYPE"]
    )
    assert result_df.columns == ["feed_type", "fail_buckets", "p95_ingestion_lag_s"]
    assert collect_sorted_rows(result_df)[0] == ("alerts", 0, pytest.approx(113.75))


def test_rollup_error_lists_unknown_and_misplaced_terms(example_health):
    with pytest.raises(ValueError, match=r"\['mood', 'feed'\]"):
        metrics.rollup(example_health, ["buckets", "mood", "feed"])


def test_time_filters_are_half_open_and_daily_window_can_cross_midnight(example_health):
    bucket_filter = metrics.BucketFilter(
        "trips",
        last_hours=1,
        now=at("02:10"),
        exclude=metrics.DailyWindow.parse("23:00-02:05"),
    )
    assert collect_sorted_rows(
        metrics.drill_down(example_health, ["lag"], ["time"], bucket_filter)
    ) == [(at("02:05"), 241)]
    assert bucket_filter.days() == ["2026-03-08"]
