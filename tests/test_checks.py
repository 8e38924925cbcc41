from __future__ import annotations

from feedvitals.operators import checks
from feedvitals.sources.limits import expected_feeds
from tests.tables import at, collect_sorted_rows


def stops(spark):
    rows = [
        ("a", 1, at("10:00")),
        ("a", 1, None),
        ("B", None, at("09:00")),
        (None, None, None),
        (None, None, None),
    ]
    return spark.createDataFrame(rows, "zone string, level int, seen timestamp_ntz")


def test_null_check_reports_row_once_per_null_column(spark):
    violations_df = checks.find_null_violations(stops(spark), ["zone", "level"])
    assert collect_sorted_rows(violations_df, "column_name", "zone") == [
        *[("level", None)] * 2,
        ("level", "B"),
        *[("zone", None)] * 2,
    ]


def test_accepted_values_check_supports_list_or_dataframe_and_ignores_nulls(spark):
    zones_df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "name string")
    violations_df = checks.find_unaccepted_values(
        stops(spark), {"zone": zones_df, "level": [2, 3]}
    )
    assert collect_sorted_rows(violations_df) == [("level", "1", 2), ("zone", "B", 1)]


def test_duplicate_check_ignores_keys_containing_nulls(spark):
    assert collect_sorted_rows(
        checks.find_duplicate_keys(stops(spark), ["zone", "level"])
    ) == [("a", 1, 2)]


def test_report_includes_passing_and_failing_checks(spark):
    expectations = checks.Expectations(
        ["zone"], {"zone": ["a"], "level": [1]}, {"seen": at("10:00")}
    )
    report_df = checks.count_check_failures(stops(spark), expectations)
    assert set(collect_sorted_rows(report_df, "rows_checked")) == {(5,)}
    assert collect_sorted_rows(report_df.drop("rows_checked")) == [
        (None, "recent", 0, True),
        ("level", "accepted_values", 0, True),
        ("zone", "accepted_values", 1, False),
        ("zone", "not_null", 2, False),
    ]


def test_recency_check_passes_at_exactly_fifteen_minutes(spark):
    buckets = [
        ("on_time", at("09:45")),
        ("too_old", at("09:44:59")),
        (None, at("09:50")),
    ]
    health_df = spark.createDataFrame(
        buckets, "feed_type string, bucket_end_utc timestamp_ntz"
    )
    assert collect_sorted_rows(
        checks.check_recency(
            health_df,
            expected_feeds(spark, ["on_time", "too_old", "unseen"]),
            at("10:00"),
        )
    ) == [
        ("feed", "on_time", at("09:45"), True),
        ("feed", "too_old", at("09:44:59"), False),
        ("feed", "unseen", None, False),
        ("table", None, at("09:50"), True),
    ]
