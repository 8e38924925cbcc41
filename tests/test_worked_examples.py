"""Query tests on small boundary-case inputs, with hand-calculated expected results."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta

import pytest

from feedvitals.queries.catalog import all_queries
from feedvitals.sources.inputs import SCHEMAS
from tests.tables import (
    at,
    to_epoch_seconds,
    raw_row,
    make_record,
    collect_sorted_rows,
    format_timestamp,
    write_tables,
)

# The URLs are test placeholders.
CONFIG_TABLES = {
    "feed_registry": [
        ("trips", "https://one.example/t", 1),
        ("alerts", "https://ONE.example/a", 1),
    ],
    "feed_thresholds": [
        ("trips", 180, 300, 30),
        ("alerts", 600, 900, 120),
        ("unlisted", 60, 60, 60),
    ],
}


def today_at(time_of_day: str) -> datetime:
    """Return the given time on the as-of date. Queries treat 18:00 on that date as the current time."""
    return at(time_of_day, 9)


def make_poll_record(
    fetch_time: str, header_time: str | None = None, feed: str = "trips", **fields
) -> tuple:
    return make_record(
        feed, today_at(fetch_time), header_time and today_at(header_time), **fields
    )


# Bucket statuses for trips from 17:30 are OK, FAIL, WARN, FAIL (source stale), FAIL, FAIL. For alerts
# from 17:40 they are OK, OK, FAIL, FAIL. Ingestion lags for trips are 10, 10, 40, 340, 340 and 340 seconds.
EVENING_RECORDS = [
    make_poll_record("17:32:00", "17:31:50"),
    make_poll_record("17:44:00", "17:43:20"),
    make_poll_record("17:49:00", "17:43:20"),
    make_poll_record("17:40:00", "17:40:00", feed="alerts"),
]


@pytest.fixture
def result(spark, tmp_path):
    """Run a query on the given tables. Config tables default to ``CONFIG_TABLES``; all others default to empty."""

    def run_query(name: str, *columns: str, **tables: list[tuple]) -> list[tuple]:
        data_dir = write_tables(
            tmp_path, dict.fromkeys(SCHEMAS, []) | CONFIG_TABLES | tables
        )
        return collect_sorted_rows(all_queries()[name](spark, data_dir), *columns)

    return run_query


def test_metric_requests_are_answered_or_rejected(result):
    terms = [
        ("n", "bucket_count"),
        ("tail", "p95_ingestion_lag_s"),
        ("lag", "avg_ingestion_lag_s"),
        ("by", "primary_issue"),
    ]
    metric_requests = [
        (1, " N ", ["by", "BY"], "trips", 1, None, None, None),
        (2, "tail", None, "trips", None, date(2026, 3, 9), 17 * 60 + 45, 17 * 60 + 35),
        (3, "lag", [], None, None, None, 17 * 60 + 45, None),
        (4, "n", [], "Trips", None, None, None, None),
        (5, "lag", [], None, 0, None, None, None),
        (6, "n", ["by"], None, None, date(2026, 3, 8), None, None),
        (7, "by", [], None, None, None, None, None),
    ]
    tables = {
        "audit_records": EVENING_RECORDS,
        "metric_requests": metric_requests,
        "metric_terms": terms,
    }
    assert result(
        "answer_metric_requests", "request_id", "primary_issue", "value", **tables
    ) == [
        (1, None, 1),
        (1, "ingestion_lag_high", 1),
        (1, "pipeline_stale", 3),
        (1, "source_stale", 1),
        (2, None, pytest.approx(38.5)),
        (3, None, 108),
        (4, None, 0),
        (5, None, None),
    ]
    assert result("rejected_metric_requests", **tables) == [
        (7, "metric", "by", "wrong_role")
    ]


def test_outage_episodes_and_reliability_scorecards(result):
    assert result("outage_episodes", audit_records=EVENING_RECORDS) == [
        ("alerts", today_at("17:50"), today_at("18:00"), 2, "pipeline_stale", True),
        ("trips", today_at("17:35"), today_at("17:40"), 1, "pipeline_stale", False),
        ("trips", today_at("17:45"), today_at("18:00"), 3, "source_stale", True),
    ]
    assert result("feed_reliability", audit_records=EVENING_RECORDS) == [
        ("alerts", 4, 0.5, 1, 600, None, 600),
        ("trips", 6, 2 / 6, 2, 900, 300, 300),
    ]
    assert result("host_reliability", audit_records=EVENING_RECORDS) == [
        ("one.example", 2, 6, 3, 0.4)
    ]
    assert result(
        "worst_feeds",
        "place",
        "feed_type",
        "fail_buckets",
        "warn_buckets",
        audit_records=EVENING_RECORDS,
    ) == [
        (1, "trips", 4, 1),
        (2, "alerts", 2, 0),
    ]


def test_status_changes_and_fail_rates(result):
    tables = {"audit_records": EVENING_RECORDS[:3]}
    assert result(
        "status_changes", "changed_at_utc", "previous_status", "primary_issue", **tables
    ) == [
        (today_at("17:35"), None, None),
        (today_at("17:40"), "OK", "pipeline_stale"),
        (today_at("17:45"), "FAIL", "ingestion_lag_high"),
        (today_at("17:50"), "WARN", "source_stale"),
        (today_at("17:55"), "FAIL", "pipeline_stale"),
    ]
    rates = result(
        "rolling_fail_rate",
        "buckets_24h",
        "buckets_1h",
        "fail_rate_1h",
        audit_records=[make_poll_record("16:59", "16:59")],
    )
    assert [rates[0], *rates[-2:]] == [(1, 1, 0), (12, 12, 11 / 12), (13, 12, 1)]


def test_freshness_metrics_before_thresholds_are_applied(result):
    tables = {
        "audit_records": [
            make_poll_record("17:54:59", "17:54"),
            make_poll_record("17:55:00", "17:56"),
            make_poll_record("17:59"),
        ]
    }
    metric_columns = (
        "seconds_since_last_fetch",
        "seconds_source_stale",
        "seconds_ingestion_lag",
    )
    assert result("bucket_metrics", *metric_columns, **tables) == [
        (1, 60, 59),
        (300, 240, -60),
    ]
    assert result("feed_snapshot", *metric_columns, **tables) == [(60, 240, -60)]
    grid = result("feed_bucket_grid", "bucket_start_utc", "feed_type")
    assert (len(grid), grid[0], grid[-1]) == (
        2 * 576,
        (at("18:00", 7), "alerts"),
        (today_at("17:55"), "trips"),
    )


def test_point_in_time_health_includes_records_only_from_the_hour_after_load(result):
    polls = [
        make_poll_record("15:58", "15:58"),
        make_poll_record("16:59", "16:59", loaded=today_at("17:00")),
        make_poll_record("17:59"),
    ]
    columns = ("evaluated_ts_utc", "seconds_since_last_fetch", "primary_issue")
    assert result("health_as_known", *columns, audit_records=polls) == [
        (today_at("16:00"), 120, "none"),
        (today_at("17:00"), 3720, "pipeline_stale"),
        (today_at("18:00"), 60, "source_stale"),
    ]


def test_fetch_gap_threshold_and_sibling_poll_bounds_are_exclusive(result):
    polls = [
        make_poll_record(fetch_time)
        for fetch_time in ("10:00", "10:03", "10:06:01", "10:20")
    ]
    polls += [
        make_poll_record(fetch_time, feed="alerts")
        for fetch_time in ("10:03", "10:04", "10:04", "10:06:01")
    ]
    polls += [
        make_poll_record(fetch_time, feed="unlisted")
        for fetch_time in ("10:04", "10:10")
    ]
    assert result(
        "fetch_gaps", "feed_type", "gap_s", "sibling_polls", audit_records=polls
    ) == [
        ("trips", 181, 1),
        ("trips", 839, 0),
        ("unlisted", 360, None),
    ]


def test_poll_summary_and_cadence(result):
    same_second_record = (
        "2026-03-09T11:00:00.7+01:00",
        "trips",
        to_epoch_seconds(today_at("10:00:05")),
        "",
        "{}",
        today_at("12:00"),
    )
    polls = [
        make_poll_record("10:00", "09:59"),
        make_poll_record("10:00", entity=None),
        same_second_record,
        make_poll_record("10:00:10"),
        make_poll_record("10:02", "10:00:05"),
    ]
    summary = result("poll_summary", audit_records=polls)
    assert summary[0] == (
        "trips",
        today_at("10:00"),
        today_at("10:00:05"),
        -5,
        3,
        2,
        summary[0][-1],
    )
    assert result(
        "poll_cadence", audit_records=[*polls, make_poll_record("10:00", feed="alerts")]
    ) == [
        ("alerts", 1, 0, None, None, None),
        ("trips", 3, 1, 60, pytest.approx(105), 110),
    ]


def test_frozen_and_regressing_headers(result):
    header_by_fetch_time = {
        "10:00": "09:00",
        "10:05": "09:00",
        "10:06": "08:00",
        "10:07": "08:30",
        "10:08": "09:00",
        "10:10": None,
    }
    tables = {
        "audit_records": [
            *(
                make_poll_record(*poll_times)
                for poll_times in header_by_fetch_time.items()
            ),
            make_poll_record("10:13:01", "09:00"),
        ]
    }
    assert result(
        "frozen_headers", "first_fetch_ts_utc", "polls", "frozen_s", **tables
    ) == [(today_at("10:08"), 2, 301)]
    regressions = result("header_regressions", "fetch_ts_utc", "seconds_back", **tables)
    assert regressions == [(today_at("10:06"), 3600), (today_at("10:07"), 1800)]


def test_snapshot_diffs_between_consecutive_polls(result):
    entities_by_poll = {
        ("10:00", "10:00"): [("a", "1"), ("b", None), ("c", "1")],
        ("10:01", "10:01"): [
            ("a", "1"),
            ("a", "2"),
            ("b", None),
            ("", "1"),
            (None, "1"),
        ],
        ("10:02", "10:02"): [("a", "2"), ("b", None), ("", "1")],
        ("10:03", "10:02"): [("a", "2"), ("b", None), ("", "1")],
        ("15:00", "15:00"): [(None, "1")],
    }
    polls = [
        make_poll_record(*poll_times, entity=entity, payload=payload)
        for poll_times, entities in entities_by_poll.items()
        for entity, payload in entities
    ]
    assert [row[2:] for row in result("snapshot_changes", audit_records=polls)] == [
        (1, 1, 1, 1, False),
        (0, 0, 0, 3, True),
        (0, 0, 0, 3, False),
        (0, 3, 0, 0, False),
    ]


def test_entity_version_closes_on_payload_change_but_not_on_absence(result):
    observations = [
        ("10:00", "A"),
        ("10:00", "A"),
        ("10:01", None),
        ("10:02", "A"),
        ("10:03", "A"),
        ("10:03", "B"),
        ("10:04", "A"),
    ]
    polls = [
        make_poll_record(fetch_time, payload=payload)
        for fetch_time, payload in observations
    ] + [make_poll_record("10:01", entity="")]
    assert [row[2:] for row in result("entity_versions", audit_records=polls)] == [
        (today_at("10:00"), today_at("10:03"), today_at("10:02"), 2, "A"),
        (today_at("10:03"), today_at("10:04"), today_at("10:03"), 1, "B"),
        (today_at("10:04"), None, today_at("10:04"), 1, "A"),
    ]


def test_payload_staleness_and_coverage_metrics(result):
    def make_message(trip_id: str, age_s: int) -> dict:
        return {
            "trip": {"trip_id": trip_id},
            "timestamp": str(to_epoch_seconds(today_at("10:00")) - age_s),
        }

    payloads = [
        {"vehicle": make_message("both", 300)},
        {"vehicle": make_message("parked", 301), "extra": [{"x": 1}, {"x": None}]},
        {"trip_update": make_message("both", -1)},
        {"trip_update": {"trip": {"trip_id": "planned"}}, "empty": {}},
    ]
    tables = {
        "audit_records": [
            make_poll_record("10:59:59", "10:00", payload=payload_json)
            for payload_json in (*map(json.dumps, payloads), "[]")
        ]
    }
    assert result("entity_staleness", **tables) == [
        ("trips", today_at("10:00"), 3, 1, 200, 301)
    ]
    assert result("trip_coverage", **tables) == [(1, today_at("10:00"), 1, 1, 1)]
    assert result("payload_field_coverage", "field_path", "coverage", **tables) == [
        ("extra.x", 0.25),
        ("trip_update.timestamp", 0.25),
        ("trip_update.trip.trip_id", 0.5),
        ("vehicle.timestamp", 0.5),
        ("vehicle.trip.trip_id", 0.5),
    ]


def test_baselines_are_computed_from_previous_days(result):
    def make_lagged_record(
        fetch_ts: datetime, lag_s: int, feed: str = "trips"
    ) -> tuple:
        return make_record(feed, fetch_ts, fetch_ts - timedelta(seconds=lag_s))

    polls = [
        make_lagged_record(at("10:04") + timedelta(minutes=5 * n), 20 + 4 * (n % 2))
        for n in range(30)
    ]
    polls += [
        make_lagged_record(at("10:04") + timedelta(minutes=n), 20, "alerts")
        for n in range(29)
    ]
    polls += [
        make_lagged_record(today_at(fetch_time), lag_s)
        for fetch_time, lag_s in [
            ("00:04", 34),
            ("00:09", 35),
            ("00:14", 9),
            ("00:19", 24),
        ]
    ]
    polls.append(make_lagged_record(today_at("00:04"), 999, "alerts"))
    anomalies = result(
        "lag_anomalies",
        "lag_s",
        "baseline_lag_s",
        "spread_s",
        "score",
        audit_records=polls,
    )
    assert anomalies == [(9, 22, 2, -6.5), (35, 22, 2, 6.5)]
    assert result("suggested_thresholds", audit_records=polls) == [
        ("trips", 60, 84, 24, 30, 4, 2)
    ]


def test_incremental_drift_and_lookback_coverage_with_late_records(result):
    def make_late_record(fetch_time: str, loaded_at: datetime) -> tuple:
        return make_record(
            "trips", at(fetch_time, 7), at(fetch_time, 7), loaded=loaded_at
        )

    polls = [
        make_late_record("10:00:10", at("10:01", 7)),
        make_late_record("10:00:50", at("09:59", 9)),
        make_late_record("09:59", at("09:59", 9)),
    ]
    assert result(
        "incremental_drift",
        "minute_utc",
        "drift",
        "stored_fetch_ts_utc",
        raw_entities=map(raw_row, polls),
    ) == [
        (at("09:59", 7), "missing", None),
        (at("10:00", 7), "outdated", at("10:00:10", 7)),
    ]
    assert result("lookback_coverage", audit_records=polls) == [
        (24, "trips", 2, 1, 1),
        (48, "trips", 2, 1, 0),
        (72, "trips", 2, 0, 0),
    ]


def test_only_recurring_gaps_are_detected_as_daily_pauses(result):
    downtime_predicates = {
        "down for 30 hours": lambda ts: at("18:00", 2) <= ts < at("00:00", 4),
        "down for 4 days": lambda ts: at("12:00", 1) <= ts < at("12:00", 5),
        "stopped for good": lambda ts: ts >= at("18:00", 1),
        "down twice at noon": lambda ts: ts.hour == 12 and ts.day in (2, 4),
        "ten minutes a day": lambda ts: ts.hour == 3 and ts.minute < 10,
        "nightly": lambda ts: ts.hour in (23, 0, 1),
        "nightly but once, with an outage": lambda ts: (ts.hour == 4 and ts.day != 6)
        or ts.day in (2, 3),
    }
    timestamps = [at("00:00", 1) + timedelta(minutes=2 * n) for n in range(6 * 720)]
    history = [
        (format_timestamp(ts), feed, None, ts)
        for feed, is_down in downtime_predicates.items()
        for ts in timestamps
        if not is_down(ts)
    ]
    assert result("daily_pauses", poll_history=history) == [
        ("nightly", 23 * 60, 2 * 60, 36),
        ("nightly but once, with an outage", 4 * 60, 5 * 60, 12),
    ]
