from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from feedvitals.functions import clocks
from feedvitals.functions.spans import TimeRange
from tests.odd_tables import INVALID_TIMESTAMPS
from tests.tables import at

DATETIME_STRATEGY = st.datetimes(datetime(1600, 1, 1), datetime(9000, 1, 1))
BOUNDARY_TIMESTAMPS = ("0001-01-01T00:00:00", "9999-12-31T23:59:59")
UTC_OFFSET_STRATEGY = st.sampled_from(
    [
        "Z",
        "Z",
        "+00:00",
        "-06:00",
        "+05:30",
        "+18:00",
        "-18:01",
        "+05:60",
        "+0530",
        "UTC",
        "",
    ]
)


@st.composite
def stamps(draw) -> str:
    """Generate an ISO 8601 timestamp string, often with a single-character mutation."""
    text = draw(DATETIME_STRATEGY).isoformat(
        timespec=draw(st.sampled_from(["seconds", "microseconds"]))
    ) + draw(UTC_OFFSET_STRATEGY)
    position = draw(st.integers(0, 2 * len(text)))
    return (
        text[:position]
        + draw(st.sampled_from(["", " ", "9", "T", ":", "+", "٣"]))
        + text[position + 1 :]
    )


def reference_parse_timestamp(text: str | None) -> datetime | None:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)"
    if not re.fullmatch(pattern, text or "", re.ASCII):
        return None
    try:
        parsed_ts = datetime.fromisoformat(text)
        return (
            clocks.to_naive_utc(parsed_ts).replace(microsecond=0)
            if abs(parsed_ts.utcoffset()) <= timedelta(hours=18)
            else None
        )
    except (ValueError, OverflowError):
        return None


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(stamps(), min_size=60, max_size=60))
@example(INVALID_TIMESTAMPS)
@example(
    [
        boundary + offset
        for boundary in BOUNDARY_TIMESTAMPS
        for offset in ("Z", "+00:00", "+05:30", "-06:00")
    ]
)
@example(
    [
        "2026-03-08T02:30:00Z",
        "1969-12-31T23:59:59.5Z",
        "0000-01-01T00:00:00Z",
        "2026-03-08T23:59:60Z",
    ]
)
def test_parse_iso_timestamp_matches_python_reference(spark, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    for text, parsed_ts in df.select(
        "text", clocks.parse_iso_timestamp(col("text"))
    ).collect():
        assert parsed_ts == reference_parse_timestamp(text), text


def test_parse_epoch_string_accepts_only_integer_seconds_from_1970_to_2099(spark):
    texts = [
        "0",
        "4102444799",
        "007",
        "4102444800",
        "-1",
        "1.0",
        "+1",
        "1 ",
        "9" * 30,
        "",
    ]
    row = (
        spark.range(1)
        .select(*[clocks.parse_epoch_string(lit(text)) for text in texts])
        .first()
    )
    assert list(row) == [
        clocks.EPOCH,
        datetime(2099, 12, 31, 23, 59, 59),
        datetime(1970, 1, 1, 0, 0, 7),
        *[None] * 7,
    ]


def test_timestamp_arithmetic_ignores_session_time_zone_dst_gap(spark):
    dst_gap_ts = clocks.utc_lit(at("02:34:56"))
    df = spark.range(1).select(
        clocks.floor_timestamp(dst_gap_ts, 300),
        clocks.add_seconds(dst_gap_ts, 3600),
        clocks.seconds_between(clocks.utc_lit(at("01:34:56")), dst_gap_ts),
        clocks.minute_of_day(dst_gap_ts),
        clocks.format_utc_timestamp(dst_gap_ts),
        clocks.timestamp_to_utc(clocks.utc_to_timestamp(dst_gap_ts)),
        clocks.timestamp_to_utc(clocks.timestamp_lit(at("02:34:56.789"))),
    )
    expected = (
        at("02:30"),
        at("03:34:56"),
        3600,
        154,
        "2026-03-08T02:34:56Z",
        at("02:34:56"),
        at("02:34:56.789"),
    )
    assert tuple(df.first()) == expected


def test_lookback_ends_at_utc_run_time_truncated_to_minute():
    run_time = at("04:01:37", 9).replace(tzinfo=timezone(timedelta(hours=-6)))
    time_range = TimeRange.lookback(run_time)
    assert time_range == TimeRange(at("10:01", 7), at("10:01", 9))
    assert time_range.bucket_count(5) == 576


def test_time_range_ending_at_midnight_excludes_next_day():
    assert TimeRange(at("23:59", 7), at("00:00", 9)).days() == [
        "2026-03-07",
        "2026-03-08",
    ]


def test_rejects_invalid_time_range_and_bucket_size():
    with pytest.raises(ValueError, match="must end after"):
        TimeRange(at("10:00"), at("10:00"))
    with pytest.raises(ValueError, match="do not fill"):
        TimeRange(at("10:00"), at("11:00")).bucket_count(7)
