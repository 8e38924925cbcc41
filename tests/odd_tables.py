"""Small input tables of edge-case rows. All names, URLs and malformed lines are synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

from feedvitals.operators.metrics import DIMENSIONS, METRICS
from tests.odd_snapshots import SNAPSHOTS
from tests.tables import (
    at,
    to_epoch_seconds,
    make_object_key,
    line,
    raw_row,
    format_timestamp,
)

FEEDS = [
    "vehicles",
    "trips",
    "alerts",
    " Trips ",
    "ferries",
    "a/b:c",
    "bús",
    "",
    "unlisted",
    "headless",
    "loner",
    None,
]

REGISTRY = [
    ("vehicles", "https://one.example/v", 1),
    ("trips", "https://TWO.example/t", 1),
    ("alerts", "https://two.example", 2),
    ("ferries", "https://three.example/f", 2),
    ("a/b:c", "https://three.example/x://y", 3),
    ("bús", None, 3),
    ("", "https:///nameless", 4),
    ("headless", "no host", 5),
    ("loner", None, 6),
    ("never_sent", "https://one.example/n", 7),
]
LIMITS = [
    ("vehicles", 180, 300, 30),
    ("trips", 600, 900, 30),
    ("TRIPS ", 60, 60, 5),
    ("alerts", 300, None, 0),
    ("alerts\t", 1, 1, 1),
    ("ferries", None, 400, 20),
    ("a/b:c", 400, 2**63 - 1, -5),
    ("bús", 900, 900, 60),
    ("", 240, 300, 30),
    ("headless", 0, 300, 30),
    ("loner", 2**63 - 1, 300, 30),
    ('old, "retired"\r\nfeed', None, None, None),
]
TERMS = [(name, name) for name in (*METRICS, *DIMENSIONS)] + [
    ("tail", "p95_ingestion_lag_s"),
    ("mood", "weather"),
]

INVALID_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2026-02-30T10:00:00Z",
    "2026-03-08T24:00:00Z",
    "2026-03-08t02:30:00z",
    " 2026-03-08T02:30:00Z",
    "2026-03-08T02:30:00Z\n",
    "2026-03-08T02:30:00",
    "2026-03-08T02:30:00+18:01",
]
MALFORMED_LINES = [
    "",
    "null",
    "17",
    "[]",
    '[{"feed_type": "trips"}]',
    "gateway timeout",
    '{"feed_type": "trips", "fetch_ts": "2026-03-08T02:3',
    '{"feed_type": "trips"} and more',
    '{"feed_type": "trips", "fetch_ts": "2026-03-08T02:30:00Z"},{}]',
    "{'feed_type': 'trips'}",
    "{}",
    '{"Feed_Type": "trips", "fetch_ts": "2026-03-08T02:30:00Z"}',
    '{"feed_type": true, "entity_id": 1.5, "fetch_ts": 5}',
    '{"feed_type": "true", "entity_id": "1.5", "fetch_ts": "2026-03-08T02:30:00Z", "source_header_ts": "n/a"}',
    '{"feed_type": 7, "entity_id": -3, "fetch_ts": "2026-03-08T02:30:00Z", "source_header_ts": "01772937000"}',
    ' {"entity_id": [1], "feed_type": "trips", "fetch_ts": "2026-03-08T02:30:00Z", "source_header_ts": 1772937000.5} ',
]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    "[1]",
    "null",
    '{"vehicle": {"timestamp": "17729',
    '{"is_deleted": true}',
    '{"is_deleted": "true", "vehicle": "parked", "trip_update": {"timestamp": 1772937000, "trip": {"trip_id": "7"}}}',
    '{"vehicle": {"timestamp": "soon", "trip": {"trip_id": 7}}, "trip_update": {"timestamp": "1772937000"}}',
    '{"Vehicle": {"timestamp": "1772937000"}, "vehicle": [{"timestamp": 1772937000}]}',
    '{"vehicle": {"timestamp": 1772937000000, "trip": {"trip_id": ""}}, "trip_update": {"trip": {"trip_id": ""}}}',
    '{"a": [[{"b": 1}, 2], {"c": null}], "d": {}, "e": [], "f.g": false, "é ": "q\\": 1", "": {"": 0}}',
    '{"a": 01}',
    '{"vehicle": {"position": {"latitude": "NaN", "longitude": -9}, "vehicle": {"id": 5}}, "alert": {}},{}]',
    '{"vehicle": {"position": {"latitude": "1.5", "longitude": -9e-1}, "vehicle": {"id": "u"}}, "alert": {}}',
    '{"alert": {"trip": {"trip_id": "7"}, "informed_entity": [{"route_id": "r", "stop_sequence": 1}, null, 3]}}',
    '{"trip_update": {"stop_time_update": [{"stop_sequence": -1, "arrival": {"delay": -7, "time": "01"}}, '
    '{"stop_sequence": "2", "route_id": "r", "arrival": {"delay": 2147483648, "time": 1.5}}, {"arrival": []}]}}',
    '{"trip_update": {"stop_time_update": {"stop_id": "s"}, "position": {"latitude": 1}, "trip": 7}}',
]
# Cutoffs and window boundaries used by the jobs, plus the DST gap in the test session's time zone.
BOUNDARY_TIMES = [
    at("10:00", 7),
    at("18:00", 7),
    at("18:03:30", 7),
    at("00:00"),
    at("02:30"),
    at("18:00"),
    at("18:03:30"),
    at("23:00"),
    at("00:00", 9),
    at("10:01", 9),
    at("12:00", 9),
    at("18:00", 9),
]


def edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    polls = _generate_polls(rng)
    return {
        "audit_records": [row for poll in polls for row in poll],
        "raw_entities": _generate_raw_rows(rng, polls),
        "landing_files": _generate_landing_files(rng, polls),
        "feed_snapshots": SNAPSHOTS,
        "feed_registry": REGISTRY,
        "feed_thresholds": LIMITS,
        "metric_requests": _generate_requests(rng),
        "metric_terms": TERMS,
        "poll_history": [(*row[:3], row[-1]) for poll in polls for row in poll]
        + _generate_polls_with_idle_hours(rng),
    }


def _generate_polls(rng: random.Random) -> list[list[tuple]]:
    old_fetch_times = (at("06:00", 1), datetime(1969, 12, 31, 23, 59, 30))
    fetches = [
        (feed, fetch_time)
        for feed in ("trips", "loner")
        for fetch_time in old_fetch_times
    ]
    for boundary in BOUNDARY_TIMES:
        for feed in FEEDS:
            offsets = rng.sample(
                [0, 1, -1, *range(-1800, 1800, 60)], rng.choice([0, 3, 12])
            )
            fetches += [
                (feed, boundary + timedelta(seconds=offset)) for offset in offsets
            ]
    polls = [
        _generate_poll_records(rng, feed, fetch_time) for feed, fetch_time in fetches
    ]
    # Add an early-loaded record with a far-future fetch time. Its header is null so that it advances no watermark.
    return [
        *polls,
        [
            (
                format_timestamp(datetime(2098, 1, 1)),
                "vehicles",
                None,
                "e1",
                "{}",
                at("09:00", 7),
            )
        ],
    ]


def _generate_poll_records(
    rng: random.Random, feed: str | None, fetch_time: datetime
) -> list[tuple]:
    local_time = fetch_time - timedelta(hours=6)
    fetch_ts_variants = [
        f"{local_time.isoformat()}-06:00",
        f"{fetch_time.isoformat()}.9999999Z",
        rng.choice(INVALID_TIMESTAMPS),
    ]
    header_timestamps = [
        to_epoch_seconds(fetch_time) - lag for lag in (-4, 0, 10, 10, 11, 30, 31, 500)
    ] + [to_epoch_seconds(fetch_time) // 3600 * 3600] * 4
    header_ts = (
        None
        if feed == "headless"
        else rng.choice(
            [
                *header_timestamps,
                rng.choice([None, 0, -1, to_epoch_seconds(fetch_time) * 1000]),
            ]
        )
    )
    load_delay_s = rng.choice(
        [0, 0, 0.5, 20, 20, 20, 300, 301, -30, 86400, 172800, 172800.000001, 200000]
    )
    rows = []
    for _ in range(rng.randint(1, 4)):
        message_type = rng.choice(["vehicle", "trip_update"])
        trip = {"trip_id": str(rng.randrange(9))}
        changing_payload = {
            message_type: {
                "trip": trip,
                "timestamp": str(to_epoch_seconds(fetch_time) - rng.choice([5, 310])),
            }
        }
        payload = rng.choice(
            [
                json.dumps(changing_payload),
                '{"id": "still"}',
                '{"id": "still"}',
                rng.choice(EDGE_CASE_PAYLOADS),
            ]
        )
        fetch_ts = (
            rng.choice(fetch_ts_variants)
            if rng.random() < 0.1
            else format_timestamp(fetch_time)
        )
        entity_id = rng.choice(["e1", "e1", "e1", "e2", "é", "", None])
        row = (
            fetch_ts,
            feed,
            header_ts,
            entity_id,
            payload,
            fetch_time + timedelta(seconds=load_delay_s),
        )
        rows += [row] * rng.choice([1, 1, 1, 2])
        if rng.random() < 0.1:
            rows.append((*row[:-1], row[-1] + timedelta(hours=rng.choice([1, 30]))))
    return rows


def _generate_raw_rows(rng: random.Random, polls: list[list[tuple]]) -> list[tuple]:
    rows = [
        raw_row(
            row,
            line_number if rng.random() < 0.9 else rng.choice([-70, 0, 1, 64, 65, 200]),
        )
        for poll in polls
        for line_number, row in enumerate(poll, start=1)
    ]
    return (
        rows
        + [
            (text, at("02:31"), "odd.jsonl", line_number)
            for line_number, text in enumerate(MALFORMED_LINES, start=1)
        ]
        * 2
    )


def _generate_landing_files(
    rng: random.Random, polls: list[list[tuple]]
) -> list[tuple]:
    files = []
    for poll in rng.sample(polls, 150):
        key = make_object_key(poll[0][1], poll[0][0])
        malformed_keys = [
            f"{key}.tmp",
            key.upper(),
            "flat.jsonl",
            "jsonl/short.jsonl",
            "jsonl/x/today/y.jsonl",
        ]
        key = rng.choice([key] * 12 + malformed_keys)
        for _ in range(rng.choice([1, 1, 2, 3])):
            lines = [
                *map(line, poll),
                *rng.sample([*MALFORMED_LINES, " \t", "\r", "x\r"], 2),
            ]
            rng.shuffle(lines)
            body = rng.choice(["\n", "\r\n"]).join(lines) + rng.choice(["\n", ""])
            landed_at = poll[0][-1] + timedelta(hours=rng.choice([0, 0, 20]))
            files.append((key, landed_at, rng.choice([body] * 6 + ["", "\n"])))
    return files


def _generate_polls_with_idle_hours(rng: random.Random) -> list[tuple]:
    """Generate a week of irregular polls for feeds that have an idle window on most days."""
    rows = []
    for feed, idle_start_hour, idle_hours in [
        ("trips", 23, 3),
        ("", 0, 1),
        ("bús", 22, 2),
        ("alerts", 5, 20),
    ]:
        for step in range(7 * 360):
            fetch_time = at("00:00", 1) + timedelta(minutes=4 * step)
            if (
                (fetch_time.hour - idle_start_hour) % 24 >= idle_hours
                or fetch_time.day == 3
            ) and rng.random() < 0.7:
                rows.append((format_timestamp(fetch_time), feed, None, fetch_time))
    return rows


def _generate_requests(rng: random.Random) -> list[tuple]:
    def choose_or_none(*values):
        return rng.choice([None] * len(values) + list(values))

    def choose_dimensions() -> list | None:
        return rng.choice(
            [
                None,
                [],
                rng.choices(
                    [*DIMENSIONS, *DIMENSIONS, " FEED_TYPE ", None, "mood", "tail"], k=2
                ),
            ]
        )

    return [
        (
            request_id,
            rng.choice([*METRICS, *METRICS, " Tail ", "tail\t", "feed_type", None]),
            choose_dimensions(),
            choose_or_none("trips", "Trips", ""),
            choose_or_none(1, 24, 24, 0, -1, 2**31 - 1),
            choose_or_none(date(2026, 3, 8), date(2026, 3, 9), date(2020, 1, 1)),
            choose_or_none(0, 150, 1380),
            choose_or_none(150, 600, 1440),
        )
        for request_id in range(120)
    ]
