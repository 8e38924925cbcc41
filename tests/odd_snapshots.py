"""Synthetic edge-case snapshots, some deliberately corrupted, and the audit records expected from them."""

from __future__ import annotations

import json
import random
from collections import Counter
from datetime import timedelta

from tests.tables import at, encode, to_epoch_seconds, format_timestamp


def edge_case_snapshots() -> list[tuple[tuple, dict | None]]:
    """Return ``feed_snapshots`` rows, each paired with its decoded message, or None if the snapshot is invalid."""
    rng = random.Random(11)
    entities = [
        {
            "id": "v1",
            "vehicle": {
                "position": {"latitude": 38.6, "speed": "NaN"},
                "current_status": "INCOMING_AT",
            },
        },
        {
            "id": "t1",
            "trip_update": {
                "stop_time_update": [
                    {"arrival": {"delay": -5, "time": "-1"}},
                    {"stop_id": ""},
                ]
            },
        },
        {
            "id": 'é"\n}',
            "alert": {"header_text": {"translation": [{"text": "línea\r\n\u2028🚌"}]}},
        },
        {"is_deleted": False, "vehicle": {"timestamp": str(2**64 - 1)}},
        {},
    ]
    snapshots = []
    for run_id in range(60):
        fetch_time = at("23:40") + timedelta(seconds=rng.randrange(0, 2400, 20))
        fetch_ts = "no/clock" if run_id == 0 else format_timestamp(fetch_time)
        for feed in rng.sample(["vehicles", "trips", " Trips ", "a/b:c", "bús", ""], 2):
            message = {"entity": rng.choices(entities, k=rng.choice([0, 1, 3]))}
            header_ts = rng.choice(
                [
                    None,
                    0,
                    to_epoch_seconds(fetch_time) * 1000,
                    *[to_epoch_seconds(fetch_time) - lag for lag in (-3, 10, 45, 400)],
                ]
            )
            if header_ts is not None:
                message["header"] = {"timestamp": header_ts}
            unknown_field = b"\xf8\x07\x01"
            content = encode(message) + rng.choice([b"", unknown_field])
            error = None
            if rng.random() < 0.35:
                truncated_content = content + b"\x12\x09ab"
                failure_cases = [
                    (None, None),
                    (None, "Timeout"),
                    (content, " HTTPError: 503: busy"),
                    (truncated_content, None),
                ]
                (content, error), message = rng.choice(failure_cases), None
            snapshots += [
                ((run_id, feed, fetch_ts, content, error), message)
            ] * rng.choice([1, 1, 2])
    rng.shuffle(snapshots)
    return snapshots


SNAPSHOTS = [row for row, _ in edge_case_snapshots()]
MESSAGE_BY_SNAPSHOT = dict(edge_case_snapshots())


def get_header_timestamp(message: dict) -> int | None:
    return int(message.get("header", {}).get("timestamp", 0)) or None


def expected_record_counts(message_by_snapshot: dict) -> Counter:
    return Counter(
        (
            fetch_ts,
            feed,
            get_header_timestamp(message),
            entity.get("id", ""),
            json.dumps(entity, sort_keys=True),
        )
        for (_, feed, fetch_ts, _, _), message in message_by_snapshot.items()
        for entity in (message or {}).get("entity", [])
    )


def count_records(audit_records) -> Counter:
    return Counter(
        (*row[:4], json.dumps(json.loads(row.payload), sort_keys=True))
        for row in audit_records.collect()
    )
