"""Tests for writing Arrow batches of lines to files partitioned by feed and date."""

from __future__ import annotations

import json

import pyarrow as pa
import pytest

from feedvitals.sources.mounted_files import write_records
from tests.measuring import count_python_calls


def make_record_batch(rows: list[tuple], text_type: str = "string") -> pa.RecordBatch:
    schema = pa.schema(dict.fromkeys(["text", "part", "feed", "dt"], text_type))
    return pa.RecordBatch.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema=schema
    )


def test_write_records_avoids_per_row_python_calls(tmp_path):
    batches = [
        make_record_batch([(str(i), "records", "trips", "day") for i in range(20_000)])
    ]
    assert (
        count_python_calls(
            lambda: list(write_records(iter(batches), str(tmp_path), 50_000))
        )
        < 2_000
    )
    (file,) = tmp_path.glob("*/*")
    assert file.read_text() == "".join(f"{i}\n" for i in range(20_000))


@pytest.mark.parametrize("text_type", ["string", "large_string"])
def test_file_spans_batches_and_entries_until_line_limit(tmp_path, text_type):
    entry = ("entry", "entries", "all", "all")
    rows_by_batch = [
        [entry, ("é", "records", "a", "day")],
        [entry],
        [],
        [
            ("2", "records", "a", "day"),
            entry,
            ("3", "records", "a", "day"),
            ("4", "records", "a", "day"),
        ],
        [("5", "records", "a", None), ("6", "records", None, "a")],
    ]
    batches = write_records(
        (make_record_batch(rows, text_type) for rows in rows_by_batch), str(tmp_path), 3
    )
    output_rows = [
        tuple(row.values()) for batch in batches for row in batch.to_pylist()
    ]
    files = [json.loads(row[0]) for row in output_rows if row != entry]
    assert output_rows.count(entry) == 3
    assert [
        ((tmp_path / name).read_bytes().decode(), feed, date)
        for name, feed, date in files
    ] == [
        ("é\n2\n3\n", "a", "day"),
        ("4\n", "a", "day"),
        ("5\n", "a", None),
        ("6\n", None, "a"),
    ]
