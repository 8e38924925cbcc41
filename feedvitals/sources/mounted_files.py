"""Write many small text files directly from executors to a file system mounted on every node.

Without its native library, Hadoop spawns a ``chmod`` process for each file and directory it
creates on such a file system, which takes far longer than writing a small file.
"""

from __future__ import annotations

import json
import os
import sys
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def write_records(
    batches: Iterator[pa.RecordBatch], folder: str, lines_per_file: int
) -> Iterator[pa.RecordBatch]:
    """Write rows whose ``part`` is ``records`` to text files and pass all other rows through.

    Input columns are ``text``, ``part``, ``feed`` and ``dt``. Consecutive records with the same feed and date
    share a file. For each file, emit a row whose ``part`` is ``files`` and whose ``text`` is a JSON array of its
    path relative to ``folder``, its feed and its date. Each task attempt writes to its own directory, so
    committed rows never reference files from a failed attempt.
    """
    attempt_id = uuid.uuid4().hex
    current_partition = None
    remaining_capacity = 0
    file_count = 0
    for batch in batches:
        os.makedirs(f"{folder}/{attempt_id}", exist_ok=True)
        is_record = pc.equal(batch["part"], "records")
        file_rows = []
        for partition_values, lines in _group_by_partition(batch.filter(is_record)):
            while len(lines):
                if partition_values != current_partition or not remaining_capacity:
                    relative_path = f"{attempt_id}/part-{attempt_id}-{file_count:05d}"
                    current_partition = partition_values
                    remaining_capacity = lines_per_file
                    file_count = file_count + 1
                    file_rows.append(
                        {
                            "text": json.dumps([relative_path, *partition_values]),
                            "part": "files",
                            "feed": "all",
                            "dt": "all",
                        }
                    )
                chunk = lines[:remaining_capacity]
                lines = lines[remaining_capacity:]
                _append_lines(f"{folder}/{relative_path}", chunk)
                remaining_capacity -= len(chunk)
        yield batch.filter(pc.invert(is_record))
        yield pa.RecordBatch.from_pylist(file_rows, schema=batch.schema)


def _group_by_partition(records: pa.RecordBatch) -> Iterator[tuple[tuple, pa.Array]]:
    """Yield ``((feed, date), lines)`` for each consecutive run. Assumes partition values are non-empty and have no slash."""
    feeds = records["feed"]
    dates = records["dt"]
    lines = records["text"]
    partition_keys = pc.binary_join_element_wise(
        feeds, dates, pa.scalar("/", feeds.type), null_handling="replace"
    )
    run_ends = pc.run_end_encode(partition_keys).run_ends.to_pylist()
    for start, end in zip([0, *run_ends], run_ends):
        yield (feeds[start].as_py(), dates[start].as_py()), lines[start:end]


def _append_lines(path: str, lines: pa.Array) -> None:
    """Append lines to a file, joining them in Arrow to avoid converting them to Python strings."""
    (body,) = pc.binary_join(
        pa.ListArray.from_arrays([0, len(lines)], lines), pa.scalar("\n", lines.type)
    )
    with open(path, "ab") as file:
        file.writelines([body.as_buffer(), b"\n"])
