from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark import TaskContext

from feedvitals.functions.spans import TimeRange
from feedvitals.plans.upkeep import (
    diff_schemas,
    overwrite_span,
    write_changed_rows,
    upsert,
)
from feedvitals.sources import keyed_table
from feedvitals.sources.folders import Folder
from feedvitals.sources.keyed_table import KeyedTable
from feedvitals.sources.stored_table import UNDATED_PARTITION, StoredTable
from tests.tables import at, collect_sorted_rows

SCHEMA = "time timestamp_ntz, feed string, value int"
KEY = ["time", "feed"]
STORED_ROWS = [
    (None, None, 0),
    (at("05:00", 7), "a", 1),
    (at("07:00", 7), "a", 2),
    (at("02:30"), "a", 3),
    (at("00:00", 9), "a", 4),
]


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    stored_table = StoredTable(spark, str(tmp_path / "facts"), "time")
    stored_table.overwrite(spark.createDataFrame(STORED_ROWS, SCHEMA), {"run": 1})
    return stored_table


@pytest.fixture
def keyed(spark, table) -> KeyedTable:
    return KeyedTable(spark, table.path, KEY)


def test_rows_are_partitioned_by_utc_date(table):
    assert table.days() == ["2026-03-07", "2026-03-08", "2026-03-09", UNDATED_PARTITION]
    assert collect_sorted_rows(table.read()) == STORED_ROWS
    assert collect_sorted_rows(table.read(["2026-03-08"]), "value") == [(3,)]


def test_upsert_matches_null_keys_and_writes_only_upserted_rows(spark, keyed):
    original_files = keyed.read().inputFiles()
    updates = [
        (None, None, 10),
        (at("05:00", 7), "a", 11),
        (at("05:00", 7), "a", 12),
        (at("05:00", 7), "b", 13),
    ]

    upsert(keyed, spark.createDataFrame(updates, SCHEMA))
    assert collect_sorted_rows(keyed.read()) == updates + STORED_ROWS[2:]
    assert set(original_files) < set(keyed.read().inputFiles())
    assert (keyed.days(since=1), collect_sorted_rows(keyed.read(since=1))) == (
        ["2026-03-07", UNDATED_PARTITION],
        updates,
    )


def test_write_changed_rows_deletes_moves_and_keeps_rows_across_compaction(
    spark, keyed
):
    moved_row = (at("01:00", 10), "a", 3)
    write_changed_rows(
        keyed,
        keyed.read().where("value < 4"),
        spark.createDataFrame([STORED_ROWS[1], moved_row], SCHEMA),
    )
    assert collect_sorted_rows(keyed.read(since=1)) == [moved_row]
    for _ in range(2):
        assert collect_sorted_rows(keyed.read()) == [
            STORED_ROWS[1],
            STORED_ROWS[4],
            moved_row,
        ]
        keyed.consolidate()
    assert keyed.days() == ["2026-03-07", "2026-03-09", "2026-03-10"]


def test_repeated_upserts_trigger_compaction(spark, keyed, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_PIECES", 2)
    for value in (5, 6):
        upsert(keyed, spark.createDataFrame([(at("02:30"), "a", value)], SCHEMA))
    assert (
        collect_sorted_rows(keyed.read(["2026-03-08"]), "value"),
        len(keyed.folders()),
    ) == ([(6,)], 4)


def test_schema_evolution_rewrites_whole_table(spark, table):
    evolved_df = spark.createDataFrame(
        [(at("02:30"), 2**40, "new")], "time timestamp_ntz, value bigint, note string"
    )
    assert diff_schemas(table.read().schema, evolved_df.schema) == (
        ["note"],
        ["feed"],
        ["value"],
    )

    upsert(KeyedTable(spark, table.path, ["time"]), evolved_df)
    assert collect_sorted_rows(table.read(), "value", "note") == [
        (0, None),
        (1, None),
        (2, None),
        (4, None),
        (2**40, "new"),
    ]
    assert all(
        spark.read.parquet(file).dtypes == evolved_df.dtypes
        for file in table.read().inputFiles()
    )


def test_current_version_is_resolved_without_directory_listing(
    spark, table, monkeypatch
):
    versions_dir = Path(table.path, "_versions")
    first_version_json = (versions_dir / "00000001.json").read_text()
    for version in range(2, 301):
        (versions_dir / f"{version:08d}.json").write_text(
            first_version_json.replace('"number": 1', f'"number": {version}')
        )
    with monkeypatch.context() as patch:
        patch.delattr(Folder, "paths")
        assert table.version() == StoredTable(spark, table.path).version() == 300


def test_table_is_readable_after_old_versions_expire(spark, table, tmp_path):
    table.append(table.read(["2026-03-08"]))
    shutil.copytree(
        table.path, tmp_path / "expired", ignore=shutil.ignore_patterns("00000001.json")
    )
    assert (
        StoredTable(spark, str(tmp_path / "expired")).read().count()
        == len(STORED_ROWS) + 1
    )


def test_overwrite_span_keeps_rows_outside_range_and_drops_empty_partitions(
    spark, table
):
    new_rows = [(at("06:30", 7), "b", 9)]
    for _ in range(2):
        overwrite_span(
            table,
            spark.createDataFrame(new_rows, SCHEMA),
            TimeRange(at("06:30", 7), at("00:00", 9)),
        )
        assert collect_sorted_rows(table.read()) == [
            *STORED_ROWS[:2],
            *new_rows,
            STORED_ROWS[4],
        ]
    assert "2026-03-08" not in table.days()


def test_interrupted_write_leaves_rows_and_watermarks_unchanged(
    spark, keyed, stopping_at
):
    updates_df = spark.createDataFrame([(at("05:00", 7), "a", 11)], SCHEMA)
    with stopping_at(keyed):
        upsert(keyed, updates_df, {"run": 2})
    assert (collect_sorted_rows(keyed.read()), keyed.mark("run")) == (STORED_ROWS, 1)

    upsert(keyed, updates_df, {"run": 2})
    assert keyed.mark("run") == 2
    keyed.consolidate()
    superseded = [Path(path).name[:14] for path in keyed.superseded_paths()]
    assert superseded == [
        "00000001.json",
        "00000002.json",
        "dt=2026-03-07",
        "write=00000002",
        "write=00000002",
    ]


def test_failed_write_task_is_retried_without_duplicating_rows(spark, table):
    def fail_first_attempt_after_last_batch(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    new_rows = [(at("12:00", 9), "b", value) for value in range(100)]
    table.append(
        spark.createDataFrame(new_rows, SCHEMA)
        .coalesce(2)
        .mapInArrow(fail_first_attempt_after_last_batch, SCHEMA)
    )
    assert collect_sorted_rows(table.read()) == STORED_ROWS + new_rows


def test_reader_is_isolated_from_later_writes(spark, table):
    original_df = table.read()
    table.overwrite(spark.createDataFrame([], SCHEMA))
    assert collect_sorted_rows(original_df) == STORED_ROWS
    assert (table.read().dtypes, table.read().count()) == (original_df.dtypes, 0)


def test_compaction_preserves_rows_and_leaves_one_file_per_small_partition(table):
    table.append(table.read(["2026-03-08"]))
    expected_rows = collect_sorted_rows(table.read())
    table.consolidate()
    assert (collect_sorted_rows(table.read()), len(table.read().inputFiles())) == (
        expected_rows,
        4,
    )
    assert table.days(since=2) == ["2026-03-08"]


def test_append_rejects_schema_mismatch(table):
    with pytest.raises(ValueError, match="do not have the columns"):
        table.append(table.read().drop("value"))


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path / "absent")).read()


def test_version_cannot_be_published_twice(spark, table):
    with pytest.raises(FileExistsError):
        Folder(spark, f"{table.path}/_versions").publish_text("00000001.json", "{}")
