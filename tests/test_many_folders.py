"""Scalability tests on synthetic snapshots: an archive with many feeds must not need a task or JVM calls per directory."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

from feedvitals.operators.snapshots import decode_snapshots, render_snapshots
from feedvitals.plans.ingestion import ingest
from feedvitals.queries import ingestion, streams
from feedvitals.sources import audit_archive
from feedvitals.sources.audit_archive import AuditArchive
from feedvitals.sources.landing import read_landing
from tests.measuring import collect_stage_metrics
from tests.odd_snapshots import (
    MESSAGE_BY_SNAPSHOT,
    SNAPSHOTS,
    count_records,
    expected_record_counts,
)
from tests.tables import encode, make_df, collect_sorted_rows, write_tables

FEEDS = [f"feed{index:04d}" for index in range(600)]
MESSAGE = encode({"header": {"timestamp": 1772937000}, "entity": [{"id": "e"}]})


def make_snapshots(feeds: list[str]) -> list[tuple]:
    return [
        (run_id, feed, "2026-03-08T02:30:00Z", MESSAGE, None)
        for run_id, feed in enumerate(feeds)
    ]


@pytest.fixture
def untuned(spark):
    """Return a session with Spark's default partition discovery parallelism."""
    session = spark.newSession()
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", 10_000)
    return session


@pytest.fixture
def most_tasks(untuned, tmp_path):
    """Return a function that runs a query, asserts one row per feed and returns the maximum task count of any stage."""
    data_dir = write_tables(
        tmp_path, {"feed_snapshots": make_snapshots(FEEDS), "feed_thresholds": []}
    )

    def measure_max_tasks(query) -> int:
        rows = []
        stages = collect_stage_metrics(
            untuned,
            lambda: rows.extend(
                collect_sorted_rows(query(untuned, data_dir), "feed_type")
            ),
        )
        assert rows == [(feed,) for feed in FEEDS]
        return max(stage.tasks for stage in stages)

    return measure_max_tasks


def test_archive_round_trip_batches_directories_per_task(most_tasks):
    assert most_tasks(ingestion.archive_round_trip) < len(FEEDS) / 2


def test_read_landing_leaves_session_state_unchanged(untuned, tmp_path):
    (tmp_path / "jsonl").mkdir()
    original_conf = untuned.conf.getAll
    files_df = read_landing(untuned, str(tmp_path))
    assert files_df.count() == 0 and files_df.sparkSession is untuned
    assert (
        untuned.conf.getAll == original_conf
        and untuned.sql("SHOW VIEWS IN global_temp LIKE 'tree_*'").isEmpty()
    )


def test_files_roll_over_at_line_limit_and_failed_task_output_is_not_published(
    spark, tmp_path, monkeypatch
):
    original_write_records = audit_archive.write_records

    def fail_first_attempt_after_write(batches, **options):
        yield from original_write_records(batches, **options)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    monkeypatch.setattr(audit_archive, "write_records", fail_first_attempt_after_write)
    monkeypatch.setattr(audit_archive, "LINES_PER_FILE", 2)
    snapshots_df = make_df(
        spark, "feed_snapshots", make_snapshots(["a", "b", "a", "b", "a"])
    ).coalesce(1)
    AuditArchive(spark, str(tmp_path)).append(
        render_snapshots(decode_snapshots(snapshots_df))
    )
    line_counts = [
        (path.parts[-3], path.read_bytes().count(b"\n"))
        for path in tmp_path.glob("jsonl/*/*/*")
    ]
    assert sorted(line_counts) == [("a", 1), ("a", 2), ("b", 2)]
    assert len(list(tmp_path.glob("staging/*/attempts/*/*"))) == 3


def test_archive_supports_hadoop_only_filesystem(untuned, tmp_path):
    untuned.conf.set("fs.viewfs.mounttable.archives.link./store", tmp_path.as_uri())
    archive = AuditArchive(untuned, "viewfs://archives/store/audit")
    for snapshots in (SNAPSHOTS[:60], SNAPSHOTS):
        ingest(make_df(untuned, "feed_snapshots", snapshots), archive)
    assert count_records(archive.records()) == expected_record_counts(
        MESSAGE_BY_SNAPSHOT
    )


def test_snapshots_to_health_batches_directories_per_task(most_tasks):
    assert most_tasks(ingestion.snapshots_to_health) < len(FEEDS) / 2


def test_reading_streamed_records_batches_directories_per_task(most_tasks):
    assert most_tasks(streams.stream_ingest_snapshots) < len(FEEDS) / 2


def test_ingest_jvm_calls_do_not_scale_with_feed_count(spark, tmp_path, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    commands = []
    original_send = client.send_command

    def record_command(command: str, *args, **kwargs):
        commands.append(command)
        return original_send(command, *args, **kwargs)

    def count_jvm_calls(feeds: list[str]) -> int:
        snapshots_df = make_df(spark, "feed_snapshots", make_snapshots(feeds))
        commands.clear()
        ingest(snapshots_df, AuditArchive(spark, str(tmp_path / str(len(feeds)))))
        return sum(command.startswith("c\n") for command in commands)

    monkeypatch.setattr(client, "send_command", record_command)
    baseline_calls = count_jvm_calls(FEEDS[:60])
    assert count_jvm_calls(FEEDS) - baseline_calls < len(FEEDS) / 2
    assert len(list(tmp_path.glob(f"{len(FEEDS)}/jsonl/*/*/*.jsonl"))) == len(FEEDS)


def test_small_files_are_read_whole_and_large_files_line_by_line(spark, tmp_path):
    counts = {"small": 50, "other": 70, "large": 5000}
    contents = {
        feed: encode({"entity": [{"id": str(n)} for n in range(count)]})
        for feed, count in counts.items()
    }
    snapshots = [
        (1, feed, "2026-03-08T02:30:00Z", content, None)
        for feed, content in contents.items()
    ]
    records_df = streams.stream_ingest_snapshots(
        spark, write_tables(tmp_path, {"feed_snapshots": snapshots})
    )
    rows = []
    stages = collect_stage_metrics(
        spark,
        lambda: rows.extend(collect_sorted_rows(records_df, "feed_type", "entity_id")),
    )
    assert rows == sorted(
        (feed, str(n)) for feed, count in counts.items() for n in range(count)
    )
    assert sum(stage.rows_read for stage in stages) == 2 + counts["large"]
