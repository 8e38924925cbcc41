"""Each streaming job must match its batch SQL equivalent after multiple batches, restarts and a crash."""

from __future__ import annotations

import os
import random
import time
from collections.abc import Callable
from contextlib import nullcontext
from datetime import datetime, timedelta
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedvitals.functions.spans import TimeRange
from feedvitals.operators.canonical import normalize_clocks
from feedvitals.plans.loading import (
    read_clean_entities,
    read_quarantined_lines,
    raw_lines,
)
from feedvitals.queries import sql
from feedvitals.queries.dataset import AS_OF, Dataset
from feedvitals.sources.audit_archive import AuditArchive
from feedvitals.sources.inputs import stream_input
from feedvitals.sources.limits import default_limits
from feedvitals.sources.stored_table import StoredTable
from feedvitals.sources.warehouse import Warehouse
from feedvitals.streaming import loads, monitors, windows
from tests.comparing import connect_duckdb
from tests.odd_snapshots import (
    MESSAGE_BY_SNAPSHOT,
    count_records,
    expected_record_counts,
)
from tests.odd_tables import edge_case_tables
from tests.running import run_concurrently
from tests.tables import (
    make_arrow_table,
    at,
    to_epoch_seconds,
    make_object_key,
    line,
    make_record,
    records,
    collect_sorted_rows,
)

TABLES = edge_case_tables()
RECORDS_IN_LOAD_ORDER = sorted(TABLES["audit_records"], key=lambda row: row[-1])
SHUFFLED_RECORDS = random.Random(3).sample(
    RECORDS_IN_LOAD_ORDER, len(RECORDS_IN_LOAD_ORDER)
)
FILES_IN_LANDING_ORDER = sorted(TABLES["landing_files"], key=lambda row: row[1:])


class FakeStreamSource:
    """A file-based streaming source that is fed one file at a time, with a test-controlled clock."""

    def __init__(
        self, spark: SparkSession, folder: Path, table: str = "audit_records"
    ) -> None:
        self.now = AS_OF
        self._table = table
        self._folder = folder / f"{table}.parquet"
        self._folder.mkdir(parents=True)
        stream_df = stream_input(spark, str(folder), table, files_per_batch=1)
        self.stream = (
            normalize_clocks(stream_df) if table == "audit_records" else stream_df
        )

    def clock(self) -> datetime:
        return self.now

    def deliver(self, rows: list[tuple]) -> None:
        """Write a file with an mtime eight days before the previous one, as a restore that preserves mtimes might."""
        file_index = len(os.listdir(self._folder))
        pq.write_table(
            make_arrow_table(self._table, rows), self._folder / f"{file_index}.parquet"
        )
        os.utime(
            self._folder / f"{file_index}.parquet",
            (0, to_epoch_seconds(AS_OF - timedelta(days=8 * file_index))),
        )


class ReplayScenario(NamedTuple):
    """A streaming job, its input rows, the table where a crash is injected once, and the SQL it must match."""

    start: Callable[[FakeStreamSource, Dataset, Warehouse], StreamingQuery]
    source: str
    rows: list[tuple]
    dies_at: Callable[[Warehouse], StoredTable]
    result: Callable[[Warehouse], DataFrame]
    statement: str


def make_dense_health_scenario(rows: list[tuple]) -> ReplayScenario:
    def start_query(
        source: FakeStreamSource, dataset: Dataset, warehouse: Warehouse
    ) -> StreamingQuery:
        since = TimeRange.lookback(AS_OF).start
        return monitors.start_dense_health(
            source.stream, dataset.expected_limits(), warehouse, since, source.clock
        )

    return make_record_scenario(
        start_query, rows, "live_dense_health", "stream_dense_health"
    )


def make_alerts_scenario(rows: list[tuple]) -> ReplayScenario:
    def start_query(
        source: FakeStreamSource, dataset: Dataset, warehouse: Warehouse
    ) -> StreamingQuery:
        return monitors.start_stale_alerts(
            source.stream, dataset.limits(), warehouse, source.clock
        )

    return make_record_scenario(start_query, rows, "alerts", "stream_stale_alerts")


def make_record_scenario(
    start_query: Callable, rows: list[tuple], table_name: str, statement: str
) -> ReplayScenario:
    get_table = attrgetter(table_name)
    return ReplayScenario(
        start_query,
        "audit_records",
        rows,
        get_table,
        lambda warehouse: get_table(warehouse).read(),
        statement,
    )


REPLAY_SCENARIOS = {
    "raw load": ReplayScenario(
        lambda source, _, warehouse: loads.start_raw_load(source.stream, warehouse),
        "landing_files",
        FILES_IN_LANDING_ORDER,
        attrgetter("raw"),
        raw_lines,
        "stream_raw_load",
    ),
    "files to health": ReplayScenario(
        lambda source, dataset, warehouse: loads.start_files_to_health(
            source.stream, dataset.limits(), warehouse
        ),
        "landing_files",
        FILES_IN_LANDING_ORDER,
        attrgetter("live_facts"),
        lambda warehouse: warehouse.live_health.read(),
        "stream_files_to_health",
    ),
    "dedup": ReplayScenario(
        lambda source, _, warehouse: loads.start_dedup(source.stream, warehouse),
        "audit_records",
        SHUFFLED_RECORDS,
        attrgetter("distinct_records"),
        loads.distinct_records,
        "stream_dedup_records",
    ),
    "minute facts": make_record_scenario(
        lambda source, _, warehouse: windows.start_minute_facts(
            source.stream, warehouse
        ),
        SHUFFLED_RECORDS,
        "live_facts",
        "stream_minute_facts",
    ),
    "sparse health": make_record_scenario(
        lambda source, dataset, warehouse: windows.start_sparse_health(
            source.stream, dataset.limits(), warehouse
        ),
        SHUFFLED_RECORDS,
        "live_health",
        "stream_health",
    ),
    "sliding lag": make_record_scenario(
        lambda source, _, warehouse: windows.start_sliding_lag(
            source.stream, warehouse
        ),
        SHUFFLED_RECORDS,
        "sliding_lag",
        "stream_sliding_lag",
    )._replace(result=windows.sliding_lag),
    "status board": make_record_scenario(
        lambda source, dataset, warehouse: monitors.start_status_board(
            source.stream, dataset.limits(), warehouse, source.clock
        ),
        SHUFFLED_RECORDS,
        "status_board",
        "stream_current_health",
    ),
    "dense health in load order": make_dense_health_scenario(RECORDS_IN_LOAD_ORDER),
    "dense health in any order": make_dense_health_scenario(SHUFFLED_RECORDS),
    "alerts in load order": make_alerts_scenario(RECORDS_IN_LOAD_ORDER),
    "alerts in any order": make_alerts_scenario(SHUFFLED_RECORDS),
}


@pytest.fixture(scope="module")
def feed_in_batches(stopping_at):
    """Deliver rows in four batches over three days, restarting the job for each and injecting a crash in the third."""

    def run_batches(
        source: FakeStreamSource,
        rows: list[tuple],
        start_query: Callable[[], StreamingQuery],
        crash_table: StoredTable,
    ) -> None:
        for batch_index, now in enumerate(
            [at("00:02"), at("03:00", 9), at("11:00", 9), AS_OF]
        ):
            source.now = now
            source.deliver(
                rows[len(rows) * batch_index // 4 : len(rows) * (batch_index + 1) // 4]
            )
            with stopping_at(crash_table) if batch_index == 2 else nullcontext():
                start_query().awaitTermination()

    return run_batches


@pytest.fixture(scope="module")
def replayed(spark, odd_dir, tmp_path_factory, feed_in_batches, request):
    root = tmp_path_factory.mktemp("replays")
    dataset = Dataset(spark, odd_dir)

    def run_scenario(name: str) -> DataFrame:
        scenario = REPLAY_SCENARIOS[name]
        folder = root / name.replace(" ", "_")
        source = FakeStreamSource(spark, folder, scenario.source)
        warehouse = Warehouse(spark, str(folder))
        feed_in_batches(
            source,
            scenario.rows,
            lambda: scenario.start(source, dataset, warehouse),
            scenario.dies_at(warehouse),
        )
        return scenario.result(warehouse)

    yield from run_concurrently(request, run_scenario)


def test_ingest_deduplicates_snapshots_across_batches(spark, tmp_path, feed_in_batches):
    source = FakeStreamSource(spark, tmp_path, "feed_snapshots")
    archive = AuditArchive(spark, str(tmp_path / "archive"))

    def start_query() -> StreamingQuery:
        return loads.start_ingest(source.stream, archive, str(tmp_path / "checkpoint"))

    feed_in_batches(source, TABLES["feed_snapshots"], start_query, archive.manifest)
    assert count_records(archive.records()) == expected_record_counts(
        MESSAGE_BY_SNAPSHOT
    )
    assert archive.failures().count() == list(MESSAGE_BY_SNAPSHOT.values()).count(None)


def test_invalid_lines_are_quarantined_and_restart_is_idempotent(
    spark, odd_dir, warehouse
):
    dataset = Dataset(spark, odd_dir)
    for _ in range(2):
        loads.start_files_to_health(
            dataset.stream("landing_files"), dataset.limits(), warehouse
        ).awaitTermination()
    quarantined = collect_sorted_rows(read_quarantined_lines(warehouse), "reason")
    assert set(quarantined) == {("not_json_object",), ("no_feed",), ("bad_fetch_ts",)}
    assert (
        len(quarantined) + read_clean_entities(warehouse).count()
        == raw_lines(warehouse).count()
    )
    assert warehouse.raw.version() == 1


def test_alert_is_opened_closed_split_and_retracted(spark, warehouse):
    def advance(now: str, *fetch_times: str) -> list[tuple]:
        polls_df = records(
            spark, [make_record("trips", at(fetch_time)) for fetch_time in fetch_times]
        )
        monitors.advance_alerts(polls_df, default_limits(spark), warehouse, at(now))
        return collect_sorted_rows(
            warehouse.alerts.read(), "opened_at_utc", "closed_at_utc", "silent_s"
        )

    assert advance("10:03:00", "10:00") == []
    assert advance("10:03:01") == [(at("10:03"), None, 181)]
    assert advance("10:10:00", "10:10") == [(at("10:03"), at("10:10"), 600)]
    assert advance("10:11:00", "10:04") == [
        (at("10:03"), at("10:04"), 240),
        (at("10:07"), at("10:10"), 360),
    ]
    assert advance("10:12:00", "10:02", "10:07") == []


def test_state_compaction_does_not_recompute_dense_health(spark, warehouse):
    def advance(now: str, *polls: tuple) -> None:
        monitors.advance_dense_health(
            records(spark, polls),
            default_limits(spark),
            warehouse,
            at("10:00"),
            at(now),
        )

    advance("10:30", make_record("trips", at("10:00"), at("10:00")))
    advance("11:00", make_record("trips", at("10:40"), at("10:40")))
    warehouse.bucket_state.consolidate()
    advance("11:05")
    assert collect_sorted_rows(
        warehouse.live_dense_health.read(since=2), "bucket_start_utc"
    ) == [(at("11:00"),)]


def test_running_stream_writes_failing_buckets_while_source_is_idle(
    spark, tmp_path, warehouse
):
    source = FakeStreamSource(spark, tmp_path)
    table = warehouse.live_dense_health
    source.now = at("10:05")
    source.deliver([make_record("trips", at("10:04"), at("10:04"))])
    limits = default_limits(spark)
    trigger_interval = timedelta(seconds=0.5)
    query = monitors.start_dense_health(
        source.stream, limits, warehouse, at("10:00"), source.clock, trigger_interval
    )
    try:
        deadline = time.monotonic() + 120
        while table.version() < 2 and query.isActive and time.monotonic() < deadline:
            if table.exists():
                source.now = at("10:17")
            time.sleep(0.2)
    finally:
        query.stop()
    statuses = collect_sorted_rows(table.read(), "bucket_start_utc", "health_status")
    assert statuses == [
        (at("10:00"), "OK"),
        (at("10:05"), "FAIL"),
        (at("10:10"), "FAIL"),
    ]


def test_restart_without_new_records_advances_evaluation_time(
    spark, tmp_path, warehouse
):
    source = FakeStreamSource(spark, tmp_path)
    source.deliver([make_record("trips", at("10:00"), at("10:00"))])
    for now, expected_status in [(at("10:01"), "OK"), (at("10:04"), "FAIL")]:
        source.now = now
        monitors.start_status_board(
            source.stream, default_limits(spark), warehouse, source.clock
        ).awaitTermination()
        assert collect_sorted_rows(warehouse.status_board.read(), "health_status") == [
            (expected_status,)
        ]


def test_lateness_is_measured_against_each_records_own_load_time(
    spark, tmp_path, warehouse
):
    source = FakeStreamSource(spark, tmp_path)
    source.deliver(
        [
            make_record("trips", at(fetch_time), at(fetch_time), loaded=at("09:00"))
            for fetch_time in ("07:59:59", "08:00")
        ]
    )
    source.deliver([make_record("trips", at("17:00", 20), at("17:00", 20))])
    windows.start_minute_facts(
        source.stream, warehouse, lateness=timedelta(hours=1)
    ).awaitTermination()
    assert collect_sorted_rows(warehouse.live_facts.read(), "minute_utc") == [
        (at("08:00"),),
        (at("17:00", 20),),
    ]


def test_deduplication_uses_no_stateful_operators(spark, tmp_path, warehouse):
    source = FakeStreamSource(spark, tmp_path)
    for _ in range(2):
        source.deliver(
            [
                make_record("trips", at("08:00"), entity=None, payload=payload)
                for payload in (None, "a", "a")
            ]
        )
    query = loads.start_dedup(source.stream, warehouse)
    query.awaitTermination()
    assert [progress.stateOperators for progress in query.recentProgress] == [[], []]
    assert collect_sorted_rows(loads.distinct_records(warehouse), "payload") == [
        (None,),
        ("a",),
    ]


def test_batch_replayed_after_write_is_not_double_counted(
    spark, tmp_path, warehouse, monkeypatch
):
    source = FakeStreamSource(spark, tmp_path)
    original_merge = windows.merge
    source.deliver([make_record("trips", at("02:30"), at("02:29"))])

    def merge_then_fail(*args) -> None:
        original_merge(*args)
        raise OSError("stopped after storing")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped after storing"
    ):
        patch.setattr(windows, "merge", merge_then_fail)
        windows.start_sliding_lag(source.stream, warehouse).awaitTermination()
    windows.start_sliding_lag(source.stream, warehouse).awaitTermination()
    assert (
        collect_sorted_rows(windows.sliding_lag(warehouse), "record_count", "avg_lag_s")
        == [(1, 60)] * 3
    )


@pytest.fixture(scope="module")
def feeds_rewritten(spark, odd_dir, tmp_path_factory, request):
    """The ``feed_type`` of every row a job writes, across all its tables, in response to one late ``trips`` record."""
    root = tmp_path_factory.mktemp("late")
    dataset = Dataset(spark, odd_dir)
    fetch_timestamps = [
        at(f"{hour:02}:00", day) for day in (8, 9) for hour in range(0, 18, 3)
    ]
    on_time_rows = [
        make_record(feed, ts, ts)
        for feed in ("trips", "vehicles", "alerts")
        for ts in fetch_timestamps
    ]
    late_rows = [make_record("trips", at("03:01"), at("03:01"), loaded=AS_OF)]

    def run_scenario(name: str) -> list[str]:
        scenario = REPLAY_SCENARIOS[name]
        folder = root / name.replace(" ", "_")
        source = FakeStreamSource(spark, folder, scenario.source)
        warehouse = Warehouse(spark, str(folder / "warehouse"))
        for rows in (on_time_rows, late_rows):
            existing_paths = set(folder.glob("warehouse/**/*.parquet"))
            landing_files = [
                (make_object_key(row[1], row[0]), row[-1], line(row)) for row in rows
            ]
            source.deliver(
                landing_files if scenario.source == "landing_files" else rows
            )
            scenario.start(source, dataset, warehouse).awaitTermination()
        written_tables = [
            pq.ParquetFile(path).read()
            for path in set(folder.glob("warehouse/**/*.parquet")) - existing_paths
        ]
        return [
            feed
            for table in written_tables
            if "feed_type" in table.column_names
            for feed in table["feed_type"].to_pylist()
        ]

    yield from run_concurrently(request, run_scenario)


@pytest.mark.parametrize(
    "name",
    [
        "minute facts",
        "sparse health",
        "sliding lag",
        "files to health",
        "dense health in any order",
        "alerts in any order",
    ],
)
def test_late_record_does_not_rewrite_other_feeds(feeds_rewritten, name):
    assert set(feeds_rewritten[name].result()) == {"trips"}
