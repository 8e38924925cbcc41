"""Tests for how the table maintenance jobs handle late-arriving rows, reruns and interrupted runs."""

from __future__ import annotations

from datetime import datetime
from functools import partial
from pathlib import Path

import pytest

from feedvitals.functions.spans import TimeRange
from feedvitals.operators.facts import stamp_task
from feedvitals.operators.metrics import rollup
from feedvitals.plans import entity_tables, merges, models, rebuild, staging
from feedvitals.plans.models import ModelRun
from feedvitals.sources.limits import default_limits, expected_feeds
from tests.tables import (
    at,
    make_df,
    make_object_key,
    line,
    raw_row,
    make_record,
    records,
    collect_sorted_rows,
)

ON_TIME_RECORD = make_record("trips", at("02:00:10"), at("01:59:50"))
LATE_RECORD = make_record("trips", at("02:00:40"), at("02:00:30"), loaded=at("02:20"))
REGRESSED_HEADER_RECORD = make_record("trips", at("02:01:10"), at("01:59:00"))


def raw(spark, *audit_records):
    return make_df(spark, "raw_entities", map(raw_row, audit_records))


def test_rebuild_includes_late_rows_and_recovers_on_rerun(
    spark, warehouse, stopping_at
):
    def run_rebuild(time_of_day: str) -> None:
        rebuild.run_daily_rebuild(
            raw(spark, ON_TIME_RECORD, LATE_RECORD),
            default_limits(spark),
            warehouse,
            at(time_of_day),
            hours=1,
        )

    with stopping_at(warehouse.rebuilt_facts):
        run_rebuild("02:10")
    assert not warehouse.dense_health.exists()
    run_rebuild("02:10")
    with stopping_at(warehouse.dense_health):
        run_rebuild("02:30")
    assert (
        collect_sorted_rows(warehouse.dense_health.read(), "latest_fetch_ts_utc")
        == [(at("02:00:10"),)] * 2
    )
    run_rebuild("02:30")
    buckets = collect_sorted_rows(
        warehouse.dense_health.read(), "latest_fetch_ts_utc", "created_ts_utc"
    )
    assert buckets == [(at("02:00:40"), at("02:30"))] * 6


def test_minutes_before_lookback_window_are_updated_only_by_backfill(spark, warehouse):
    polls = [
        ON_TIME_RECORD,
        LATE_RECORD,
        make_record("unlisted", at("02:00"), at("02:00")),
    ]
    entities_df = records(spark, polls)
    table = warehouse.rebuilt_facts
    for time_of_day in ("02:10", "03:30"):
        rebuild.rebuild_minute_facts(
            raw(spark, *polls), warehouse, at(time_of_day), hours=1
        )
    facts = collect_sorted_rows(table.read(), "feed_type", "latest_fetch_ts_utc")
    assert facts == [("trips", at("02:00:10")), ("unlisted", at("02:00"))]

    def backfill(end: str) -> None:
        feeds = expected_feeds(spark)
        time_range = TimeRange(at("02:00"), at(end))
        rebuild.backfill_minute_facts(
            entities_df,
            feeds,
            table,
            time_range,
            lambda df: stamp_task(df, at("04:00")),
        )

    with pytest.raises(ValueError, match="whole minutes"):
        backfill("02:00:30")
    backfill("02:01")
    assert collect_sorted_rows(table.read(), "feed_type", "latest_fetch_ts_utc") == [
        ("trips", at("02:00:40"))
    ]


def test_incremental_run_skips_late_rows_and_first_minute_of_latest_bucket(
    spark, warehouse, stopping_at
):
    def run_incremental(time_of_day: str) -> None:
        raw_df = raw(spark, ON_TIME_RECORD, LATE_RECORD, REGRESSED_HEADER_RECORD)
        models.update_models(
            raw_df,
            default_limits(spark),
            warehouse,
            ModelRun(at(time_of_day), f"run at {time_of_day}"),
        )

    run_incremental("02:01")
    with stopping_at(warehouse.sparse_health):
        run_incremental("02:30")
    run_incremental("02:30")
    facts = collect_sorted_rows(
        warehouse.minute_facts.read(), "latest_fetch_ts_utc", "dbt_invocation_id"
    )
    assert facts == [(at("02:00:10"), "run at 02:01"), (at("02:01:10"), "run at 02:30")]
    assert collect_sorted_rows(
        warehouse.sparse_health.read(), "latest_source_ts_utc"
    ) == [(at("01:59:00"),)]


def test_incremental_run_is_idempotent(spark, warehouse):
    for run in [ModelRun(at("02:30"), "one")] * 2:
        models.update_models(
            raw(spark, ON_TIME_RECORD, REGRESSED_HEADER_RECORD),
            default_limits(spark),
            warehouse,
            run,
        )
        assert collect_sorted_rows(
            warehouse.sparse_health.read(), "latest_source_ts_utc"
        ) == [(at("01:59:50"),)]


def test_incremental_run_tolerates_sentinel_dates(spark, warehouse):
    sentinels = [
        make_record("trips", fetch_ts, at("02:00"), loaded=at("02:00"))
        for fetch_ts in (datetime.min, datetime.max)
    ]
    for run_id in ("one", "two"):
        models.update_models(
            raw(spark, *sentinels),
            default_limits(spark),
            warehouse,
            ModelRun(at("03:00"), run_id),
        )
    assert warehouse.sparse_health.days() == ["0001-01-01", "9999-12-31"]


@pytest.mark.parametrize(
    ("clock", "failed"), [("02:20:00", []), ("02:20:01", [("recent",)])]
)
def test_full_build_passes_only_if_all_checks_pass(spark, warehouse, clock, failed):
    run = ModelRun(at(clock), "full")
    passed = models.run_full_build(
        raw(spark, ON_TIME_RECORD), default_limits(spark), ["trips"], warehouse, run
    )
    report_df = models.read_check_report(warehouse, run.time)
    assert (
        passed,
        report_df.count(),
        collect_sorted_rows(report_df.where("NOT passed"), "check_name"),
    ) == (not failed, 20, failed)


def test_merge_processes_each_load_exactly_once(spark, warehouse, stopping_at):
    entities_df = records(spark, [ON_TIME_RECORD, LATE_RECORD, REGRESSED_HEADER_RECORD])
    merges.merge_minute_facts(entities_df, warehouse, 1, at("02:20"))
    with stopping_at(warehouse.merged_facts):
        merges.merge_minute_facts(entities_df, warehouse, 2)
    for run_id, until in [(2, None), (1, at("02:20")), (3, None)]:
        merges.merge_minute_facts(entities_df, warehouse, run_id, until)
    merged = collect_sorted_rows(
        warehouse.merged_facts.read(), "latest_fetch_ts_utc", "first_run", "last_run"
    )
    assert merged == [(at("02:00:40"), 1, 2), (at("02:01:10"), 1, 1)]


def test_entity_state_keeps_latest_record_across_days(spark, warehouse):
    entities_df = records(
        spark,
        [
            make_record("trips", at("10:00"), entity="kept"),
            make_record("trips", at("10:00", 7), entity="kept", loaded=at("12:00")),
            make_record("trips", at("10:00"), entity="deleted"),
            make_record(
                "trips",
                at("10:00", 9),
                entity="deleted",
                payload='{"is_deleted": true}',
            ),
        ],
    )
    for until in (at("11:00"), None):
        merges.merge_entity_state(entities_df, warehouse, until)
    state = collect_sorted_rows(
        warehouse.entity_state.read(), "entity_id", "fetch_ts_utc", "is_deleted"
    )
    assert state == [("deleted", at("10:00", 9), True), ("kept", at("10:00"), False)]


def test_merging_one_entity_reads_and_writes_one_bucket(spark, warehouse, monkeypatch):
    table, buckets_read = warehouse.entity_state, []
    entities_df = records(
        spark, [make_record("trips", at("10:00"), entity=str(n)) for n in range(200)]
    )
    merges.merge_entity_state(entities_df, warehouse)
    original_read = table.read
    with monkeypatch.context() as patch:
        patch.setattr(
            table, "read", lambda days: buckets_read.extend(days) or original_read(days)
        )
        merges.merge_entity_state(
            records(spark, [make_record("trips", at("10:00", 9), entity="7")]),
            warehouse,
        )
    assert len(buckets_read) == 1 and table.days(since=1) == buckets_read
    assert (
        collect_sorted_rows(table.read(since=1), "entity_id"),
        table.read().count(),
    ) == ([("7",)], 200)


@pytest.mark.parametrize("stored", [False, True])
def test_out_of_order_load_is_processed(spark, warehouse, stored):
    first = make_record("trips", at("02:00"), at("02:00"), loaded=at("02:20"))
    second = make_record("trips", at("02:10"), at("02:10"), loaded=at("02:11"))
    for polls, run in [
        ([first], ModelRun(at("02:30"), "one")),
        ([first, second], ModelRun(at("02:40"), "two")),
    ]:
        warehouse.raw.append(raw(spark, polls[-1]))
        warehouse.raw.consolidate()
        models.update_minute_facts(
            warehouse.raw if stored else raw(spark, *polls), warehouse, run
        )
    assert collect_sorted_rows(warehouse.minute_facts.read(), "minute_utc") == [
        (at("02:00"),),
        (at("02:10"),),
    ]
    assert collect_sorted_rows(warehouse.staged_clocks.read(), "lines") == [(1,), (1,)]


def test_rebuild_parses_only_new_loads_and_prunes_old_partitions(
    spark, warehouse, monkeypatch
):
    history = [
        raw_row(make_record("trips", at("09:00", day), at("09:00", day)))
        for day in range(1, 11)
    ]
    history.append(raw_row(make_record("alerts", at("09:00", 2), at("08:00", 2))))
    misdated_record = make_record("vehicles", at("09:58", 11), at("09:58", 11))
    new_rows = [
        (
            line(misdated_record),
            misdated_record[-1],
            make_object_key("vehicles", "2020-01-01T00:00:00Z"),
            1,
        )
    ]

    def run_rebuild(rows: list[tuple], run_time: datetime, hours: int = 48) -> None:
        rebuild.run_daily_rebuild(
            make_df(spark, "raw_entities", rows),
            default_limits(spark),
            warehouse,
            run_time,
            hours,
        )

    run_rebuild(history, at("10:00", 10), hours=240)
    run_rebuild(history, at("09:00", 11))
    parsed_counts = []
    days_read = set()
    original_clocks = staging._clocks
    monkeypatch.setattr(
        staging,
        "_clocks",
        lambda lines, strict: parsed_counts.append(lines.count())
        or original_clocks(lines, strict),
    )
    original_read = warehouse.rebuilt_facts.read
    monkeypatch.setattr(
        warehouse.rebuilt_facts,
        "read",
        lambda days: days_read.update(days) or original_read(days),
    )
    run_rebuild(history + new_rows, at("10:00", 11))

    assert parsed_counts == [1] and min(days_read) == "2026-03-09"
    latest_df = warehouse.dense_health.read().where(
        "created_ts_utc = TIMESTAMP_NTZ '2026-03-11 10:00:00'"
    )
    assert collect_sorted_rows(latest_df.groupBy("feed_type").count()) == [
        ("alerts", 576),
        ("trips", 576),
        ("vehicles", 1),
    ]


def test_backfill_before_lookback_window_is_reflected_in_next_rebuild(spark, warehouse):
    def rebuild_and_collect_fetch_times() -> set[tuple]:
        rebuild.rebuild_dense_health(
            default_limits(spark), warehouse, at("10:00", 12), hours=1
        )
        return set(
            collect_sorted_rows(warehouse.dense_health.read(), "latest_fetch_ts_utc")
        )

    def backfill(*polls: tuple) -> None:
        feeds = expected_feeds(spark)
        time_range = TimeRange(at("02:00"), at("03:00"))
        add_audit_columns = partial(stamp_task, run_time=at("04:00"))
        rebuild.backfill_minute_facts(
            records(spark, polls),
            feeds,
            warehouse.rebuilt_facts,
            time_range,
            add_audit_columns,
        )

    for polls, expected in [
        ([ON_TIME_RECORD], {(at("02:00:10"),)}),
        ([LATE_RECORD], {(at("02:00:40"),)}),
        ([], set()),
    ]:
        backfill(*polls)
        assert rebuild_and_collect_fetch_times() == expected


def test_published_views_expose_last_completed_rebuild_to_other_sessions(
    spark, warehouse, stopping_at
):
    def run_rebuild(time_of_day: str) -> None:
        raw_df = raw(spark, ON_TIME_RECORD, LATE_RECORD, REGRESSED_HEADER_RECORD)
        rebuild.run_daily_rebuild(
            raw_df,
            default_limits(spark),
            warehouse,
            at(time_of_day),
            hours=1,
            database="shared",
        )

    def read_published_views() -> list[list[tuple]]:
        views = ("feed_minute_facts", "feed_health_5m", "feed_health_metrics")
        return [
            collect_sorted_rows(spark.newSession().sql(f"SELECT * FROM shared.{view}"))
            for view in views
        ]

    run_rebuild("02:10")
    run_rebuild("03:05")
    health_df = warehouse.dense_health.read()
    expected = [
        collect_sorted_rows(warehouse.rebuilt_facts.read()),
        collect_sorted_rows(health_df),
        collect_sorted_rows(rollup(health_df, dimensions=["feed"])),
    ]
    assert read_published_views() == expected and len(expected[1]) == 13
    with stopping_at(warehouse.dense_health):
        run_rebuild("02:40")
    assert read_published_views() == expected

    spark.sql("DROP DATABASE shared CASCADE")
    for statement in (
        max(Path(warehouse.folder, "published").glob("*.sql"))
        .read_text()
        .split(";\n")[:-1]
    ):
        spark.sql(statement)
    assert read_published_views() == expected


def test_rebuilding_entity_table_partitions_creates_no_duplicates(spark, warehouse):
    payload = '{"vehicle": {"position": {"latitude": 1.5}}, "alert": {"informed_entity": [{"stop_id": "s"}, {}]}}'
    entities_df = records(
        spark,
        [make_record("trips", at("10:00", day), payload=payload) for day in (7, 8)],
    )
    for days in (None, ["2026-03-08"]):
        entity_tables.build_entity_tables(entities_df, warehouse, days)
    assert (
        collect_sorted_rows(warehouse.vehicle_positions.read(), "latitude", "longitude")
        == [(1.5, None)] * 2
    )
    assert collect_sorted_rows(
        warehouse.alert_targets.read(["2026-03-08"]), "item_no", "stop_id"
    ) == [(1, "s"), (2, None)]
    assert warehouse.stop_updates.read().count() == 0
