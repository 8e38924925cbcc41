"""Tests for parsing payloads into typed tables without caching them. All payloads are synthetic."""

from __future__ import annotations

from datetime import datetime

from feedvitals.plans.entity_tables import build_entity_tables
from feedvitals.queries.dataset import Dataset
from feedvitals.sources.warehouse import Warehouse
from tests.measuring import collect_stage_metrics
from tests.tables import at, make_record, records, collect_sorted_rows, write_tables


def test_bytes_read_per_stage_are_bounded_by_archive_size(spark, tmp_path, warehouse):
    stops_json = ", ".join(
        f'{{"stop_id": "s{n}", "arrival": {{"delay": {n}}}}}' for n in range(20)
    )
    payload = f'{{"trip_update": {{"stop_time_update": [{stops_json}]}}}}'
    rows = [
        make_record("trips", at("10:00"), entity=str(n), payload=payload)
        for n in range(2000)
    ]
    archive_df = Dataset(
        spark, write_tables(tmp_path, {"audit_records": rows})
    ).records()

    stages = collect_stage_metrics(
        spark, lambda: build_entity_tables(archive_df, warehouse)
    )
    assert (
        max(stage.bytes_read for stage in stages)
        < 10 * (tmp_path / "audit_records.parquet").stat().st_size
    )
    assert warehouse.stop_updates.read().count() == 40_000


def test_large_date_partition_is_split_across_write_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    rows = [
        make_record("trips", at("10:00"), entity=str(n), payload='{"vehicle": {}}')
        for n in range(2000)
    ]
    warehouse = Warehouse(session, str(tmp_path))
    build_entity_tables(records(session, rows).repartition(4), warehouse)
    positions_df = warehouse.vehicle_positions.read()
    assert len(positions_df.inputFiles()) == 4 and positions_df.count() == 2000


def test_message_keys_match_only_at_top_level_regardless_of_escapes_or_whitespace(
    spark, warehouse
):
    payloads = {
        "escaped": r'{"\u0076ehicle": {}, "trip\u005Fupdate": {}, "aler\u0074": {}}',
        "nested": '{"id": "alert", "other": {"vehicle": {}, "trip_update": {}}}',
        "plain": '{"vehicle" : {}, "trip_update"\n: {}, "alert":{}}',
    }
    rows = [
        make_record("trips", at("10:00"), entity=entity, payload=payload)
        for entity, payload in payloads.items()
    ]
    build_entity_tables(records(spark, rows), warehouse)
    for table in (
        warehouse.vehicle_positions,
        warehouse.stop_updates,
        warehouse.alert_targets,
    ):
        assert collect_sorted_rows(table.read(), "entity_id") == [
            ("escaped",),
            ("plain",),
        ]


def test_single_input_partition_is_split_across_write_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    rows = [
        make_record(
            f"feed{n % 200}", at("10:00"), entity=str(n), payload='{"vehicle": {}}'
        )
        for n in range(2000)
    ]
    warehouse = Warehouse(session, str(tmp_path))
    build_entity_tables(records(session, rows).coalesce(1), warehouse)
    rows_per_file_df = (
        warehouse.vehicle_positions.read()
        .selectExpr("input_file_name() AS file")
        .groupBy("file")
        .count()
    )
    row_counts = [row_count for _, row_count in rows_per_file_df.collect()]
    assert sum(row_counts) == 2000 and max(row_counts) < 700


def test_wrong_type_or_out_of_range_field_is_null(spark, warehouse):
    epoch_plus_5s = datetime(1970, 1, 1, 0, 0, 5)
    expected = {
        "5": (None, 5, 5, epoch_plus_5s),
        '"5"': ("5", None, None, epoch_plus_5s),
        "-5": (None, None, -5, None),
        "4294967295": (None, 4294967295, None, None),
        '""': ("", None, None, None),
        r'" \u00e9\"\n"': (' é"\n', None, None, None),
        **dict.fromkeys(
            ["4294967296", "5.0", "5e0", "true", "null", "[5]", '{"a": "5"}'],
            (None,) * 4,
        ),
    }
    stop_template = (
        '{"stop_id": ?, "stop_sequence": ?, "arrival": {"delay": ?, "time": ?}}'
    )
    payload_template = f'{{"trip_update": {{"stop_time_update": [{stop_template}]}}}}'
    rows = [
        make_record(
            "trips",
            at("10:00"),
            entity=value,
            payload=payload_template.replace("?", value),
        )
        for value in expected
    ]
    build_entity_tables(records(spark, rows), warehouse)
    stops_df = warehouse.stop_updates.read().select(
        "entity_id", "stop_id", "stop_sequence", "delay_s", "arrival_ts_utc"
    )
    assert {row[0]: row[1:] for row in stops_df.collect()} == expected
