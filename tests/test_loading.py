from __future__ import annotations

import pytest

from feedvitals.functions.clocks import timestamp_to_utc
from feedvitals.operators.deliveries import (
    filter_completed_files,
    deduplicate_deliveries,
)
from feedvitals.plans import loading
from feedvitals.plans.models import seed_limits
from feedvitals.queries import sql
from feedvitals.sources.inputs import read_input
from feedvitals.sources.landing import read_landing, stream_landing
from feedvitals.streaming.loads import start_raw_load
from tests.comparing import assert_same_rows, connect_duckdb
from tests.tables import (
    CSV_HEADER,
    at,
    make_df,
    make_object_key,
    write_landing_file,
    collect_sorted_rows,
)

FIRST = make_object_key("trips", "2026-03-08T02:30:00Z")
SECOND = make_object_key("night bus", "2026-03-09T02:30:00Z")


def test_landing_files_with_colons_in_paths_are_loaded_once(spark, tmp_path, warehouse):
    write_landing_file(tmp_path, FIRST, "\né\r\n \t\nx\r\r\né")
    write_landing_file(tmp_path, f"{SECOND}.tmp", "unfinished")
    for _ in range(2):
        loading.load_files(
            filter_completed_files(read_landing(spark, str(tmp_path))), warehouse
        )

    lines = collect_sorted_rows(
        loading.raw_lines(warehouse),
        "file_row_number",
        "raw",
        "filename",
        timestamp_to_utc("load_ts"),
    )
    assert lines == [
        (line_number, text, FIRST, at("03:00"))
        for line_number, text in [(2, "é"), (4, "x\r"), (5, "é")]
    ]


def test_landed_since_skips_older_files(spark, tmp_path):
    write_landing_file(tmp_path, FIRST, "a\n")
    write_landing_file(tmp_path, SECOND, "b\n", at("04:00"))
    assert collect_sorted_rows(
        read_landing(spark, str(tmp_path), landed_since=at("04:00")), "object_key"
    ) == [(SECOND,)]


def test_landing_stream_loads_new_files_regardless_of_age(spark, tmp_path, warehouse):
    for key, landed_at in [(FIRST, at("03:00", 30)), (SECOND, at("03:00", 1))]:
        write_landing_file(tmp_path, key, "a\n", landed_at)
        start_raw_load(
            stream_landing(spark, str(tmp_path)), warehouse
        ).awaitTermination()
    assert collect_sorted_rows(loading.raw_lines(warehouse), "filename") == [
        (SECOND,),
        (FIRST,),
    ]


def test_empty_file_is_marked_loaded_but_interrupted_load_is_not(
    spark, warehouse, stopping_at
):
    def load(*deliveries: tuple) -> None:
        loading.load_files(
            deduplicate_deliveries(make_df(spark, "landing_files", deliveries)),
            warehouse,
        )

    later_deliveries = [
        (FIRST, at("04:00"), "too late\n"),
        (SECOND, at("04:00"), "b\n"),
    ]
    load((FIRST, at("03:00"), ""))
    with stopping_at(warehouse.raw):
        load(*later_deliveries)
    load(*later_deliveries)
    assert collect_sorted_rows(loading.raw_lines(warehouse), "filename", "raw") == [
        (SECOND, "b")
    ]


def test_repeated_validation_routes_each_line_to_clean_or_quarantine_once(
    spark, odd_dir, warehouse
):
    raw_df = read_input(spark, odd_dir, "raw_entities")
    for _ in range(2):
        loading.validate_and_quarantine(raw_df, warehouse)
    clean_df = loading.read_clean_entities(warehouse)
    quarantined_df = loading.read_quarantined_lines(warehouse)
    assert_same_rows(
        clean_df.select(raw_df.columns).union(quarantined_df.select(raw_df.columns)),
        raw_df,
    )


def test_seeding_overwrites_limits_and_preserves_feed_names(tmp_path, warehouse):
    for index, body in enumerate(
        ["gone,1,2,3\n", ' Bús\t,180,,0\n"a, ""b""\nc",,,\n"",1,1,1\n']
    ):
        path = tmp_path / f"{index}.csv"
        path.write_text(CSV_HEADER + body, encoding="utf-8")
        seed_limits(str(path), warehouse)
    limits = collect_sorted_rows(warehouse.limits.read())
    assert limits == [
        ("", 1, 1, 1),
        (" Bús\t", 180, None, 0),
        ('a, "b"\nc', None, None, None),
    ]


@pytest.mark.parametrize(
    "text",
    [
        CSV_HEADER + "trips,1.5,2,3\n",
        CSV_HEADER + "trips,soon,2,3\n",
        "a,b,c,d\ntrips,1,2,3\n",
    ],
)
def test_malformed_limits_file_is_rejected(tmp_path, warehouse, text):
    path = tmp_path / "limits.csv"
    path.write_text(text)
    with pytest.raises(Exception, match="MALFORMED_RECORD|header does not conform"):
        seed_limits(str(path), warehouse)
    assert not warehouse.limits.exists()
