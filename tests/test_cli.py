from __future__ import annotations

import shlex
import uuid
from datetime import date

import pytest

from feedvitals.cli import main
from feedvitals.operators.metrics import DIMENSIONS, METRICS, resolve_terms
from feedvitals.operators.requests import (
    rejected_requests,
    resolve_synonyms,
    vocabulary,
)
from feedvitals.sources.feed_message import MessageSchema
from feedvitals.sources.inputs import read_input
from tests.tables import (
    CSV_HEADER,
    at,
    make_df,
    make_object_key,
    write_landing_file,
    line,
    make_record,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path, warehouse):
    """Provide a function that runs a CLI command against the warehouse and returns its output rows, if any."""

    def run_command(command: str, exit_code: int = 0) -> list[tuple] | None:
        output_path = tmp_path / uuid.uuid4().hex
        assert (
            main(
                [
                    *shlex.split(command),
                    "--warehouse",
                    warehouse.folder,
                    "--out",
                    str(output_path),
                ],
                spark,
            )
            == exit_code
        )
        return (
            collect_sorted_rows(spark.read.parquet(str(output_path)))
            if output_path.exists()
            else None
        )

    return run_command


def test_end_to_end_from_landing_files_to_metric_queries(run, tmp_path, capsys):
    record = make_record("ferries", at("02:58"), at("02:57:50"))
    write_landing_file(
        tmp_path, make_object_key("ferries", record[0]), line(record) + "\n"
    )
    (tmp_path / "limits.csv").write_text(CSV_HEADER + "ferries,500,900,30\n")
    now_option = "--now 2026-03-08T03:10:00Z"

    run(f"load --landing {tmp_path}")
    assert run(f"status {now_option}") == []
    run(f"seed {tmp_path}/limits.csv")
    assert run(f"status {now_option}")[0][-2:] == ("FAIL", "pipeline_stale")

    run(f"rebuild {now_option}")
    assert run(
        f"ask --metric buckets 'fail count' --by feed --last-hours 1 {now_option}"
    ) == [("ferries", 3, 1)]
    assert run("ask --fact lag --by status --day 2026-03-08 --exclude 02:00-03:05") == [
        ("FAIL", 10)
    ]
    metric_requests = [
        (1, "slots", [], None, 1, None, None, None),
        (2, "mood", [], None, None, None, None, None),
    ]
    write_tables(
        tmp_path,
        {
            "metric_requests": metric_requests,
            "metric_terms": [("slots", "bucket_count")],
        },
    )
    assert run(f"answer --data {tmp_path} --now 2026-03-08T03:12") == [
        (1, "bucket_count", *[None] * 5, 3.0)
    ]
    assert "unknown_term" in capsys.readouterr().out
    run("backfill --start 2026-03-08T02:00 --end 2026-03-08T04:00 --feeds trips")
    count_query = "SELECT count(*) AS n FROM rebuilt_facts UNION ALL SELECT count(*) FROM v_entities_canonical"
    assert run(f"sql '{count_query}'") == [(0,), (1,)]

    assert len(run(f"build {now_option}")) == 20
    run(f"build --feeds trips {now_option}", exit_code=1)
    run(f"update {now_option}")
    assert run("screen") == []
    assert run(f"status --screened {now_option}") == run(f"status {now_option}")
    assert run(f"compact --landing {tmp_path}")[0][:4] == (
        "ferries",
        "2026-03-08",
        1,
        1,
    )
    run("tidy")
    assert "/minute_facts/write=00000001-" in capsys.readouterr().out


def test_jobs_run_on_data_directory(run, odd_dir, tmp_path, warehouse):
    assert len(run(f"ingest --data {odd_dir} --archive {tmp_path}/archive")) == 60
    assert run(f"ingest-to-health --data {odd_dir} --archive {tmp_path}/archive")
    run(f"merge --data {odd_dir} --run-number 1")
    run(f"stream alerts --data {odd_dir} --files-per-batch 1")
    assert {"live_health", "merged_facts", "entity_state", "alerts"} <= set(
        warehouse.tables()
    )
    assert run(f"query feed_snapshot --data {odd_dir} --now 2026-03-08T02:30")[0][
        -1
    ] == at("02:30")


def test_check_detects_stale_table_despite_fresh_raw_data(run, tmp_path, warehouse):
    def land_and_load(time_str: str) -> None:
        record = make_record("trips", at(time_str), at(time_str))
        write_landing_file(
            tmp_path,
            make_object_key("trips", record[0]),
            line(record) + "\n",
            at(time_str),
        )
        run(f"load --landing {tmp_path}")

    land_and_load("02:58")
    assert len(run("update --now 2026-03-08T03:00")) == 20
    land_and_load("04:58")
    versions = {
        name: table.version()
        for name, table in warehouse.tables().items()
        if name != "check_reports"
    }
    report = run("check --now 2026-03-08T05:00", exit_code=1)
    assert [row[3] for row in report if not row[-1]] == ["recent"]
    assert {row[4] for row in report if row[1] == "stg_entities_canonical"} == {2}
    assert all(
        getattr(warehouse, name).version() == version
        for name, version in versions.items()
    )
    run("update --now 2026-03-08T05:00")


def test_ad_hoc_and_saved_requests_share_time_ranges_and_synonyms(run, tmp_path):
    record = make_record("trips", at("00:00", 4), at("00:00", 4))
    now_option = "--now 2026-03-08T12:00"
    write_landing_file(
        tmp_path, make_object_key("trips", record[0]), line(record) + "\n"
    )
    run(f"load --landing {tmp_path}")
    run(f"rebuild --hours 120 {now_option}")
    time_filters = [(72, None), (None, date(2026, 3, 5)), (None, None)]
    metric_requests = [
        (request_id, "buckets", [], None, *time_filter, None, None)
        for request_id, time_filter in enumerate(time_filters)
    ]
    write_tables(
        tmp_path,
        {
            "metric_requests": metric_requests,
            "metric_terms": [("slots", "bucket_count")],
        },
    )

    saved_results = [row[-1] for row in run(f"answer --data {tmp_path} {now_option}")]
    options = ["--last-hours 72", "--day 2026-03-05", ""]
    ad_hoc_results = [
        run(f"ask --metric slots --data {tmp_path} {option} {now_option}")[0][0]
        for option in options
    ]
    assert saved_results == ad_hoc_results == [72 * 12, 24 * 12, 108 * 12]


def test_ad_hoc_and_saved_requests_resolve_every_term(spark, sample_dir):
    terms_df = vocabulary(spark, read_input(spark, sample_dir, "metric_terms"))
    canonical_names = {
        term: name
        for term, name in terms_df.collect()
        if name in (*METRICS, *DIMENSIONS)
    }
    synonyms = resolve_synonyms(canonical_names, terms_df)
    assert {"tail lag", "buckets"} <= set(canonical_names)
    assert all(
        resolve_terms([term], [*METRICS, *DIMENSIONS], synonyms) == [name]
        for term, name in canonical_names.items()
    )
    request_terms = [
        (term, []) if name in METRICS else ("buckets", [term])
        for term, name in canonical_names.items()
    ]
    requests_df = make_df(
        spark,
        "metric_requests",
        [
            (request_id, *terms, *[None] * 5)
            for request_id, terms in enumerate(request_terms)
        ],
    )
    assert rejected_requests(requests_df, terms_df).collect() == []


@pytest.mark.parametrize("command", ["ingest", "ingest-to-health", "stream ingest"])
def test_ingest_commands_preserve_custom_schema_fields_through_load(
    run, tmp_path, command
):
    (tmp_path / "schema.desc").write_bytes(
        MessageSchema.built_in(Entity={9: ("note", "string")}).descriptor_set
    )
    write_tables(
        tmp_path,
        {
            "feed_snapshots": [(1, "trips", "t", b"\x12\x03\x4a\x01x", None)],
            "feed_thresholds": [],
        },
    )
    run(
        f"{command} --data {tmp_path} --archive {tmp_path}/archive --descriptor-set {tmp_path}/schema.desc"
    )
    run(f"load --landing {tmp_path}/archive")
    ((raw_json,),) = run("sql 'SELECT raw FROM v_entities_canonical'")
    assert raw_json.endswith('"payload":{"note":"x"}}')


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("query health_cube", "needs --data"),
        ("query poll_summary --now 2026-03-08", "does not take"),
        ("stream x", "Choose"),
    ],
)
def test_invalid_arguments_exit_with_descriptive_error(run, command, complaint):
    with pytest.raises(SystemExit, match=complaint):
        run(command)
