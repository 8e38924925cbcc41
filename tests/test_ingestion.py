"""Ingestion tests that use snapshots encoded from known messages."""

from __future__ import annotations

import itertools
import json
from collections import Counter, defaultdict
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from google.protobuf import descriptor_pb2, json_format
from google.protobuf.message import DecodeError

from feedvitals.functions.clocks import MAX_EPOCH_SECONDS, floor_datetime
from feedvitals.operators.snapshots import decode_snapshots, to_audit_records
from feedvitals.plans.ingestion import _repartition_new_snapshots, ingest
from feedvitals.plans.loading import raw_lines
from feedvitals.queries import ingestion, sql, streams
from feedvitals.sources.audit_archive import AuditArchive
from feedvitals.sources.feed_message import MessageSchema
from feedvitals.sources.folders import Folder
from tests.comparing import connect_duckdb
from tests.odd_snapshots import (
    MESSAGE_BY_SNAPSHOT,
    SNAPSHOTS,
    count_records,
    expected_record_counts,
    get_header_timestamp,
)
from tests.odd_tables import LIMITS
from tests.tables import (
    at,
    encode,
    make_df,
    make_object_key,
    collect_sorted_rows,
    write_tables,
)


def expected_error_type(snapshot: tuple) -> str:
    return (snapshot[4] or "DecodeError").partition(":")[0]


def make_snapshot_df(spark, content: bytes):
    return make_df(
        spark, "feed_snapshots", [(1, "trips", "2026-03-08T02:30:00Z", content, None)]
    )


@pytest.mark.parametrize(
    "query",
    [
        ingestion.entity_records,
        ingestion.ingest_snapshots,
        streams.stream_ingest_snapshots,
    ],
)
def test_decoded_entities_match_encoded_messages(spark, odd_dir, query):
    assert count_records(query(spark, odd_dir)) == expected_record_counts(
        MESSAGE_BY_SNAPSHOT
    )


def test_decode_reports_header_and_entity_count_or_error(spark, odd_dir):
    def expected_row(snapshot: tuple, message: dict | None) -> tuple:
        if message is None:
            return *snapshot[:3], False, None, None, expected_error_type(snapshot)
        return (
            *snapshot[:3],
            True,
            get_header_timestamp(message),
            len(message["entity"]),
            None,
        )

    decoded_df = ingestion.snapshot_decode(spark, odd_dir).drop("error")
    assert collect_sorted_rows(decoded_df) == sorted(
        itertools.starmap(expected_row, MESSAGE_BY_SNAPSHOT.items())
    )


def test_payloads_follow_protobuf_json_mapping(spark, sample_dir):
    parse = MessageSchema.built_in().message_class().FromString

    def decode_row(row: dict) -> dict | None:
        try:
            return json_format.MessageToDict(
                parse(row["content"] or b""), preserving_proto_field_name=True
            )
        except DecodeError:
            return None

    rows = pq.read_table(f"{sample_dir}/feed_snapshots.parquet").to_pylist()
    expected = expected_record_counts(
        {tuple(row.values()): decode_row(row) for row in rows}
    )
    assert (
        expected
        and count_records(ingestion.ingest_snapshots(spark, sample_dir)) == expected
    )


def test_manifest_has_one_row_per_snapshot(spark, odd_dir):
    manifest = ingestion.ingest_manifest(spark, odd_dir).collect()
    rows_by_key = {(row.run_id, row.feed_type): row for row in manifest}
    assert len(manifest) == len(MESSAGE_BY_SNAPSHOT)
    for snapshot, message in MESSAGE_BY_SNAPSHOT.items():
        run_id, feed, fetch_ts, content, fetch_error = snapshot
        row = rows_by_key[run_id, feed]
        if message is None:
            assert row[2:9] == (
                fetch_ts,
                False,
                None,
                None,
                None,
                None,
                expected_error_type(snapshot),
            )
            assert (
                row.error == fetch_error
                if fetch_error
                else row.error.startswith("DecodeError: ")
            )
        else:
            assert row[2:7] == (
                fetch_ts,
                True,
                len(message["entity"]),
                make_object_key(feed, fetch_ts),
                len(content),
            )
            assert (row.jsonl_bytes == 1, row.error_type, row.error) == (
                not message["entity"],
                None,
                None,
            )


def test_run_status_reflects_full_partial_or_no_success(spark, odd_dir):
    results_by_run = defaultdict(list)
    for (run_id, _, fetch_ts, _, _), message in MESSAGE_BY_SNAPSHOT.items():
        results_by_run[run_id, fetch_ts].append(message is not None)
    expected = [
        (*run, sum(ok), ok.count(False), 200 if all(ok) else 207 if any(ok) else 500)
        for run, ok in results_by_run.items()
    ]
    assert {run[-1] for run in expected} == {200, 207, 500}
    assert collect_sorted_rows(ingestion.ingest_run_status(spark, odd_dir)) == sorted(
        expected
    )


def test_failure_streaks_match_reference_implementation(spark, odd_dir):
    expected = []
    for feed in {snapshot[1] for snapshot in MESSAGE_BY_SNAPSHOT}:
        polls = sorted(
            (poll for poll in MESSAGE_BY_SNAPSHOT if poll[1] == feed),
            key=lambda poll: (poll[2], poll[0]),
        )
        streaks = [
            list(streak)
            for _, streak in itertools.groupby(
                polls, lambda poll: MESSAGE_BY_SNAPSHOT[poll] is None
            )
        ]
        for streak, next_streak in itertools.zip_longest(streaks, streaks[1:]):
            if MESSAGE_BY_SNAPSHOT[streak[0]] is None:
                recovered_ts = next_streak and next_streak[0][2]
                expected.append(
                    (
                        feed,
                        streak[0][0],
                        streak[0][2],
                        streak[-1][2],
                        len(streak),
                        expected_error_type(streak[0]),
                        recovered_ts,
                    )
                )
    assert collect_sorted_rows(
        ingestion.ingest_failure_streaks(spark, odd_dir)
    ) == sorted(expected)


def test_silent_bucket_causes_match_reference_implementation(spark, odd_dir):
    def classify(message: dict | None) -> str:
        if message is None:
            return "failed"
        if not message["entity"]:
            return "empty"
        return (
            "usable"
            if 0 < (get_header_timestamp(message) or 0) <= MAX_EPOCH_SECONDS
            else "headerless"
        )

    counts_by_bucket = defaultdict(Counter)
    for (_, feed, fetch_ts, _, _), message in MESSAGE_BY_SNAPSHOT.items():
        if fetch_ts.endswith("Z"):
            counts_by_bucket[
                feed, floor_datetime(datetime.fromisoformat(fetch_ts), 300)
            ][classify(message)] += 1
    causes = ("failed", "empty", "headerless")
    expected = [
        (
            *bucket,
            *[counts[cause] for cause in causes],
            max(causes, key=counts.__getitem__),
        )
        for bucket, counts in counts_by_bucket.items()
        if not counts["usable"]
    ]
    assert collect_sorted_rows(
        ingestion.silent_bucket_causes(spark, odd_dir)
    ) == sorted(expected)


def test_files_are_partitioned_by_feed_and_date_with_all_keys_on_every_line(
    spark, tmp_path
):
    archive = AuditArchive(spark, str(tmp_path), prefix="audit")
    reports = ingest(
        make_snapshot_df(spark, encode({"entity": [{"id": "é"}, {}]})), archive
    )

    (file,) = tmp_path.glob("audit/trips/dt=2026-03-08/*.jsonl")
    assert [path for path in (tmp_path / "audit").rglob("*") if path.is_file()] == [
        file
    ]
    envelope = {
        "fetch_ts": "2026-03-08T02:30:00Z",
        "feed_type": "trips",
        "source_header_ts": None,
    }
    assert list(map(json.loads, file.read_bytes().splitlines())) == [
        {**envelope, "entity_id": "é", "payload": {"id": "é"}},
        {**envelope, "entity_id": "", "payload": {}},
    ]
    key = "audit/trips/dt=2026-03-08/trips_2026-03-08T02:30:00Z.jsonl"
    assert collect_sorted_rows(reports.manifest, "object_key", "jsonl_bytes") == [
        (key, file.stat().st_size)
    ]
    assert collect_sorted_rows(reports.run_status, "status_code") == [(200,)]


def test_decode_tolerates_invalid_utf8_and_header_int64_overflow(spark):
    content = encode({"header": {"timestamp": 2**63}, "entity": [{"id": b"v\xff"}]})
    decoded_df = to_audit_records(decode_snapshots(make_snapshot_df(spark, content)))
    assert collect_sorted_rows(decoded_df, "source_header_ts", "entity_id") == [
        (None, "v\ufffd")
    ]


def test_header_overflowing_int64_is_archived_unchanged(spark, tmp_path):
    archive = AuditArchive(spark, str(tmp_path))
    ingest(
        make_snapshot_df(
            spark, encode({"header": {"timestamp": 2**64 - 1}, "entity": [{}]})
        ),
        archive,
    )
    (file,) = tmp_path.rglob("*.jsonl")
    assert json.loads(file.read_bytes())["source_header_ts"] == 2**64 - 1
    assert collect_sorted_rows(archive.records(), "source_header_ts") == [(None,)]


def test_archive_round_trips_through_loader_with_partition_values(spark, odd_dir):
    loaded_df = ingestion.archive_round_trip(spark, odd_dir, cuts=["2026-03-09"])
    assert count_records(
        loaded_df.select(loaded_df.columns[4:])
    ) == expected_record_counts(MESSAGE_BY_SNAPSHOT)
    rows = loaded_df.collect()
    assert all(
        (row.folder_feed, row.folder_dt) == (row.feed_type, row.fetch_ts[:10])
        for row in rows
    )
    line_counts = Counter(row.filename for row in rows)
    assert sorted(row[:2] for row in rows) == [
        (name, n + 1) for name in sorted(line_counts) for n in range(line_counts[name])
    ]


def test_feed_names_cannot_cause_hidden_directories_or_path_traversal(spark, tmp_path):
    feeds = ["_private", ".", "..", "../up", "50%+*", "%", "a=b", "x" * 200, "é" * 300]
    entity_with_extension = b"\x12\x05\xca\x3e\x02ok"
    snapshots = [
        (run_id, feed, "2026-03-08T02:30:00Z", entity_with_extension, None)
        for run_id, feed in enumerate(feeds)
    ]
    loaded_df = ingestion.archive_round_trip(
        spark, write_tables(tmp_path, {"feed_snapshots": snapshots})
    )
    assert collect_sorted_rows(loaded_df, "feed_type", "extension") == [
        (feed, "ok") for feed in sorted(feeds)
    ]
    assert collect_sorted_rows(
        loaded_df.where("feed_type != folder_feed"), "feed_type"
    ) == [(feeds[-1],)]


def test_interrupted_ingest_publishes_each_record_exactly_once_on_retry(
    spark, tmp_path, stopping_at, monkeypatch
):
    archive = AuditArchive(spark, str(tmp_path))
    snapshots_df = make_df(spark, "feed_snapshots", SNAPSHOTS)
    original_move = Folder.move

    def read_published_files() -> dict[Path, bytes]:
        return {
            path: path.read_bytes()
            for path in (tmp_path / "jsonl").rglob("*")
            if path.is_file()
        }

    def fail_after_partial_move(folder: Folder, targets: dict) -> None:
        original_move(folder, dict(itertools.islice(targets.items(), 3)))
        raise OSError("stopped while moving")

    with stopping_at(archive.manifest):
        ingest(snapshots_df, archive)
    assert read_published_files() == {}
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped while moving"
    ):
        patch.setattr(Folder, "move", fail_after_partial_move)
        ingest(snapshots_df, archive)
    published = read_published_files()
    ingest(snapshots_df, archive)

    assert len(published) == 3 and published.items() < read_published_files().items()
    assert (
        sum(body.count(b"\n") for body in read_published_files().values())
        == expected_record_counts(MESSAGE_BY_SNAPSHOT).total()
    )
    assert sum("/staging/" in path for path in archive.superseded_paths()) == 2


def test_repartition_shuffles_once_and_splits_large_feed_across_partitions(
    spark, tmp_path
):
    archive = AuditArchive(spark, str(tmp_path))
    ingest(make_snapshot_df(spark, b""), archive)
    sizes = [("trips", 1000), ("alerts", 1)]
    rows = [
        (run_id, feed, "2026-03-08T02:30:00Z", b"x" * size, None)
        for run_id in range(200)
        for feed, size in sizes
    ]
    repartitioned_df = _repartition_new_snapshots(
        make_df(spark, "feed_snapshots", rows), archive.manifest
    )
    assert (
        repartitioned_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )
    partition_counts_df = (
        repartitioned_df.selectExpr("feed_type", "spark_partition_id()")
        .distinct()
        .groupBy("feed_type")
        .count()
    )
    assert (
        dict(partition_counts_df.collect())["alerts"] == 1
        and dict(partition_counts_df.collect())["trips"] > 4
    )


def test_large_snapshots_are_decoded_without_truncation(spark):
    content = encode({"entity": [{"id": "x" * 1_500_000}, {"id": "last"}]})
    snapshots_df = make_df(
        spark,
        "feed_snapshots",
        [(run_id, "trips", "t", content, None) for run_id in range(7)],
    ).coalesce(1)
    id_lengths_df = to_audit_records(decode_snapshots(snapshots_df)).selectExpr(
        "length(entity_id)"
    )
    assert collect_sorted_rows(id_lengths_df) == [(4,)] * 7 + [(1_500_000,)] * 7


def test_custom_schema_decodes_fields_missing_from_built_in_schema(spark):
    descriptors = descriptor_pb2.FileDescriptorSet.FromString(
        MessageSchema.built_in().descriptor_set
    )
    (entity,) = [
        message
        for message in descriptors.file[0].message_type
        if message.name == "Entity"
    ]
    entity.field.add(name="token", number=9, type="TYPE_BYTES", label="LABEL_OPTIONAL")
    extended_schema = MessageSchema(descriptors.SerializeToString(), "FeedMessage")

    snapshot_df = make_snapshot_df(spark, b"\x12\x03\x4a\x01\xff")
    payloads = [
        to_audit_records(decode_snapshots(snapshot_df, schema)).first().payload
        for schema in (None, extended_schema)
    ]
    assert payloads == ["{}", '{"token":"/w=="}']


@pytest.fixture(scope="module")
def expected_health(tmp_path_factory):
    rows = [
        (*record, at("00:00")) for record in expected_record_counts(MESSAGE_BY_SNAPSHOT)
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("decoded"),
        {"audit_records": rows, "feed_thresholds": LIMITS},
    )
    health = (
        connect_duckdb(data_dir)
        .sql(sql.load_statements()["health_5m_sparse"])
        .to_arrow_table()
    )
    return health.drop_columns(["model_built_ts_utc", "dbt_invocation_id"])
