"""Tests for selecting the latest record per entity without sorting the archive. All payloads are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, rpad, timestamp_seconds

from feedvitals.operators.entities import get_latest_entity_states
from feedvitals.operators.thinning import _deduplicate_batches, pre_deduplicate
from tests.measuring import collect_stage_metrics
from tests.tables import at, make_record, records, collect_sorted_rows


def test_peak_memory_does_not_grow_with_record_count(spark):
    def measure_peak_memory(num_records: int) -> int:
        archive_df = spark.range(num_records, numPartitions=1).select(
            lit("trips").alias("feed_type"),
            (col("id") % 10).cast("string").alias("entity_id"),
            timestamp_seconds("id").cast("timestamp_ntz").alias("fetch_ts_utc"),
            timestamp_seconds("id").alias("load_ts"),
            rpad(col("id").cast("string"), 1000, " ").alias("payload"),
        )
        latest_rows = []
        stages = collect_stage_metrics(
            spark,
            lambda: latest_rows.extend(get_latest_entity_states(archive_df).collect()),
        )
        assert sorted(int(row.payload) for row in latest_rows) == list(
            range(num_records - 10, num_records)
        )
        return max(stage.memory for stage in stages)

    assert measure_peak_memory(300_000) < 1.5 * measure_peak_memory(3_000)


def test_pre_deduplicate_handles_many_interleaved_keys(spark):
    num_entities, num_polls = 30_000, 4
    archive_df = spark.range(num_entities * num_polls, numPartitions=1).select(
        "id",
        (col("id") % num_entities).alias("entity"),
        rpad(col("id").cast("string"), 1000, " ").alias("payload"),
    )
    stats = (
        pre_deduplicate(archive_df, ["entity"], ["id"])
        .agg(count("*"), F.min("id"))
        .first()
    )
    assert tuple(stats) == (num_entities, num_entities * (num_polls - 1))


def test_breaks_ties_by_latest_load_time_then_greatest_payload_bytes(spark):
    cases = [("load", "11:00", "z"), ("load", "12:00", "a")]
    cases += [("bytes", "11:00", payload) for payload in ("z", "\U0001f68c", "￮", "")]
    rows = [
        make_record(
            "trips",
            at("10:00"),
            entity=entity_id,
            loaded=at(load_time),
            payload=payload,
        )
        for entity_id, load_time, payload in cases
    ]
    states_df = get_latest_entity_states(records(spark, rows).coalesce(1))
    assert collect_sorted_rows(states_df, "entity_id", "payload") == [
        ("bytes", "\U0001f68c"),
        ("load", "a"),
    ]


@pytest.mark.parametrize("held_bytes", [1, 2_000, 10_000, 1 << 20])
def test_deduplicate_batches_keeps_max_row_per_key_for_any_buffer_size(held_bytes):
    def get_max_row_per_key(rows: list[dict]) -> dict:
        sorted_rows = sorted(
            rows,
            key=lambda row: (
                row["time"],
                row["text"] is not None,
                (row["text"] or "").encode(),
            ),
        )
        return {row["key"]: row for row in sorted_rows}

    random_choice = random.Random(0).choice
    keys = [None, *range(150)]
    texts = [None, "", "z", "é"]
    rows = [
        {
            "key": random_choice(keys),
            "time": random_choice(range(4)),
            "text": random_choice(texts),
        }
        for _ in range(1500)
    ]
    batches = pa.Table.from_pylist(rows).to_batches(50)
    deduplicated_rows = pa.Table.from_batches(
        _deduplicate_batches(iter(batches), ["key"], ["time", "text"], held_bytes)
    ).to_pylist()
    assert len(deduplicated_rows) < len(rows) and get_max_row_per_key(
        deduplicated_rows
    ) == get_max_row_per_key(rows)
