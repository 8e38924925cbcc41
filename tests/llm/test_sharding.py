from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, xxhash64

from feedvitals.llm import queries
from feedvitals.llm.sharding import build_hash_ring, shard_documents, write_shards
from tests.llm.corpora import (
    preserves_colliding_columns,
    edge_case_documents,
    uses_python_workers,
    read_parquet_rows,
    table,
    with_colliding_columns,
)


def assert_balanced_and_contiguous(rows: list, shards: int) -> None:
    shard_sizes = Counter(row.shard for row in rows)
    assert {shard_sizes[shard] for shard in range(shards)} <= {
        len(rows) // shards,
        -(-len(rows) // shards),
    }
    assert sorted((row.shard, row.slot) for row in rows) == [
        (s, slot) for s in range(shards) for slot in range(shard_sizes[s])
    ]


@pytest.mark.parametrize("slack", [0, 0.1])
def test_assignment_matches_sequential_bounded_load_consistent_hashing(spark, slack):
    shards, row_count = 7, 500
    docs = table(
        spark,
        [(n, "hot" if n % 3 == 0 else f"text {n % 420}") for n in range(row_count)],
    )
    ring = sorted(
        build_hash_ring(spark, shards, 5)
        .select("position", "shard")
        .distinct()
        .collect()
    )
    rows = docs.select(xxhash64("text"), "doc_id").collect()
    hash_counts = Counter(position for position, _ in rows)
    shard_sizes = Counter()
    expected = {}
    capacities = [
        (
            math.ceil((1 + slack) * row_count / shards)
            if slack
            else len(range(s, row_count, shards))
        )
        for s in range(shards)
    ]
    for position, doc_id in sorted(
        rows, key=lambda row: (hash_counts[row[0]] == 1, *row)
    ):
        ring_index = bisect_left(ring, (position,))
        while (
            shard_sizes[shard := ring[ring_index % len(ring)].shard]
            == capacities[shard]
        ):
            ring_index += 1
        expected[doc_id] = (shard, shard_sizes[shard])
        shard_sizes[shard] += 1
    actual = shard_documents(docs, shards, virtual_nodes=5, slack=slack).collect()
    assert {row.doc_id: (row.shard, row.slot) for row in actual} == expected


def test_adding_a_shard_reassigns_few_rows(spark):
    docs = spark.range(12_000).select(col("id").alias("doc_id"))
    before, after = (
        dict(shard_documents(docs, n, key="doc_id").drop("slot").collect())
        for n in (24, 25)
    )
    assert sum(before[doc_id] != after[doc_id] for doc_id in before) < 0.15 * len(
        before
    )


def test_report_is_balanced_and_colocates_identical_texts(spark, sample_dir):
    report = queries.shard_assignment(spark, sample_dir)
    texts = dict(read_parquet_rows(sample_dir, "documents", "doc_id", "text"))
    assert not uses_python_workers(report)
    rows = report.collect()
    assert_balanced_and_contiguous(rows, 24)
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(text.encode()) + 8 for doc_id, text in texts.items()
    }
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


@pytest.mark.parametrize("shards", [1, 4, 24])
def test_edge_case_and_duplicate_rows_each_get_a_slot(spark, shards):
    docs = [
        *edge_case_documents(),
        (None, None),
        (None, None),
        (1, "twice"),
        (1, "twice"),
        (1, "other"),
    ]
    rows = shard_documents(
        with_colliding_columns(table(spark, docs), "Shard", "slot"), shards
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(docs)
    assert_balanced_and_contiguous(rows, shards)
    assert preserves_colliding_columns(rows)


def test_empty_input_returns_no_rows(spark):
    assert shard_documents(table(spark, [])).collect() == []


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        shard_documents(table(spark, [(n, str(n)) for n in range(90)]), 3),
        str(tmp_path / "shards"),
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == list(range(30))
