from __future__ import annotations

import random
from collections import Counter

from pyspark.sql.functions import col, struct, xxhash64

from feedvitals.llm.frames import (
    join_with_row_numbers,
    salted_left_join,
    merge_overlapping_spans,
    with_cumulative_offsets,
)
from feedvitals.session import setting, materialize_to_parquet
from tests.llm.corpora import table


def test_cumulative_offsets_continue_across_range_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "rare", None]), position, rng.randrange(5))
        for position in range(600)
    ]
    totals, expected = Counter(), {}
    for group, position, amount in rows:
        expected[position] = totals[group]
        totals[group] += amount
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        result = with_cumulative_offsets(
            table(spark, rows, "g string, place int, n int"),
            ["place"],
            col("n"),
            within=["g"],
        )
    assert {row.place: row.offset for row in result.collect()} == expected


def test_salted_join_has_left_join_semantics(spark):
    skewed_df = table(
        spark,
        [(n, "hot" if n % 2 else f"k{n}") for n in range(2000)] + [(None, None)],
        "id int, key string",
    )
    lookup_df = table(
        spark, [("hot", 1), ("k4", 2), ("unused", 3)], "key string, value int"
    )
    assert Counter(
        row.value
        for row in salted_left_join(skewed_df, lookup_df, "key", "id").collect()
    ) == {1: 1000, 2: 1, None: 1000}


def test_join_with_row_numbers_shuffles_each_side_once(spark):
    df = spark.range(6).select(
        struct(xxhash64(col("id") % 3).alias("hash")).alias("key")
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        joined = join_with_row_numbers(df, materialize_to_parquet(df.limit(1)), "key")
        assert (
            joined._jdf.queryExecution().executedPlan().toString().count("Exchange")
            == 2
        )
    assert sorted(row.copy for row in joined.collect()) == [0, 1]


def test_merges_overlapping_nested_and_adjacent_spans(spark):
    spans = [
        (1, 0, 10),
        (1, 2, 3),
        (1, 2, 3),
        (1, 10, 12),
        (1, 13, 30),
        (1, 14, 15),
        (1, 40, 41),
        (2, 5, 6),
    ]
    merged = merge_overlapping_spans(
        table(spark, spans, "id int, start long, stop long"), ["id"]
    )
    assert dict(merged.collect()) == {1: [(0, 12), (13, 30), (40, 41)], 2: [(5, 6)]}
