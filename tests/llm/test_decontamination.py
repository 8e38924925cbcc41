from __future__ import annotations

import random
import re

import pytest

from feedvitals.llm import queries
from feedvitals.llm.decontamination import compute_benchmark_overlap, drop_contaminated
from feedvitals.llm.sql import BENCHMARK_CONTAMINATION_SQL
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    preserves_colliding_columns,
    edge_case_documents,
    generate_text,
    table,
    with_colliding_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_overlap(
    text: str | None,
    items: list,
    window_size: int,
    max_mismatches: int,
    shingle_size: int,
) -> tuple:
    words = reference_tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = reference_tokenize(item)
        for window in (
            item[start : start + window_size]
            for start in range(max(1, len(item) - window_size + 1))
            if item
        ):
            allowed_mismatches = min(
                max_mismatches, max(0, len(window) // shingle_size - 1)
            )
            for start in range(len(words) - len(window) + 1):
                if (
                    sum(
                        a != b
                        for a, b in zip(window, words[start : start + window_size])
                    )
                    <= allowed_mismatches
                ):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(hit_positions),
        sorted(matched_ids - {None}),
    )


def summary(row) -> tuple:
    return (
        row.n_words,
        row.n_hit,
        [position for span in row.spans for position in range(*span)],
        row.item_ids,
    )


def test_contamination_report_matches_reference_sql(spark, sample_dir, sample_sql):
    report = queries.benchmark_contamination(spark, sample_dir).toArrow()
    assert_same_rows(report, sample_sql.sql(BENCHMARK_CONTAMINATION_SQL))
    assert any(report["contaminated"].to_pylist())


@pytest.mark.parametrize(
    ("size", "changed", "shingle"), [(6, 0, 3), (9, 1, 2), (11, 2, 3)]
)
def test_overlap_matches_brute_force_on_small_vocabulary(spark, size, changed, shingle):
    rng = random.Random(size)

    def random_text(num_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "é", "b1"]) + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(num_words)
        )

    items = [
        (rng.choice([*range(20), None]), random_text(rng.randint(4, 16)))
        for _ in range(25)
    ]
    docs = [(doc_id, random_text(rng.randint(0, 40))) for doc_id in range(120)]
    result = compute_benchmark_overlap(
        table(spark, docs),
        table(spark, items, ITEMS_SCHEMA),
        size,
        0.05,
        changed,
        shingle,
    ).collect()
    expected = {
        doc_id: reference_overlap(text, items, size, changed, shingle)
        for doc_id, text in docs
    }
    assert {row.doc_id: summary(row) for row in result} == expected


def test_overlap_matches_brute_force_on_edge_cases(spark):
    long_doc_suffix = " ".join(generate_text("long", 120_000).split()[-14:])
    similar_words = ["x" * 8 + middle + "x" * 8 for middle in "12"]
    items = [
        (1, None),
        (2, "?!"),
        (3, "ONE"),
        (4, "again again"),
        (4, "again again"),
        (5, long_doc_suffix),
        (6, similar_words[0]),
    ]
    docs = [
        *edge_case_documents(),
        (None, "one"),
        (None, "one"),
        (7, similar_words[0]),
        (7, similar_words[1]),
    ]
    result = compute_benchmark_overlap(
        with_colliding_columns(table(spark, docs)),
        with_colliding_columns(table(spark, items, ITEMS_SCHEMA)),
    )
    assert sorted(
        ((row.doc_id, summary(row)) for row in result.collect()), key=str
    ) == sorted(
        ((doc_id, reference_overlap(text, items, 13, 0, 4)) for doc_id, text in docs),
        key=str,
    )


def test_threshold_is_inclusive_and_partial_windows_are_ignored(spark):
    item = generate_text("item", 30).split()
    docs = [
        (1, f"{generate_text(1, 247)} {' '.join(item[5:18])}"),
        (2, f"{generate_text(2, 248)} {' '.join(item[5:18])}"),
    ]
    docs += [(3, " ".join(item[:12])), (4, " ".join(item[12:24])), (None, None)]
    clean_rows = drop_contaminated(
        with_colliding_columns(table(spark, docs)),
        table(spark, [(1, " ".join(item))], ITEMS_SCHEMA),
    ).collect()
    assert {row.doc_id for row in clean_rows} == {2, 3, 4, None}
    assert preserves_colliding_columns(clean_rows)


def test_empty_tables(spark):
    assert (
        compute_benchmark_overlap(
            table(spark, []), table(spark, [(1, "a b")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert compute_benchmark_overlap(
        table(spark, [(1, "a b")]), table(spark, [], ITEMS_SCHEMA)
    ).collect() == [(1, 2, [], 0, [], False)]
