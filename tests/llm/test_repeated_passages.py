from __future__ import annotations

import hashlib
import random
import re
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedvitals.llm import queries, repeated_passages
from feedvitals.llm.repeated_passages import remove_repeated_passages
from feedvitals.llm.suffix_arrays import longest_previous_factors
from tests.llm.corpora import (
    preserves_colliding_columns,
    edge_case_documents,
    generate_text,
    read_parquet_rows,
    table,
    with_colliding_columns,
)


def reference_passage_removal(docs: list, size: int = 50) -> list[tuple]:
    """Return each document's ID, removed ranges and remaining bytes.

    Brute force: looks up every ``size``-byte substring in a set of those from documents with smaller IDs.
    """
    seen = set()
    results = [
        (None, [], (text or "").encode()) for doc_id, text in docs if doc_id is None
    ]
    docs_with_ids = sorted(
        (doc_id, (text or "").encode()) for doc_id, text in docs if doc_id is not None
    )
    for doc_id, rows in groupby(docs_with_ids, key=lambda row: row[0]):
        texts = [text for _, text in rows]
        for text in texts:
            removal_mask = bytearray(len(text))
            for offset in range(len(text) - size + 1):
                if text[offset : offset + size] in seen:
                    removal_mask[offset : offset + size] = b"\1" * size
            spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
            results.append(
                (
                    doc_id,
                    spans,
                    bytes(
                        byte
                        for byte, is_removed in zip(text, removal_mask)
                        if not is_removed
                    ),
                )
            )
        seen.update(
            text[offset : offset + size]
            for text in texts
            for offset in range(len(text) - size + 1)
        )
    return sorted(results, key=str)


def normalize_results(rows: list) -> list[tuple]:
    return sorted(
        ((row.doc_id, list(map(tuple, row.removed)), bytes(row.kept)) for row in rows),
        key=str,
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([0, 1, 255]), st.integers(0, 6)),
        min_size=3,
        max_size=60,
    )
)
def test_longest_previous_factors_finds_matches_at_earlier_positions(suffixes):
    data = bytes(byte for byte, _ in suffixes)
    positions = [position for _, position in suffixes][:-2]
    starts = range(len(positions))
    actual = longest_previous_factors(
        np.frombuffer(data, np.uint8), np.array(starts), np.array(positions), 3
    )
    has_earlier_match = [
        any(
            data[i : i + 3] == data[j : j + 3] and positions[j] < positions[i]
            for j in starts
        )
        for i in starts
    ]
    assert actual.tolist() == [3 * matched for matched in has_earlier_match]


def test_report_matches_brute_force(spark, sample_dir):
    expected = []
    for doc_id, spans, remaining in reference_passage_removal(
        read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    ):
        removed_length = sum(stop - start for start, stop in spans)
        expected.append(
            (
                doc_id,
                len(remaining) + removed_length,
                removed_length,
                len(spans),
                hashlib.sha256(remaining).hexdigest(),
            )
        )
    assert sorted(
        queries.repeated_passage_removal(spark, sample_dir).collect()
    ) == sorted(expected)


@pytest.mark.parametrize(("size", "passes"), [(8, 1), (13, 2), (23, 3)])
def test_small_alphabet_texts_match_brute_force(spark, size, passes):
    rng = random.Random(size)
    docs = [
        (
            rng.randrange(150),
            "".join(rng.choices("aé\0", [6, 3, 1], k=rng.randint(0, 900))),
        )
        for _ in range(400)
    ]
    assert normalize_results(
        remove_repeated_passages(table(spark, docs), size, passes).collect()
    ) == reference_passage_removal(docs, size)


def test_shared_boilerplate_triggers_skew_handling_and_matches_brute_force(
    spark, monkeypatch
):
    skewed_anchors = []
    find_skewed_anchors = repeated_passages._crowded_anchors
    monkeypatch.setattr(
        repeated_passages,
        "_crowded_anchors",
        lambda *args: skewed_anchors.append(find_skewed_anchors(*args))
        or skewed_anchors[0],
    )
    docs = [
        (
            n,
            f"{generate_text(n, 9)} {generate_text('footer', 9)} {generate_text(-n, 9)} a short but very common line {generate_text(n / 7, 5)}",
        )
        for n in range(4000)
    ]
    assert normalize_results(
        remove_repeated_passages(table(spark, docs)).collect()
    ) == reference_passage_removal(docs)
    assert len(skewed_anchors[0]) > 0


def test_edge_case_rows_and_boundary_conditions_match_brute_force(spark):
    min_length_passage = "".join(map(chr, range(48, 98)))
    docs = [
        *edge_case_documents(),
        (1, f"{min_length_passage}|{min_length_passage}"),
        (2, f"~{min_length_passage}~"),
        (2, f"~{min_length_passage}~"),
        (2, "another text under the same id"),
        (3, f"{generate_text('refrain', 8)} {min_length_passage[:49]}"),
        (4, min_length_passage[49:]),
        (None, min_length_passage),
        (2000, "again " * 20_000),
        (1999, f"{generate_text('twin', 9)} {generate_text('refrain', 9)} " * 300),
        (2001, generate_text("long", 120_000)[5:]),
    ]
    rows = remove_repeated_passages(
        with_colliding_columns(table(spark, docs), "kept", "removed")
    ).collect()
    assert normalize_results(rows) == reference_passage_removal(docs)
    assert (2, [(1, 51)], b"~~") in normalize_results(
        rows
    ) and preserves_colliding_columns(rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []
