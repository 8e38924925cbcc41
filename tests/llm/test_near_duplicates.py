from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from feedvitals.llm import queries
from feedvitals.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from feedvitals.llm.vantage_trees import find_spanning_edges
from tests.llm.corpora import (
    clustered_fingerprints,
    preserves_colliding_columns,
    edge_case_documents,
    reference_simhash,
    generate_text,
    read_parquet_rows,
    table,
    with_colliding_columns,
)


def reference_connected_components(nodes, edges) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def brute_force_hamming_pairs(fingerprints: list[int], radius: int):
    points = np.array(fingerprints).view(np.uint64)
    for index, point in enumerate(points):
        yield from (
            (fingerprints[index], fingerprints[neighbor])
            for neighbor in np.flatnonzero(np.bitwise_count(points ^ point) <= radius)
        )


def reference_duplicate_groups(docs) -> dict:
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in docs}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    return {
        doc_id: (fingerprints[doc_id], component_id)
        for doc_id, component_id in reference_connected_components(
            fingerprints, edges
        ).items()
    }


@pytest.mark.parametrize("radius", [1, 3, 6])
def test_spanning_edges_give_same_components_as_brute_force(spark, radius):
    rng = random.Random(radius)
    same_low_bits = {rng.getrandbits(24) << 32 | 77 for _ in range(1200)}
    dense_cluster = {rng.getrandbits(12) << 26 for _ in range(700)}
    fingerprints = sorted(
        {
            *clustered_fingerprints(radius, 2500, 3, radius + 1),
            *same_low_bits,
            *dense_cluster,
        }
    )
    edges = find_spanning_edges(
        table(spark, zip(fingerprints), "fingerprint long"), radius
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, brute_force_hamming_pairs(fingerprints, radius)
    )


def test_dense_cluster_yields_far_fewer_edges_than_pairs(spark):
    fingerprints = [bits << 27 for bits in range(1 << 10)]
    assert find_spanning_edges(
        table(spark, zip(fingerprints), "fingerprint long"), 3
    ).count() < 10 * len(fingerprints)


def test_report_matches_brute_force(spark, sample_dir):
    expected = reference_duplicate_groups(
        read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    )
    actual = queries.near_duplicate_components(spark, sample_dir).collect()
    assert sorted(actual) == sorted(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, (fingerprint, component_id) in expected.items()
    )
    assert any(row.doc_id != row.component_id for row in actual)


def test_edge_case_texts_and_chained_edits_match_brute_force(spark):
    words = generate_text("chain", 400).split()
    docs = edge_case_documents()
    for step in range(60):
        words[6 * step] = f"edit{step}"
        docs.append((500 - step, " ".join(words)))
    actual = near_duplicate_groups(
        with_colliding_columns(table(spark, docs), "fingerprint", "node")
    ).collect()
    assert len(actual) == len(docs)
    assert {
        row.doc_id: (row.fingerprint % 2**64, row.component_id) for row in actual
    } == reference_duplicate_groups(docs)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    a, b, c, d = (generate_text(seed, 80) for seed in range(4))
    docs = [
        (5, a),
        (3, a.upper().replace("É", "é").replace("Ü", "ü")),
        (None, a),
        (7, b),
        (7, b),
        (7, c),
        (None, d),
    ]
    deduplicated = drop_near_duplicates(
        with_colliding_columns(table(spark, [*docs, (8, None), (9, " ")]))
    ).collect()
    assert sorted(((row.doc_id, row.text) for row in deduplicated), key=str) == sorted(
        [docs[1], (7, b), (7, c), (None, d), (8, None)], key=str
    )
    assert preserves_colliding_columns(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []
