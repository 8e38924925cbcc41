from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from feedvitals.llm.fingerprints import (
    simhash_similarity,
    find_fingerprint_neighbours,
    compute_simhash,
)
from feedvitals.llm.inputs import read_table
from tests.llm.corpora import (
    clustered_fingerprints,
    edge_case_documents,
    reference_simhash,
    generate_text,
    uses_python_workers,
    table,
    with_colliding_columns,
)


@pytest.mark.parametrize("shingle_words", [1, 3])
def test_weighted_simhash_matches_reference(spark, shingle_words):
    docs = [
        *edge_case_documents(),
        *((size, generate_text(size, size)) for size in range(1, 9)),
        (None, "no id at all"),
    ]
    result = compute_simhash(
        with_colliding_columns(table(spark, docs + docs[-3:]), "term", "weight"),
        shingle_words=shingle_words,
    )
    assert sorted(
        ((doc_id, bits % 2**64) for doc_id, bits in result.collect()), key=str
    ) == sorted(
        (
            (doc_id, reference_simhash(text, shingle_words, by_length=True))
            for doc_id, text in docs
        ),
        key=str,
    )


def test_similarity_decreases_as_more_text_changes(spark):
    original = generate_text(1, 600)
    other = generate_text(2, 600)
    versions = [
        (0, original),
        (1, original[:-200] + other[:200]),
        (2, original[:2100] + other[:2100]),
        (3, other),
    ]
    fingerprints = compute_simhash(table(spark, versions))
    baseline = lit(fingerprints.where("doc_id = 0").first().fingerprint)
    identical, small_edit, half_changed, unrelated = (
        row[0]
        for row in fingerprints.orderBy("doc_id")
        .select(simhash_similarity(baseline, col("fingerprint")))
        .collect()
    )
    assert 1 == identical > small_edit > half_changed > unrelated > 0.3


@pytest.mark.parametrize(("radius", "blocks"), [(3, 6), (3, 4), (1, 2)])
def test_finds_all_neighbours_within_hamming_radius(spark, radius, blocks):
    fingerprints = sorted(
        {
            *clustered_fingerprints(1, 150, 4, 3),
            *(bits << 8 for bits in range(100)),
            -1,
            -(2**63),
        }
    )
    df = table(
        spark, zip([*fingerprints, *fingerprints[:50], None]), "fingerprint long"
    )
    neighbours = {
        a: [b for b in fingerprints if 0 < ((a ^ b) % 2**64).bit_count() <= radius]
        for a in fingerprints
    }
    assert dict(
        find_fingerprint_neighbours(df, radius, blocks, page_size=16).collect()
    ) == {a: b for a, b in neighbours.items() if b}


def test_empty_input_returns_no_rows(spark):
    assert (
        find_fingerprint_neighbours(compute_simhash(table(spark, []))).collect() == []
    )


def test_radius_must_be_less_than_block_count(spark):
    with pytest.raises(ValueError, match="radius"):
        find_fingerprint_neighbours(table(spark, [], "fingerprint long"), radius=6)


def test_simhash_does_not_use_python_workers(spark, sample_dir):
    assert not uses_python_workers(
        compute_simhash(read_table(spark, sample_dir, "documents"))
    )
