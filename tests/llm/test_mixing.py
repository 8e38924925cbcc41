from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import struct

from feedvitals.llm import queries
from feedvitals.llm.mixing import apportion_blocks, assign_cyclic_weights, mix_sources
from tests.llm.corpora import (
    preserves_colliding_columns,
    edge_case_documents,
    generate_text,
    table,
    with_colliding_columns,
)

DOCS = "doc_id long, text string, source string"
WEIGHTS = "source string, weight double"


def corpus(**counts: int) -> list[tuple]:
    """Generate the given number of ten-word documents for each source."""
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        (doc_id, generate_text(doc_id, 10), source)
        for doc_id, source in enumerate(sources)
    ]


def test_quotas_match_sequential_block_allocation(spark):
    rng = random.Random(5)
    targets = {
        **{f"s{n:02}": rng.choice([3, 40, 40, 250, 977.5]) for n in range(30)},
        "big": 20_000,
        None: 40,
    }
    shards = 7
    blocks = round(sum(targets.values()) / 16)
    allocated = Counter()
    expected = Counter()
    for shard in range(shards):
        for _ in range(shard * blocks // shards, (shard + 1) * blocks // shards):
            next_source = min(
                targets,
                key=lambda source: (
                    -targets[source] / (2 * allocated[source] + 1),
                    source or "~",
                ),
            )
            allocated[next_source] += 1
            expected[shard, next_source] += 1
    sources = table(spark, targets.items(), "source string, target double")
    actual = apportion_blocks(
        sources.withColumn("origin", struct("source")), 16, shards
    ).collect()
    assert (
        Counter({(row.shard, row.origin.source): row.blocks for row in actual})
        == expected
    )


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    docs = table(spark, corpus(a=2, b=18, c=80), DOCS)
    weights = [("a", 5.0), ("b", 2.0), ("c", 1.0)]
    mix = mix_sources(docs, table(spark, weights, WEIGHTS), block_words=4, shards=5)
    rows = mix.documents().collect()
    targets = {row.source: (row.source_size, row.target) for row in rows}
    assert targets == {"a": (20, 60), "b": (180, 540), "c": (800, 400)}
    doc_counts = Counter((row.source, row.taken) for row in rows)
    assert doc_counts == {("a", 30): 2, ("b", 30): 18, ("c", 10): 40, ("c", 0): 40}

    word_counts = Counter()
    for row in rows:
        for excerpt in row.excerpts:
            assert (
                0 <= excerpt.first_word < excerpt.first_word + excerpt.words <= row.size
            )
            word_counts[excerpt.shard, row.source] += excerpt.words
    assert word_counts == {
        (row.shard, row.source): 4 * row.blocks for row in mix.quotas().collect()
    }
    assert Counter(row.doc_id for row in mix.corpus().collect()) == {
        row.doc_id: row.taken / 10 for row in rows if row.taken
    }


def test_block_sampling_depends_on_seed_not_partitioning(spark):
    docs = table(spark, corpus(a=60), DOCS)
    weights = table(spark, [("a", 1.0)], WEIGHTS)

    def sample_doc_ids(df, seed: int) -> set[int]:
        return {
            row.doc_id
            for row in mix_sources(df, weights, 0.5, block_words=10, seed=seed)
            .corpus()
            .collect()
        }

    assert (
        sample_doc_ids(docs, 1)
        == sample_doc_ids(docs.repartition(7), 1)
        != sample_doc_ids(docs, 2)
    )


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = table(
        spark, zip(["b", None, "B", "😀", "\uffff", "a", "b"]), "source string"
    )
    assert dict(assign_cyclic_weights(docs, [5, 2, 1]).collect()) == {
        "B": 5,
        "a": 2,
        "b": 1,
        "\uffff": 5,
        "😀": 2,
        None: 1,
    }


def test_report_meets_every_target_within_one_block(spark, sample_dir):
    rows = queries.source_mix(spark, sample_dir).collect()
    sampled_words = Counter()
    for row in rows:
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source_size, row.target] += row.taken
    assert sum(target for _, target in sampled_words) == pytest.approx(
        sum(row.size for row in rows)
    )
    assert len(sampled_words) == 20 and all(
        abs(words - target) <= 32 for (_, target), words in sampled_words.items()
    )


def test_handles_edge_case_rows_and_sources(spark):
    docs = [(*doc, None) for doc in edge_case_documents()]
    docs += [
        (None, "a b", "twice"),
        (None, "a b", "twice"),
        (1, None, "blank"),
        (2, "c d", "unweighed"),
    ]
    weights = [
        (None, 1.0),
        ("twice", 1.0),
        ("twice", 1.0),
        ("blank", 9.0),
        ("unweighed", None),
        ("absent", 3.0),
    ]
    mix = mix_sources(
        with_colliding_columns(table(spark, docs, DOCS), "size"),
        table(spark, weights, WEIGHTS),
        block_words=1,
    )
    rows = mix.documents().collect()
    sampled_words = Counter()
    for row in rows:
        sampled_words[row.source] += row.taken
    assert Counter((row.doc_id, row.text, row.source) for row in rows) == Counter(docs)
    assert sampled_words == {
        None: sum(row.size for row in rows) - 12,
        "twice": 12,
        "blank": 0,
        "unweighed": 0,
    }
    assert preserves_colliding_columns(rows) and {
        row.size for row in mix.corpus().collect()
    } == {"own"}


@pytest.mark.parametrize("docs", [[], [(1, None, "a")]])
def test_corpus_without_words_yields_empty_sample(spark, docs):
    docs_df = table(spark, docs, DOCS)
    mix = mix_sources(docs_df, assign_cyclic_weights(docs_df, [1]))
    assert [(row.target, row.taken) for row in mix.documents().collect()] == [
        (0, 0)
    ] * len(docs)
    assert mix.corpus().collect() == []
