from __future__ import annotations

from collections import Counter

import corpus_pipeline
from feedvitals.llm.inputs import SCHEMAS, read_table
from feedvitals.session import materialize_to_parquet
from tests.llm.corpora import (
    edge_case_documents,
    generate_text,
    table,
    with_colliding_columns,
)


def write_input_tables(spark, folder, **tables: list) -> str:
    for name in ("documents", "labels", "benchmark"):
        table(spark, tables.get(name, []), SCHEMAS[name]).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def test_each_stage_removes_only_the_expected_documents(spark, tmp_path):
    # A made-up word serves as a placeholder for an insult.
    toxic_ids = set(range(0, 300, 6))
    benchmark_text = generate_text("item", 25)
    texts = {
        n: generate_text(n, 60) + " grubnik" * (n in toxic_ids) for n in range(300)
    } | dict(edge_case_documents())
    texts |= {
        400: texts[1],
        401: texts[2].replace(" ", "\n"),
        402: f"{generate_text(402, 60)} {benchmark_text}",
    }
    data_dir = write_input_tables(
        spark,
        tmp_path,
        documents=[
            (n, text, None, [None, "a", "b"][n % 3], None)
            for n, text in [*texts.items(), (5, texts[5])]
        ],
        labels=[(n, n % 2 or None, int(n in toxic_ids)) for n in range(200)],
        benchmark=[(1, benchmark_text)],
    )
    docs, id_counts_by_stage = (
        with_colliding_columns(read_table(spark, data_dir, "documents")),
        [],
    )
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize_to_parquet(stage(spark, docs, data_dir))
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )

    non_toxic, deduplicated, decontaminated, mixed, sharded = id_counts_by_stage
    assert set(texts) - set(non_toxic) == toxic_ids
    assert non_toxic - deduplicated == Counter([5, 400, 401, 1002, 1003, 2**62 + 2])
    assert deduplicated - decontaminated == Counter([402])
    assert set(mixed) < set(decontaminated) and max(mixed.values()) == 3
    assert sharded == mixed
    shard_sizes = [
        row["count"] for row in docs.select("shard").groupBy("shard").count().collect()
    ]
    assert len(shard_sizes) == 24 and max(shard_sizes) - min(shard_sizes) <= 1


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    corpus = corpus_pipeline.run(spark, write_input_tables(spark, tmp_path))
    assert corpus.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard",
        "slot",
    ]
    assert corpus.collect() == []
