"""Build a sharded training corpus from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. All stages except the last preserve the input schema. Every stage
accepts an empty table; see the operators' docstrings for other edge cases.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from feedvitals.llm.decontamination import drop_contaminated
from feedvitals.llm.inputs import read_table
from feedvitals.llm.mixing import assign_cyclic_weights, mix_sources
from feedvitals.llm.near_duplicates import drop_near_duplicates
from feedvitals.llm.queries import SHARDS, SOURCE_WEIGHTS, train_toxicity_chain
from feedvitals.llm.sharding import shard_documents, write_shards
from feedvitals.llm.toxicity import drop_toxic
from feedvitals.session import build_session, materialize_to_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged toxic by a classifier chain trained on the labels. Null and blank texts are kept."""
    return drop_toxic(
        docs,
        train_toxicity_chain(docs, read_table(spark, sf_dir, "labels")),
        reject=["toxic"],
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with 5% or more of their words in benchmark 13-grams. Null and blank texts are kept."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=13, min_share=0.05
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the source weights. Null and blank texts are dropped."""
    weights = assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mix_sources(
        docs, weights, budget_share=1.0, max_repeats=3, shards=SHARDS
    ).corpus()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and a ``slot`` to every row, including repeats. Shard sizes differ by at most one row."""
    return shard_documents(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is stored as Parquet under ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("out", help="new folder for the shards")
    arguments = parser.parse_args()
    write_shards(run(build_session(), arguments.data), arguments.out)
