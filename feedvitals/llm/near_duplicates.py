"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64

from feedvitals.llm.columns import pack_row_struct
from feedvitals.llm.fingerprints import compute_simhash
from feedvitals.llm.frames import join_with_row_numbers, salted_left_join
from feedvitals.llm.vantage_trees import find_spanning_edges
from feedvitals.operators.components import with_connected_components
from feedvitals.session import materialize_to_parquet


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` for each document.

    All shingles are weighted equally. Fingerprints within a Hamming distance of ``max_distance`` are
    connected, and ``component_id`` is the smallest ``doc_id`` in the connected component. Fingerprints
    are deduplicated before the search, so exact duplicates add no search cost.

    Null and blank texts have fingerprint 0 and are matched like any other text. Duplicate rows are
    returned once, and distinct texts with the same id each get a row. Rows with a null id are still
    grouped; ``component_id`` is null only if every id in the group is null. Other columns are ignored.
    """
    texts = docs.select("doc_id", _text_hash(), "text")
    fingerprints = materialize_to_parquet(
        compute_simhash(
            texts, ["doc_id", "text_hash"], shingle_words, weight=lambda term: lit(1)
        )
    )
    distinct_fingerprints = materialize_to_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )

    edges = find_spanning_edges(distinct_fingerprints, max_distance)
    nodes = materialize_to_parquet(
        with_connected_components(
            distinct_fingerprints.withColumn("node", col("fingerprint")), edges
        )
    )
    component_ids = nodes.groupBy("node").agg(F.min("doc_id").alias("component_id"))
    components = salted_left_join(
        nodes, component_ids, "node", spread_by="fingerprint"
    ).select("fingerprint", "component_id")
    grouped = salted_left_join(
        fingerprints, components, "fingerprint", spread_by="doc_id"
    )
    return grouped.select("doc_id", "text_hash", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`near_duplicate_groups` group, with all its columns.

    Duplicate rows are reduced to one. If every id in a group is null, each distinct text is kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    representatives = groups.where(col("doc_id").eqNullSafe(col("component_id")))
    representatives = materialize_to_parquet(
        representatives.select(struct("doc_id", "text_hash").alias("key"))
    )

    rows = docs.select(
        pack_row_struct(docs), struct("doc_id", _text_hash()).alias("key")
    )
    return (
        join_with_row_numbers(rows, representatives, "key")
        .where(col("copy") == 0)
        .select("row.*")
    )


def _text_hash() -> Column:
    return xxhash64("text").alias("text_hash")
