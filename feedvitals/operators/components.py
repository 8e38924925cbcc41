"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from feedvitals.session import materialize_to_parquet

_LABEL_ORDER_PASSES = 4


def with_connected_components(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace ``df.node`` with its connected component label, given ``edges`` (``node``, ``other``).

    Each iteration relabels every node with the minimum of itself and its neighbours. Early iterations
    order by label, which contracts stars and other shallow graphs immediately. Later ones order by a
    seeded hash (Bögeholz, Brand and Todor, ICDE 2020). That removes a constant fraction of the nodes
    on average, so even a long chain converges in a logarithmic number of iterations.
    """
    mappings = []
    while True:
        edges = materialize_to_parquet(
            edges.where(col("node") != col("other")).distinct()
        )
        if edges.isEmpty():
            break
        mapping = materialize_to_parquet(_find_min_neighbours(edges, len(mappings)))
        edges = _relabel_nodes(_relabel_nodes(edges, "node", mapping), "other", mapping)
        mappings.append(mapping)
    if not mappings:
        return df
    # Compose the mappings in reverse, starting from the smallest, so each is processed only once.
    labels = reduce(
        lambda acc, earlier_mapping: _relabel_nodes(earlier_mapping, "new", acc),
        reversed(mappings),
    )
    return _relabel_nodes(df, "node", materialize_to_parquet(labels))


def _find_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node (``old``) to the minimum of itself and its neighbours (``new``) in this iteration's ordering."""

    def build_sort_key(endpoint: str) -> Column:
        rank = (
            xxhash64(lit(iteration), endpoint)
            if iteration >= _LABEL_ORDER_PASSES
            else lit(0)
        )
        return struct(rank.alias("rank"), col(endpoint).alias("label"))

    min_endpoint = least(*map(build_sort_key, edges.columns)).alias("first")
    endpoints = edges.select(explode(array(*edges.columns)).alias("old"), min_endpoint)
    return endpoints.groupBy("old").agg(F.min("first")["label"].alias("new"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    lookup = mapping.select(col("old").alias(column), col("new").alias("renamed"))
    return (
        df.join(lookup, column, "left")
        .withColumn(column, coalesce("renamed", column))
        .select(df.columns)
    )
