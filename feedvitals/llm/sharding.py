"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, SODA 2018).

Implemented entirely with built-in Spark functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from feedvitals.llm.columns import integer_divide, pack_row_struct
from feedvitals.llm.frames import (
    join_with_row_numbers,
    salted_left_join,
    with_cumulative_offsets,
)
from feedvitals.session import materialize_to_parquet

# The ring is traversed three times: for keys shared by multiple rows, for unique keys, and for remaining overflow.
_SHARED_KEYS, _SINGLE_KEYS, _OVERFLOW = range(3)

_ALLOCATIONS_SCHEMA = (
    "array<struct<shard int, first_rank long, first_slot long, size long>>"
)


def shard_documents(
    docs: DataFrame,
    shards: int = 24,
    key: str = "text",
    virtual_nodes: int = 64,
    slack: float = 0.0,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Each shard has ``virtual_nodes`` positions on a hash ring. A row is assigned to the first virtual
    node clockwise from the hash of its ``key`` column whose shard has spare capacity. Capacity is
    ``1 + slack`` times the mean row count, rounded up; without slack, shard sizes differ by at most one.
    Adding a shard or a few rows reassigns only a small fraction of the existing rows.

    Keys shared by multiple rows are assigned first, so identical texts are colocated unless the shard
    fills up, in which case they overflow to the next one. Rows are not assigned sequentially: they are
    ranked along the ring in parallel, and the traversal only processes one count per virtual node. Its
    cost is quadratic in the number of virtual nodes, which is practical up to about a thousand shards.

    Null is treated as a regular key. Rows with equal keys are ordered by ``doc_id``, nulls first, and
    duplicate rows each get their own slot. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "Need at least one shard and one virtual node, and no negative slack."
        )
    sort_key = struct(xxhash64(key).alias("position"), "doc_id")
    rows = docs.select(pack_row_struct(docs, "shard", "slot"), sort_key.alias("place"))
    key_counts = materialize_to_parquet(
        rows.groupBy("place").count().select("place", "place.position", "count")
    )
    total_rows = key_counts.agg(F.sum("count")).first()[0] or 0

    # Virtual nodes have a count of zero, so a node's offset is the number of rows that precede it in the traversal.
    ring_entries = _with_ring_laps(key_counts).unionByName(
        build_hash_ring(docs.sparkSession, shards, virtual_nodes), True
    )
    ranked = with_cumulative_offsets(
        ring_entries, ["lap", "position", "shard", "place"], coalesce("count", lit(0))
    )
    ranked = materialize_to_parquet(ranked)
    allocations = _allocate_slots(
        ranked.where(col("shard").isNotNull()), shards, total_rows, slack
    )

    # Bin the ranks to turn the range join into an equi-join. At most four rows per virtual node are broadcast.
    bin_size = total_rows // (shards * virtual_nodes) + 1
    first_rank = col("first_rank")
    last_rank = col("first_rank") + col("size") - 1
    binned_allocations = allocations.withColumn(
        "cell",
        explode(
            sequence(
                integer_divide(first_rank, bin_size),
                integer_divide(last_rank, bin_size),
            )
        ),
    )
    rows = join_with_row_numbers(
        rows, ranked.select("place", "offset"), "place"
    ).select("row", expr("offset + copy AS rank"))
    rank = col("rank")
    assigned_df = rows.join(
        broadcast(binned_allocations),
        (integer_divide(rank, bin_size) == col("cell"))
        & rank.between(first_rank, last_rank),
    )
    return assigned_df.select(
        "row.*", "shard", (col("first_slot") + rank - first_rank).alias("slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`shard_documents` to ``{path}/shard=N``, with file names sorting in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def build_hash_ring(spark: SparkSession, shards: int, virtual_nodes: int) -> DataFrame:
    """Return each virtual node's ``shard`` and ``position`` per ``lap``. Positions don't depend on the shard count."""
    shard = (col("id") % shards).cast("int")
    replica = integer_divide(col("id"), shards)
    return spark.range(shards * virtual_nodes).select(
        shard.alias("shard"),
        xxhash64(shard, replica).alias("position"),
        explode(lit([_SHARED_KEYS, _SINGLE_KEYS, _OVERFLOW])).alias("lap"),
    )


def _with_ring_laps(key_counts: DataFrame) -> DataFrame:
    shared_keys = (
        key_counts.groupBy("position")
        .agg(F.sum("count").alias("rows"))
        .where(col("rows") > 1)
    )
    shared_keys = shared_keys.select("position", lit(_SHARED_KEYS).alias("lap"))
    return salted_left_join(
        key_counts, shared_keys, "position", spread_by="place"
    ).fillna({"lap": _SINGLE_KEYS})


def _allocate_slots(
    ring_nodes: DataFrame, shards: int, total_rows: int, slack: float
) -> DataFrame:
    """Traverse the ring, allocating pending rows at each virtual node up to its shard's remaining capacity."""

    def get_capacity(shard: Column) -> Column:
        if slack:
            return lit(math.ceil((1 + slack) * total_rows / shards))
        return total_rows // shards + (shard < total_rows % shards).cast("long")

    def allocate_at_node(state: Column, node: Column) -> Column:
        shard, n_assigned = node["shard"], state["placed"]
        load = state["loads"][shard]
        size = least(node["offset"] - n_assigned, get_capacity(shard) - load)
        loads = transform(
            state["loads"],
            lambda shard_load, index: when(index == shard, load + size).otherwise(
                shard_load
            ),
        )
        allocations = concat(
            state["grants"],
            array(struct(shard, n_assigned, load, size)).cast(_ALLOCATIONS_SCHEMA),
        )
        return when(
            size > 0, _build_allocation_state(n_assigned + size, loads, allocations)
        ).otherwise(state)

    zero = lit(0).cast("long")
    initial_state = _build_allocation_state(
        zero, array_repeat(zero, shards), array().cast(_ALLOCATIONS_SCHEMA)
    )
    sorted_nodes = ring_nodes.agg(
        sort_array(collect_list(struct("lap", "position", "shard", "offset"))).alias(
            "points"
        )
    )
    return sorted_nodes.select(
        inline(aggregate("points", initial_state, allocate_at_node)["grants"])
    )


def _build_allocation_state(
    n_assigned: Column, loads: Column, allocations: Column
) -> Column:
    return struct(
        n_assigned.alias("placed"), loads.alias("loads"), allocations.alias("grants")
    )
