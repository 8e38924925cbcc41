"""Exact Hamming-distance self-join using vantage-point trees (Yianilos, SODA 1993).

Each node splits its fingerprints at their median distance from a vantage point. By the triangle
inequality, two fingerprints within ``reach`` of each other differ by at most ``reach`` in that
distance. Extending the inner branch with an overlap band just beyond the median therefore keeps every
close pair together in some branch, so the branches can be searched independently.

The width of the overlap determines how well a tree scales. Two fingerprints within ``radius`` differ
by at most half of that in either their lower or upper 32 bits, so one tree is built for each half.
At radius 3 this reduces the overlap from 29% to 14% of a node, and the work for n fingerprints grows
as n^1.2 instead of n^1.6.

The top levels of each tree are built from a sample and partition all fingerprints into overlapping
shards. The remaining levels are built per shard, in that shard's task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from feedvitals.session import get_shuffle_partitions

_HALF_MASKS = (np.uint64(0x00000000FFFFFFFF), np.uint64(0xFFFFFFFF00000000))
_FULL_MASK = np.uint64(0xFFFFFFFFFFFFFFFF)

_LEAF_SIZE = 256
_SAMPLES_PER_SHARD = 32
_VANTAGE_TRIALS = 6
_MAX_BRANCH_FRACTION = 0.75
_PAIR_BATCH_SIZE = 1 << 20


def find_spanning_edges(
    fingerprints: DataFrame,
    radius: int,
    shard_size: int = 1 << 20,
    sample_size: int = 1 << 18,
) -> DataFrame:
    """Return edges (``node``, ``other``) with the same connected components as all pairs within ``radius``.

    The ``fingerprint`` values must be distinct and non-null. Each shard finds all its close pairs but
    emits only a spanning forest, so dense clusters produce few edges. Shards hold at most roughly
    ``shard_size`` fingerprints. Up to ``sample_size`` are collected to the driver, never much more than
    an eighth of the input. The sample affects shard balance but not the connected components.
    """
    count = fingerprints.count()
    num_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    target_shard_size = max(_LEAF_SIZE, min(shard_size, count // num_partitions))
    sample_modulus = max(
        target_shard_size // _SAMPLES_PER_SHARD, -(-count // sample_size)
    )
    sampled = fingerprints.select("fingerprint").where(
        pmod(xxhash64("fingerprint"), lit(sample_modulus)) == 0
    )
    sample = np.sort(_fingerprints_to_numpy(sampled.limit(sample_size).toArrow()))
    partition_trees = [
        _build_partition_tree(sample, half_mask, radius) for half_mask in _HALF_MASKS
    ]

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree_id, tree in enumerate(partition_trees):
                shard_ids, shard_points = zip(
                    *_route_to_shards(tree, _fingerprints_to_numpy(batch))
                )
                shard_column = np.repeat(
                    shard_ids, [len(points) for points in shard_points]
                )
                columns = [
                    np.full(len(shard_column), tree_id),
                    shard_column,
                    np.concatenate(shard_points).view(np.int64),
                ]
                yield pa.record_batch(columns, ["tree", "shard", "fingerprint"])

    def build_spanning_forest(shard: pa.Table) -> pa.Table:
        points = np.sort(_fingerprints_to_numpy(shard))
        roots = _find_component_roots(
            points,
            find_pairs_within_radius(
                points, _HALF_MASKS[shard["tree"][0].as_py()], radius
            ),
        )
        is_non_root = roots != points
        return pa.table(
            {
                "node": points[is_non_root].view(np.int64),
                "other": roots[is_non_root].view(np.int64),
            }
        )

    sharded = fingerprints.select("fingerprint").mapInArrow(
        assign_shards, "tree long, shard long, fingerprint long"
    )
    # Shards are small but CPU-heavy, so set an explicit partition count to stop AQE from coalescing them.
    sharded = sharded.repartition(
        max(num_partitions, count // shard_size), "tree", "shard"
    )
    return sharded.groupBy("tree", "shard").applyInArrow(
        build_spanning_forest, "node long, other long"
    )


def find_pairs_within_radius(
    points: np.ndarray, half_mask: np.uint64, radius: int
) -> Iterator[np.ndarray]:
    """Yield 2 x n arrays of pairs within ``radius``, including all those within ``radius // 2`` on ``half_mask``."""
    stack = [points]
    while stack:
        node_points = stack.pop()
        split = (
            _choose_split(node_points, half_mask, radius)
            if len(node_points) > _LEAF_SIZE
            else None
        )
        if split:
            stack.extend(split.branches(node_points))
            continue
        chunk_size = max(1, _PAIR_BATCH_SIZE // max(1, len(node_points)))
        for start in range(0, len(node_points), chunk_size):
            remaining = node_points[start:]
            match_indices = np.flatnonzero(
                np.bitwise_count(remaining[:chunk_size, None] ^ remaining) <= radius
            )
            pairs = np.stack(np.divmod(match_indices, len(remaining)))
            yield remaining[pairs[:, pairs[0] < pairs[1]]]


@dataclass(frozen=True)
class _VantageSplit:
    vantage: np.uint64
    bits: np.uint64
    median: int
    reach: int

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distance = np.bitwise_count((points ^ self.vantage) & self.bits)
        return (
            points[distance <= self.median + self.reach],
            points[distance > self.median],
        )


def _choose_split(
    points: np.ndarray, half_mask: np.uint64, radius: int
) -> _VantageSplit | None:
    """Return a balanced split, or None. Falls back to all bits if the points are too similar on ``half_mask``."""
    for mask, reach in ((half_mask, radius // 2), (_FULL_MASK, radius)):
        for vantage in np.random.default_rng(len(points)).choice(
            points, _VANTAGE_TRIALS
        ):
            cumulative_counts = np.cumsum(
                np.bincount(
                    np.bitwise_count((points ^ vantage) & mask), minlength=65 + reach
                )
            )
            max_branch_sizes = np.maximum(
                cumulative_counts[reach:], len(points) - cumulative_counts[:65]
            )
            if max_branch_sizes.min() <= _MAX_BRANCH_FRACTION * len(points):
                return _VantageSplit(
                    vantage, mask, int(max_branch_sizes.argmin()), reach
                )
    return None


def _build_partition_tree(
    sample: np.ndarray, half_mask: np.uint64, radius: int
) -> dict[int, _VantageSplit]:
    """Return the splits keyed by node id. The root is node 1, and node n has children 2n and 2n + 1."""
    splits, stack = {}, [(1, sample)]
    while stack:
        node_id, points = stack.pop()
        if len(points) > _SAMPLES_PER_SHARD and (
            split := _choose_split(points, half_mask, radius)
        ):
            splits[node_id] = split
            stack.extend(enumerate(split.branches(points), 2 * node_id))
    return splits


def _route_to_shards(
    splits: dict[int, _VantageSplit], points: np.ndarray, node_id: int = 1
) -> Iterator[tuple[int, np.ndarray]]:
    """Route the points down from ``node_id``, yielding (shard id, points) for each shard reached."""
    if node_id not in splits or not len(points):
        yield node_id, points
        return
    for child_id, child_points in enumerate(
        splits[node_id].branches(points), 2 * node_id
    ):
        yield from _route_to_shards(splits, child_points, child_id)


def _find_component_roots(
    points: np.ndarray, pairs: Iterator[np.ndarray]
) -> np.ndarray:
    """Return the root of each point's connected component: the member with the lowest signed value."""
    sorted_points = np.sort(points.view(np.int64))
    parents = np.arange(len(points))
    buffer = []
    n_buffered = 0
    for batch in pairs:
        buffer.append(np.searchsorted(sorted_points, batch.view(np.int64)))
        n_buffered += batch.shape[1]
        if n_buffered >= _PAIR_BATCH_SIZE:
            parents = _union_pairs(parents, np.hstack(buffer))
            buffer = []
            n_buffered = 0
    if buffer:
        parents = _union_pairs(parents, np.hstack(buffer))
    return sorted_points[
        parents[np.searchsorted(sorted_points, points.view(np.int64))]
    ].view(np.uint64)


def _union_pairs(parents: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Run vectorized union-find: attach each higher root to a lower one, then compress the paths."""
    while True:
        pairs = parents[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
        if not pairs.size:
            return parents
        np.minimum.at(parents, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents


def _fingerprints_to_numpy(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return table["fingerprint"].to_numpy().view(np.uint64)
