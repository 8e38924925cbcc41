"""Map-side deduplication before a shuffle, using bounded memory.

Spark falls back to sort-based aggregation to find the max of rows containing strings, and sorts a task's
entire input. For a highly compressed archive, that is many times the size of the task's files.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_INITIAL_BUFFER_BYTES = 16 << 20
_MAX_BUFFER_BYTES = 128 << 20


def pre_deduplicate(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    held_bytes: int = _MAX_BUFFER_BYTES,
) -> DataFrame:
    """Partially deduplicate each partition by ``key``, keeping the max buffered row by ``order`` (nulls lowest).

    Each key's max row is always kept. Duplicates may remain, so a final aggregation is still required.
    """
    return df.mapInArrow(
        partial(_deduplicate_batches, key=key, order=order, held_bytes=held_bytes),
        df.schema,
    )


def _deduplicate_batches(
    batches: Iterator[pa.RecordBatch],
    key: Sequence[str],
    order: Sequence[str],
    held_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Deduplicate batches in a buffer, flushing once the retained rows reach half of ``held_bytes``.

    The buffer grows with the retained rows, because in a time-ordered archive a key recurs only after all other keys.
    """
    buffer = []
    buffer_bytes = 0
    capacity = min(_INITIAL_BUFFER_BYTES, held_bytes)
    for batch in batches:
        buffer.append(batch)
        buffer_bytes += batch.nbytes
        if buffer_bytes >= capacity:
            deduplicated = _max_row_per_key(pa.Table.from_batches(buffer), key, order)
            buffer = deduplicated.to_batches()
            buffer_bytes = deduplicated.nbytes
            if 2 * buffer_bytes >= held_bytes:
                yield from buffer
                buffer, buffer_bytes = [], 0
            capacity = max(capacity, 2 * buffer_bytes)
    if buffer:
        yield from _max_row_per_key(
            pa.Table.from_batches(buffer), key, order
        ).to_batches()


def _max_row_per_key(
    table: pa.Table, key: Sequence[str], order: Sequence[str]
) -> pa.Table:
    table = table.combine_chunks()
    sorted_indices = pc.sort_indices(table, [(name, "descending") for name in order])
    ranks = (
        table.select(key)
        .take(sorted_indices)
        .append_column("_rank", pa.array(np.arange(len(table))))
    )
    min_ranks = ranks.group_by(list(key), use_threads=False).aggregate(
        [("_rank", "min")]
    )
    return table.take(sorted_indices.take(min_ranks["_rank_min"]))
