"""Parse each load of raw lines once into the narrow staging table used by the models and rebuilds.

``staged_clocks`` has one row per load, feed, fetch timestamp and header timestamp, with a ``lines`` count.
It is partitioned by the parsed fetch date, which can differ from both the date in the file name and
the load time, so a job reads only the partitions it builds.

A load is identified by file name and load time, and its lines must arrive together. The table itself
tracks which loads are staged, so loads may arrive out of order.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull

from feedvitals.functions.clocks import timestamp_to_utc
from feedvitals.operators.canonical import (
    parse_canonical_entities,
    filter_loaded_before,
    filter_loaded_since,
    stage_entities,
)
from feedvitals.sources.stored_table import CommitMetadata, StoredTable
from feedvitals.sources.warehouse import Warehouse

# Either a DataFrame of raw lines or the stored raw table, which can be read incrementally by version.
RawSource = DataFrame | StoredTable

LINES = "lines"

_LOAD_KEY = ["filename", "load_ts"]
_RAW_VERSION_KEY = "raw_version"


def stage_loads(
    raw: RawSource, warehouse: Warehouse, until: datetime, strict: bool = False
) -> None:
    """Parse and store the loads from before ``until`` that are not staged yet."""
    table = warehouse.staged_clocks
    new_lines, commit_metadata = _get_unstaged_lines(raw, table, until)
    if new_lines is not None:
        table.append(_clocks(new_lines, strict), commit_metadata)


def staged_clocks(
    warehouse: Warehouse, until: datetime, days: Collection[str] | None = None
) -> DataFrame:
    """Return the staged rows loaded before ``until``, optionally only those fetched on ``days``."""
    return filter_loaded_before(warehouse.staged_clocks.read(days), until)


def get_all_clocks(raw: RawSource, warehouse: Warehouse, until: datetime) -> DataFrame:
    """Return staging rows for all lines loaded before ``until``, staged or not, without writing anything."""
    table = warehouse.staged_clocks
    new_lines, _ = _get_unstaged_lines(raw, table, until)
    if new_lines is None:
        return staged_clocks(warehouse, until)
    unstaged = _clocks(filter_loaded_before(new_lines, until))
    return (
        unstaged.unionByName(staged_clocks(warehouse, until))
        if table.exists()
        else unstaged
    )


def _get_unstaged_lines(
    raw: RawSource, table: StoredTable, until: datetime
) -> tuple[DataFrame | None, CommitMetadata]:
    """Return the lines of unstaged loads, if there are any, and the metadata to commit with them."""
    if isinstance(raw, StoredTable):
        commit_metadata = {_RAW_VERSION_KEY: raw.version()}
        lines = raw.read(since=table.mark(_RAW_VERSION_KEY, 0)).where(isnotnull("raw"))
    else:
        lines = filter_loaded_before(raw, until)
        commit_metadata = {}
    if not table.exists():
        return lines, commit_metadata

    # Find the earliest new load from the two key columns alone, so the lines of older loads are never read.
    staged_keys = table.read().select(_LOAD_KEY)
    candidates = (
        lines
        if isinstance(raw, StoredTable)
        else lines.select(_LOAD_KEY).join(staged_keys, _LOAD_KEY, "left_anti")
    )
    min_load_ts = candidates.agg(timestamp_to_utc(F.min("load_ts"))).first()[0]
    if min_load_ts is None:
        return None, commit_metadata
    return (
        filter_loaded_since(lines, min_load_ts).join(
            filter_loaded_since(staged_keys, min_load_ts), _LOAD_KEY, "left_anti"
        ),
        commit_metadata,
    )


def _clocks(lines: DataFrame, strict: bool = False) -> DataFrame:
    staged = stage_entities(parse_canonical_entities(lines, strict), "filename")
    return staged.groupBy(
        "feed_type", "fetch_ts_utc", "source_header_ts_utc", *_LOAD_KEY
    ).agg(count("*").alias(LINES))
