"""Load landed files into the raw table, compact them, and quarantine invalid lines.

``files`` must be unique by key. :mod:`feedvitals.operators.deliveries` builds such input from a folder or a log.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    input_file_name,
    isnotnull,
    isnull,
    octet_length,
    when,
)

from feedvitals.functions.clocks import timestamp_to_utc
from feedvitals.functions.naming import extract_date_from_key, extract_feed_from_key
from feedvitals.operators.canonical import (
    CANONICAL_COLUMNS,
    RAW_COLUMNS,
    validate_lines,
)
from feedvitals.operators.deliveries import split_lines
from feedvitals.plans.upkeep import filter_new_rows
from feedvitals.sources.stored_table import CommitMetadata
from feedvitals.sources.warehouse import Warehouse

_CLEAN, _QUARANTINED = "clean", "quarantined"


def load_files(
    files: DataFrame,
    warehouse: Warehouse,
    commit_metadata: CommitMetadata | None = None,
) -> None:
    """Append the lines of each file that is not yet in the raw table.

    The table doubles as the load history, so the data and the history cannot get out of sync.
    """
    new_files = filter_new_rows(warehouse.raw, files, ["filename"])
    warehouse.raw.append(split_lines(new_files).select(*RAW_COLUMNS), commit_metadata)


def raw_lines(warehouse: Warehouse, since: int = 0) -> DataFrame:
    """Return the lines in the raw table, optionally only those loaded after version ``since``."""
    return warehouse.raw.read(since=since).where(isnotnull("raw"))


def compact_files(files: DataFrame, warehouse: Warehouse) -> None:
    """Append the lines of uncompacted files to an archive with a few large files per day and feed.

    Rows are range-partitioned by day, feed and file name. A large feed therefore spans several files,
    small feeds share one to avoid tiny files, and no source file is ever split.
    """
    new_files = filter_new_rows(warehouse.compacted, files, ["filename"])
    range_columns = [warehouse.compacted.day(), "feed_type", "filename"]
    repartitioned = new_files.withColumn(
        "feed_type", extract_feed_from_key("filename")
    ).repartitionByRange(*range_columns)
    warehouse.compacted.append(
        split_lines(repartitioned).select(*RAW_COLUMNS, "feed_type")
    )


def read_compacted_lines(
    warehouse: Warehouse, feed: str | None = None, days: Collection[str] | None = None
) -> DataFrame:
    """Read lines from the compacted archive, pruning partitions by ``days`` and row groups by ``feed``."""
    lines = warehouse.compacted.read(days).where(isnotnull("raw"))
    return lines if feed is None else lines.where(col("feed_type") == feed)


def compaction_report(warehouse: Warehouse) -> DataFrame:
    """Return the source file, line, byte and output file counts per feed and date."""
    file_stats = (
        read_compacted_lines(warehouse)
        .withColumn("output_file", input_file_name())
        .groupBy("feed_type", "filename", "output_file")
        .agg(count("*").alias("lines"), F.sum(octet_length("raw")).alias("bytes"))
    )
    return file_stats.groupBy(
        "feed_type", extract_date_from_key("filename").alias("dt")
    ).agg(
        count_distinct("filename").alias("source_files"),
        F.sum("lines").alias("line_count"),
        F.sum("bytes").alias("line_bytes"),
        count_distinct("output_file").alias("output_files"),
    )


def validate_and_quarantine(
    raw: DataFrame,
    warehouse: Warehouse,
    allowed_reasons: Collection[str] = (),
    commit_metadata: CommitMetadata | None = None,
) -> None:
    """Validate new loads and split them into clean canonical rows and quarantined lines.

    Both outputs are computed in one pass and committed atomically. Lines whose only validation error
    is in ``allowed_reasons`` are treated as clean.
    """
    lines = raw.withColumn("load_ts_utc", timestamp_to_utc("load_ts"))
    new_lines = filter_new_rows(warehouse.screened, lines, ["filename", "load_ts"])
    validation_status = when(
        isnull("reason") | col("reason").isin(*allowed_reasons), _CLEAN
    ).otherwise(_QUARANTINED)
    warehouse.screened.append(
        validate_lines(new_lines).withColumn("verdict", validation_status),
        commit_metadata,
    )


def read_clean_entities(warehouse: Warehouse, since: int = 0) -> DataFrame:
    """Read the clean rows as typed canonical entities, so downstream jobs need not parse JSON."""
    return (
        warehouse.screened.read(since=since)
        .where(col("verdict") == _CLEAN)
        .select(*CANONICAL_COLUMNS)
    )


def read_quarantined_lines(warehouse: Warehouse) -> DataFrame:
    """Read the quarantined lines, unmodified, with their lineage columns and ``reason``."""
    return (
        warehouse.screened.read()
        .where(col("verdict") == _QUARANTINED)
        .select(*RAW_COLUMNS, "reason")
    )
