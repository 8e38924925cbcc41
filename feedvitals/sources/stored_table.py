"""Versioned, date-partitioned Parquet tables with atomic commits.

Overwriting Parquet partitions in place is not crash-safe: the old files are deleted before the new
ones are in place, which can lose rows that a merge should keep. These tables never modify existing files.
Spark writes a new directory, and a small version file then maps each partition to its directories::

    {path}/write=00000002-1f0c9a7e/dt=2026-03-07/part-....parquet
    {path}/_versions/00000002.json

An interrupted run leaves the table unchanged, concurrent readers are unaffected, and a job's progress
metadata is committed atomically with its data. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from feedvitals.functions.clocks import date_of
from feedvitals.sources.folders import Folder

# Partition value for rows without a date. It sorts after every ISO date.
UNDATED_PARTITION = "undated"

# Job progress stored with each commit. Values must be JSON-serializable or datetimes.
CommitMetadata = Mapping[str, Any]

# Metadata columns added by a scan: the ID of the write that produced the row, and a tombstone flag.
WRITE, REMOVED = "write", "_removed"

_VERSION_FILE_GLOB = "[0-9]*.json"
# High enough to parallelize a single-day write, and low enough to avoid small files over a long history.
_SLICES_PER_DAY = 32


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    schema: dict | None = None
    writes_by_day: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)

    def writes(self, days: Collection[str] | None, since: int) -> dict[str, list[str]]:
        return {
            day: [
                write_id
                for write_id in write_ids
                if _parse_write_version(write_id) > since
            ]
            for day, write_ids in self.writes_by_day.items()
            if days is None or day in days
        }


def column_types(schema: StructType) -> dict[str, str]:
    """Map each column name to its data type, ignoring nullability."""
    return {column.name: column.dataType.simpleString() for column in schema}


class StoredTable:
    """A table at ``path``, partitioned by the date obtained by applying ``date_fn`` to ``day_column``.

    ``subfolders`` lists string columns that subpartition each date, enabling partition pruning.
    ``sort_by`` lists columns to sort each file by, enabling row group skipping.
    ``spread_by`` lists columns to hash so that a partition overwrite is distributed across tasks.
    """

    partition = "dt"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        day_column: str | None = None,
        date_fn: Callable[[str], Column] = date_of,
        subfolders: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        spread_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.day_column = day_column
        self._day_of = date_fn
        self._subfolders = tuple(subfolders)
        self._sort_by = tuple(sort_by)
        self._spread_by = tuple(spread_by)
        self._last_seen = _TableVersion()

    def version(self) -> int:
        """Return the current version, which is the number of commits so far."""
        return self._current().number

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return self.version() > 0

    def mark(self, name: str, default: Any = None) -> Any:
        """Return the latest value of a commit metadata entry."""
        return self._current().marks.get(name, default)

    def time_mark(self, name: str) -> datetime | None:
        """Return the latest value of a commit metadata entry, parsed as a ``datetime``."""
        value = self.mark(name)
        return datetime.fromisoformat(value) if value else None

    def days(self, first: str = "", since: int = 0) -> list[str]:
        """List non-empty partitions in order, optionally only those from ``first`` on and changed after version ``since``."""
        writes_by_day = self._current().writes_by_day
        return sorted(
            day
            for day, write_ids in writes_by_day.items()
            if day >= first and _parse_write_version(write_ids[-1]) > since
        )

    def day(self) -> Column:
        """Return the partition value expression: the row's date as a string."""
        if self.day_column is None:
            return lit(UNDATED_PARTITION)
        return coalesce(
            self._day_of(self.day_column).try_cast("date").cast("string"),
            lit(UNDATED_PARTITION),
        )

    def days_of(self, df: DataFrame) -> list[str]:
        """List the partitions ``df`` would be written to, in order. Only the distinct partition values are collected."""
        return sorted(day for (day,) in df.select(self.day()).distinct().collect())

    def schema(self) -> StructType:
        """Return the schema of the latest commit."""
        return self._schema_of(self._current())

    def folders(self) -> list[str]:
        """List the current data directories, relative to the table path."""
        return self._folders_of(self._current().writes_by_day)

    def read(self, days: Collection[str] | None = None, since: int = 0) -> DataFrame:
        """Read the table, optionally limited to ``days`` and to writes after version ``since``."""
        current = self._current()
        return self._scan(current, current.writes(days, since)).drop(WRITE, REMOVED)

    def append(self, df: DataFrame, metadata: CommitMetadata | None = None) -> None:
        """Append ``df`` using its existing partitioning, without an extra shuffle."""
        self._write(df, (), metadata, rebalance=False)

    def replace_days(
        self,
        df: DataFrame,
        days: Collection[str],
        metadata: CommitMetadata | None = None,
    ) -> None:
        """Drop the partitions in ``days`` and append ``df``, which may have been read from this table.

        Rows are rebalanced so that a small partition gets one file and a large one is split evenly.
        """
        self._write(df, days, metadata, rebalance=True)

    def overwrite(self, df: DataFrame, metadata: CommitMetadata | None = None) -> None:
        """Overwrite the whole table, including its schema."""
        self.replace_days(df, self.days(), metadata)

    def consolidate(self, max_writes: int = 1) -> None:
        """Compact each partition that spans more than ``max_writes`` writes."""
        days = [
            day
            for day, write_ids in self._current().writes_by_day.items()
            if len(write_ids) > max_writes
        ]
        if days:
            self.replace_days(self.read(days), days)

    def superseded_paths(self) -> list[str]:
        """List unreferenced version files and data directories that a retention policy may delete, oldest first."""
        current = self._current()
        old_version_files = [
            name
            for name in self._versions.paths(_VERSION_FILE_GLOB)
            if name < _version_filename(current.number)
        ]
        superseded = [f"_versions/{name}" for name in old_version_files]
        for name in self._root.paths(f"{WRITE}=*"):
            write_id = name.partition("=")[2]
            if _parse_write_version(write_id) > current.number:
                continue
            days = self._days_written(write_id)
            unreferenced_days = [
                day
                for day in days
                if write_id not in current.writes_by_day.get(day, ())
            ]
            superseded += (
                [name]
                if unreferenced_days == days
                else self._folders_of(dict.fromkeys(unreferenced_days, [write_id]))
            )
        return [f"{self.path}/{name}" for name in superseded]

    @cached_property
    def _root(self) -> Folder:
        return Folder(self.spark, self.path)

    @cached_property
    def _versions(self) -> Folder:
        return Folder(self.spark, f"{self.path}/_versions")

    def _current(self) -> _TableVersion:
        latest_version = self._newest_number()
        if latest_version != self._last_seen.number:
            version_json = (
                self._versions.read_text(_version_filename(latest_version))
                if latest_version
                else "{}"
            )
            self._last_seen = _TableVersion(**json.loads(version_json))
        return self._last_seen

    def _newest_number(self) -> int:
        """Find the latest version by exponential search from the cached one. Relies on versions being contiguous."""
        version, step = max(1, self._last_seen.number), 1
        if not self._versions.has(_version_filename(version)):
            # Either there are no commits or old versions have expired, so listing the directory is cheap.
            return max(
                (
                    int(name.removesuffix(".json"))
                    for name in self._versions.paths(_VERSION_FILE_GLOB)
                ),
                default=0,
            )
        while step:
            if self._versions.has(_version_filename(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        return version

    def _schema_of(self, version: _TableVersion) -> StructType:
        if version.schema is None:
            raise FileNotFoundError(f"No table has been published at {self.path}.")
        return StructType.fromJson(version.schema)

    def _folders_of(self, writes_by_day: Mapping[str, list[str]]) -> list[str]:
        return [
            f"{WRITE}={write_id}/{self.partition}={day}"
            for day, write_ids in writes_by_day.items()
            for write_id in write_ids
        ]

    def _days_written(self, write_id: str) -> list[str]:
        return [
            path.rpartition("=")[2]
            for path in self._root.paths(f"{WRITE}={write_id}/{self.partition}=*")
        ]

    def _scan(
        self, version: _TableVersion, writes_by_day: Mapping[str, list[str]]
    ) -> DataFrame:
        schema = self._schema_of(version).add(REMOVED, "boolean").add(WRITE, "string")
        paths = [f"{self.path}/{folder}" for folder in self._folders_of(writes_by_day)]
        if not paths:
            return (
                self.spark.range(0)
                .select(*[lit(None).cast(c.dataType).alias(c.name) for c in schema])
                .limit(0)
            )
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(schema.names)
        )

    def _write(
        self,
        df: DataFrame,
        dropped_days: Collection[str],
        metadata: CommitMetadata | None,
        rebalance: bool,
    ) -> None:
        current = self._current()
        schema = StructType([column for column in df.schema if column.name != REMOVED])
        writes_by_day = {
            day: list(write_ids)
            for day, write_ids in current.writes_by_day.items()
            if day not in dropped_days
        }
        if writes_by_day and column_types(schema) != column_types(
            self._schema_of(current)
        ):
            raise ValueError(
                f"The new rows do not have the columns of the table at {self.path}."
            )

        next_version = current.number + 1
        write_id = f"{next_version:08d}-{uuid.uuid4().hex[:8]}"
        partition_cols = (self.partition, *self._subfolders)
        output_df = df.withColumn(self.partition, self.day())
        if rebalance and self._spread_by:
            salted_df = output_df.withColumn(
                "_slice", pmod(xxhash64(*self._spread_by), _SLICES_PER_DAY)
            )
            output_df = salted_df.hint("rebalance", *partition_cols, "_slice").drop(
                "_slice"
            )
        elif rebalance:
            output_df = output_df.hint(
                "rebalance", *(partition_cols if self.day_column else self._subfolders)
            )
        sorted_df = output_df.sortWithinPartitions(*partition_cols, *self._sort_by)
        sorted_df.write.partitionBy(*partition_cols).parquet(
            f"{self.path}/{WRITE}={write_id}"
        )

        for day in self._days_written(write_id):
            writes_by_day.setdefault(day, []).append(write_id)
        commit = _TableVersion(
            next_version,
            schema.jsonValue(),
            writes_by_day,
            {**current.marks, **(metadata or {})},
        )
        self._versions.publish_text(
            _version_filename(next_version),
            json.dumps(asdict(commit), default=datetime.isoformat),
        )


def _version_filename(version: int) -> str:
    return f"{version:08d}.json"


def _parse_write_version(write_id: str) -> int:
    return int(write_id.partition("-")[0])
