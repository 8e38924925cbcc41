"""Merge-on-read tables that support upserts and deletes by writing only the changed rows.

``patch`` appends the changed rows. Reads keep the latest write for each key, which requires a shuffle
only for partitions that span multiple writes. ``consolidate`` compacts those partitions.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, pmod, xxhash64

from feedvitals.sources.stored_table import REMOVED, WRITE, CommitMetadata, StoredTable

# ``patch`` automatically compacts partitions with more writes than this, even if no maintenance job runs.
MAX_PIECES = 64


class KeyedTable(StoredTable):
    """A table that is upserted by ``key``. The first key column is the timestamp that determines the date partition."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]) -> None:
        super().__init__(spark, path, key[0], sort_by=key[1:])
        self.key = tuple(key)

    def read(self, days: Collection[str] | None = None, since: int = 0) -> DataFrame:
        """Read the current rows, optionally limited to ``days`` and to writes after version ``since``."""
        current = self._current()
        writes_by_day = current.writes(days, since)
        writes_to_merge = {
            day: write_ids
            for day, write_ids in writes_by_day.items()
            if len(write_ids) > 1
        }
        df = self._scan(
            current,
            {
                day: write_ids
                for day, write_ids in writes_by_day.items()
                if day not in writes_to_merge
            },
        )
        if writes_to_merge:
            is_latest = col(WRITE) == F.max(WRITE).over(Window.partitionBy(*self.key))
            latest_df = (
                self._scan(current, writes_to_merge)
                .withColumn("_newest", is_latest)
                .where("_newest")
                .drop("_newest")
            )
            df = df.unionByName(latest_df)
        return df.where(isnull(REMOVED)).drop(WRITE, REMOVED)

    def patch(
        self,
        df: DataFrame,
        metadata: CommitMetadata | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` by key and delete the keys in ``removed``. Key matching is null-safe."""
        if removed is not None:
            df = df.unionByName(
                removed.select(*self.key, lit(True).alias(REMOVED)),
                allowMissingColumns=True,
            )
        self.replace_days(df, (), metadata)
        self.consolidate(MAX_PIECES)


class HashedTable(KeyedTable):
    """A keyed table partitioned by hash bucket instead of date, for keys without a timestamp."""

    partition = "bucket"

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], buckets: int
    ) -> None:
        super().__init__(spark, path, key)
        self._buckets = buckets

    def day(self) -> Column:
        """Return the partition value expression: the key's hash bucket as a string."""
        return pmod(xxhash64(*self.key), lit(self._buckets)).cast("string")
