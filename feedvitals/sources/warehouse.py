"""The tables that jobs store under one root folder, and their partitioning."""

from __future__ import annotations

from pyspark.sql import SparkSession

from feedvitals.functions.naming import path_date
from feedvitals.sources.keyed_table import HashedTable, KeyedTable
from feedvitals.sources.stored_table import StoredTable

# Part of the entity table's layout: merges must use the bucket count that the table was written with.
ENTITY_BUCKETS = 16


class Warehouse:
    """Catalog of the tables used by all jobs. Each table is created on its first write."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        def table(name: str, *args, **kwargs) -> StoredTable:
            return StoredTable(spark, f"{folder}/{name}", *args, **kwargs)

        def keyed_table(time_column: str, name: str) -> KeyedTable:
            return KeyedTable(spark, f"{folder}/{name}", [time_column, "feed_type"])

        def payload_table(name: str) -> StoredTable:
            return table(
                name,
                "fetch_ts_utc",
                sort_by=["feed_type", "fetch_ts_utc"],
                spread_by=["feed_type"],
            )

        self.spark = spark
        self.folder = folder

        # The date in a file's key never changes, so checking whether it was loaded reads only one partition.
        self.raw = table("raw", "filename", path_date)
        self.compacted = table(
            "compacted",
            "filename",
            path_date,
            sort_by=["feed_type", "filename", "file_row_number"],
        )
        self.screened = table("screened", "load_ts_utc", subfolders=["verdict"])
        self.staged_clocks = table("staged_clocks", "fetch_ts_utc")

        # Maintained by the daily rebuild.
        self.daily_clocks = table("daily_clocks", "latest_fetch_ts_utc")
        self.rebuilt_facts = table("rebuilt_facts", "minute_utc")
        self.dense_health = table("dense_health", "bucket_start_utc")

        # Maintained by the model build, as a full refresh or incrementally.
        self.limits = table("limits")
        self.minute_facts = keyed_table("minute_utc", "minute_facts")
        self.sparse_health = keyed_table("bucket_start_utc", "sparse_health")
        self.check_reports = KeyedTable(
            spark, f"{folder}/check_reports", ["checked_ts_utc"]
        )

        # Maintained by merging each load.
        self.merged_facts = keyed_table("minute_utc", "merged_facts")
        self.entity_state = HashedTable(
            spark, f"{folder}/entity_state", ["feed_type", "entity_id"], ENTITY_BUCKETS
        )

        # Parsed from the payloads.
        self.vehicle_positions = payload_table("vehicle_positions")
        self.stop_updates = payload_table("stop_updates")
        self.alert_targets = payload_table("alert_targets")

        # Maintained by either an end-to-end pipeline or the windowed streams, depending on the input.
        self.live_facts = keyed_table("minute_utc", "live_facts")
        self.live_health = keyed_table("bucket_start_utc", "live_health")

        # Maintained by the other streaming jobs.
        self.distinct_records = table("distinct_records", "fetch_ts_utc")
        self.sliding_lag = keyed_table("window_start_utc", "sliding_lag")
        self.feed_clocks = table("feed_clocks")
        self.status_board = table("status_board")
        self.bucket_state = keyed_table("bucket_start_utc", "bucket_state")
        self.live_dense_health = keyed_table("bucket_start_utc", "live_dense_health")
        self.silences = keyed_table("next_fetch_ts_utc", "silences")
        self.alerts = keyed_table("closed_at_utc", "alerts")

    def tables(self) -> dict[str, StoredTable]:
        """Return the tables that exist, keyed by name."""
        return {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, StoredTable) and table.exists()
        }

    def checkpoint(self, job: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return f"{self.folder}/checkpoints/{job}"
