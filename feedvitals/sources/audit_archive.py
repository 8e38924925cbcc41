"""Append-only archive of JSONL audit records, with a manifest table that tracks each snapshot."""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    explode,
    from_json,
    inline,
    posexplode,
    split,
    struct,
    to_json,
    when,
)

from feedvitals.functions.naming import (
    AUDIT_SUFFIX,
    DEFAULT_PREFIX,
    encode_partition_value,
    stamp_date,
)
from feedvitals.sources.folders import Folder
from feedvitals.sources.landing import RAW_LOCAL_FS_OPTIONS, read_landing
from feedvitals.sources.mounted_files import write_records
from feedvitals.sources.stored_table import StoredTable
from feedvitals.sources.trees import read_directory_tree

# Loaders read each file into memory to assign line numbers, so file size must be capped.
LINES_PER_FILE = 50_000

_RECORD_SCHEMA = "fetch_ts string, feed_type string, source_header_ts decimal(20), entity_id string, payload string"
_LAST_BATCH_KEY = "last_batch"
# Files up to this size are read whole, because line reader setup would dominate the read time.
_SMALL_FILE_BYTES = 256 << 10
# Spark's directory name for a null partition value.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def parse_records(lines_df: DataFrame, column: str) -> DataFrame:
    """Parse a column of JSONL lines, replacing it with the five fields returned by :meth:`AuditArchive.records`."""
    record = from_json(column, _RECORD_SCHEMA, {"mode": "FAILFAST"})
    records_df = lines_df.select("*", inline(array(record))).drop(column)
    return records_df.withColumn(
        "source_header_ts", col("source_header_ts").try_cast("long")
    )


class AuditArchive:
    """JSONL files at ``{folder}/{prefix}/{feed}/dt={date}/*.jsonl``, with a manifest table at ``{folder}/manifest``.

    Each batch is written to ``{folder}/staging``, committed to the manifest, and then moved under the
    prefix. A run that fails before the commit publishes nothing, and one that fails after it is completed
    by the next run. A directory scan therefore sees each record exactly once, and published files are immutable.
    """

    def __init__(
        self, spark: SparkSession, folder: str, prefix: str = DEFAULT_PREFIX
    ) -> None:
        if prefix.split("/")[0] in ("", "manifest", "staging"):
            raise ValueError(
                f"An archive cannot keep its records under the prefix {prefix!r}."
            )
        self.spark = spark
        self.folder = folder
        self.prefix = prefix
        self.manifest = StoredTable(
            spark, f"{folder}/manifest", "fetch_ts", stamp_date, subfolders=["outcome"]
        )

    def append(self, snapshots_df: DataFrame) -> None:
        """Append a batch of snapshots. Each row holds the manifest columns and the snapshot's audit ``lines``.

        Manifest rows are staged in the same write as the audit lines and then read back, which
        avoids caching the snapshots or decoding them twice.
        """
        root = Folder(self.spark, self.folder)
        if last_batch_id := self.manifest.mark(_LAST_BATCH_KEY):
            self._publish(root, last_batch_id)

        manifest_schema = snapshots_df.drop("lines").schema
        json_lines = array_prepend("lines", to_json(struct(*manifest_schema.names)))
        is_record = col("position") > 0
        partition_cols = [
            encode_partition_value(col("feed_type")).alias("feed"),
            encode_partition_value(stamp_date("fetch_ts")).alias("dt"),
        ]
        # The inline generator makes Spark evaluate the partition values once per snapshot instead of once per line.
        keyed_df = snapshots_df.select(
            inline(array(struct(*partition_cols, json_lines.alias("texts"))))
        )
        if mount_path := root.mounted_path():
            keyed_df = keyed_df.sortWithinPartitions("feed", "dt")
        staging_df = keyed_df.select(
            "feed", "dt", posexplode("texts").alias("position", "text")
        ).select(
            "text",
            when(is_record, "records").otherwise("entries").alias("part"),
            *[
                when(is_record, col(name)).otherwise("all").alias(name)
                for name in ("feed", "dt")
            ],
        )
        batch_id = f"{self.manifest.version() + 1:08d}-{uuid.uuid4().hex}"
        if mount_path:
            write_fn = partial(
                write_records,
                folder=f"{mount_path}/staging/{batch_id}/attempts",
                lines_per_file=LINES_PER_FILE,
            )
            staging_df = staging_df.mapInArrow(write_fn, staging_df.schema)
        writer = staging_df.write.options(
            maxRecordsPerFile=LINES_PER_FILE, **RAW_LOCAL_FS_OPTIONS
        )
        writer.partitionBy("part", "feed", "dt").text(
            f"{self.folder}/staging/{batch_id}"
        )

        entry_paths = [
            f"{self.folder}/{path}"
            for path in root.paths(f"staging/{batch_id}/part=entries")
        ]
        entries_df = self.spark.read.json(
            entry_paths, manifest_schema, mode="FAILFAST", recursiveFileLookup=True
        )
        outcome = when(col("ok"), "ingested").otherwise("failed")
        self.manifest.append(
            entries_df.withColumn("outcome", outcome), {_LAST_BATCH_KEY: batch_id}
        )
        self._publish(root, batch_id)

    def records(self) -> DataFrame:
        """Read all audit records, with payloads as JSON strings. Header timestamps that overflow a long become null."""
        records_path = f"{self.folder}/{self.prefix}"

        def read_lines(reader: DataFrameReader) -> DataFrame:
            reader = reader.option("recursiveFileLookup", True)
            large_file_lines_df = (
                reader.text(records_path)
                .where(col("_metadata.file_size") > _SMALL_FILE_BYTES)
                .select("value")
            )
            small_files_df = reader.load(records_path, "binaryFile").where(
                col("_metadata.file_size") <= _SMALL_FILE_BYTES
            )
            small_file_lines_df = small_files_df.select(
                explode(split(col("content").cast("string"), "\n")).alias("value")
            )
            return large_file_lines_df.union(
                small_file_lines_df.where(col("value") != "")
            )

        return parse_records(read_directory_tree(self.spark, read_lines), "value")

    def files(self, since: int = 0) -> DataFrame:
        """Read the archived files as landing rows, optionally only those added after manifest version ``since``."""
        versions = ",".join(
            f"{version:08d}"
            for version in range(since + 1, self.manifest.version() + 1)
        )
        return read_landing(
            self.spark,
            self.folder,
            self.prefix,
            names=f"{{{versions}}}-*" if since else "*",
        )

    def failures(self) -> DataFrame:
        """Return the dead-letter output: each failed snapshot with its error and any undecodable bytes."""
        failed_df = self.manifest.read().where(col("outcome") == "failed")
        return failed_df.select(
            "run_id",
            "feed_type",
            "fetch_ts",
            "error_type",
            "error",
            "undecoded_content",
        )

    def superseded_paths(self) -> list[str]:
        """List paths a retention policy may delete: old manifest files and completed or orphaned staging directories."""
        last_batch_id = self.manifest.mark(_LAST_BATCH_KEY)
        next_version = f"{self.manifest.version() + 1:08d}"
        batch_ids = Folder(self.spark, f"{self.folder}/staging").paths("*")
        stale_paths = [
            f"{self.folder}/staging/{batch_id}"
            for batch_id in batch_ids
            if batch_id < next_version and batch_id != last_batch_id
        ]
        return self.manifest.superseded_paths() + stale_paths

    def _publish(self, root: Folder, batch_id: str) -> None:
        """Move a batch's remaining staged files to their final paths under the prefix."""

        def build_target_path(staged_path: str, feed: str, date: str) -> str:
            stem = staged_path.rpartition("/")[2].removesuffix(".txt")
            return f"{self.prefix}/{feed}/dt={date}/{batch_id.partition('-')[0]}-{stem}{AUDIT_SUFFIX}"

        root.make_folder(self.prefix)
        root.move(
            {
                staged_path: build_target_path(staged_path, feed, date)
                for staged_path, feed, date in _list_staged_files(
                    root, f"staging/{batch_id}"
                )
            }
        )


def _list_staged_files(root: Folder, batch_dir: str) -> Iterator[tuple[str, str, str]]:
    """Yield the path and the feed and date partition values of each record file still in ``batch_dir``."""
    for path in root.paths(f"{batch_dir}/part=records/*/*/part-*"):
        *_, feed, date, _ = path.split("/")
        # Spark re-escapes the percent signs in already encoded partition values.
        yield path, unquote(feed.removeprefix("feed=")), unquote(
            date.removeprefix("dt=")
        )
    mount_path = root.mounted_path()
    for listing_path in root.paths(f"{batch_dir}/part=files/*/*/part-*"):
        for relative_path, feed, date in map(
            json.loads, root.read_text(listing_path).splitlines()
        ):
            path = f"{batch_dir}/attempts/{relative_path}"
            if os.path.exists(f"{mount_path}/{path}") if mount_path else root.has(path):
                yield path, feed or _NULL_PARTITION_VALUE, date or _NULL_PARTITION_VALUE
