"""Readers that load landing zone files as rows of ``object_key``, ``landed_ts`` and ``body``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, substr

from feedvitals.functions.clocks import timestamp_lit
from feedvitals.functions.naming import DEFAULT_PREFIX
from feedvitals.sources.folders import Folder
from feedvitals.sources.inputs import file_stream_reader
from feedvitals.sources.trees import read_directory_tree

# Bypass Hadoop's checksum layer on local disks. It rejects the colons in audit file names and
# writes a hidden .crc file next to each one. Other file systems are not affected.
RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_FILE_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length bigint, content binary"
)
_RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": "true", **RAW_LOCAL_FS_OPTIONS}


def read_landing(
    spark: SparkSession,
    root: str,
    prefix: str = DEFAULT_PREFIX,
    landed_since: datetime | None = None,
    names: str = "*",
) -> DataFrame:
    """Read all files under ``{root}/{prefix}``, keyed by path relative to ``root``: ``jsonl/feed/dt=date/name``.

    ``landed_ts`` is the file's modification time. Files that predate ``landed_since``, or whose name
    does not match the glob pattern ``names``, are skipped without being opened.
    """

    def load_files(reader: DataFrameReader) -> DataFrame:
        return reader.load(
            f"{root}/{prefix}",
            "binaryFile",
            _FILE_SCHEMA,
            pathGlobFilter=names,
            **_RECURSIVE_READ_OPTIONS,
        )

    landing_df = _to_landing_rows(read_directory_tree(spark, load_files), root)
    return (
        landing_df
        if landed_since is None
        else landing_df.where(col("landed_ts") >= timestamp_lit(landed_since))
    )


def stream_landing(
    spark: SparkSession,
    root: str,
    prefix: str = DEFAULT_PREFIX,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files under ``{root}/{prefix}`` as they arrive, with the same schema as :func:`read_landing`."""
    reader = (
        file_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(**_RECURSIVE_READ_OPTIONS)
    )
    return _to_landing_rows(reader.load(f"{root}/{prefix}"), root)


def _to_landing_rows(files_df: DataFrame, root: str) -> DataFrame:
    base_uri = Folder(files_df.sparkSession, root).qualified().rstrip("/") + "/"
    return files_df.select(
        substr("path", lit(len(base_uri) + 1)).alias("object_key"),
        col("modificationTime").alias("landed_ts"),
        col("content").cast("string").alias("body"),
    )
