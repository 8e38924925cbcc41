"""Schemas and batch and streaming readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

SCHEMAS = {
    "feed_snapshots": "run_id bigint, feed_type string, fetch_ts string, content binary, fetch_error string",
    "landing_files": "object_key string, landed_ts timestamp_ltz, body string",
    "raw_entities": "raw string, load_ts timestamp_ltz, filename string, file_row_number bigint",
    "audit_records": (
        "fetch_ts string, feed_type string, source_header_ts bigint, entity_id string, "
        "payload string, load_ts timestamp_ltz"
    ),
    "poll_history": "fetch_ts string, feed_type string, source_header_ts bigint, load_ts timestamp_ltz",
    "feed_registry": "feed_type string, url string, collector_id bigint",
    "feed_thresholds": (
        "feed_type string, max_ingestion_staleness_s bigint, max_source_staleness_s bigint, "
        "max_ingestion_lag_s bigint"
    ),
    "metric_requests": (
        "request_id bigint, metric string, dimensions array<string>, feed_type string, "
        "last_hours int, calendar_day date, exclude_from int, exclude_to int"
    ),
    "metric_terms": "term string, stands_for string",
}

# By default, Spark silently skips files more than a week older than the latest file it has seen.
_MAX_FILE_AGE = "3650000d"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``{data_dir}/{table_name}.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a stream, processing the oldest files first and new files as they arrive."""
    # The file source accepts a directory or a glob, and only a glob can also match a single file.
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table_name])
        .parquet(f"{data_dir}/{{{table_name}.parquet}}")
    )


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that processes unseen files of any age, such as those restored with their original mtimes."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )
