"""Queries that ingest snapshots and landed files into audit records, raw lines and canonical entities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from feedvitals.functions.naming import (
    extract_date_from_key,
    extract_feed_from_key,
    decode_partition_value,
)
from feedvitals.operators import canonical, snapshots
from feedvitals.operators.deliveries import filter_completed_files
from feedvitals.plans import end_to_end, loading
from feedvitals.plans.ingestion import ingest
from feedvitals.queries.dataset import INGEST_CUTOFFS, Dataset, create_warehouse
from feedvitals.session import new_work_dir
from feedvitals.sources.audit_archive import AuditArchive, parse_records
from feedvitals.sources.feed_message import MessageSchema
from feedvitals.sources.landing import read_landing

# Extension field that some producers add to their entities, as {field number: (name, type)}.
ENTITY_EXTENSION = {1001: ("extension", "string")}


def snapshot_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's header time and entity count, or its error, without rendering the snapshot."""
    return snapshots.snapshot_outcomes(Dataset(spark, data_dir).table("feed_snapshots"))


def entity_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate snapshots and decode them directly into audit records, without writing an archive."""
    deduplicated_df = (
        Dataset(spark, data_dir)
        .table("feed_snapshots")
        .dropDuplicates(snapshots.SNAPSHOT_KEY)
    )
    return snapshots.to_audit_records(snapshots.decode_snapshots(deduplicated_df))


def ingest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the snapshots into a JSONL archive and return one audit record per entity."""
    archive = AuditArchive(spark, new_work_dir(spark))
    ingest(Dataset(spark, data_dir).table("feed_snapshots"), archive)
    return archive.records()


def archive_round_trip(
    spark: SparkSession, data_dir: str, cuts: Sequence[str] = INGEST_CUTOFFS
) -> DataFrame:
    """Archive snapshots with their extension field in several runs, loading the archive directory after each.

    Returns the parsed raw table, with the feed and date partition values from each line's file path.
    """
    snapshots_df = Dataset(spark, data_dir).table("feed_snapshots")
    warehouse = create_warehouse(spark)
    archive = AuditArchive(spark, new_work_dir(spark))
    schema = MessageSchema.built_in(Entity=ENTITY_EXTENSION)
    for cumulative_df in [
        *(snapshots_df.where(col("fetch_ts") < cutoff) for cutoff in cuts),
        snapshots_df,
    ]:
        ingest(cumulative_df, archive, schema)
        loading.load_files(
            filter_completed_files(read_landing(spark, archive.folder)), warehouse
        )
    lines = loading.raw_lines(warehouse).select(
        "filename",
        "file_row_number",
        decode_partition_value(extract_feed_from_key("filename")).alias("folder_feed"),
        decode_partition_value(extract_date_from_key("filename")).alias("folder_dt"),
        "raw",
    )
    return parse_records(lines, "raw").withColumn(
        "extension", from_json("payload", "extension string")["extension"]
    )


def ingest_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion manifest: each snapshot's entity count, object key and sizes, or its error."""
    decoded = snapshots.decode_snapshots(
        Dataset(spark, data_dir).table("feed_snapshots")
    )
    return (
        snapshots.render_snapshots(decoded)
        .select(*snapshots.MANIFEST_COLUMNS)
        .distinct()
    )


def ingest_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collector run's status code: 200 if all snapshots succeeded, 207 if some did, 500 if none did."""
    return snapshots.run_status(snapshot_decode(spark, data_dir))


def ingest_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's streaks of consecutive failed polls, with their length and first error."""
    return snapshots.failure_streaks(snapshot_decode(spark, data_dir))


def silent_bucket_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify why polled buckets appear as outages: failed, empty or headerless snapshots."""
    return snapshots.silent_bucket_causes(snapshot_decode(spark, data_dir))


def load_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each landed file once and return the raw lines with their file name, row number and load time."""
    warehouse = create_warehouse(spark)
    loading.load_files(Dataset(spark, data_dir).landed_files(), warehouse)
    return loading.raw_lines(warehouse)


def compact_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small per-poll files and return a compaction report by feed and date."""
    warehouse = create_warehouse(spark)
    loading.compact_files(Dataset(spark, data_dir).landed_files(), warehouse)
    return loading.compaction_report(warehouse)


def canonical_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw line with its IDs, lineage, and fetch, header and load timestamps in UTC."""
    return Dataset(spark, data_dir).canonical()


def normalize_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each audit record's fetch, header and load timestamps, normalized to UTC."""
    records = Dataset(spark, data_dir).records()
    return records.select(
        "feed_type", "entity_id", "fetch_ts_utc", "source_header_ts_utc", "load_ts_utc"
    )


def staged_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six canonical columns used by downstream models."""
    return canonical.stage_entities(Dataset(spark, data_dir).canonical())


def quarantine_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw lines into valid and quarantine tables, and return the quarantined lines with rejection reasons."""
    warehouse = create_warehouse(spark)
    loading.validate_and_quarantine(
        Dataset(spark, data_dir).table("raw_entities"), warehouse
    )
    return loading.read_quarantined_lines(warehouse)


def snapshots_to_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole flow from snapshots through audit files and raw lines, and return sparse health."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse(spark)
    archive = AuditArchive(spark, new_work_dir(spark))
    end_to_end.snapshots_to_health(
        dataset.table("feed_snapshots"), dataset.limits(), archive, warehouse
    )
    return warehouse.live_health.read()
