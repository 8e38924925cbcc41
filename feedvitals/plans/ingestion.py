"""Ingest archived protobuf snapshots as JSONL audit records."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from feedvitals.functions.naming import stamp_date
from feedvitals.operators.snapshots import (
    MANIFEST_COLUMNS,
    SNAPSHOT_KEY,
    decode_snapshots,
    render_snapshots,
    run_status,
)
from feedvitals.session import get_shuffle_partitions
from feedvitals.sources.audit_archive import AuditArchive
from feedvitals.sources.feed_message import MessageSchema
from feedvitals.sources.stored_table import StoredTable

_BYTES_PER_TASK = 32 << 20
_MAX_SALTED_PARTITIONS = 500


class IngestReports(NamedTuple):
    """The ingestion status of every snapshot and collector run in the archive."""

    manifest: DataFrame
    run_status: DataFrame


def ingest(
    snapshots: DataFrame, archive: AuditArchive, schema: MessageSchema | None = None
) -> IngestReports:
    """Append the audit records of new snapshots to the archive and record the snapshots in its manifest.

    The reports cover the entire archive, so a run ingested in several batches gets one overall status.
    """
    new_snapshots = _repartition_new_snapshots(snapshots, archive.manifest)
    archive.append(
        render_snapshots(decode_snapshots(new_snapshots, schema), archive.prefix)
    )

    manifest = archive.manifest.read().select(*MANIFEST_COLUMNS)
    return IngestReports(manifest, run_status(manifest))


def _repartition_new_snapshots(
    snapshots: DataFrame, manifest: StoredTable
) -> DataFrame:
    """Deduplicate snapshots, drop those in the manifest, and repartition by feed and date in a single shuffle.

    Manifest entries are unioned in as rows without content and rank first, which filters out matching snapshots.
    The partition count is explicit because decoding costs far more than the shuffle size suggests.
    """
    candidates = snapshots.withColumn("known", lit(False))
    if manifest.exists():
        ingested = manifest.read(manifest.days_of(snapshots)).select(
            *SNAPSHOT_KEY, "fetch_ts", lit(True).alias("known")
        )
        candidates = candidates.unionByName(ingested, allowMissingColumns=True)
    num_partitions, num_salts = _plan_salting(snapshots)
    salted = candidates.withColumn(
        "slice", xxhash64(_folder(), pmod(xxhash64("run_id"), num_salts))
    )
    repartitioned = salted.repartition(num_partitions, "slice")
    row_number = F.row_number().over(
        Window.partitionBy("slice", *SNAPSHOT_KEY).orderBy(desc("known"))
    )
    return repartitioned.withColumn("copy", row_number).where(
        (col("copy") == 1) & ~col("known")
    )


def _plan_salting(snapshots: DataFrame) -> tuple[int, Column]:
    """Return the partition count and each folder's salt count: several if skewed, otherwise one (a single file)."""
    sizes = snapshots.select(_folder().alias("folder"), "content").rollup("folder")
    sizes = sizes.agg(
        F.sum(coalesce(octet_length("content"), lit(0)) + 1).alias("bytes")
    )
    largest_folders = dict(
        sizes.orderBy(desc("bytes")).limit(_MAX_SALTED_PARTITIONS + 1).collect()
    )
    total_bytes = largest_folders.pop(None, 1)
    num_partitions = max(
        get_shuffle_partitions(snapshots.sparkSession), total_bytes // _BYTES_PER_TASK
    )
    salt_counts = {
        folder: 2 * num_partitions * size // total_bytes
        for folder, size in largest_folders.items()
        if num_partitions * size >= total_bytes
    }
    salt_count_exprs = [
        when(_folder() == folder, count) for folder, count in salt_counts.items()
    ]
    return num_partitions, coalesce(*salt_count_exprs, lit(1))


def _folder() -> Column:
    return xxhash64("feed_type", stamp_date("fetch_ts"))
