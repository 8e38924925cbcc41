"""Whole flows, from snapshots or landed files through to sparse health.

Each table records how much of the table before it has been taken in, in the same step as its own
rows. A rerun therefore picks up at whichever stage was stopped, and new input costs only itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from feedvitals.functions.clocks import MINUTE, floor_timestamp
from feedvitals.functions.spans import BUCKET_MINUTES
from feedvitals.operators.canonical import parse_canonical_entities
from feedvitals.operators.deliveries import filter_completed_files
from feedvitals.operators.facts import BUCKET_KEY, to_observations, minute_facts
from feedvitals.operators.health import sparse_health
from feedvitals.plans.ingestion import ingest
from feedvitals.plans.loading import (
    read_clean_entities,
    load_files,
    raw_lines,
    validate_and_quarantine,
)
from feedvitals.plans.upkeep import null_safe_filter_join, merge, upsert
from feedvitals.sources.audit_archive import AuditArchive
from feedvitals.sources.feed_message import MessageSchema
from feedvitals.sources.stored_table import CommitMetadata, StoredTable
from feedvitals.sources.warehouse import Warehouse


def snapshots_to_health(
    snapshots: DataFrame,
    limits: DataFrame,
    archive: AuditArchive,
    warehouse: Warehouse,
    schema: MessageSchema | None = None,
) -> None:
    """Ingest snapshots into the archive, load its new files, and update minute facts and health.

    Failed snapshots do not abort the pipeline; ``archive.failures()`` lists them.
    """
    ingest(snapshots, archive, schema)

    def load_new_files(since: int, commit_metadata: CommitMetadata) -> None:
        load_files(
            filter_completed_files(archive.files(since)), warehouse, commit_metadata
        )

    _update_if_behind(
        warehouse.raw, archive.folder, archive.manifest.version(), load_new_files
    )
    _update_health(
        warehouse,
        warehouse.raw,
        lambda since: parse_canonical_entities(raw_lines(warehouse, since)),
        limits,
    )


def files_to_health(files: DataFrame, limits: DataFrame, warehouse: Warehouse) -> None:
    """Load new files, quarantine lines without a feed or fetch time, and update minute facts and health."""
    load_files(files, warehouse)

    def validate_new_lines(since: int, commit_metadata: CommitMetadata) -> None:
        validate_and_quarantine(
            raw_lines(warehouse, since), warehouse, ["bad_header_ts"], commit_metadata
        )

    _update_if_behind(
        warehouse.screened,
        warehouse.raw.path,
        warehouse.raw.version(),
        validate_new_lines,
    )
    _update_health(
        warehouse,
        warehouse.screened,
        lambda since: read_clean_entities(warehouse, since),
        limits,
    )


def _update_health(
    warehouse: Warehouse,
    source: StoredTable,
    read_entities_since: Callable[[int], DataFrame],
    limits: DataFrame,
) -> None:
    facts = warehouse.live_facts
    health = warehouse.live_health

    def merge_facts(since: int, commit_metadata: CommitMetadata) -> None:
        merge(
            facts,
            minute_facts(to_observations(read_entities_since(since))),
            minute_facts,
            commit_metadata,
        )

    def recompute_health(since: int, commit_metadata: CommitMetadata) -> None:
        bucket_start = floor_timestamp("minute_utc", BUCKET_MINUTES * MINUTE)
        changed_facts = facts.read(since=since).withColumn(
            "bucket_start_utc", bucket_start
        )
        partition_facts = facts.read(facts.days(since=since)).withColumn(
            "bucket_start_utc", bucket_start
        )
        upsert(
            health,
            sparse_health(
                null_safe_filter_join(
                    partition_facts, changed_facts, BUCKET_KEY, "left_semi"
                ),
                limits,
            ),
            commit_metadata,
        )

    _update_if_behind(facts, source.path, source.version(), merge_facts)
    _update_if_behind(health, facts.path, facts.version(), recompute_health)


def _update_if_behind(
    table: StoredTable,
    source_path: str,
    source_version: int,
    update: Callable[[int, CommitMetadata], None],
) -> None:
    """Call ``update`` with the last processed version and new commit metadata if the table is missing or stale."""
    checkpoint_key = f"taken from {source_path}"
    processed_version = table.mark(checkpoint_key, 0)
    if processed_version < source_version or not table.exists():
        update(processed_version, {checkpoint_key: source_version})
