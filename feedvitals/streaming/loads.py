"""Streaming jobs that ingest each snapshot, file or record exactly once."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedvitals.operators.deliveries import deduplicate_deliveries
from feedvitals.operators.entities import payload_digest
from feedvitals.operators.polls import POLL_KEY
from feedvitals.plans.end_to_end import files_to_health
from feedvitals.plans.ingestion import ingest
from feedvitals.plans.loading import load_files
from feedvitals.plans.upkeep import null_safe_filter_join
from feedvitals.session import persisted
from feedvitals.sources.audit_archive import AuditArchive
from feedvitals.sources.feed_message import MessageSchema
from feedvitals.sources.warehouse import Warehouse
from feedvitals.streaming.runner import DEFAULT_LATENESS, drop_late_records, start

_RECORD_KEY = (*POLL_KEY, "source_header_ts_utc", "entity_id")


def start_ingest(
    snapshots: DataFrame,
    archive: AuditArchive,
    checkpoint: str,
    every: timedelta | None = None,
    schema: MessageSchema | None = None,
) -> StreamingQuery:
    """Append audit records for incoming snapshots. Failed snapshots go to ``archive.failures()``.

    Duplicates can arrive arbitrarily late, so deduplication uses the archive's manifest instead of stream state.
    """
    return start(
        snapshots, checkpoint, lambda batch: ingest(batch, archive, schema), every
    )


def start_raw_load(
    deliveries: DataFrame, warehouse: Warehouse, every: timedelta | None = None
) -> StreamingQuery:
    """Load each newly landed file into the raw table, skipping redelivered keys."""

    def process_batch(batch: DataFrame) -> None:
        load_files(deduplicate_deliveries(batch), warehouse)

    return start(deliveries, warehouse.checkpoint("raw_load"), process_batch, every)


def start_files_to_health(
    deliveries: DataFrame,
    limits: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Carry each batch of landed files through every layer up to sparse health, however late it is."""

    def process_batch(batch: DataFrame) -> None:
        files_to_health(deduplicate_deliveries(batch), limits, warehouse)

    return start(
        deliveries, warehouse.checkpoint("files_to_health"), process_batch, every
    )


def start_dedup(
    records: DataFrame,
    warehouse: Warehouse,
    lateness: timedelta = DEFAULT_LATENESS,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Deduplicate the stream, appending the first occurrence of each record.

    The target table is the only state. Each batch is anti-joined against the digests of stored
    records from the same polls, so stored payloads are never read.
    """
    table = warehouse.distinct_records

    def process_batch(batch: DataFrame) -> None:
        incoming = (
            batch.select(*_RECORD_KEY, "payload")
            .distinct()
            .withColumn("digest", payload_digest("payload"))
        )
        if not table.exists():
            table.append(incoming)
            return
        with persisted(batch.select(*POLL_KEY).distinct()) as polls:
            existing = table.read(table.days_of(polls)).join(
                polls, list(POLL_KEY), "left_semi"
            )
            table.append(
                null_safe_filter_join(
                    incoming, existing, [*_RECORD_KEY, "digest"], "left_anti"
                )
            )

    return start(
        drop_late_records(records, lateness),
        warehouse.checkpoint("distinct_records"),
        process_batch,
        every,
    )


def distinct_records(warehouse: Warehouse) -> DataFrame:
    """Read the deduplicated records written by :func:`start_dedup`."""
    return warehouse.distinct_records.read().drop("digest")
