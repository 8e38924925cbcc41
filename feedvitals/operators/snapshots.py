"""Decode archived snapshots into audit records and report the outcome of each snapshot."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    every,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    nullif,
    octet_length,
    rtrim,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)

from feedvitals.functions.clocks import (
    MINUTE,
    floor_timestamp,
    parse_epoch_seconds,
    parse_iso_timestamp,
)
from feedvitals.functions.naming import DEFAULT_PREFIX, object_key
from feedvitals.functions.spans import BUCKET_MINUTES
from feedvitals.operators.runs import group_consecutive_rows
from feedvitals.sources.feed_message import (
    DECODED_COLUMNS,
    MessageSchema,
    decode_batches,
)

# Deduplication key: snapshots that match on these columns are duplicates.
SNAPSHOT_KEY = ["run_id", "feed_type"]
# Ingestion manifest for a snapshot: entity count, object key and sizes on success, or the error on failure.
MANIFEST_COLUMNS = (
    *SNAPSHOT_KEY,
    "fetch_ts",
    "ok",
    "entities",
    "object_key",
    "pb_bytes",
    "jsonl_bytes",
    "error_type",
    "error",
)

# HTTP-style status codes for a collector run.
RUN_SUCCEEDED = 200
RUN_PARTLY_FAILED = 207
RUN_FAILED = 500


def decode_snapshots(
    snapshots: DataFrame,
    schema: MessageSchema | None = None,
    with_entities: bool = True,
) -> DataFrame:
    """Decode snapshots within each partition, without a shuffle. A corrupt snapshot does not fail the job.

    Adds ``header_as_sent`` (null if absent or zero), ``source_header_ts`` (the same, but null beyond 63
    bits), ``entity_count``, ``entities`` (id and JSON payload), ``pb_bytes`` and ``error``, which is
    null on success. ``content`` is kept only for snapshots that failed to decode. JSON serialization
    dominates the cost; ``with_entities=False`` skips it.
    """
    downloaded = snapshots.select(
        *SNAPSHOT_KEY,
        "fetch_ts",
        "fetch_error",
        when(isnull("fetch_error"), col("content")).alias("content"),
        octet_length("content").cast("long").alias("pb_bytes"),
    )
    decode = partial(
        decode_batches,
        schema=schema or MessageSchema.built_in(),
        with_entities=with_entities,
    )
    return downloaded.mapInArrow(
        decode, f"{downloaded.schema.toDDL()}, {DECODED_COLUMNS}"
    ).select(
        *SNAPSHOT_KEY,
        "fetch_ts",
        nullif("header_ts", lit(0)).alias("header_as_sent"),
        nullif("header_ts", lit(0)).try_cast("long").alias("source_header_ts"),
        "entity_count",
        "entities",
        "pb_bytes",
        coalesce("fetch_error", concat(lit("DecodeError: "), "decode_error")).alias(
            "error"
        ),
        "content",
    )


def snapshot_outcomes(
    snapshots: DataFrame, schema: MessageSchema | None = None
) -> DataFrame:
    """Return one summary row per distinct snapshot, with its header timestamp and entity count, or its error."""
    decoded = decode_snapshots(snapshots, schema, with_entities=False)
    return decoded.select(
        *SNAPSHOT_KEY,
        "fetch_ts",
        _ok_column(),
        "source_header_ts",
        "entity_count",
        _error_type_column(),
        "error",
    ).distinct()


def to_audit_records(decoded: DataFrame) -> DataFrame:
    """Explode each valid snapshot into one audit record per entity, keeping duplicate and deleted entities."""
    poll_cols = ["fetch_ts", "feed_type", "source_header_ts"]
    return decoded.select(*poll_cols, inline("entities").alias("entity_id", "payload"))


def render_snapshots(decoded: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Return each snapshot's ``MANIFEST_COLUMNS``, its records as JSON ``lines``, and any ``undecoded_content``."""
    lines = coalesce(transform("entities", _build_audit_line), array())
    line_bytes = aggregate(
        "lines", lit(0).cast("long"), lambda total, line: total + octet_length(line) + 1
    )
    rendered = decoded.withColumn("lines", lines).withColumns(
        {
            "ok": _ok_column(),
            "entities": col("entity_count"),
            "object_key": when(
                _ok_column(), object_key("feed_type", "fetch_ts", prefix)
            ),
            "pb_bytes": when(_ok_column(), col("pb_bytes")),
            # A snapshot with no entities is written as a single newline.
            "jsonl_bytes": when(_ok_column(), greatest(line_bytes, lit(1))),
            "error_type": _error_type_column(),
        }
    )
    return rendered.select(
        *MANIFEST_COLUMNS, "lines", col("content").alias("undecoded_content")
    )


def run_status(outcomes: DataFrame) -> DataFrame:
    """Assign each collector run a status code based on how many of its snapshots succeeded."""
    counts = outcomes.groupBy("run_id").agg(
        F.min("fetch_ts").alias("fetch_ts"),
        count_if("ok").alias("ok_count"),
        count_if(~col("ok")).alias("error_count"),
    )
    status = when(col("ok_count") == 0, RUN_FAILED).when(
        col("error_count") > 0, RUN_PARTLY_FAILED
    )
    return counts.withColumn("status_code", status.otherwise(RUN_SUCCEEDED))


def failure_streaks(outcomes: DataFrame) -> DataFrame:
    """Return each feed's streaks of consecutive failed polls, with the first error type and the recovery time."""
    order_cols = ["fetch_ts", "run_id"]
    window = Window.partitionBy("feed_type").orderBy(order_cols)
    polls = outcomes.withColumn("next_fetch_ts", lead("fetch_ts").over(window))
    streaks = group_consecutive_rows(polls, ["feed_type"], order_cols, ["ok"]).agg(
        F.min(struct(*order_cols, "error_type")).alias("first"),
        F.max(struct(*order_cols, "next_fetch_ts")).alias("last"),
        count("*").alias("failures"),
    )
    return streaks.where(~col("ok")).select(
        "feed_type",
        col("first.run_id").alias("first_run_id"),
        col("first.fetch_ts").alias("first_fetch_ts"),
        col("last.fetch_ts").alias("last_fetch_ts"),
        "failures",
        col("first.error_type").alias("first_error_type"),
        col("last.next_fetch_ts").alias("recovered_fetch_ts"),
    )


def silent_bucket_causes(
    outcomes: DataFrame, bucket_minutes: int = BUCKET_MINUTES
) -> DataFrame:
    """Return buckets in which a feed was polled but produced no usable records, with the most frequent cause.

    The health tables cannot distinguish these buckets from those with no polls.
    """
    # Listed in evaluation order, which also breaks ties.
    causes = {
        "failed": ~col("ok"),
        "empty": col("entity_count") == 0,
        "headerless": parse_epoch_seconds(col("source_header_ts")).isNull(),
    }
    polls = outcomes.select(
        "feed_type",
        floor_timestamp(
            parse_iso_timestamp(col("fetch_ts")), bucket_minutes * MINUTE
        ).alias("bucket_start_utc"),
        coalesce(
            *[when(condition, cause) for cause, condition in causes.items()]
        ).alias("cause"),
    )
    buckets = polls.groupBy("feed_type", "bucket_start_utc").agg(
        *[count_if(col("cause") == cause).alias(f"{cause}_polls") for cause in causes],
        every(isnotnull("cause")).alias("silent"),
    )
    max_count = greatest(*[f"{cause}_polls" for cause in causes])
    main_cause = coalesce(
        *[when(col(f"{cause}_polls") == max_count, cause) for cause in causes]
    )
    silent_buckets = buckets.where(col("silent") & isnotnull("bucket_start_utc"))
    return silent_buckets.drop("silent").withColumn("cause", main_cause)


def _ok_column() -> Column:
    return isnull("error").alias("ok")


def _error_type_column() -> Column:
    return substring_index("error", ":", 1).alias("error_type")


def _build_audit_line(entity: Column) -> Column:
    """Build an entity's JSON line, concatenating its serialized payload into the envelope to avoid reparsing it."""
    header_ts = col("header_as_sent").alias("source_header_ts")
    envelope = struct(
        "fetch_ts", "feed_type", header_ts, entity["id"].alias("entity_id")
    )
    json_prefix = rtrim(to_json(envelope, {"ignoreNullFields": "false"}), lit("}"))
    return concat(json_prefix, lit(',"payload":'), entity["payload"], lit("}"))
