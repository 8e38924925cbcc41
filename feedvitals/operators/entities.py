"""Track the history of individual vehicles, trips and alerts across polls.

Records are first deduplicated map-side to one per entity and poll, so neither a large feed nor
a large number of duplicates causes task skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

from feedvitals.functions.parsing import with_parsed_json
from feedvitals.operators.canonical import filter_with_poll_key
from feedvitals.operators.polls import POLL_KEY, poll_order_window
from feedvitals.operators.thinning import pre_deduplicate

ENTITY_KEY = ("feed_type", "entity_id")
# This key order keeps an entity's payloads adjacent in the shuffle, which halves its compressed size.
_OBSERVATION_KEY = (*ENTITY_KEY, "fetch_ts_utc")
_STATE_COLUMNS = (*ENTITY_KEY, "fetch_ts_utc", "load_ts", "is_deleted", "payload")
_RECENCY_ORDER = ("fetch_ts_utc", "load_ts", "payload")


def filter_with_entity_key(records: DataFrame) -> DataFrame:
    """Keep the records that have a poll key and a non-empty ``entity_id``."""
    return filter_with_poll_key(records.where(col("entity_id") != ""))


def payload_digest(payload: Column | str) -> Column:
    """Return the payload's SHA-256 hash truncated to 128 bits, for use in equality comparisons."""
    return substring(unhex(sha2(payload, 256)), 1, 16)


def get_latest_entity_states(records: DataFrame) -> DataFrame:
    """Return each entity's latest record by fetch time, breaking ties by latest load, then greatest payload."""
    candidates = pre_deduplicate(
        records.select(*ENTITY_KEY, *_RECENCY_ORDER), ENTITY_KEY, _RECENCY_ORDER
    )
    # Repartition before aggregating to avoid a sort in the scan tasks.
    parsed = with_parsed_json(
        _newest(candidates.repartition(*ENTITY_KEY)),
        "entity",
        "payload",
        "is_deleted boolean",
    )
    return parsed.withColumn(
        "is_deleted", coalesce("entity.is_deleted", lit(False))
    ).select(*_STATE_COLUMNS)


def newest_states(states: DataFrame) -> DataFrame:
    """Deduplicate :func:`get_latest_entity_states` rows to the latest per entity, without re-parsing payloads."""
    return _newest(states, "is_deleted").select(*_STATE_COLUMNS)


def entity_versions(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per run of an entity's observations with the same payload.

    Absence from a poll does not end a version. If an entity has several payloads in one poll, the greatest is used.
    """
    observations = (
        filter_with_entity_key(records.where(isnotnull("payload")))
        .groupBy(*_OBSERVATION_KEY)
        .agg(F.max("payload").alias("payload"))
    )
    entity_window = Window.partitionBy(*ENTITY_KEY).orderBy("fetch_ts_utc")
    numbered = observations.withColumns(
        {
            "sighting": row_number().over(entity_window).cast("long"),
            "first_seen_utc": F.min("fetch_ts_utc").over(entity_window),
            "valid_to_utc": lead("fetch_ts_utc").over(entity_window),
            "continues": equal_null("payload", lead("payload").over(entity_window)),
        }
    )
    # Only each version's last observation is needed, since it holds the start time of the next version.
    return numbered.where(~col("continues")).select(
        *ENTITY_KEY,
        coalesce(lag("valid_to_utc").over(entity_window), "first_seen_utc").alias(
            "valid_from_utc"
        ),
        "valid_to_utc",
        col("fetch_ts_utc").alias("last_seen_utc"),
        (col("sighting") - lag("sighting", default=0).over(entity_window)).alias(
            "sightings"
        ),
        "payload",
    )


def snapshot_changes(records: DataFrame) -> DataFrame:
    """Count the entities added, removed, changed and unchanged between each feed's consecutive polls.

    A poll is ``stuck`` if its header timestamp advanced while all of its content stayed the same.
    To avoid a self-join, each entity is compared with its own previous observation, and counts as
    retained if that observation belongs to the previous poll.
    """
    observations = (
        filter_with_poll_key(records)
        .groupBy(*_OBSERVATION_KEY)
        .agg(
            payload_digest(F.max("payload")).alias("digest"),
            F.max("source_header_ts_utc").alias("header"),
        )
    )
    entity_window = Window.partitionBy(*ENTITY_KEY).orderBy("fetch_ts_utc")
    compared = observations.withColumns(
        {
            "last_seen": lag("fetch_ts_utc").over(entity_window),
            "same": isnotnull("entity_id")
            & equal_null("digest", lag("digest").over(entity_window)),
        }
    )
    cohorts = compared.groupBy(*POLL_KEY, "last_seen").agg(
        count("entity_id").alias("entities"),
        count_if("same").alias("same"),
        F.max("header").alias("header"),
    )
    # ``last_seen`` is never later than the previous poll, so only the latest cohort can come from that poll.
    polls = cohorts.groupBy(*POLL_KEY).agg(
        F.sum("entities").alias("entities"),
        F.max("header").alias("header"),
        F.max("last_seen").alias("last_seen"),
        max_by("entities", "last_seen").alias("seen_again"),
        max_by("same", "last_seen").alias("same"),
    )
    with_previous = polls.withColumn(
        "previous",
        lag(struct("fetch_ts_utc", "entities", "header")).over(poll_order_window()),
    )

    in_previous_poll = col("last_seen") == col("previous.fetch_ts_utc")
    retained_count = when(in_previous_poll, col("seen_again")).otherwise(0)
    unchanged_count = when(in_previous_poll, col("same")).otherwise(0)
    is_identical = (
        (unchanged_count > 0)
        & (unchanged_count == col("entities"))
        & (unchanged_count == col("previous.entities"))
    )
    return with_previous.where(isnotnull("previous")).select(
        *POLL_KEY,
        (col("entities") - retained_count).alias("added"),
        (col("previous.entities") - retained_count).alias("removed"),
        (retained_count - unchanged_count).alias("changed"),
        unchanged_count.alias("unchanged"),
        coalesce(
            is_identical & (col("header") > col("previous.header")), lit(False)
        ).alias("stuck"),
    )


def _newest(records: DataFrame, *extra_columns: str) -> DataFrame:
    latest = F.max(struct(*_RECENCY_ORDER, *extra_columns)).alias("newest")
    return records.groupBy(*ENTITY_KEY).agg(latest).select(*ENTITY_KEY, "newest.*")
